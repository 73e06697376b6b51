import math
import random

import numpy as np
from pyspark.sql import functions as F

from vitalake.llm import hard_negatives
from vitalake.llm.hard_negatives import best_rows, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, `group` string, rank int"


def expected_rows(rows, every):
    whole = {
        i: ([math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for anchor, (vector, label) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in whole.items())
        for less, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:5]:
            fits = [s for s in scores if s[2] != label and 80 * -less <= 100 * -s[0] <= 100 * -less]
            found += [(anchor, positive, k + 1, i, -less, -s) for k, (s, i, _) in enumerate(fits[:5])]
    return sorted(found)


def test_mined_rows_equal_brute_force(spark):
    draw = random.Random(1)
    centres = [[draw.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, 0.1) for c in centres[draw.randrange(4)]], draw.randrange(3)) for i in range(260)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(30)]  # ties
    rows += [(400, None, 1), (401, [], 1), (402, [math.nan] * 20, 1), (403, [None] * 20, 1), (404, rows[0][1], None)]
    rows += [(None, rows[0][1], 1), (410, [0.0] * 20, 0), (420, [0.5] * 5, 2), (430, rows[1][1], 9)]
    vectors = spark.createDataFrame([(*r, "g", 1) for r in rows], SCHEMA)
    expected = expected_rows(rows, 10)
    assert len(expected) > 200
    for block, at_once in ((4096, 2048), (50, 7)):
        found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=block, anchors_at_once=at_once)
        assert sorted(map(tuple, found.collect())) == expected


def test_scan_finds_the_best_of_a_range():
    draw = np.random.default_rng(2)
    for _ in range(100):
        rows, anchor = draw.integers(-40, 40, (90, 24)), draw.integers(-40, 40, 24)
        ids, scores = draw.permutation(90), rows @ anchor
        low, high = sorted(draw.integers(-8000, 8000, 2))
        for bounds in ((None, None), (low, high)):
            fits = [i for i in range(90) if bounds[0] is None or bounds[0] <= scores[i] <= bounds[1]]
            best = sorted(fits, key=lambda i: (-scores[i], ids[i]))[:5]
            found, values = best_rows(rows.T, ids, anchor, np.arange(90), 5, *bounds)
            assert found.tolist() == best and (values == scores[best]).all()


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, "g", 1), (2, [1.0], 2, "g", 1)], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0


def test_blocks_are_not_sent_through_the_driver(spark, plans_of_stored):
    plans = plans_of_stored(hard_negatives)
    rows = [(i, [1.0, float(i)], i % 2, "g", 1) for i in range(50)]
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block=10).count()
    assert "CartesianProduct" in plans["positives"] and "Broadcast" not in plans["positives"]
