import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vitalake.operators import (
    collapse_repeats,
    first_per_key,
    gap_sessions,
    latest_per_key,
    number_rows,
    series_band,
    series_change,
    series_points,
    skip_leading_rows,
    with_neighbors,
)
from vitalake.operators.upsert import VersionedTable


def _skewed_rows(n=400, seed=3):
    """A third of the rows share one key; a few keys are NULL."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 37 == 0 else f"k{rnd.randint(0, 30)}")
        rows.append((key, rnd.randint(0, 50), i, rnd.choice([None, 1.5, 2.5])))
    return rows


@pytest.mark.parametrize("parts", [1, 3, 8, 13])
def test_number_rows_is_dense_and_split_independent(spark, parts):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k string, t int, id int, v double").repartition(parts)
    got = {r["id"]: r["row_num"] for r in number_rows(df, ["k", "t", "id"], partitions=parts).collect()}
    expected = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(expected)}


def test_with_neighbors_matches_brute_force(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k string, t int, id int, v double")
    out = with_neighbors(df, ["k"], ["t", "id"], ["id", "v"], previous=True, following=True)
    got = {r["id"]: (r["prev_id"], r["next_id"], r["prev_v"], r["has_prev"]) for r in out.collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    want = {}
    for members in groups.values():
        members.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(members):
            prev = members[i - 1] if i > 0 else None
            nxt = members[i + 1] if i + 1 < len(members) else None
            want[r[2]] = (prev and prev[2], nxt and nxt[2], prev[3] if prev else None, prev is not None)
    assert got == want


def test_latest_and_first_per_key(spark):
    rows = [(1, 10, "a"), (1, 30, "b"), (1, 20, "c"), (2, 5, None), (2, 5, None), (3, None, "n"), (3, 1, "m")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    latest = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    first = {r["k"]: (r["t"], r["v"]) for r in first_per_key(df, ["k"], ["t"]).collect()}
    assert latest == {1: (30, "b"), 2: (5, None), 3: (1, "m")}
    assert first == {1: (10, "a"), 2: (5, None), 3: (None, "n")}
    assert latest_per_key(df, ["k"], ["t"]).columns == ["k", "t", "v"]


def test_collapse_repeats_counts_nulls_as_equal(spark):
    rows = [("f1", 1, None), ("f1", 2, None), ("f1", 3, "x"), ("f2", 1, None)]
    df = spark.createDataFrame(rows, "f string, line int, v string")
    got = {(r["f"], r["v"]): (r["first_line"], r["copies"]) for r in collapse_repeats(df, ["f", "v"], first_of="line").collect()}
    assert got == {("f1", None): (1, 2), ("f1", "x"): (3, 1), ("f2", None): (1, 1)}


def test_gap_sessions_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 8)
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        fac = 1 if i % 2 else rnd.choice([2, 3])
        rows.append((fac, base + dt.timedelta(minutes=rnd.choice([0, 30, 180, 181, 600]) * (i // 3)), i))
    # Exactly three hours apart continues a session.
    rows += [(9, base, 1000), (9, base + dt.timedelta(hours=3), 1001), (9, base + dt.timedelta(hours=6, seconds=1), 1002)]
    df = spark.createDataFrame(rows, "fac int, ts timestamp_ntz, id int")
    got = sorted(tuple(r) for r in gap_sessions(df, ["fac"], "ts", ["id"], 3 * 3600).collect())
    want = []
    for fac in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == fac), key=lambda r: (r[1], r[2]))
        sessions = []
        for r in members:
            if sessions and (r[1] - sessions[-1][-1][1]).total_seconds() <= 3 * 3600:
                sessions[-1].append(r)
            else:
                sessions.append([r])
        for n, s in enumerate(sessions, 1):
            want.append((fac, n, s[0][1], s[-1][1], len(s)))
    assert got == sorted(want)
    assert [w for w in want if w[0] == 9] == [(9, 1, base, base + dt.timedelta(hours=3), 2), (9, 2, base + dt.timedelta(hours=6, seconds=1), base + dt.timedelta(hours=6, seconds=1), 1)]


@pytest.mark.parametrize("n", [1, 2])
def test_skip_leading_rows_per_file(spark, n):
    rows = [("b", 3, "x"), ("b", 1, "tag"), ("b", 2, "y"), ("a", 7, "first"), ("a", 9, "z"), ("c", 1, "only")]
    df = spark.createDataFrame(rows, "f string, line int, v string")
    got = sorted(tuple(r) for r in skip_leading_rows(df, "f", "line", n=n).collect())
    want = []
    for f in "abc":
        members = sorted((r for r in rows if r[0] == f), key=lambda r: r[1])
        want += members[n:]
    assert got == sorted(want)


def test_series_points_band_and_change(spark):
    rows = [("A", 2010, 90), ("A", 2010, 94), ("A", 2010, None), ("B", 2010, 70), ("C", 2011, None)]
    df = spark.createDataFrame(rows, "s string, y int, v int")
    band = {(r["s"], r["y"]): r for r in series_band(df, "s", "y", "v").collect()}
    a = band[("A", 2010)]
    assert a["n"] == 2 and a["mean_value"] == 92
    assert a["band_low"] == pytest.approx(88.08) and a["band_high"] == pytest.approx(95.92)
    assert band[("B", 2010)]["band_low"] is None and band[("C", 2011)]["mean_value"] is None
    pts = spark.createDataFrame(
        [("A", 2010, 90.0), ("A", 2011, 95.0), ("A", 2013, 95.0), ("A", 2014, 93.0)], "s string, y int, mean_value double"
    )
    ch = sorted((r["y"], r["change"], r["direction"]) for r in series_change(pts, "s", "y").collect())
    assert ch == [(2010, None, None), (2011, 5.0, "up"), (2013, 0.0, "flat"), (2014, -2.0, "down")]
    assert series_points(df, "s", "y", "v").where(F.col("s") == "A").first()["n"] == 2


def test_versioned_table_resumes_without_reapplying(spark, workdir):
    rows = [(k % 7, k, f"v{k}") for k in range(60)]
    src = spark.createDataFrame(rows, "key int, seq int, val string")

    merged = []

    def merge(stored, batch):
        merged.extend(r["seq"] for r in batch.collect())
        return latest_per_key(stored.unionByName(batch), ["key"], ["seq"])

    table = VersionedTable(spark, f"{workdir}/t")
    assert table.merge_in_order(src, "seq", merge, src.schema, batches=4, stop_after=2) == 2
    assert len(table.commits()) == 2
    assert table.merge_in_order(src, "seq", merge, src.schema, batches=4) == 4  # what is left, in new ranges
    assert merged == list(range(60))  # every row once, in order
    assert table.merge_in_order(src, "seq", merge, src.schema, batches=4) == 0
    got = sorted(tuple(r) for r in table.current().collect())
    assert got == sorted(tuple(r) for r in latest_per_key(src, ["key"], ["seq"]).collect())


@pytest.mark.parametrize("strict", [True, False])
def test_count_before_matches_brute_force(spark, strict):
    rnd = random.Random(11)
    points = [(f"p{i}", rnd.choice([None, *range(20)])) for i in range(40)]
    events = [(rnd.choice([None, *range(20)]),) for _ in range(60)]
    p = spark.createDataFrame(points, "k string, t int")
    e = spark.createDataFrame(events, "t int")
    from vitalake.operators.ordering import count_before

    got = {r["k"]: r["n"] for r in count_before(p, "k", "t", e, "t", strict=strict, name="n").collect()}
    want = {}
    for k, t in points:
        if t is None:
            want[k] = None
        else:
            want[k] = sum(1 for (x,) in events if x is not None and (x < t if strict else x <= t))
    assert got == want
