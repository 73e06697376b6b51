import numpy as np

from vitalake.llm import embedding_dedup
from vitalake.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, tile int, id int"


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 40)
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(15, 16))
    vectors = (centres[draw.integers(0, 15, 150)] + draw.normal(size=(150, 16)) * 0.35).astype("float32")
    vectors[20], vectors[21] = vectors[3], vectors[3] * 2
    size = np.linalg.norm(vectors.astype("float64"), axis=1)
    near = (vectors.astype("float64") @ vectors.astype("float64").T) / np.outer(size, size) >= 0.9
    group = np.arange(150)
    for _ in range(150):
        group = np.array([group[near[i]].min() for i in range(150)])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist(), 0, 1, 2) for i, v in enumerate(vectors)] + [(1000 + i, v, None, 1, 2) for i, v in enumerate(odd)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    assert [r["component_id"] for r in found] == [*group, *range(1000, 1006)]
    assert [r["n_links"] for r in found] == [*(near.sum(axis=1) - 1), *[0] * 6]
    assert [r["kept"] for r in found] == [r["vec_id"] == r["component_id"] for r in found]


def test_no_usable_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(1, None, 0, 0, 0)], SCHEMA)).first()["kept"]


def test_pairs_of_tiles_are_not_shuffled(spark, monkeypatch, plans_of_stored):
    monkeypatch.setattr(embedding_dedup, "TILE", 10)
    plans = plans_of_stored(embedding_dedup)
    rows = [(i, [1.0, float(i)], 0, 1, 2) for i in range(50)]
    assert near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 50
    assert "CartesianProduct" in plans["similar"] and "Exchange" not in plans["similar"]
