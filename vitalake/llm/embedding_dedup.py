"""Near-duplicate embeddings by exact tiled comparison.

Vectors are turned onto their principal axes, so that the leading dimensions
carry most of a cosine.  Tiles of vectors are compared on those first.  What
the other dimensions can add is at most the product of the two vectors'
remaining lengths, so most pairs are ruled out early, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import condensed, connected_components, every_pair, merge_labels, stored

LEAST_COSINE = 0.9
TILE = 2048  # vectors of a tile
AXES_FROM = 20_000  # vectors that the axes are fitted on; they decide the speed, never the result


def principal_axes(vectors: DataFrame, rows: int = AXES_FROM) -> np.ndarray:
    """Orthogonal axes of about ``rows`` unit vectors, drawn by a hash of their id, the strongest first."""
    share = min(1.0, rows / max(1, vectors.count()))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)) + 1)
    sample = vectors.where(drawn).select("embedding").toPandas()["embedding"]
    x = np.array([np.asarray(v, "float64") for v in sample])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def similar_pairs(
    a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions (i, j) with cosine(a[i], b[j]) >= least, block by block."""
    size_a, size_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    turned_a, turned_b = (a / size_a[:, None]) @ axes, (b / size_b[:, None]) @ axes
    dims = len(axes)
    cuts = sorted({max(1, dims // 4), max(1, dims // 2), dims})
    rest_a, rest_b = (
        [np.sqrt(np.maximum(0, (t[:, cut:] ** 2).sum(axis=1))) for cut in cuts] for t in (turned_a, turned_b)
    )
    enough = least - 1e-9
    for start in range(0, len(a), 256):
        rows = slice(start, start + 256)
        lead = turned_a[rows, : cuts[0]] @ turned_b[:, : cuts[0]].T
        i, j = np.nonzero(lead + rest_a[0][rows, None] * rest_b[0][None, :] >= enough)
        so_far = lead[i, j]
        i = i + start
        for k in range(1, len(cuts)):
            dim = slice(cuts[k - 1], cuts[k])
            so_far = so_far + np.einsum("ij,ij->i", turned_a[i, dim], turned_b[j, dim])
            open_ = so_far + rest_a[k][i] * rest_b[k][j] >= enough
            i, j, so_far = i[open_], j[open_], so_far[open_]
        near = np.einsum("ij,ij->i", a[i], b[j]) / (size_a[i] * size_b[j]) >= least
        yield i[near], j[near]


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array([np.asarray(v, "float64") for v in group["embedding"]])
    return pd.DataFrame(
        {
            "tile": [group["tile"].iloc[0]],
            "ids": [group["id"].to_numpy()],
            "copies": [group["copies"].to_numpy()],
            "vectors": [vectors.tobytes()],
        }
    )


def _one_row_each(found: pd.DataFrame) -> pd.DataFrame:
    """Add up the links of each vector, and give all vectors of a connected group the same root."""
    ids, at = np.unique(np.r_[found["id"], found["root"]], return_inverse=True)
    vectors, roots = np.split(at, 2)
    links = np.zeros(len(ids), "int64")
    np.add.at(links, vectors, found["links"].to_numpy())
    return pd.DataFrame({"id": ids, "links": links, "root": ids[merge_labels(np.arange(len(ids)), vectors, roots)]})


def _compare(axes: np.ndarray, least: float):
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples():
                a, b = (np.frombuffer(v).reshape(-1, len(axes)) for v in (t.vectors, t.vectors_b))
                ids, copies = np.r_[t.ids, t.ids_b], np.r_[t.copies, t.copies_b]
                links, labels = np.zeros(len(ids), "int64"), np.arange(len(ids))
                for i, j in similar_pairs(a, b, axes, least):
                    if t.tile == t.tile_b:
                        i, j = i[i < j], j[i < j]
                    j = j + len(a)
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    labels = merge_labels(labels, i, j)
                found = links > 0
                yield pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[labels[found]]})

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return condensed(compare(batches), _one_row_each)

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link all vectors with a cosine of at least ``least``, in double precision.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links) and kept (vec_id = component_id).
    Null, empty and zero vectors, and vectors with a null or non-finite
    component, link with nothing.  A shorter vector counts as continued with
    zeros.  Equal vectors are compared once, as one.  Each pair of tiles is
    compared, so the work grows with the square of the distinct vectors, while
    what leaves a task grows with its vectors, not with their links.
    Rows without a vec_id are left out.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    ) & F.exists("embedding", lambda x: x != 0)
    checked = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    alone = F.lit(0).cast("long")
    distinct = stored(
        checked.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "vectors",
    )
    count, dims = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    padded = distinct.withColumn(
        "embedding",
        F.concat(F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("embedding"))),
    )
    axes = principal_axes(padded)
    n_tiles = -(-count // TILE)
    tiles = stored(
        padded.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n_tiles)))
        .groupBy("tile")
        .applyInPandas(_pack, "tile long, ids array<long>, copies array<long>, vectors binary"),
        "tiles",
    )
    others = tiles.select(*(F.col(c).alias(f"{c}_b") for c in tiles.columns))
    pairs = every_pair(tiles, others).where("tile <= tile_b")
    found = stored(pairs.mapInPandas(_compare(axes, least), "id long, links long, root long"), "similar")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", alone)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return checked.join(classes, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", alone).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
