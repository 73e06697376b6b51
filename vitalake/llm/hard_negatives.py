"""Hard negatives of anchor vectors, by a vertical scan that narrows the candidates.

For each anchor, its best rows of the same label are positives.  For each
positive, the best rows of other labels that score nearly as high are hard
negatives.  Scores are inner products of whole numbers, so they are exact.

Rows are stored in blocks, dimension by dimension.  An anchor reads a block's
dimensions in the order of its own largest components.  What the dimensions
still to come can add lies between sums of their smallest and largest products
in the block, so after every few dimensions the rows are dropped that can no
longer be among the best, or no longer reach the wanted range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import condensed, every_pair, stored

SCALE = 256  # components become floor(SCALE * x)
POSITIVES = 5
NEGATIVES = 5
LEAST_SHARE = 80  # percent of the positive's score that a negative must reach
BLOCK = 4096  # rows that are scanned together
ANCHORS = 2048  # anchors that are sent to a block together
STEP = 8  # dimensions between two looks at the candidates


def _clamped(low: int, high: int) -> tuple[int, int]:
    return (low, high) if low <= high else (0, -1)


def best_rows(
    columns: np.ndarray, ids: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, count: int, low=None, high=None
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best candidates by inner product with ``anchor``, ties by smaller id: (positions, scores).

    ``columns`` has a row for each dimension.  With ``low`` and ``high``, only
    scores in this range count.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    products = np.stack([columns.min(axis=1) * anchor, columns.max(axis=1) * anchor])[:, order]
    # What the dimensions from the k-th on can add, at least and at most.
    least, most = (np.r_[np.cumsum(x[::-1])[::-1], 0] for x in (products.min(axis=0), products.max(axis=0)))
    scores = np.zeros(len(candidates), "int64")
    for k in range(0, len(order), STEP):
        dims = order[k : k + STEP]
        scores += anchor[dims] @ columns[np.ix_(dims, candidates)]
        after = min(k + STEP, len(order))
        stays = np.ones(len(scores), bool)
        if low is not None:
            stays = (scores + most[after] >= low) & (scores + least[after] <= high)
        # Rows whose score is sure to be in the range set a mark that others must be able to reach.
        sure = scores if low is None else scores[(scores + least[after] >= low) & (scores + most[after] <= high)]
        if len(sure) > count:
            mark = np.partition(sure, len(sure) - count)[len(sure) - count] + least[after]
            stays &= scores + most[after] >= mark
        candidates, scores = candidates[stays], scores[stays]
    best = np.lexsort((ids[candidates], -scores))[:count]
    return candidates[best], scores[best]


def _packed(of: DataFrame, group: Column, name: str) -> DataFrame:
    """Rows of each group as one: their ids, labels and vectors."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array(rows["vector"].tolist(), "int64")
        columns = {"ids": [rows["vec_id"].to_numpy()], "labels": [rows["label"].to_numpy()], "vectors": [vectors.tobytes()]}
        return pd.DataFrame({"group": [rows["group"].iloc[0]], **columns})

    packed = of.withColumn("group", group).groupBy("group").applyInPandas(
        pack, "group long, ids array<long>, labels array<long>, vectors binary"
    )
    return packed.select(*(F.col(c).alias(f"{name}_{c}") for c in packed.columns))


def _unpacked(row, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = getattr(row, f"{name}_ids"), getattr(row, f"{name}_labels")
    return ids, labels, np.frombuffer(getattr(row, f"{name}_vectors"), "int64").reshape(len(ids), -1)


def _best_of_task(keys: list[str], entry: str, score: str, count: int):
    """Keep the best ``count`` rows of each key that a task has found in all its blocks."""

    def best(found: pd.DataFrame) -> pd.DataFrame:
        order = [True] * len(keys) + [False, True]
        return found.sort_values([*keys, score, entry], ascending=order).groupby(keys).head(count)

    return best


def _positives(count: int):
    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            (anchors, labels, vectors), (ids, others, rows) = _unpacked(row, "anchor"), _unpacked(row, "row")
            columns = np.ascontiguousarray(rows.T)
            found = []
            for anchor, label, vector in zip(anchors, labels, vectors):
                candidates = np.flatnonzero((others == label) & (ids != anchor))
                best, scores = best_rows(columns, ids, vector, candidates, count)
                found += [(anchor, ids[i], score) for i, score in zip(best, scores)]
            if found:
                yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return condensed(scan(batches), _best_of_task(["anchor_id"], "positive_id", "positive_score", count))

    return run


def _negatives(count: int, least_share: int):
    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            (anchors, labels, vectors), (ids, others, rows) = _unpacked(row, "anchor"), _unpacked(row, "row")
            columns = np.ascontiguousarray(rows.T)
            found = []
            for anchor, label, vector, wanted in zip(anchors, labels, vectors, row.wanted):
                candidates = np.flatnonzero(others != label)
                for score in wanted:
                    low, high = _clamped(-(-least_share * score // 100), score)
                    if low > high:
                        continue  # a negative score: no share of it lies below it
                    best, scores = best_rows(columns, ids, vector, candidates, count, low, high)
                    found += [(anchor, score, ids[i], s) for i, s in zip(best, scores)]
            if found:
                yield pd.DataFrame(found, columns=["anchor_id", "positive_score", "negative_id", "negative_score"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _best_of_task(["anchor_id", "positive_score"], "negative_id", "negative_score", count)
        return condensed(scan(batches), best)

    return run


def _top(found: DataFrame, keys: list[str], entry: str, score: str, count: int) -> DataFrame:
    """The best ``count`` rows of each key, numbered from 1 in ``rank``; tasks have sent no more than that each."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col(score)).alias("less"), F.col(entry).alias("entry"))))
    best = found.groupBy(*keys).agg(F.slice(ordered, 1, count).alias("best"))
    return best.select(*keys, F.posexplode("best").alias("at", "b")).select(
        *keys, (F.col("at") + 1).alias("rank"), F.col("b.entry").alias(entry), (-F.col("b.less")).alias(score)
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_share: int = LEAST_SHARE,
    block: int = BLOCK,
    anchors_at_once: int = ANCHORS,
) -> DataFrame:
    """Find the hard negatives of each anchor and positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the
    anchors.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Positives are the ``positives`` best
    other rows of the anchor's label.  Negatives are the ``negatives`` best
    rows of other labels with at least ``least_share`` percent of the
    positive's score, and no more than it.  Ties go to the smaller vec_id.

    Rows without a vec_id or label, without a vector, or with a null or
    non-finite component take no part; a shorter vector counts as continued
    with zeros.  Every anchor is compared with every row, in blocks, so work
    grows with the number of anchors times the number of rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    known = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = stored(
        known.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"),
            is_anchor.alias("is_anchor"),
        ),
        "whole-vectors",
    )
    count, chosen, dims = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(dims or 0) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding))

    def part(of: int, size: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(1, -(-of // size))))

    blocks = stored(_packed(rows.drop("is_anchor"), part(count, block), "row"), "row-blocks")
    anchors = stored(_packed(rows.where("is_anchor").drop("is_anchor"), part(chosen, anchors_at_once), "anchor"), "anchor-blocks")

    found = every_pair(blocks, anchors).mapInPandas(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = stored(_top(found, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "positives")
    wanted = best.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    scores = (
        anchors.select("anchor_group", F.posexplode("anchor_ids").alias("at", "anchor_id"))
        .join(wanted, "anchor_id", "left")
        .groupBy("anchor_group")
        .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("scores", F.array().cast("array<long>")).alias("scores")))).alias("w"))
        .select("anchor_group", F.col("w.scores").alias("wanted"))
    )
    wanting = stored(anchors.join(scores, "anchor_group"), "anchor-blocks")
    near = every_pair(blocks, wanting).mapInPandas(
        _negatives(negatives, least_share), "anchor_id long, positive_score long, negative_id long, negative_score long"
    )
    hard = _top(near, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return best.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
