"""Shards of near equal size by best-fit-decreasing packing.

Documents with equal texts form a group that is never split.  Groups enter
shards in descending size, each into the shard with the least room that still
takes it.  Groups of equal size are interchangeable, so packing needs only the
number of groups of each size, not the groups themselves.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import stored
from vitalake.operators.ordering import number_rows

SHARDS = 16
SIZE_BITS = 9  # sizes are rounded up to this many leading bits before packing


class Rooms:
    """Open shards by free room: a balanced search tree (treap) of (room, shard)."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        item, rank, left, right = node
        if item < key:
            low, high = self._split(right, key)
            return (item, rank, left, low), high
        low, high = self._split(left, key)
        return low, (item, rank, high, right)

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._join(a[3], b)
        return b[0], b[1], self._join(a, b[2]), b[3]

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self._root, (room, shard))
        self._root = self._join(self._join(low, ((room, shard), self._random.random(), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        self._root = self._join(low, self._split(high, (node[0][0], node[0][1] + 1))[1])
        return node[0]


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Pack groups, given as (size, number of groups) in descending size.

    Returns runs (size, number of groups, shard), in the order of packing.
    """
    rooms, runs, shards = Rooms(), [], 0
    for size, count in sizes:
        while count:
            found = rooms.take_tightest(size)
            if found is None:
                found, shards = (capacity, shards), shards + 1
            room, shard = found
            fit = min(count, room // size)  # the next group of this size fits best here again
            runs.append((size, fit, shard))
            rooms.add(room - fit * size, shard)
            count -= fit
    return runs


def near_equal_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Runs as of ``best_fit_decreasing``, with the least capacity that needs at most ``shards``.

    A group too large for an equal share gets a shard of its own, and the
    others share the rest.
    """
    sizes = sorted(sizes, reverse=True)
    total, alone = sum(s * n for s, n in sizes), []
    while sizes and len(alone) < shards - 1 and sizes[0][0] * (shards - len(alone)) > total:
        size, count = sizes.pop(0)
        alone.append((size, 1, len(alone)))
        total -= size
        if count > 1:
            sizes.insert(0, (size, count - 1))
    if not sizes:
        return alone
    left = shards - len(alone)
    low = max(sizes[0][0], -(-total // left))
    high = 2 * low
    while high - low > max(0, low >> 10):
        middle = (low + high) // 2
        if max(run[2] for run in best_fit_decreasing(sizes, middle)) < left:
            high = middle
        else:
            low = middle + 1
    return alone + [(size, n, shard + len(alone)) for size, n, shard in best_fit_decreasing(sizes, high)]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every document to a shard, so that shards hold near equal bytes.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard, and slot
    (position in the shard, from 0).  A null text counts as empty.  Documents
    with equal texts share a shard; if such a group exceeds an equal share it
    fills a shard alone.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = stored(
        docs.where("doc_id is not null").select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "sizes",
    )
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.min("doc_id").alias("first"))
    step = F.expr(f"shiftleft(1L, greatest(0, length(bin(bytes)) - {SIZE_BITS}))")
    sized = stored(groups.withColumn("rounded", (F.ceil(F.col("bytes") / step) * step).cast("long")), "size-groups")
    # At most 2^(SIZE_BITS - 1) rounded sizes for each power of two.
    counts = [(r["rounded"], r["count"]) for r in sized.groupBy("rounded").count().collect()]
    start, plan = 1, []
    for size, count, shard in near_equal_shards(counts, shards):
        plan.append((size, start, start + count - 1, shard))
        start += count
    runs = spark.createDataFrame(plan, "rounded long, low long, high long, shard int")
    placed = (
        number_rows(sized.select("digest", "rounded", "first"), [F.desc("rounded"), "first"], "place", parts)
        .join(F.broadcast(runs), "rounded")
        .where("place between low and high")
        .select("digest", "shard")
    )
    assigned = number_rows(rows.join(placed, "digest").drop("digest"), ["shard", "doc_id", "text_crc32"], "place", parts)
    starts = assigned.groupBy("shard").agg(F.min("place").alias("start"))  # one row for each shard
    return assigned.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot")
    )
