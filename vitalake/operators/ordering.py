"""Global row numbers and previous/next rows within ordered groups.

``Window.orderBy`` without a partition moves every row into one task, and
``Window.partitionBy(key)`` moves a whole key into one task.  Both break on a
large table or a hot key.  Here rows are range-partitioned on the complete
sort key (a hot key spans several tasks), numbered inside each partition,
and shifted by per-partition offsets.  The offsets table has one row per
partition, so broadcasting it is bounded by the partition count, not by the
data.  Neighbours are then found by joining on unique row numbers, which
shuffles evenly whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.session import checkpoint_root, target_partitions

_LOW_BITS = (1 << 33) - 1


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_num",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: 1-based position of each row in ``order_by`` order.

    Numbers run 1..N without gaps and do not depend on how the input is
    split.  Give a total order (add a unique tiebreaker) for repeatable
    numbers among equal keys.  The range-partitioned rows are checkpointed to
    the shared checkpoint folder, which fixes partition contents between the
    counting pass and the numbering pass and survives executor loss.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or target_partitions(spark)
    order = _cols(order_by)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_vl_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_vl_id"), 33)
    counts = ranged.groupBy(part.alias("_vl_part")).agg(F.count(F.lit(1)).alias("_vl_n"))
    before = Window.orderBy("_vl_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of ``ranged``: its size is bounded by ``n``.
    offsets = counts.select(
        F.col("_vl_part"), F.coalesce(F.sum("_vl_n").over(before), F.lit(0)).alias("_vl_start")
    )
    joined = ranged.join(F.broadcast(offsets), part == F.col("_vl_part"))
    position = F.col("_vl_start") + F.col("_vl_id").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return joined.withColumn(name, position.cast("long")).drop("_vl_id", "_vl_part", "_vl_start")


def with_neighbors(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    previous: bool = True,
    following: bool = False,
    row_num: str = "_vl_row",
) -> DataFrame:
    """Append ``prev_<c>`` and/or ``next_<c>`` for each of ``columns``.

    The neighbour is the adjacent row of the same group (NULL-safe equality
    on ``group_by``) in ``order_by`` order; NULL at a group's first (last)
    row.  Also appends ``has_prev`` / ``has_next`` flags.
    """
    numbered = number_rows(df, [*group_by, *order_by], name=row_num)
    out = numbered
    for direction, enabled, shift in (("prev", previous, 1), ("next", following, -1)):
        if not enabled:
            continue
        keys = [F.col(g).alias(f"_vl_{direction}_g{i}") for i, g in enumerate(group_by)]
        vals = [F.col(c).alias(f"{direction}_{c}") for c in columns]
        side = numbered.select((F.col(row_num) + shift).alias(row_num), F.lit(True).alias("_vl_hit"), *keys, *vals)
        out = out.join(side, row_num, "left")
        same = F.col("_vl_hit").isNotNull()
        for i, g in enumerate(group_by):
            same = same & F.col(g).eqNullSafe(F.col(f"_vl_{direction}_g{i}"))
        flag = f"has_{direction}"
        out = out.withColumn(flag, F.coalesce(same, F.lit(False)))
        for c in columns:
            out = out.withColumn(f"{direction}_{c}", F.when(F.col(flag), F.col(f"{direction}_{c}")))
        out = out.drop("_vl_hit", *[f"_vl_{direction}_g{i}" for i in range(len(group_by))])
    return out


def running_max(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: Column, name: str = "running_max"
) -> DataFrame:
    """Append the greatest ``value`` of the group up to and including each row, in ``order_by`` order.

    NULLs are passed over.  Give an order without ties.  Rows are
    range-partitioned on group and order, so a large group spans several
    tasks; each gets the maximum of the group's rows before it.  Only groups
    on a partition edge need that, two for each partition at most.
    """
    checkpoint_root(df.sparkSession)
    order = [*group_by, *order_by]
    ranged = (
        df.withColumn(name, value)
        .repartitionByRange(target_partitions(df.sparkSession), *order)
        .withColumn("_vl_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    here = ["_vl_part", *group_by]
    inside = F.max(name).over(Window.partitionBy(*here).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0))
    group = F.struct(*group_by)
    edges = ranged.groupBy("_vl_part").agg(F.min(group).alias("low"), F.max(group).alias("high"))
    edges = edges.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("_vl_edge")).groupBy("_vl_edge").count()
    spanning = edges.where("count > 1").select("_vl_edge")
    totals = ranged.join(F.broadcast(spanning), group.eqNullSafe(F.col("_vl_edge"))).groupBy(*here).agg(F.max(name).alias("_vl_total"))
    before = Window.partitionBy(*group_by).orderBy("_vl_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        F.col("_vl_part").alias("_vl_to"), group.alias("_vl_group"), F.max("_vl_total").over(before).alias("_vl_carried")
    )
    same = (F.col("_vl_part") == F.col("_vl_to")) & group.eqNullSafe(F.col("_vl_group"))
    joined = ranged.withColumn(name, inside).join(F.broadcast(carried), same, "left")
    return joined.withColumn(name, F.greatest(name, "_vl_carried")).drop("_vl_part", "_vl_to", "_vl_group", "_vl_carried")


def count_before(
    points: DataFrame,
    point_key: str,
    point_time: str,
    events: DataFrame,
    event_time: str,
    strict: bool = True,
    name: str = "events_before",
) -> DataFrame:
    """For each point, how many events come before it in time.

    Counts events with time ``<`` the point's (``strict``) or ``<=``.  Points
    and events are numbered together in time order (points placed before
    events of equal time when ``strict``, after them otherwise); a point's
    number minus its number among points alone is the count of events ahead
    of it.  Two global numberings, no range join and no group in one task.
    Returns ``point_key`` and ``name``; points with a NULL time get NULL.
    """
    tie_point, tie_event = (0, 1) if strict else (1, 0)
    p = points.where(F.col(point_time).isNotNull()).select(
        F.col(point_key).alias("_vl_key"), F.col(point_time).alias("_vl_t"), F.lit(tie_point).alias("_vl_tie")
    )
    e = events.where(F.col(event_time).isNotNull()).select(
        F.lit(None).cast(p.schema["_vl_key"].dataType).alias("_vl_key"),
        F.col(event_time).alias("_vl_t"),
        F.lit(tie_event).alias("_vl_tie"),
    )
    both = number_rows(p.unionByName(e), ["_vl_t", "_vl_tie", "_vl_key"], name="_vl_all")
    only = number_rows(p, ["_vl_t", "_vl_tie", "_vl_key"], name="_vl_pts")
    joined = both.where(F.col("_vl_tie") == tie_point).join(only.select("_vl_key", "_vl_pts"), "_vl_key")
    counted = joined.select(F.col("_vl_key").alias(point_key), (F.col("_vl_all") - F.col("_vl_pts")).alias(name))
    return points.select(point_key).join(counted, point_key, "left")
