"""Helpers shared by the text-corpus operators.

Three things recur: a result that later steps read more than once, records
that share a blocking key and must be compared with each other, and links that
must be closed into groups.  All three stay distributed, whatever a key's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.session import new_workspace, setting, table_path

# Members of one key that are compared in one go; a larger key is cut into
# pieces of this many members, and every pair of pieces is compared.
PIECE = 1024
SLICES = 4096  # parts into which the rows of one key are dealt for a lookup


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each query when it ends; the session's own setting is put back.

    Otherwise they stay until the driver collects garbage, so that the files
    of all steps of a job add up.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later readers do not repeat the work, a lost executor loses nothing, and
    Spark plans joins from the real size of the files.
    """
    path = new_workspace(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    back.stored_at = path
    return back


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote, once nothing reads them any more."""
    for df in tables:
        spark = df.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(df.stored_at)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def every_pair(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` beside every row of ``right``, which are both stored.

    Tasks read both sides from their files.  No pair is shuffled or broadcast,
    so disk and the driver's memory do not grow with the number of pairs.
    """
    return left.crossJoin(right.hint("shuffle_replicate_nl"))


def condensed(
    frames: Iterable[pd.DataFrame], condense: Callable[[pd.DataFrame], pd.DataFrame], rows_at_once: int = 500_000
) -> Iterator[pd.DataFrame]:
    """One frame for all the ``frames`` of a task, condensed whenever ``rows_at_once`` more rows have come."""
    held, rows = [], 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows >= rows_at_once:
            held, rows = [condense(pd.concat(held))], 0
    if held:
        yield condense(pd.concat(held))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Give each row a key, as a doc_id may be null or repeated: columns ``doc`` (the row) and ``_row``.

    The key is the row's place in its Parquet file.  Rows that do not come
    straight from files are stored first, so that keys stay as they are
    whenever rows are read again.
    """
    # Filters and generators may pass on the place of a row that they repeat.
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation" or "_metadata" in docs.columns:
        docs = stored(docs.select(F.struct("*").alias("doc")), "rows")
        doc = F.col("doc")
    else:
        doc = F.struct("*")
    place = docs.metadataColumn("_metadata")
    key = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
    return docs.select(doc.alias("doc"), key.alias("_row"))


def earliest_row(*further: str) -> Column:
    """Aggregate: the row with the smallest doc_id, then the smallest ``_row``; rows without a doc_id come last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", *further))


def with_looked_up(rows: DataFrame, entries: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join ``rows`` with ``entries``, which has at most one row per ``key``.

    The rows of a key are dealt into slices by ``row_id``, and each slice gets
    its own copy of the entry, so neither a frequent key nor rows without a
    key meet in one task.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(row_id), F.lit(SLICES)))
    copies = sliced.select(key, "_slice").distinct().join(entries, key)
    return sliced.join(copies, [key, "_slice"], "left").drop("_slice")


def connected_components(links: DataFrame) -> DataFrame:
    """Close links into groups: (a, b) -> (node, component).

    ``component`` is the smallest node reachable from ``node``.  Only nodes
    that occur in a link between two different nodes are returned.  Every
    round hooks the larger neighbours of a node, then the smaller ones, onto
    the smallest node known there, until each group is a star.  Rounds grow
    with the logarithm of the longest chain, and each is written to the
    shared folder.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        earlier = links
        links = stored(
            small.select("a", F.col("m").alias("b"))
            .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(),
            "links",
        )
        discard(earlier)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]``; a label is a group's smallest index."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        if (new == labels).all():
            break
        labels = new
    return labels


def shared_keys(rows: DataFrame) -> DataFrame:
    """Sort (key, member) rows so that ``members_of_keys`` can read them key by key."""
    return rows.repartition("key").sortWithinPartitions("key", "member")


def members_of_keys(batches: Iterable[pd.DataFrame], piece: int = PIECE) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (key, distinct members) for keys of two or more members.

    ``batches`` come in (key, member) order.  A key with more than ``piece``
    members is yielded once for every pair of its pieces, so each pair of
    members meets and no consumer handles more than two pieces at a time.
    Between batches only the distinct members of one key are held, at eight
    bytes each.
    """
    held, parts = None, []

    def release() -> Iterator[tuple[int, np.ndarray]]:
        members = np.unique(np.concatenate(parts)) if parts else np.empty(0, "int64")
        if len(members) < 2:
            return
        cuts = [members[i : i + piece] for i in range(0, len(members), piece)]
        if len(cuts) == 1:
            yield held, members
        for i, left in enumerate(cuts):
            for right in cuts[i + 1 :]:
                yield held, np.concatenate([left, right])

    for batch in batches:
        keys, members = batch["key"].to_numpy(), batch["member"].to_numpy()
        if not len(keys):
            continue
        new = np.r_[True, (keys[1:] != keys[:-1]) | (members[1:] != members[:-1])]
        keys, members = keys[new], members[new]
        edges = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        long_runs = np.flatnonzero(np.diff(edges) > 1)
        for run in np.unique(np.r_[0, long_runs, len(edges) - 2]):
            key = keys[edges[run]]
            if key != held:
                yield from release()
                held, parts = key, []
            parts.append(members[edges[run] : edges[run + 1]])
    yield from release()
