"""Writers: Parquet and CSV datasets, partitioned datasets and snapshots."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.session import setting
from vitalake.sources.lake import RUN_COLUMN, SNAPSHOT_COLUMN, as_date, snapshot_path


def write_dataset(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write a dataset.

    ``overwrite`` replaces the whole dataset, including partitions missing
    from the new rows; the old rows stay readable until all new ones are
    written.  ``append`` adds rows.  Partitioned
    writes first rebalance rows on the partition key, so each key is written
    by a few tasks (few files), while AQE still splits a hot key.  CSV is
    written without a header and with field whitespace kept.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("append" if mode == "append" else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = (
            writer.option("header", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    if mode != "overwrite":
        writer.format(fmt).save(path)
        return
    fresh = sibling(path, "_incoming")
    writer.format(fmt).save(fresh)
    switch_dataset(df.sparkSession, fresh, path)


def sibling(path: str, folder: str) -> str:
    """A new name for a version of the dataset, in a folder beside it that readers skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{folder}/{name}-{uuid.uuid4().hex}"


def switch_dataset(spark: SparkSession, fresh: str, path: str) -> None:
    """Put the dataset written to ``fresh`` in the place of the one at ``path``.

    Both moves are renames.  What was there before is kept in ``_replaced``
    beside it, for whatever retention rule the lake has, and comes back if the
    new dataset can't be moved.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new, target, old = (hadoop.Path(p) for p in (fresh, path, sibling(path, "_replaced")))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    had_one = files.exists(target)
    if had_one:
        files.mkdirs(old.getParent())
        if not files.rename(target, old):
            raise OSError(f"could not set aside {path}")
    if not files.rename(new, target):
        if had_one:
            files.rename(old, target)
        raise OSError(f"could not move new data to {path}")
    spark.catalog.refreshByPath(path)


def write_routed(checked: DataFrame, path: str) -> DataFrame:
    """Write rows whose ``status`` is ``valid`` apart from the others; return both as read back.

    Valid rows go to the folder ``dataset=clean`` and the rest to
    ``dataset=quarantine``, in one pass and without a shuffle.  Each task keeps
    both files open, so it need not sort its rows by folder.
    """
    routed = checked.withColumn("dataset", F.when(F.col("status") == "valid", "clean").otherwise("quarantine"))
    fresh = sibling(path, "_incoming")
    with setting(checked.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        routed.write.partitionBy("dataset").parquet(fresh)
    switch_dataset(checked.sparkSession, fresh, path)
    return routed.sparkSession.read.schema(routed.schema).parquet(path)


def write_snapshots(df: DataFrame, dataset: str, date_col: str, mode: str = "overwrite", run_id: str | None = None) -> None:
    """Write rows into the dated snapshots named by ``date_col``, in one job.

    ``overwrite`` replaces exactly the dates present in ``df`` (dynamic
    partition overwrite) and leaves other dates untouched; ``append`` adds
    rows to those dates.  ``date_col`` is stored only in folder names.  With a
    ``run_id``, rows go to a folder of that run inside each date, so that
    ``overwrite`` replaces only what the same run wrote before.
    """
    out = df.withColumnRenamed(date_col, SNAPSHOT_COLUMN).hint("rebalance", SNAPSHOT_COLUMN)
    keys = [SNAPSHOT_COLUMN]
    if run_id is not None:
        out = out.withColumn(RUN_COLUMN, F.lit(run_id))
        keys.append(RUN_COLUMN)
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(dataset)
    )


def write_snapshot(df: DataFrame, dataset: str, run_date: dt.date, mode: str = "overwrite", run_id: str | None = None) -> str:
    """Write ``df`` as the snapshot of ``run_date``; other dates are untouched.

    Returns the snapshot's folder.
    """
    write_snapshots(df.withColumn("_vl_date", F.lit(as_date(run_date))), dataset, "_vl_date", mode=mode, run_id=run_id)
    return snapshot_path(dataset, run_date)
