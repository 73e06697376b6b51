"""Session-level helpers: shared work folders and table loading.

Jobs leave the caller's session settings as they were.  Intermediate datasets and
checkpoints go below the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage visible to every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Up to so many partitions, Spark writes shuffled rows straight to files (see
# spark.shuffle.sort.bypassMergeThreshold); beyond that it gathers them in memory first.
DIRECT_PARTITIONS = 200


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private temporary folder; a cluster session
    without it is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder)"
        )
    folder = tempfile.mkdtemp(prefix="vitalake-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, name: str) -> str:
    """Return a fresh, unique folder path below the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/vitalake/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a one-file Parquet table in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def target_partitions(spark: SparkSession) -> int:
    """Partition count for range-partitioned work: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a session setting for the jobs run inside; the session's own value is put back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def brought_together(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal rows out by ``keys`` before they are grouped by them.

    Columns of a Parquet file may take thirty times their size as rows.  If
    the tasks that read it grouped rows with few repeats, they would hold all
    of them; here they only pass them on.
    """
    return df.repartition(DIRECT_PARTITIONS, *keys)
