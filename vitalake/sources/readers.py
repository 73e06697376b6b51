"""Readers: delimited text, Parquet datasets, partitions and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vitalake.operators.ordering import number_rows
from vitalake.sources.lake import RUN_COLUMN, SNAPSHOT_COLUMN, snapshot_path


NULL_TEXT = "\\N"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
INFERRED_SHARE = 0.1  # of the lines, by which types are inferred where most are declared


class MissingDatasetError(FileNotFoundError):
    """A dataset, partition or snapshot that a job needs does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    return _exists(spark, path)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read delimited text with a header.

    Without a schema, types are inferred from every line (an extra pass over
    the input; pass a schema on large feeds).  The delimiter is given, never
    guessed from the file extension.  Field whitespace is kept as written.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_typed(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", infer: bool = False) -> DataFrame:
    """Read delimited text with a header into declared types.

    The file writes NULL as ``NULL_TEXT``, so that empty text stays text, lists
    as JSON, quotes twice, and times as ``TIME_FORMAT``.  With ``infer``, only
    columns that the schema names get its types; the others follow the text.
    """
    if not _exists(spark, path):
        raise MissingDatasetError(f"file not found: {path}")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("nullValue", NULL_TEXT)
        .option("escape", '"')
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if infer:
        found = reader.option("inferSchema", True).option("samplingRatio", INFERRED_SHARE).csv(path).schema
        declared = {f.name: f for f in schema.fields}
        schema = StructType([declared.get(f.name, f) for f in found.fields])
    lists = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, ArrayType)}
    text = StructType([StructField(f.name, StringType() if f.name in lists else f.dataType) for f in schema.fields])
    rows = reader.schema(text).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)
    return rows.select(*(F.from_json(c, lists[c]).alias(c) if c in lists else c for c in rows.columns))


def read_delimited_lines(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    file_col: str = "feed_file",
    line_col: str = "line_no",
) -> DataFrame:
    """Read delimited files with a header, adding each record's file and position.

    ``file_col`` is the file name and ``line_col`` the 1-based position of the
    record after the header in its file.  Positions come from the scan
    itself: file path, split start and a read-order id, numbered globally
    with range partitioning and rebased per file, so they do not depend on
    how files are split and no file is gathered in one task.
    """
    df = read_delimited(spark, path, sep=sep, header=True, schema=schema)
    fields = df.columns
    located = df.select(
        *fields,
        F.col("_metadata.file_path").alias("_vl_path"),
        F.col("_metadata.file_name").alias(file_col),
        F.col("_metadata.file_block_start").alias("_vl_block"),
        F.monotonically_increasing_id().alias("_vl_seq"),
    )
    numbered = number_rows(located, ["_vl_path", "_vl_block", "_vl_seq"], name="_vl_row")
    firsts = numbered.groupBy("_vl_path").agg(F.min("_vl_row").alias("_vl_first"))
    joined = numbered.join(firsts, "_vl_path")
    line = (F.col("_vl_row") - F.col("_vl_first") + 1).alias(line_col)
    return joined.select(file_col, line, *fields)


def read_headerless(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headerless (possibly partitioned) CSV dataset.

    Without a schema every field is a string named ``_c0.._cN``; partition
    columns come last, as strings.
    """
    reader = spark.read.option("header", False).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_dataset(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet dataset; partition keys are restored from folder names."""
    if not _exists(spark, path):
        raise MissingDatasetError(f"dataset not found: {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partition_exists(spark: SparkSession, root: str, key: str, value: str) -> bool:
    """True when the folder of partition ``key=value`` exists under ``root``.

    The folder name is escaped exactly as Spark escapes it on write, and only
    file-system metadata is read.
    """
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folder = f"{utils.escapePathName(key)}={utils.escapePathName(value)}"
    return _exists(spark, f"{root.rstrip('/')}/{folder}")


def read_partition(spark: SparkSession, root: str, key: str, value: str, schema=None) -> DataFrame:
    """Rows of one partition of a partitioned dataset, without the key column.

    The partition is selected by filtering the root, so Catalyst prunes the
    other folders.  A missing partition is an error naming it.
    """
    if not partition_exists(spark, root, key, value):
        raise MissingDatasetError(f"partition {key}={value} not found under {root}")
    df = read_dataset(spark, root, schema)
    return df.where(F.col(key) == F.lit(value)).drop(key)


def read_snapshot(spark: SparkSession, dataset: str, run_date: dt.date) -> DataFrame:
    """Read the snapshot of ``run_date`` and no other; the date is not a column.

    Only that date's folder is listed.  A missing snapshot is an error.
    """
    if not _exists(spark, snapshot_path(dataset, run_date)):
        raise MissingDatasetError(f"snapshot not found: {snapshot_path(dataset, run_date)}")
    return read_dates(spark, dataset, [run_date]).drop(SNAPSHOT_COLUMN)


def read_dates(spark: SparkSession, dataset: str, dates: list[dt.date]) -> DataFrame:
    """The snapshots of the given dates, listing no other folder, with their date as ``snapshot_date``."""
    folders = [snapshot_path(dataset, day) for day in dates]
    return spark.read.option("basePath", dataset).parquet(*folders).drop(RUN_COLUMN)


def read_snapshots(spark: SparkSession, dataset: str) -> DataFrame:
    """Every snapshot of a dated dataset, with its date as ``snapshot_date``."""
    return read_dataset(spark, dataset).drop(RUN_COLUMN)


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per column: 1-based position, name and simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def infer_schema(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Scan delimited files with type inference and report their columns.

    Inference is a distributed pass over every line of every file; only the
    resulting schema (one entry per header column) reaches the driver.
    """
    df = read_delimited(spark, path, sep=sep, header=True)
    return schema_rows(spark, df.schema)
