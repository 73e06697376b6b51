"""Keep indicator silver current from a stream of landed feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitalake.plans.indicator import SILVER_SCHEMA, silver_rows


def start_silver_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    silver_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    bytes_per_trigger: int = 1 << 30,
) -> StreamingQuery:
    """Stream landed feed files through the silver treatment into silver.

    Files are taken oldest first (by landing time).  A micro-batch takes
    ``bytes_per_trigger`` of them, since a feed file is small and every batch
    has a fixed cost, or ``files_per_trigger`` if given.  The Parquet file sink appends partitioned by OBSERVATION
    and commits each batch in its metadata log together with the source
    offsets in ``checkpoint``, so a restart resumes without losing or
    repeating a line.  Rows are rebalanced on OBSERVATION first: adaptive
    execution gives a small indicator one file and splits a large one by size.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    stream = spark.readStream.schema(schema).option(*limit).parquet(source_dir)
    writer = (
        silver_rows(stream)
        .hint("rebalance", "OBSERVATION")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("OBSERVATION")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(silver_path)


def run_silver_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    silver_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int = 1 << 30,
) -> DataFrame:
    """Process every landed file, stop, and return silver as read back."""
    query = start_silver_stream(
        spark, source_dir, schema, silver_path, checkpoint, files_per_trigger, bytes_per_trigger=bytes_per_trigger
    )
    query.awaitTermination()
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select("OBSERVATION", "YEAR", "VALUE")
