"""Hourly donation counts per facility with an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _wall_clock(instant: F.Column) -> F.Column:
    """Back from an instant to the wall-clock (timestamp_ntz) it was read from."""
    micros = F.unix_micros(instant)
    return F.expr(f"timestampadd(MICROSECOND, 0, {_EPOCH})") + F.make_dt_interval(secs=micros / F.lit(1_000_000))


HOURLY_SCHEMA = "facility_id int, window_start timestamp_ntz, window_end timestamp_ntz, donations bigint"


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_path: str,
    checkpoint: str,
    watermark: str = "1 day",
    files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Count donations per facility and hour of ``donated_at``.

    A donation sent again counts once: its id is remembered until the
    watermark has passed it, after which a copy is too late to count.
    The watermark trails the largest event time seen by ``watermark``; an
    hour is finalised and appended once the watermark passes its end, and
    records for already finalised hours are dropped as too late.  State is
    therefore bounded by the watermark delay, not by the stream's length.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    # Watermarks need an instant; the wall-clock time is read as UTC through
    # epoch microseconds, which involves no session time zone either way.
    event = F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, donated_at)"))
    counts = (
        stream.withColumn("_vl_event", event)
        .withWatermark("_vl_event", watermark)
        .dropDuplicatesWithinWatermark(["donation_id"])
        .groupBy(F.window("_vl_event", "1 hour"), "facility_id")
        .agg(F.count(F.lit(1)).alias("donations"))
        .select(
            "facility_id",
            _wall_clock(F.col("window.start")).alias("window_start"),
            _wall_clock(F.col("window.end")).alias("window_end"),
            "donations",
        )
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def run_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_path: str,
    checkpoint: str,
    watermark: str = "1 day",
    files_per_trigger: int = 8,
) -> DataFrame:
    """Process every landed file, stop, and return the finalised hourly counts."""
    start_hourly_counts(spark, source_dir, schema, out_path, checkpoint, watermark, files_per_trigger).awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA).parquet(out_path)
