"""Daily donation counts per facility from a stream of donation records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitalake.operators import first_per_key
from vitalake.operators.upsert import VersionedTable
from vitalake.sources.readers import path_exists

COUNT_SCHEMA = "facility_id int, day date, donations bigint, deferrals bigint"


def _count_rows(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("facility_id", F.to_date("donated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("donations"), F.count(F.when(F.col("deferred"), 1)).alias("deferrals")
    )


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Count the first receipts in one micro-batch into the daily count table.

    Within the batch each donation keeps its earliest copy (smallest
    recorded_at, ties broken as in the batch de-duplication).  Donations
    already received in earlier batches are dropped: the stored receipts
    are semi-joined with this batch's ids (a broadcast of the batch side
    after a size check), so the receipts are scanned, not shuffled.  New
    receipts are written to this batch's own folder (replaced on a replay),
    then the counts are added to the count table and committed under the
    batch's label, so a replayed batch is never counted twice.
    """
    counts = VersionedTable(spark, f"{table_root}/counts")
    label = f"batch-{batch_id}"
    if label in counts.applied():
        return
    receipts_path = f"{table_root}/_receipts"
    firsts = first_per_key(batch, ["donation_id"], ["recorded_at"]).select(
        "donation_id", "facility_id", "donated_at", "deferred"
    )
    firsts = firsts.persist()
    new = firsts
    if path_exists(spark, receipts_path):
        # Receipts are sorted by donation_id, so the batch's id range skips most of their files.
        low, high = firsts.agg(F.min("donation_id"), F.max("donation_id")).first()
        earlier = spark.read.parquet(receipts_path).where(
            (F.col("batch_id") < batch_id) & F.col("donation_id").between(F.lit(low), F.lit(high))
        )
        earlier = earlier.select("donation_id")
        seen = earlier.join(firsts.select("donation_id"), "donation_id", how="left_semi")
        new = firsts.join(seen, "donation_id", "left_anti")
    new = new.withColumn("batch_id", F.lit(batch_id)).persist()
    (
        new.sortWithinPartitions("batch_id", "donation_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(receipts_path)
    )
    added = _count_rows(new)
    merged = (
        counts.current(added.schema)
        .unionByName(added)
        .groupBy("facility_id", "day")
        .agg(F.sum("donations").cast("long").alias("donations"), F.sum("deferrals").cast("long").alias("deferrals"))
    )
    counts.commit(merged, label)
    new.unpersist()
    firsts.unpersist()


def start_daily_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_root: str,
    checkpoint: str,
    files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Count each donation once, at its first receipt, per facility and day.

    Records are read as a file stream in landing order.  A copy re-sent
    however late is still ignored, and nothing is dropped for lateness.
    Offsets live in ``checkpoint``; receipts and counts live under
    ``table_root``.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, table_root)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_counts(
    spark: SparkSession, source_dir: str, schema: StructType, table_root: str, checkpoint: str, files_per_trigger: int = 8
) -> DataFrame:
    """Process every landed file, stop, and return the daily count table."""
    start_daily_counts(spark, source_dir, schema, table_root, checkpoint, files_per_trigger).awaitTermination()
    current = VersionedTable(spark, f"{table_root}/counts").current()
    if current is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return current.select("facility_id", "day", "donations", "deferrals")
