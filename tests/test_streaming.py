"""Streaming jobs over files landed by the test, with a stop and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from vitalake.streaming import run_daily_counts, run_hourly_counts, run_silver_stream

DONATION_SCHEMA = "donation_id bigint, facility_id int, donated_at timestamp_ntz, recorded_at timestamp_ntz, deferred boolean"
T0 = dt.datetime(2024, 3, 1, 9)


def _land(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_daily_counts_resume_and_ignore_late_copies(spark, workdir):
    src, table, ck = f"{workdir}/in", f"{workdir}/counts", f"{workdir}/ck"
    first = [(1, 7, T0, T0, False), (2, 7, T0, T0, True), (3, 8, T0, T0, False)]
    _land(spark, first, src, DONATION_SCHEMA)
    schema = spark.read.parquet(src).schema
    out = run_daily_counts(spark, src, schema, table, ck, files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == [(7, T0.date(), 2, 1), (8, T0.date(), 1, 0)]
    # Later files: a copy of donation 2 re-sent weeks later, and a new donation.
    late = T0 + dt.timedelta(days=30)
    _land(spark, [(2, 7, T0, late, True), (4, 7, T0, late, False)], src, DONATION_SCHEMA)
    out = run_daily_counts(spark, src, schema, table, ck, files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == [(7, T0.date(), 3, 1), (8, T0.date(), 1, 0)]
    out = run_daily_counts(spark, src, schema, table, ck, files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == [(7, T0.date(), 3, 1), (8, T0.date(), 1, 0)]


def test_hourly_counts_close_windows_and_drop_late_records(spark, workdir):
    src, out_path, ck = f"{workdir}/in", f"{workdir}/hourly", f"{workdir}/ck"
    _land(spark, [(1, 7, T0, T0, False), (2, 7, T0 + dt.timedelta(minutes=10), T0, False)], src, DONATION_SCHEMA)
    schema = spark.read.parquet(src).schema
    run_hourly_counts(spark, src, schema, out_path, ck, watermark="1 hour", files_per_trigger=1)
    # Time moves on by two days, which closes the 09:00 hour; a record for it then arrives too late.
    later = T0 + dt.timedelta(days=2)
    _land(spark, [(3, 7, later, later, False)], src, DONATION_SCHEMA)
    run_hourly_counts(spark, src, schema, out_path, ck, watermark="1 hour", files_per_trigger=1)
    _land(spark, [(4, 7, T0 + dt.timedelta(minutes=20), later, False)], src, DONATION_SCHEMA)
    _land(spark, [(5, 7, later + dt.timedelta(days=1), later, False)], src, DONATION_SCHEMA)
    out = run_hourly_counts(spark, src, schema, out_path, ck, watermark="1 hour", files_per_trigger=1)
    rows = {r["window_start"]: r["donations"] for r in out.collect()}
    assert rows[T0.replace(minute=0)] == 2
    assert rows[later.replace(minute=0)] == 1
    assert out.schema.simpleString().startswith("struct<facility_id:int,window_start:timestamp_ntz")


def test_silver_stream_equals_batch_silver(spark, workdir):
    schema = "row_index bigint, indicator_display string, year_display string, numeric string"
    src = f"{workdir}/in"
    _land(spark, [(0, "#indicator", "#year", "#value"), (1, "A (%)", "2012", "98.7")], src, schema)
    s = spark.read.parquet(src).schema
    run_silver_stream(spark, src, s, f"{workdir}/silver", f"{workdir}/ck", files_per_trigger=1)
    _land(spark, [(2, "A (%)", " 2013", "junk"), (1, "A (%)", "2012", "98.7")], src, schema)
    out = run_silver_stream(spark, src, s, f"{workdir}/silver", f"{workdir}/ck", files_per_trigger=1)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("A_", 2012, 98), ("A_", 2012, 98), ("A_", 2013, None)]
    assert out.where(F.col("OBSERVATION").isNull()).count() == 0


def test_silver_stream_takes_small_files_together(spark, workdir):
    src, ck = f"{workdir}/in", f"{workdir}/ck"
    rows = spark.range(1, 81).selectExpr("id AS row_index", "'A' AS indicator_display", "'2012' AS year_display", "string(id) AS numeric")
    rows.repartitionByRange(80, "row_index").write.parquet(src)
    out = run_silver_stream(spark, src, rows.schema, f"{workdir}/silver", ck)
    assert sorted(r["VALUE"] for r in out.collect()) == list(range(1, 81))
    assert [name for name in os.listdir(f"{ck}/commits") if name.isdigit()] == ["0"]
    run_silver_stream(spark, src, rows.schema, f"{workdir}/again", f"{workdir}/ck2", bytes_per_trigger=30_000)
    assert len([name for name in os.listdir(f"{workdir}/ck2/commits") if name.isdigit()]) > 1


def test_daily_counts_keep_the_earliest_copy_within_a_batch(spark, workdir):
    src, table, ck = f"{workdir}/in", f"{workdir}/counts", f"{workdir}/ck"
    later = T0 + dt.timedelta(hours=5)
    # Two copies of donation 5 in one file: the later one names another facility.
    _land(spark, [(5, 9, T0, later, False), (5, 7, T0, T0, True), (6, 7, T0, T0, False)], src, DONATION_SCHEMA)
    schema = spark.read.parquet(src).schema
    out = run_daily_counts(spark, src, schema, table, ck, files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == [(7, T0.date(), 2, 1)]
