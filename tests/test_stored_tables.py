"""Stored tables keep up with new input, whatever was merged or interrupted before."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalake.operators.upsert import VersionedTable
from vitalake.plans import donations, indicator, marketing
from vitalake.sources import Lake
from vitalake.sources.readers import MissingDatasetError, read_snapshot

T0 = dt.datetime(2024, 1, 1)
CUSTOMERS = "customer_id bigint, delivery_date date, extracted_at timestamp_ntz, education string, income double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def deliveries(spark, days):
    data = [(c, T0.date() + dt.timedelta(d), T0 + dt.timedelta(d), "PhD", 100.0 * d + c) for d in days for c in range(3)]
    return spark.createDataFrame(data, CUSTOMERS)


def test_new_and_late_deliveries_reach_a_merged_customer_table(spark, workdir):
    for days in (range(7), range(8), [*range(8), 9], range(10)):
        feed = deliveries(spark, days)
        current = marketing.current_customers(spark, feed, f"{workdir}/customers")
        assert rows(current) == rows(marketing.newest_records(feed))


def change(seq, donor, op="I"):
    return (donor, seq, op, T0, dt.date(1990, 1, 1), "F", "A", "+", "Kedah", "01000", True)


def test_new_changes_reach_a_merged_registry(spark, workdir):
    schema = (
        "donor_id bigint, change_seq bigint, op string, updated_at timestamp_ntz, birth_date date, sex string, "
        "blood_group string, rhesus string, home_state string, postcode string, sms_consent boolean"
    )
    log = [change(i, i % 9) for i in range(1, 24)]
    for more in ([], [change(24, 99)], [change(25, 99, "D"), change(26, 4, "U")]):
        log += more
        changes = spark.createDataFrame(log, schema)
        stored = donations.merge_donor_changes(spark, changes, f"{workdir}/registry")
        assert rows(stored) == rows(donations.current_registry(changes).select(*stored.columns))


def feed_lines(spark, files):
    schema = (
        "feed_file string, line_no bigint, exported_at timestamp_ntz, arrived_at timestamp_ntz, row_index bigint, "
        "indicator_display string, indicator_url string, country_display string, year_display string, sex_display string, "
        "numeric string, low string, high string"
    )
    data = [
        (f"f{i}.csv", 1, T0 + dt.timedelta(i), T0 + dt.timedelta(i), 1, "Measles", "u", "Malaysia", str(2000 + i % 5), "Male", str(i), None, None)
        for i in range(files)
    ]
    return spark.createDataFrame(data, schema)


def test_files_listed_for_a_merge_that_crashed_are_merged(spark, workdir, monkeypatch):
    root, feed = f"{workdir}/current", feed_lines(spark, 12)
    commit, calls = VersionedTable.commit, []

    def failing_commit(self, df, label):
        calls.append(label)
        if len(calls) == 2:
            raise RuntimeError("lost before the commit")
        commit(self, df, label)

    monkeypatch.setattr(VersionedTable, "commit", failing_commit)
    with pytest.raises(RuntimeError):
        indicator.merge_files_in_arrival_order(spark, feed, root, merges=4)
    monkeypatch.setattr(VersionedTable, "commit", commit)
    indicator.merge_files_in_arrival_order(spark, feed, root, merges=4, stop_after=1)
    merged = indicator.merge_files_in_arrival_order(spark, feed, root, merges=4)
    assert rows(merged) == rows(indicator.latest_rows(feed))
    more = feed_lines(spark, 13)
    assert rows(indicator.merge_files_in_arrival_order(spark, more, root)) == rows(indicator.latest_rows(more))


def test_backfill_adds_to_dates_promoted_before(spark, workdir):
    feed, lake, day = deliveries(spark, range(4)), Lake.under(workdir), T0.date()
    marketing.bronze_snapshot(spark, feed, lake, day)
    marketing.silver_promote(spark, lake, day)
    marketing.daily_backfill(spark, feed, lake, dates_per_run=2, stop_after_runs=1)
    out = marketing.daily_backfill(spark, feed, lake, dates_per_run=2)
    assert {r[0].day: r[1] for r in out.groupBy("snapshot_date").count().collect()} == {1: 6, 2: 3, 3: 3, 4: 3}
    assert marketing.silver_promote(spark, lake, day).count() == 9
    again = marketing.daily_backfill(spark, feed, lake)
    assert again.count() == out.count() + 3
    assert read_snapshot(spark, lake.path("silver", marketing.DATASET), day).columns == [c for c in feed.columns if c != "delivery_date"]


def test_delivery_file_lands_as_a_snapshot(spark, workdir):
    fields = [f.name for f in StructType.fromDDL(marketing.DELIVERY_SCHEMA)]
    values = {"customer_id": "7", "extracted_at": "2024-01-01 10:00:00.000001", "education": '" PhD ""x"" "', "income": "1e3", "accepted_offers": "[1,3]"}
    lines = [
        "\t".join(fields),
        "\t".join(values.get(f, "\\N") for f in fields),
        "\t".join({"customer_id": "8", "education": '""', "accepted_offers": "[]"}.get(f, "\\N") for f in fields),
    ]
    path, lake = Path(workdir, "day.csv"), Lake.under(workdir)
    path.write_text("\n".join(lines * 1) + "\n")
    for _ in range(2):
        landed = marketing.land_delivery_file(spark, str(path), lake, T0.date()).orderBy("customer_id").collect()
    first, second = landed
    assert (first["education"], first["income"], first["accepted_offers"]) == (' PhD "x" ', 1000.0, [1, 3])
    assert first["extracted_at"] == dt.datetime(2024, 1, 1, 10, 0, 0, 1) and first["marital_status"] is None
    assert (second["education"], second["accepted_offers"], second["income"]) == ("", [], None)
    with pytest.raises(MissingDatasetError):
        marketing.land_delivery_file(spark, f"{workdir}/none.csv", lake, dt.date(2024, 1, 2))
    path.write_text(lines[0] + "\nseven" + lines[1][1:] + "\n")
    with pytest.raises(Exception):
        marketing.land_delivery_file(spark, str(path), lake, T0.date())
    assert read_snapshot(spark, lake.path("bronze", marketing.DATASET), T0.date()).count() == 2


def test_country_completeness_by_hand(spark):
    feed = feed_lines(spark, 2)
    other = feed.limit(1).withColumn("indicator_display", F.lit("Polio")).withColumn("country_display", F.lit("Chad"))
    found = rows(indicator.completeness_rows(feed.union(other.withColumn("numeric", F.lit("n/a")))))
    assert found == [("CHAD", 2000, 0, 2, 0.0), ("CHAD", 2001, 0, 2, 0.0), ("MALAYSIA", 2000, 1, 2, 0.5), ("MALAYSIA", 2001, 1, 2, 0.5)]


def test_drive_yield_by_hand(spark):
    hour = dt.timedelta(hours=1)
    drives = spark.createDataFrame(
        [(1, 1, T0 - hour, T0 + hour), (1, 2, T0 + 9 * hour, T0 + 9 * hour)],
        "facility_id int, session_no int, session_start timestamp_ntz, session_end timestamp_ntz",
    )
    given = spark.createDataFrame(
        [(1, T0 - hour, False, 400), (1, T0, True, None), (1, T0 + hour, False, 450), (1, T0 + 9 * hour, False, None)],
        "facility_id int, donated_at timestamp_ntz, deferred boolean, volume_ml int",
    )
    assert rows(donations.drive_yield_rows(drives, given)) == [(1, 1, 2.0, 2, 850, 1.0, 425.0), (1, 2, 0.0, 1, 0, None, None)]
