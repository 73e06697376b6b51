"""Layer jobs on small feeds built here: reruns, restarts and failures."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitalake.plans import indicator, marketing
from vitalake.plans.donations import current_registry
from vitalake.sources import read_dataset
from vitalake.sources.lake import Lake
from vitalake.sources.readers import MissingDatasetError

FEED_SCHEMA = (
    "feed_file string, line_no bigint, exported_at timestamp_ntz, arrived_at timestamp_ntz, row_index bigint, "
    "indicator_display string, indicator_url string, year_display string, country_display string, "
    "sex_display string, numeric string, low string, high string"
)
BCG = "BCG immunization coverage among 1-year-olds (%)"
HEPB = "Hepatitis B (HepB3) immunization coverage among 1-year-olds (%)"
DTP = "Diphtheria tetanus toxoid and pertussis (DTP3) immunization coverage among 1-year-olds (%)"
T0 = dt.datetime(2024, 1, 1)


def _line(f, n, idx, label, year, value, exported=T0, arrived=None, country="Ruritania", sex="Male"):
    return (f, n, exported, arrived or exported + dt.timedelta(hours=1), idx, label, "u", year, country, sex, value, None, None)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _rows():
    tag = ("#indicator", "#year", "#value")
    return [
        _line("a.csv", 1, 0, *tag),
        _line("a.csv", 2, 1, BCG, "2012", "98.7"),
        _line("a.csv", 3, 2, BCG, "2012.0", "98.7"),
        _line("a.csv", 4, 3, HEPB, " 2009", "90"),
        _line("a.csv", 5, -1, DTP, "2015", "80"),
        _line("a.csv", 6, None, DTP, "2015", "80"),
        _line("b.csv", 1, 1, DTP, "2018", "No data"),
        _line("b.csv", 2, 2, " " + BCG, "2013", "70"),
        _line("b.csv", 3, 3, DTP, "n/a", "81"),
        _line("b.csv", 4, 4, HEPB, "2010", None),
    ]


def test_silver_and_gold_on_odd_lines(spark, workdir):
    lake = Lake.under(workdir)
    indicator.land_bronze(_feed(spark, _rows()), lake.path("bronze", "obs"))
    silver = indicator.build_silver(spark, lake.path("bronze", "obs"), lake.path("silver", "obs"))
    assert silver.count() == 7
    gold = indicator.build_gold(spark, lake.path("silver", "obs"), lake.path("gold", "imm"))
    first = sorted((r["Immunization_Type"], r["YEAR"], r["VALUE"]) for r in gold.collect())
    assert first == [("BCG", 2012, 98), ("BCG", 2012, 98), ("DTaP", 2018, None), ("HepB", 2010, None)]
    again = indicator.build_gold(spark, lake.path("silver", "obs"), lake.path("gold", "imm"))
    assert sorted((r["Immunization_Type"], r["YEAR"], r["VALUE"]) for r in again.collect()) == first


def test_gold_fails_naming_a_missing_series_and_writes_nothing(spark, workdir):
    lake = Lake.under(workdir)
    rows = [r for r in _rows() if r[5] != HEPB]
    indicator.land_bronze(_feed(spark, rows), lake.path("bronze", "obs"))
    indicator.build_silver(spark, lake.path("bronze", "obs"), lake.path("silver", "obs"))
    with pytest.raises(MissingDatasetError, match="Hepatitis_B_HepB3"):
        indicator.build_gold(spark, lake.path("silver", "obs"), lake.path("gold", "imm"))
    assert not os.path.exists(lake.path("gold", "imm"))


def test_silver_rebuild_drops_stale_partitions(spark, workdir):
    lake = Lake.under(workdir)
    indicator.land_bronze(_feed(spark, _rows()), lake.path("bronze", "obs"))
    indicator.build_silver(spark, lake.path("bronze", "obs"), lake.path("silver", "obs"))
    indicator.land_bronze(_feed(spark, _rows()[:3]), lake.path("bronze", "obs"))
    silver = indicator.build_silver(spark, lake.path("bronze", "obs"), lake.path("silver", "obs"))
    assert {r[0] for r in silver.select("OBSERVATION").distinct().collect()} == {
        "BCG_immunization_coverage_among_1_year_olds_"
    }


def test_wide_bronze_drops_first_line_of_each_file(spark, workdir):
    out = indicator.build_wide_bronze(spark, _feed(spark, _rows()), f"{workdir}/wide")
    assert out.count() == len(_rows()) - 2
    assert out.where(F.col("OBSERVATION") == "#indicator").count() == 0
    assert out.where(F.col("OBSERVATION") == DTP).where(F.col("_c1") == "2018").count() == 0
    assert out.where(F.col("OBSERVATION") == DTP).where(F.col("_c1") == "n/a").count() == 1


def test_upsert_ignores_late_older_exports_and_resumes(spark, workdir):
    later = T0 + dt.timedelta(days=10)
    rows = [
        _line("new.csv", 1, 1, BCG, "2012", "90", exported=later, arrived=later),
        _line("old.csv", 1, 1, BCG, "2012", "50", exported=T0, arrived=later + dt.timedelta(days=30)),
        _line("mid.csv", 1, 1, BCG, "2013", "60", exported=T0, arrived=T0),
        _line("mid.csv", 2, 2, BCG, "2013", "61", exported=T0, arrived=T0),
    ]
    feed = _feed(spark, rows)
    root = f"{workdir}/current"
    indicator.merge_files_in_arrival_order(spark, feed, root, merges=3, stop_after=1)
    out = indicator.merge_files_in_arrival_order(spark, feed, root, merges=3)
    got = sorted((r["year"], r["value"], r["feed_file"]) for r in out.collect())
    assert got == [(2012, 90.0, "new.csv"), (2013, 61.0, "mid.csv")]
    merged = spark.read.parquet(f"{root}/_merged_files").groupBy("feed_file").count()
    assert merged.where(F.col("count") > 1).count() == 0 and merged.count() == 3
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in indicator.latest_rows(feed).collect())


MARKETING_SCHEMA = (
    "customer_id bigint, delivery_date date, extracted_at timestamp_ntz, education string, income double"
)


def test_backfill_resumes_and_reruns_change_nothing(spark, workdir):
    rows = []
    for day in range(6):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        for c in range(3):
            rows.append((c, d, T0 + dt.timedelta(days=day), "PhD", 1000.0 * c))
    rows.append(rows[-1])
    feed = spark.createDataFrame(rows, MARKETING_SCHEMA)
    lake = Lake.under(workdir)
    marketing.daily_backfill(spark, feed, lake, dates_per_run=2, stop_after_runs=1)
    first = marketing.daily_backfill(spark, feed, lake, dates_per_run=2)
    second = marketing.daily_backfill(spark, feed, lake, dates_per_run=2)
    assert first.count() == len(rows) == second.count()
    assert first.where(F.col("snapshot_date") == dt.date(2024, 1, 6)).count() == 4


def test_bronze_snapshot_and_promote(spark, workdir):
    feed = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), T0, "x", 1.0), (1, dt.date(2024, 1, 1), T0, "x", 1.0), (2, dt.date(2024, 1, 2), T0, "y", None)],
        MARKETING_SCHEMA,
    )
    lake = Lake.under(workdir)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert marketing.bronze_snapshot(spark, feed, lake, d1).count() == 2
    assert marketing.bronze_snapshot(spark, feed, lake, d1).count() == 2
    assert marketing.bronze_snapshot(spark, feed, lake, d2).count() == 1
    assert "delivery_date" not in marketing.bronze_snapshot(spark, feed, lake, d2).columns
    with pytest.raises(MissingDatasetError):
        marketing.bronze_snapshot(spark, feed, lake, dt.date(2024, 1, 3))
    marketing.silver_promote(spark, lake, d1)
    assert marketing.silver_promote(spark, lake, d1).count() == 4
    assert marketing.silver_promote(spark, lake, d2).count() == 1
    with pytest.raises(MissingDatasetError):
        marketing.silver_promote(spark, lake, dt.date(2024, 1, 3))


def test_registry_applies_deletes_and_reinserts(spark):
    schema = (
        "donor_id bigint, change_seq bigint, op string, updated_at timestamp_ntz, birth_date date, sex string, "
        "blood_group string, rhesus string, home_state string, postcode string, sms_consent boolean"
    )
    base = (None, "F", "A", "+", "S", "01234", True)
    rows = [
        (1, 1, "I", T0, *base),
        (1, 2, "D", T0, None, None, None, None, None, None, None),
        (2, 3, "I", T0, *base),
        (2, 4, "U", T0 - dt.timedelta(days=1), None, "M", "B", "-", "S", "01234 ", False),
        (3, 5, "I", T0, *base),
        (3, 6, "D", T0, None, None, None, None, None, None, None),
        (3, 7, "I", T0, *base),
    ]
    got = {r["donor_id"]: r["change_seq"] for r in current_registry(spark.createDataFrame(rows, schema)).collect()}
    assert got == {2: 4, 3: 7}


def test_read_dataset_missing(spark, workdir):
    with pytest.raises(MissingDatasetError):
        read_dataset(spark, f"{workdir}/nothing")


def test_late_files_counts_overtaking_exports_exactly(spark):
    import random

    rnd = random.Random(17)
    files = []
    for n in range(60):
        e = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        # Most files arrive within hours, some weeks late, a few before their export.
        kind = rnd.random()
        if kind < 0.2:
            a = e + dt.timedelta(hours=rnd.randint(25, 24 * 30))
        elif kind < 0.3:
            a = e - dt.timedelta(hours=rnd.randint(1, 24 * 20))
        else:
            a = e + dt.timedelta(hours=rnd.randint(0, 23))
        files.append((f"f{n:03d}.csv", e, a))
    rows = [_line(f, 1, 1, BCG, "2012", "1", exported=e, arrived=a) for f, e, a in files]
    got = {r["feed_file"]: r["overtaken_by"] for r in indicator.late_file_rows(_feed(spark, rows)).collect()}
    want = {}
    for f, e, a in files:
        if (a - e).total_seconds() > 24 * 3600:
            want[f] = sum(1 for g, e2, a2 in files if g != f and e2 > e and a2 < a)
    assert got == want


def _write_feed_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    header = "index,GHO (DISPLAY),GHO (URL),YEAR (DISPLAY),COUNTRY (DISPLAY),SEX (DISPLAY),Numeric,Low,High\n"
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(header + "".join(lines))


def _feed_files():
    tag = "0,#indicator,#url,#year,#country,#sex,#value,#low,#high\n"
    big = [tag] + [f'{k},"{BCG}",u,{2009 + k % 12},Ruritania,Male,{90 + k % 7}.5,,\n' for k in range(1, 400)]
    small = [f'1,"{HEPB}",u,2012,Ruritania,Female,80,,\n', f'2,"{DTP}",u,2013,Ruritania,,70.9,60,75\n']
    return {"b_large.csv": big, "a_small.csv": small}


@pytest.mark.parametrize("split_bytes", [None, 2048])
def test_delimited_lines_are_numbered_per_file_whatever_the_splits(spark, workdir, split_bytes):
    from vitalake.sources import read_delimited_lines

    _write_feed_files(f"{workdir}/in", _feed_files())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        df = read_delimited_lines(spark, f"{workdir}/in")
        got = {(r["feed_file"], r["line_no"]): r["index"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got[("b_large.csv", 1)] == 0 and got[("b_large.csv", 400)] == 399 and got[("a_small.csv", 2)] == 2
    assert sorted(k[1] for k in got if k[0] == "b_large.csv") == list(range(1, 401))


def test_refresh_from_delimited_files(spark, workdir):
    _write_feed_files(f"{workdir}/incoming", _feed_files())
    lake = Lake.under(workdir)
    gold = indicator.refresh_lake(spark, f"{workdir}/incoming", lake, source_format="csv")
    got = sorted((r["Immunization_Type"], r["YEAR"], r["VALUE"]) for r in gold.collect())
    want = sorted(
        [("BCG", 2009 + k % 12, 90 + k % 7) for k in range(1, 400) if 2010 <= 2009 + k % 12 <= 2018]
        + [("HepB", 2012, 80), ("DTaP", 2013, 70)]
    )
    assert got == want
    wide = indicator.build_wide_bronze(spark, spark.read.parquet(lake.path("bronze", "indicator_observations")), f"{workdir}/wide")
    assert wide.count() == 400 - 1 + 2 - 1
    assert wide.where(F.col("OBSERVATION") == "#indicator").count() == 0


def test_versioned_table_ignores_uncommitted_versions(spark, workdir):
    from vitalake.operators.upsert import VersionedTable

    table = VersionedTable(spark, f"{workdir}/t")
    one = spark.createDataFrame([(1, "a")], "k int, v string")
    table.commit(one, "first")
    # A crash after writing a version's data but before its commit entry.
    spark.createDataFrame([(9, "orphan")], "k int, v string").write.parquet(f"{workdir}/t/v00000002-crashed")
    assert [tuple(r) for r in table.current().collect()] == [(1, "a")]
    table.commit(spark.createDataFrame([(2, "b")], "k int, v string"), "second")
    assert [tuple(r) for r in table.current().collect()] == [(2, "b")]
    assert [e["label"] for e in table.commits()] == ["first", "second"]


def test_upsert_redoes_files_recorded_for_an_uncommitted_merge(spark, workdir):
    rows = [
        _line("x.csv", 1, 1, BCG, "2012", "90", exported=T0, arrived=T0),
        _line("y.csv", 1, 1, BCG, "2013", "80", exported=T0, arrived=T0 + dt.timedelta(days=1)),
    ]
    feed = _feed(spark, rows)
    root = f"{workdir}/current"
    indicator.merge_files_in_arrival_order(spark, feed, root, merges=2, stop_after=1)
    # A crash after listing y.csv as merged, before that merge committed.
    spark.createDataFrame([("y.csv", "lost")], "feed_file string, merge_id string").write.mode("append").parquet(f"{root}/_merged_files")
    out = indicator.merge_files_in_arrival_order(spark, feed, root, merges=2)
    assert sorted((r["year"], r["value"]) for r in out.collect()) == [(2012, 90.0), (2013, 80.0)]


def test_refresh_rerun_leaves_the_same_layers(spark, workdir):
    src = f"{workdir}/incoming/feed"
    _feed(spark, _rows()).write.parquet(src)
    lake = Lake.under(workdir)

    def layers():
        return [
            sorted((tuple(r) for r in spark.read.parquet(lake.path(layer, name)).collect()), key=repr)
            for layer, name in (("bronze", "indicator_observations"), ("silver", "indicator_observations"), ("gold", "immunization_coverage"))
        ]

    indicator.refresh_lake(spark, src, lake)
    first = layers()
    indicator.refresh_lake(spark, src, lake)
    assert layers() == first
    assert len(first[2]) == 4
