"""Donor timeline, dashboard, recall list and the donation lake, by hand and against brute force."""

import datetime as dt
import random
from itertools import product
from pathlib import Path
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from vitalake.operators import running_max
from vitalake.plans import donor_reports, marketing
from vitalake.plans.indicator_correlation import pair_correlation_rows
from vitalake.sources import Lake, read_dataset, write_dataset

T0 = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(days=1)
LOG = "donor_id long, change_seq long, op string, updated_at timestamp_ntz, birth_date date, sex string, home_state string, postcode string"


@pytest.mark.parametrize(
    "report, sql",
    [
        (donor_reports.donor_as_of, donor_reports.DONOR_AS_OF_SQL),
        (donor_reports.dashboard_cube, donor_reports.DASHBOARD_CUBE_SQL),
        (donor_reports.recall_list, donor_reports.RECALL_SQL),
        (marketing.delivery_report, marketing.DELIVERY_REPORT_SQL),
    ],
)
def test_report_equals_sql(spark, small_tables, report, sql):
    same, message = compare(report(spark, small_tables), sql, small_tables)
    assert same, message


def test_running_maximum_of_a_group_over_many_partitions(spark):
    draw = random.Random(1)
    rows = [(None if draw.random() < 0.1 else draw.choice([1] * 8 + [2, 3, 4]), i, draw.choice([None, *range(900)])) for i in range(800)]
    found = running_max(spark.createDataFrame(rows, "g long, at long, v long"), ["g"], ["at"], F.col("v")).collect()
    expected = {at: max((v for h, a, v in rows if h == g and a <= at and v is not None), default=None) for g, at, _ in rows}
    assert len(found) == len(rows) and {r["at"]: r["running_max"] for r in found} == expected


def test_record_in_force_when_blood_was_taken(spark):
    draw = random.Random(2)
    log = [
        (draw.choice([1, 1, 1, 2, 3]), seq, draw.choice("IUUUD"), T0 + draw.randrange(40) * DAY, None, draw.choice(["F", None]), f"s{seq}", None)
        for seq in range(60)
    ]
    given = [(i, draw.choice([1] * 9 + [2, 3, 4, None]), T0 + draw.randrange(40) * DAY) for i in range(300)]
    changes = spark.createDataFrame(log + log[:9], LOG)
    found = donor_reports.donor_as_of_rows(spark.createDataFrame(given, "donation_id long, donor_id long, donated_at timestamp_ntz"), changes)
    expected = set()
    for donation, donor, at in given:
        if donor is not None:
            last = max((c for c in log if c[0] == donor and c[3] <= at), key=lambda c: c[1], default=None)
            gone = last is None or last[2] == "D"
            expected.add((donation, donor, at, *((None,) * 5 if gone else (last[1], last[4], last[5], last[6], last[7]))))
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_subtotals_of_the_dashboard(spark):
    donations = spark.createDataFrame(
        [(1, 9, 1, T0, "plasma", False, 400), (2, 9, 2, T0, "plasma", False, None), (3, 8, 2, T0 + 40 * DAY, "platelet", True, 90), (4, None, 5, T0, "plasma", False, 1)],
        "donation_id long, donor_id long, facility_id int, donated_at timestamp_ntz, donation_type string, deferred boolean, volume_ml int",
    )
    sites = spark.createDataFrame([(1, "Kedah", "clinic"), (2, "Perak", "clinic")], "facility_id int, state string, facility_type string")
    cube = {tuple(r)[:4]: tuple(r)[4:] for r in donor_reports.dashboard_cube_rows(donations, sites).collect()}
    assert cube[None, None, None, None] == (3, 1, 400, 1)
    assert cube[None, "Perak", None, None] == (2, 1, 0, 1)
    assert cube[dt.date(2024, 2, 1), None, "clinic", None] == (1, 1, 0, 0)
    assert {tuple(v is None for v in key) for key in cube} == set(product([True, False], repeat=4))


def test_subtotals_of_the_dashboard_do_not_repeat_donations_for_each_level(spark):
    draw = random.Random(3)
    given = [(i, draw.choice([None, *range(6)]), draw.randrange(4), T0 + draw.randrange(3) * 31 * DAY, draw.choice(["plasma", "platelet"]), draw.random() < 0.2, 400) for i in range(200)]
    donations = spark.createDataFrame(
        given, "donation_id long, donor_id long, facility_id int, donated_at timestamp_ntz, donation_type string, deferred boolean, volume_ml int"
    )
    sites = [(0, "Kedah", "clinic"), (1, "Kedah", "mobile"), (2, "Perak", "clinic"), (3, "Perak", "mobile")]
    cube = donor_reports.dashboard_cube_rows(donations, spark.createDataFrame(sites, "facility_id int, state string, facility_type string"))
    expected = {}
    for _, donor, site, at, kind, deferred, _ in given:
        for up in product([True, False], repeat=4):
            group = tuple(None if u else v for u, v in zip(up, (at.date().replace(day=1), *sites[site][1:], kind)))
            expected.setdefault(group, set()).update([donor] if donor is not None and not deferred else [])
    assert {tuple(r)[:4]: r["donors"] for r in cube.collect()} == {group: len(donors) for group, donors in expected.items()}
    repeated = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert repeated and not any("donor#" in line or "donor_id#" in line for line in repeated)


def test_new_newer_and_stale_records_of_a_delivery(spark):
    rows = [(1, 0, 5), (1, 0, 5), (2, 0, 5), (1, 1, 4), (2, 1, 6), (3, 1, 1), (1, 2, 5), (2, 2, 6), (3, 2, 2), (3, 2, 0)]
    feed = spark.createDataFrame([(c, (T0 + d * DAY).date(), T0 + at * DAY) for c, d, at in rows], "customer_id long, delivery_date date, extracted_at timestamp_ntz")
    found = [tuple(r)[1:] for r in marketing.delivery_report_rows(feed).orderBy("delivery_date").collect()]
    assert found == [(3, 2, 2, 0, 0, 2), (3, 3, 1, 1, 1, 3), (4, 3, 0, 1, 2, 3)]


def test_correlation_by_hand(spark):
    big = 1e9  # a large common part must not hide small differences
    rows = [(name, "X", year, None if year == 3 else "male", value) for name, values in {
        "a": [1, 2, 3, None], "b": [big + 2, big + 4, big + 6, 1], "c": [5, 1, 2, 7], "d": [0.1] * 4, "e": [None, None, None, 3],
    }.items() for year, value in enumerate(values)]
    values = spark.createDataFrame([(n, c, y, s, None if v is None else float(v)) for n, c, y, s, v in rows], "indicator string, country string, year int, sex string, value double")
    found = {(r["indicator_a"], r["indicator_b"]): (r["n"], r["r"]) for r in pair_correlation_rows(values).collect()}
    assert found == {
        ("a", "b"): (3, 1.0), ("a", "c"): (3, -0.720577), ("a", "d"): (3, None), ("b", "c"): (4, round(correlation([big + 2, big + 4, big + 6, 1], [5, 1, 2, 7]), 6)),
        ("b", "d"): (4, None), ("c", "d"): (4, None), ("b", "e"): (1, None), ("c", "e"): (1, None), ("d", "e"): (1, None),
    }


def donation_file(path, lines):
    header = "donation_id,donor_id,facility_id,donated_at,recorded_at,blood_group,rhesus,donation_type,deferred,volume_ml,hemoglobin_g_dl,age_at_donation,first_time"
    Path(path).write_text("\n".join([header, *lines]) + "\n")


def test_donation_lake_reruns_and_keeps_later_layers_after_a_failure(spark, workdir):
    time = "2024-01-05 10:00:00.000000"
    line = "{},7,{},%s,%s, a ,pos,plasma,{},{},13.5,40,false" % (time, time)
    lines = [line.format(1, 1, "false", 450), line.format(1, 1, "false", 450), line.format(2, 9, "false", 450), line.format(3, 1, "true", 10), line.format(4, 1, "false", r"\N"), line.format(5, 1, "true", 0)]
    sites = spark.createDataFrame([(1, "Kedah")], "facility_id int, state string")
    lake, path = Lake.under(workdir), f"{workdir}/donations.csv"
    donation_file(path, lines)

    def layers():
        names = [("bronze", donor_reports.DATASET), ("silver", donor_reports.QUARANTINE), ("silver", donor_reports.DATASET), ("gold", donor_reports.SUMMARY)]
        return [sorted(map(str, read_dataset(spark, lake.path(*name)).collect())) for name in names]

    for _ in range(2):
        silver = donor_reports.refresh_donation_lake(spark, path, sites, lake).collect()
        assert sorted((r["donation_id"], r["blood_group"], r["rhesus"], r["state"], r["month"].day) for r in silver) == [(1, "A", "+", "Kedah", 1), (5, "A", "+", "Kedah", 1)]
        rejected = read_dataset(spark, lake.path("silver", donor_reports.QUARANTINE)).select("donation_id", "reason").collect()
        assert sorted(map(tuple, rejected)) == [(2, "unknown_facility"), (3, "volume_mismatch"), (4, "volume_mismatch")]
        assert [len(layer) for layer in layers()] == [6, 3, 2, 1]
    before = layers()
    donation_file(path, [*lines, line.format("six", 1, "false", 450)])
    with pytest.raises(Exception):
        donor_reports.refresh_donation_lake(spark, path, sites, lake)
    assert layers() == before


@pytest.mark.parametrize("keys", [None, ["k"]])
def test_a_write_that_fails_half_way_leaves_the_old_rows(spark, workdir, keys):
    path = f"{workdir}/lake/data"
    write_dataset(spark.range(20).withColumn("k", F.col("id") % 3), path, partition_by=keys)
    broken = spark.range(100).withColumn("k", F.when(F.col("id") == 99, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id") % 2))
    with pytest.raises(Exception, match="broken"):
        write_dataset(broken, path, partition_by=keys)
    assert read_dataset(spark, path).count() == 20
    write_dataset(read_dataset(spark, path).where("k = 1"), path, partition_by=keys)  # may read what it replaces
    assert {r["k"] for r in read_dataset(spark, path).collect()} == {1}
