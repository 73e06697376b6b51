"""Donor-centred donation reports, the dashboard table and the donation lake.

These jobs combine donations with the donor registry's change log and the list
of collection sites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions import blood_group_norm, rhesus_norm
from vitalake.operators import latest_per_key, running_max
from vitalake.plans.donations import (
    DEDUP_SQL,
    DONATION_SCHEMA,
    DONOR_CURRENT_SQL,
    WHOLE_BLOOD_MIN_DAYS,
    current_registry,
    dedup_donations,
    monthly_summary,
    with_month_and_group,
)
from vitalake.session import read_table
from vitalake.sources import Lake, read_dataset, read_typed, write_dataset

RECORD_FIELDS = ["birth_date", "sex", "home_state", "postcode"]
CUBE_DIMENSIONS = ["month", "state", "facility_type", "donation_type"]
DATASET = "blood_donations"
QUARANTINE = "blood_donations_rejected"
SUMMARY = "blood_donations_monthly"


def donor_as_of_rows(donations: DataFrame, changes: DataFrame) -> DataFrame:
    """Each linked donation with its donor's record as it stood when the blood was taken.

    ``donations`` has one row per donation.  Changes and donations go into one
    timeline per donor, changes before donations of the same moment.  The
    record in force is the change with the highest ``change_seq`` so far, so
    one running maximum finds it, and no donor's donations are gathered in
    one task.  All fields are NULL before the first change and after a delete.
    """
    record = F.struct("change_seq", "op", *RECORD_FIELDS)
    log = changes.select("donor_id", F.col("updated_at").alias("at"), F.lit(0).alias("kind"), F.col("change_seq").alias("number"), record.alias("record"))
    given = donations.where("donor_id is not null").select(
        "donor_id", F.col("donated_at").alias("at"), F.lit(1).alias("kind"), F.col("donation_id").alias("number"),
        F.lit(None).cast(log.schema["record"].dataType).alias("record"),
    )
    timeline = running_max(log.unionByName(given), ["donor_id"], ["at", "kind", "number"], F.col("record"), "current")
    in_force = F.when(F.col("current.op") != "D", F.col("current"))
    return timeline.where("kind = 1").select(
        F.col("number").alias("donation_id"),
        "donor_id",
        F.col("at").alias("donated_at"),
        *(in_force[c].alias(c) for c in ["change_seq", *RECORD_FIELDS]),
    )


def donor_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations with the registry record in force at the time."""
    donations = dedup_donations(read_table(spark, tables_dir, "donations"))
    return donor_as_of_rows(donations, read_table(spark, tables_dir, "donor_changes"))


def _cube_group(cell: Column, level: int) -> Column:
    """The group that a combination of dimensions falls in at a level, whose bits name the summed-up dimensions as ``grouping_id`` does."""
    last = len(CUBE_DIMENSIONS) - 1
    kept = [F.when(F.lit(not level >> (last - i) & 1), cell[name]).alias(name) for i, name in enumerate(CUBE_DIMENSIONS)]
    return F.struct(F.lit(level).cast("long").alias("level"), *kept)


def _donor_groups(cells: str) -> Column:
    """Every group of all levels that a donor counts in, once each, from the donor's distinct combinations of dimensions."""
    levels = range(2 ** len(CUBE_DIMENSIONS))
    return F.flatten(F.array(*(F.array_distinct(F.transform(cells, lambda cell: _cube_group(cell, level))) for level in levels)))


def dashboard_cube_rows(donations: DataFrame, facilities: DataFrame) -> DataFrame:
    """Donations, deferrals, volume and distinct donors for every choice of summed-up dimensions.

    NULL in a dimension means all its values.  ``donors`` counts those who
    gave blood.  Sums are made once for each combination of dimensions and
    then added up.  Distinct donors can't be added up: each donor's
    combinations are brought together, and the donor counts once in every
    group that they fall in, so no task holds all donors of all groups.
    """
    joined = donations.join(facilities.select("facility_id", "state", "facility_type"), "facility_id")
    joined = joined.withColumn("month", F.trunc(F.to_date("donated_at"), "month"))
    sums = ["donations", "deferrals", "volume_ml"]
    totals = (
        joined.groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("donations"),
            F.count_if("deferred").alias("deferrals"),
            F.sum(F.when(~F.col("deferred"), F.col("volume_ml"))).alias("volume_ml"),
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(F.grouping_id().alias("level"), *(F.sum(name).alias(name) for name in sums))
    )
    donors = (
        joined.where(~F.col("deferred") & F.col("donor_id").isNotNull())
        .groupBy("donor_id")
        .agg(F.collect_set(F.struct(*CUBE_DIMENSIONS)).alias("cells"))
        .select(F.inline(_donor_groups("cells")))
        .groupBy("level", *CUBE_DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("donors"))
    )
    both = totals.unionByName(donors, allowMissingColumns=True).groupBy("level", *CUBE_DIMENSIONS)
    return both.agg(*(F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name) for name in [*sums, "donors"])).drop("level")


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The donation dashboard's table with all its subtotals."""
    donations = dedup_donations(read_table(spark, tables_dir, "donations"))
    return dashboard_cube_rows(donations, read_table(spark, tables_dir, "facilities"))


def recall_rows(donations: DataFrame, registry: DataFrame, as_of: dt.date) -> DataFrame:
    """Registered donors who agreed to reminders and may give whole blood again on ``as_of``.

    The last donation is picked by an aggregate, so a frequent donor costs no
    single task.
    """
    day = F.lit(as_of)
    given = donations.where(
        (F.col("donation_type") == "whole_blood") & ~F.col("deferred") & F.col("donor_id").isNotNull() & (F.to_date("donated_at") < day)
    ).select("donor_id", "donated_at", "donation_id", "facility_id")
    last = latest_per_key(given, ["donor_id"], ["donated_at", "donation_id"])
    days = F.datediff(day, F.to_date("donated_at"))
    return (
        last.where(days >= WHOLE_BLOOD_MIN_DAYS)
        .join(registry.where("sms_consent"), "donor_id")
        .select(
            "donor_id",
            "home_state",
            blood_group_norm("blood_group").alias("blood_group"),
            rhesus_norm("rhesus").alias("rhesus"),
            F.col("donation_id").alias("last_donation_id"),
            F.col("donated_at").alias("last_donated_at"),
            "facility_id",
            days.alias("days_since"),
        )
    )


def recall_list(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Donors to invite on ``as_of``, by default the day after the last donation."""
    donations = read_table(spark, tables_dir, "donations")
    as_of = as_of or donations.agg(F.date_add(F.max(F.to_date("donated_at")), 1)).first()[0] or dt.date.today()
    return recall_rows(dedup_donations(donations), current_registry(read_table(spark, tables_dir, "donor_changes")), as_of)


def checked_donations(donations: DataFrame, facilities: DataFrame) -> DataFrame:
    """Donations with their site's state, and the first reason that speaks against them, or NULL."""
    sites = facilities.select("facility_id", "state", F.lit(True).alias("known_site"))
    collected = F.coalesce(F.col("volume_ml") > 0, F.lit(False))
    reason = F.when(F.col("known_site").isNull(), "unknown_facility").when(F.col("deferred") == collected, "volume_mismatch")
    return donations.join(sites, "facility_id", "left").withColumn("reason", reason).drop("known_site")


def refresh_donation_lake(spark: SparkSession, path: str, facilities: DataFrame, lake: Lake) -> DataFrame:
    """Carry a comma-delimited donation file through bronze, silver and gold; return silver as read back.

    Bronze keeps every record.  Silver has one row per donation, partitioned
    by month; records that contradict themselves go to a dataset of their own
    with a reason.  Gold is the monthly summary of silver.  Each dataset is
    replaced only once its new rows are written, and a failure stops the run,
    so later layers keep what they had.
    """
    bronze, silver = lake.path("bronze", DATASET), lake.path("silver", DATASET)
    write_dataset(read_typed(spark, path, DONATION_SCHEMA), bronze)
    landed = read_dataset(spark, bronze)
    checked = checked_donations(dedup_donations(landed), facilities).persist()
    try:
        write_dataset(checked.where("reason is not null").select(*landed.columns, "reason"), lake.path("silver", QUARANTINE))
        good = with_month_and_group(checked.where("reason is null").drop("reason"))
        write_dataset(good, silver, partition_by=["month"])
    finally:
        checked.unpersist()
    schema = good.select(*landed.columns, "state", "month").schema
    back = read_dataset(spark, silver, schema)
    write_dataset(monthly_summary(back), lake.path("gold", SUMMARY))
    return back.select(*schema.names)


_LINKED_SQL = f"SELECT * FROM ({DEDUP_SQL}) d WHERE donor_id IS NOT NULL"

DONOR_AS_OF_SQL = f"""
WITH found AS (
  SELECT d.donation_id, d.donor_id, d.donated_at, max(c.change_seq) AS seq
  FROM ({_LINKED_SQL}) d LEFT JOIN donor_changes c ON c.donor_id = d.donor_id AND c.updated_at <= d.donated_at
  GROUP BY ALL)
SELECT f.donation_id, f.donor_id, f.donated_at, c.change_seq, c.birth_date, c.sex, c.home_state, c.postcode
FROM found f LEFT JOIN (SELECT DISTINCT ON (change_seq) * FROM donor_changes) c ON c.change_seq = f.seq AND c.op <> 'D'"""

DASHBOARD_CUBE_SQL = f"""
SELECT CAST(date_trunc('month', d.donated_at) AS DATE) AS month, f.state, f.facility_type, d.donation_type,
       count(*) AS donations, count(*) FILTER (WHERE deferred) AS deferrals,
       coalesce(sum(volume_ml) FILTER (WHERE NOT deferred), 0)::BIGINT AS volume_ml,
       count(DISTINCT donor_id) FILTER (WHERE NOT deferred) AS donors
FROM ({DEDUP_SQL}) d JOIN facilities f USING (facility_id)
GROUP BY CUBE (1, 2, 3, 4)"""

RECALL_SQL = f"""
WITH day AS (SELECT max(CAST(donated_at AS DATE)) + 1 AS as_of FROM donations),
last AS (SELECT DISTINCT ON (donor_id) * FROM ({_LINKED_SQL}) d
         WHERE donation_type = 'whole_blood' AND NOT deferred ORDER BY donor_id, donated_at DESC, donation_id DESC)
SELECT l.donor_id, r.home_state,
       CASE WHEN upper(trim(r.blood_group)) IN ('O','A','B','AB') THEN upper(trim(r.blood_group)) END AS blood_group,
       CASE WHEN lower(trim(r.rhesus)) IN ('+','pos') THEN '+' WHEN lower(trim(r.rhesus)) IN ('-','neg') THEN '-' END AS rhesus,
       l.donation_id AS last_donation_id, l.donated_at AS last_donated_at, l.facility_id,
       (as_of - CAST(l.donated_at AS DATE))::INTEGER AS days_since
FROM last l JOIN ({DONOR_CURRENT_SQL}) r ON r.donor_id = l.donor_id CROSS JOIN day
WHERE r.sms_consent AND as_of - CAST(l.donated_at AS DATE) >= {WHOLE_BLOOD_MIN_DAYS}"""
