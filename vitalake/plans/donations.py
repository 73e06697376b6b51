"""Blood donations: de-duplication, donor registry and collection reports.

``donations`` holds one row per received record; a donation can be re-sent
later as a second copy.  ``donor_changes`` is the donor registry's change
log (insert, full-image update, delete) applied in ``change_seq`` order.
``facilities`` lists the collection sites (a small, fixed table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions import blood_group_norm, rhesus_norm
from vitalake.operators import first_per_key, gap_sessions, latest_per_key, with_neighbors
from vitalake.operators.sessions import micros_between
from vitalake.operators.upsert import VersionedTable
from vitalake.session import new_workspace, read_table
from vitalake.sources import read_typed

DONATION_SCHEMA = """
donation_id bigint, donor_id bigint, facility_id int, donated_at timestamp_ntz, recorded_at timestamp_ntz, blood_group string,
rhesus string, donation_type string, deferred boolean, volume_ml int, hemoglobin_g_dl double, age_at_donation int,
first_time boolean"""
DONOR_ATTRIBUTES = ["birth_date", "sex", "blood_group", "rhesus", "home_state", "postcode", "sms_consent"]

# Minimum whole-blood donation interval, in days.
WHOLE_BLOOD_MIN_DAYS = 56
# A mobile collection drive continues while gaps stay within this many seconds.
DRIVE_GAP_SECONDS = 3 * 3600
# A record more than this many hours after its donation arrived late.
LATE_HOURS = 48


def _donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "donations")


def _facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facilities")


def _month(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def dedup_donations(donations: DataFrame) -> DataFrame:
    """One row per donation_id: its first receipt (smallest recorded_at).

    An aggregate, not a window, so a donation re-sent many times collapses
    map-side.  Later copies never replace the first.
    """
    return first_per_key(donations, ["donation_id"], ["recorded_at"])


def donations_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blood donations with re-sent copies dropped."""
    return dedup_donations(_donations(spark, tables_dir))


def preview_file(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """At most ``n`` rows of a comma-delimited donation file with a header; which rows is left open.

    Types are inferred from the text, except for the columns of
    ``DONATION_SCHEMA``, whose types are known.
    """
    return read_typed(spark, path, DONATION_SCHEMA, infer=True).limit(n)


def daily_facility_rows(donations: DataFrame) -> DataFrame:
    """Donations, deferrals and collected volume per facility and calendar day."""
    first = dedup_donations(donations)
    return first.groupBy("facility_id", F.to_date("donated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("donations"),
        F.count(F.when(F.col("deferred"), 1)).alias("deferrals"),
        F.coalesce(F.sum("volume_ml"), F.lit(0)).cast("long").alias("volume_ml"),
    )


def daily_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations, deferrals and volume per facility and day."""
    return daily_facility_rows(_donations(spark, tables_dir))


def _with_facilities(donations: DataFrame, facilities: DataFrame) -> DataFrame:
    return donations.join(facilities, "facility_id")


def state_group_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly donations and volume per state, normalised blood group and rhesus."""
    first = dedup_donations(_donations(spark, tables_dir))
    joined = _with_facilities(first, _facilities(spark, tables_dir).select("facility_id", "state"))
    return monthly_summary(with_month_and_group(joined))


def with_month_and_group(donations: DataFrame) -> DataFrame:
    """Add the month of the donation and put blood group and rhesus factor into their normal spelling."""
    return donations.withColumns(
        {
            "month": _month("donated_at"),
            "blood_group": blood_group_norm("blood_group"),
            "rhesus": rhesus_norm("rhesus"),
        }
    )


def monthly_summary(rows: DataFrame) -> DataFrame:
    """Donations and collected volume per state, month, blood group and rhesus factor."""
    return rows.groupBy("state", "month", "blood_group", "rhesus").agg(
        F.count(F.lit(1)).alias("donations"),
        F.coalesce(F.sum(F.when(~F.col("deferred"), F.col("volume_ml"))), F.lit(0)).cast("long").alias("volume_ml"),
    )


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A change repeated with the same change_seq is an exact copy; keep one.
    return read_table(spark, tables_dir, "donor_changes").dropDuplicates(["change_seq"])


def current_registry(changes: DataFrame) -> DataFrame:
    """Donor registry after applying changes in change_seq order.

    The last change of each donor decides: a delete removes the donor, an
    insert or update sets the whole record.  This is an aggregate over the
    change log, so a donor with many changes costs no single task.
    """
    last = latest_per_key(changes, ["donor_id"], ["change_seq"])
    return last.where(F.col("op") != "D").select("donor_id", *DONOR_ATTRIBUTES, "change_seq", "updated_at")


def donor_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current donor registry from the change log."""
    return merge_donor_changes(spark, _changes(spark, tables_dir), new_workspace(spark, "donor-registry"))


def merge_donor_changes(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Merge the changes above the highest ``change_seq`` merged so far into the stored registry."""
    table = VersionedTable(spark, root)
    table.merge_in_order(
        changes,
        batch_col="change_seq",
        merge=lambda stored, batch: current_registry(
            stored.withColumn("op", F.lit("U")).unionByName(batch.select(*stored.columns, "op"))
        ),
        empty_schema=current_registry(changes).schema,
        batches=4,
    )
    return table.current(current_registry(changes).schema)


def donor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donor records as validity intervals, one version per insert or update.

    The next change of the same donor is found through row neighbours
    (range-partitioned, joined on unique row numbers), so a donor with a very
    long history never lands whole in one task.
    """
    changes = _changes(spark, tables_dir)
    nb = with_neighbors(
        changes.select("donor_id", "change_seq", "op", "updated_at", *DONOR_ATTRIBUTES),
        ["donor_id"],
        ["change_seq"],
        ["updated_at"],
        previous=False,
        following=True,
    )
    versions = nb.where(F.col("op").isin("I", "U"))
    return versions.select(
        "donor_id",
        "change_seq",
        *DONOR_ATTRIBUTES,
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
    )


def _linked_given(donations: DataFrame) -> DataFrame:
    first = dedup_donations(donations)
    return first.where(F.col("donor_id").isNotNull() & ~F.col("deferred"))


def return_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each collected donation, time since the donor's previous one."""
    given = _linked_given(_donations(spark, tables_dir)).select("donation_id", "donor_id", "donated_at")
    nb = with_neighbors(given, ["donor_id"], ["donated_at", "donation_id"], ["donation_id", "donated_at"])
    gap = micros_between("prev_donated_at", "donated_at") / F.lit(86_400_000_000.0)
    return nb.select(
        "donation_id",
        "donor_id",
        "donated_at",
        F.col("prev_donation_id").alias("previous_donation_id"),
        gap.alias("gap_days"),
    )


def min_interval_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-blood donations less than 56 days after the donor's previous one."""
    given = _linked_given(_donations(spark, tables_dir)).where(F.col("donation_type") == "whole_blood")
    nb = with_neighbors(
        given.select("donation_id", "donor_id", "donated_at"),
        ["donor_id"],
        ["donated_at", "donation_id"],
        ["donation_id", "donated_at"],
    )
    days = F.datediff(F.to_date("donated_at"), F.to_date("prev_donated_at"))
    out = nb.where(F.col("has_prev")).select(
        "donation_id", "donor_id", F.col("prev_donation_id").alias("previous_donation_id"), days.alias("days_between")
    )
    return out.where(F.col("days_between") < WHOLE_BLOOD_MIN_DAYS)


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors of each first-donation month active in each later month.

    Donations are first reduced to distinct (donor, month) pairs, so the
    per-donor window that finds the cohort sees at most one row per month.
    """
    given = _linked_given(_donations(spark, tables_dir))
    active = given.select("donor_id", _month("donated_at").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("donor_id"))
    active = active.withColumn("cohort", cohort)
    offset = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort", F.col("active").alias("cohort_size"))
    out = counts.join(sizes, "cohort")
    return out.withColumn("retention", F.col("active") / F.col("cohort_size"))


def group_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations whose blood group or rhesus disagrees with the donor registry."""
    first = dedup_donations(_donations(spark, tables_dir)).where(F.col("donor_id").isNotNull())
    registry = current_registry(_changes(spark, tables_dir)).select(
        "donor_id",
        blood_group_norm("blood_group").alias("registry_group"),
        rhesus_norm("rhesus").alias("registry_rhesus"),
    )
    given = first.select(
        "donation_id",
        "donor_id",
        blood_group_norm("blood_group").alias("donation_group"),
        rhesus_norm("rhesus").alias("donation_rhesus"),
    )
    joined = given.join(registry, "donor_id")
    differs = (F.col("donation_group") != F.col("registry_group")) | (
        F.col("donation_rhesus") != F.col("registry_rhesus")
    )
    return joined.where(F.coalesce(differs, F.lit(False))).select(
        "donation_id", "donor_id", "donation_group", "donation_rhesus", "registry_group", "registry_rhesus"
    )


def monthly_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten facilities per state and month by donations, ties at the cut kept.

    The ranking window runs over monthly facility counts, a set bounded by
    facilities x months.
    """
    first = dedup_donations(_donations(spark, tables_dir))
    joined = _with_facilities(first, _facilities(spark, tables_dir).select("facility_id", "state"))
    counts = joined.groupBy("state", _month("donated_at").alias("month"), "facility_id").agg(
        F.count(F.lit(1)).alias("donations")
    )
    rank = F.rank().over(Window.partitionBy("state", "month").orderBy(F.col("donations").desc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= 10)


def rolling_7day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected volume per state and blood group over a trailing seven-day window."""
    first = dedup_donations(_donations(spark, tables_dir)).where(~F.col("deferred"))
    joined = _with_facilities(first, _facilities(spark, tables_dir).select("facility_id", "state"))
    rows = joined.select(
        "state", blood_group_norm("blood_group").alias("blood_group"), F.to_date("donated_at").alias("day"), "volume_ml"
    ).where(F.col("blood_group").isNotNull())
    daily = rows.groupBy("state", "blood_group", "day").agg(
        F.coalesce(F.sum("volume_ml"), F.lit(0)).cast("long").alias("day_volume_ml")
    )
    day_num = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("state", "blood_group").orderBy(day_num).rangeBetween(-6, 0)
    return daily.withColumn("volume_7d_ml", F.sum("day_volume_ml").over(w).cast("long"))


def capacity_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility days whose donations exceeded the planned daily capacity."""
    daily = daily_facility_rows(_donations(spark, tables_dir))
    capacity = _facilities(spark, tables_dir).select("facility_id", "daily_capacity").where(
        F.col("daily_capacity").isNotNull()
    )
    joined = daily.join(capacity, "facility_id")
    out = joined.where(F.col("donations") > F.col("daily_capacity"))
    return out.select(
        "facility_id",
        "day",
        "donations",
        "daily_capacity",
        (F.col("donations") - F.col("daily_capacity")).cast("long").alias("excess"),
    )


def mobile_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile-unit donations split into drives separated by gaps over three hours."""
    first = dedup_donations(_donations(spark, tables_dir))
    mobile = _facilities(spark, tables_dir).where(F.col("facility_type") == "mobile_unit").select("facility_id")
    rows = first.join(mobile, "facility_id", how="left_semi")
    sessions = gap_sessions(rows, ["facility_id"], "donated_at", ["donation_id"], DRIVE_GAP_SECONDS)
    return sessions.select(
        "facility_id", "session_no", "session_start", "session_end", F.col("rows").alias("donations")
    )


def drive_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations and collected volume per hour of each mobile-unit drive."""
    return drive_yield_rows(mobile_sessions(spark, tables_dir), dedup_donations(_donations(spark, tables_dir)))


def drive_yield_rows(drives: DataFrame, donations: DataFrame) -> DataFrame:
    """Yield of the given drives from de-duplicated donations.

    A donation finds its drive by facility and day, then by time; drives of a
    facility do not overlap.  Rates are NULL for a drive without duration.
    """
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    hours = F.expr("timestampdiff(MICROSECOND, session_start, session_end)") / F.lit(3_600_000_000.0)
    collected = donations.where(~F.col("deferred")).select(
        "facility_id", F.to_date("donated_at").alias("_day"), "donated_at", "volume_ml"
    )
    given = (
        drives.withColumn("_day", F.explode(days))
        .join(collected, ["facility_id", "_day"])
        .where(F.col("donated_at").between(F.col("session_start"), F.col("session_end")))
        .groupBy("facility_id", "session_no")
        .agg(F.count(F.lit(1)).alias("collected"), F.sum("volume_ml").alias("volume_ml"))
    )
    none = F.lit(0).cast("long")
    out = drives.join(given, ["facility_id", "session_no"], "left").select(
        "facility_id",
        "session_no",
        hours.alias("hours"),
        F.coalesce("collected", none).alias("collected"),
        F.coalesce("volume_ml", none).alias("volume_ml"),
    )
    duration = F.when(F.col("hours") > 0, F.col("hours"))
    return out.withColumn("donations_per_hour", F.col("collected") / duration).withColumn(
        "volume_ml_per_hour", F.col("volume_ml") / duration
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility and month: records reaching the lake more than two days late."""
    first = dedup_donations(_donations(spark, tables_dir))
    delay = micros_between("donated_at", "recorded_at")
    out = first.groupBy("facility_id", _month("donated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("donations"),
        F.count(F.when(delay > F.lit(LATE_HOURS * 3_600_000_000), 1)).alias("late"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
    return out.select(
        "facility_id", "month", "donations", "late", (F.col("late") / F.col("donations")).alias("late_share"), "max_delay_hours"
    )


def distinct_donors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct donors per facility and month (HyperLogLog++)."""
    rows = _donations(spark, tables_dir).where(F.col("donor_id").isNotNull())
    return rows.groupBy("facility_id", _month("donated_at").alias("month")).agg(
        F.approx_count_distinct("donor_id", 0.01).alias("donors_approx")
    )


def hemoglobin_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th hemoglobin percentile per donation type."""
    first = dedup_donations(_donations(spark, tables_dir)).where(F.col("hemoglobin_g_dl").isNotNull())
    pct = F.percentile_approx("hemoglobin_g_dl", [0.05, 0.5, 0.95], 10000)
    out = first.groupBy("donation_type").agg(F.count(F.lit(1)).alias("n"), pct.alias("_vl_p"))
    return out.select("donation_type", "n", *[F.col("_vl_p")[i].alias(c) for i, c in enumerate(["p05", "p50", "p95"])])


def day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility days whose count departs over three deviations from the previous 28 days.

    Missing days are filled with zero by exploding each facility's day range
    (one row per facility and day, bounded by calendar days, not donations);
    the 28-day baseline is a range window over that daily series.
    """
    daily = daily_facility_rows(_donations(spark, tables_dir)).select("facility_id", "day", "donations")
    bounds = daily.groupBy("facility_id").agg(F.min("day").alias("_vl_first"), F.max("day").alias("_vl_last"))
    days = bounds.select(
        "facility_id", "_vl_first", F.explode(F.sequence("_vl_first", "_vl_last")).alias("day")
    )
    filled = days.join(daily, ["facility_id", "day"], "left").withColumn(
        "donations", F.coalesce("donations", F.lit(0)).cast("long")
    )
    day_num = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("facility_id").orderBy(day_num).rangeBetween(-28, -1)
    stats = filled.select(
        "facility_id",
        "day",
        "donations",
        "_vl_first",
        F.avg("donations").over(w).alias("baseline_mean"),
        F.stddev_pop("donations").over(w).alias("baseline_sd"),
    )
    eligible = F.datediff("day", "_vl_first") >= 28
    z = (F.col("donations") - F.col("baseline_mean")) / F.col("baseline_sd")
    out = stats.where(eligible & (F.col("baseline_sd") > 0)).withColumn("z", z)
    return out.where(F.abs(F.col("donations") - F.col("baseline_mean")) > 3 * F.col("baseline_sd")).select(
        "facility_id", "day", "donations", "baseline_mean", "baseline_sd", "z"
    )


def deferral_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deferral rate per ten-year age band and donation type, ages 16-75."""
    first = dedup_donations(_donations(spark, tables_dir)).where(F.col("age_at_donation").between(16, 75))
    band = (F.floor(F.col("age_at_donation") / 10) * 10).cast("int")
    out = first.groupBy(band.alias("age_band"), "donation_type").agg(
        F.count(F.lit(1)).alias("donations"), F.count(F.when(F.col("deferred"), 1)).alias("deferred")
    )
    return out.withColumn("rate", F.col("deferred") / F.col("donations"))


def first_time_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations recorded as a donor's first although the donor gave before.

    The earlier donation is the donor's preceding one by (donated_at,
    donation_id), deferred ones included, found through row neighbours.
    """
    first = dedup_donations(_donations(spark, tables_dir)).where(F.col("donor_id").isNotNull())
    nb = with_neighbors(
        first.select("donation_id", "donor_id", "donated_at", "first_time"),
        ["donor_id"],
        ["donated_at", "donation_id"],
        ["donation_id", "donated_at"],
    )
    flagged = nb.where(F.col("first_time") & F.col("has_prev"))
    return flagged.select(
        "donation_id",
        "donor_id",
        "donated_at",
        F.col("prev_donation_id").alias("previous_donation_id"),
        F.col("prev_donated_at").alias("previous_donated_at"),
    )


def utilisation_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly donations per facility against planned capacity for that month.

    capacity_month = daily_capacity x days of the month; utilisation =
    donations / capacity_month, NULL when the capacity is unknown or 0.
    """
    first = dedup_donations(_donations(spark, tables_dir))
    counts = first.groupBy("facility_id", _month("donated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("donations")
    )
    capacity = _facilities(spark, tables_dir).select("facility_id", "daily_capacity")
    joined = counts.join(capacity, "facility_id")
    days = F.dayofmonth(F.last_day("month"))
    cap = (F.col("daily_capacity") * days).cast("long")
    return joined.select(
        "facility_id",
        "month",
        "donations",
        cap.alias("capacity_month"),
        F.when(cap > 0, F.col("donations") / cap).alias("utilisation"),
    )


# ---------------------------------------------------------------------------
# DuckDB check queries over the landed tables.

# First receipt; ties broken like the Spark side (smallest remaining columns, NULL lowest).
DEDUP_SQL = """
SELECT donation_id, donor_id, facility_id, donated_at, recorded_at, blood_group, rhesus, donation_type,
       deferred, volume_ml, hemoglobin_g_dl, age_at_donation, first_time
FROM (SELECT *, row_number() OVER (
        PARTITION BY donation_id
        ORDER BY recorded_at, donor_id NULLS FIRST, facility_id NULLS FIRST, donated_at NULLS FIRST,
                 blood_group NULLS FIRST, rhesus NULLS FIRST, donation_type NULLS FIRST, deferred NULLS FIRST,
                 volume_ml NULLS FIRST, hemoglobin_g_dl NULLS FIRST, age_at_donation NULLS FIRST,
                 first_time NULLS FIRST) AS rn
      FROM donations) d
WHERE rn = 1"""

DAILY_FACILITY_SQL = f"""
SELECT facility_id, CAST(donated_at AS DATE) AS day, count(*) AS donations,
       count(*) FILTER (WHERE deferred) AS deferrals, coalesce(sum(volume_ml), 0)::BIGINT AS volume_ml
FROM ({DEDUP_SQL}) d GROUP BY 1, 2"""

_GROUP_SQL = "CASE WHEN upper(trim(blood_group)) IN ('O','A','B','AB') THEN upper(trim(blood_group)) END"
_RHESUS_SQL = (
    "CASE WHEN lower(trim(rhesus)) IN ('+','pos') THEN '+' WHEN lower(trim(rhesus)) IN ('-','neg') THEN '-' END"
)

STATE_GROUP_MONTHLY_SQL = f"""
SELECT f.state, CAST(date_trunc('month', donated_at) AS DATE) AS month,
       {_GROUP_SQL.replace('blood_group', 'd.blood_group')} AS blood_group, {_RHESUS_SQL} AS rhesus,
       count(*) AS donations, coalesce(sum(volume_ml) FILTER (WHERE NOT deferred), 0)::BIGINT AS volume_ml
FROM ({DEDUP_SQL}) d JOIN facilities f USING (facility_id) GROUP BY 1, 2, 3, 4"""

_CHANGES_SQL = "SELECT DISTINCT ON (change_seq) * FROM donor_changes"

DONOR_CURRENT_SQL = f"""
SELECT donor_id, birth_date, sex, blood_group, rhesus, home_state, postcode, sms_consent, change_seq, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY change_seq DESC) AS rn FROM ({_CHANGES_SQL}) c) r
WHERE rn = 1 AND op <> 'D'"""

DONOR_HISTORY_SQL = f"""
SELECT donor_id, change_seq, birth_date, sex, blood_group, rhesus, home_state, postcode, sms_consent,
       updated_at AS valid_from, nxt AS valid_to, nseq IS NULL AS is_current
FROM (SELECT *, lead(updated_at) OVER w AS nxt, lead(change_seq) OVER w AS nseq
      FROM ({_CHANGES_SQL}) c WINDOW w AS (PARTITION BY donor_id ORDER BY change_seq)) x
WHERE op IN ('I', 'U')"""

_GIVEN_SQL = f"SELECT * FROM ({DEDUP_SQL}) d WHERE donor_id IS NOT NULL AND NOT deferred"

RETURN_INTERVALS_SQL = f"""
SELECT donation_id, donor_id, donated_at,
       lag(donation_id) OVER w AS previous_donation_id,
       date_diff('microsecond', lag(donated_at) OVER w, donated_at) / 86400000000.0 AS gap_days
FROM ({_GIVEN_SQL}) g WINDOW w AS (PARTITION BY donor_id ORDER BY donated_at, donation_id)"""

MIN_INTERVAL_SQL = f"""
SELECT donation_id, donor_id, previous_donation_id, days_between FROM (
  SELECT donation_id, donor_id, lag(donation_id) OVER w AS previous_donation_id,
         CAST(CAST(donated_at AS DATE) - CAST(lag(donated_at) OVER w AS DATE) AS INTEGER) AS days_between
  FROM ({_GIVEN_SQL}) g WHERE donation_type = 'whole_blood'
  WINDOW w AS (PARTITION BY donor_id ORDER BY donated_at, donation_id)) x
WHERE previous_donation_id IS NOT NULL AND days_between < 56"""

RETENTION_SQL = f"""
WITH dm AS (SELECT DISTINCT donor_id, CAST(date_trunc('month', donated_at) AS DATE) AS month FROM ({_GIVEN_SQL}) g),
c AS (SELECT donor_id, month, min(month) OVER (PARTITION BY donor_id) AS cohort FROM dm),
a AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_offset, count(*) AS active
      FROM c GROUP BY 1, 2)
SELECT a.cohort, a.month_offset, a.active, s.active AS cohort_size, a.active / s.active AS retention
FROM a JOIN a s ON s.cohort = a.cohort AND s.month_offset = 0"""

GROUP_MISMATCH_SQL = f"""
SELECT d.donation_id, d.donor_id, {_GROUP_SQL.replace('blood_group', 'd.blood_group')} AS donation_group,
       {_RHESUS_SQL.replace('rhesus', 'd.rhesus')} AS donation_rhesus,
       {_GROUP_SQL.replace('blood_group', 'r.blood_group')} AS registry_group,
       {_RHESUS_SQL.replace('rhesus', 'r.rhesus')} AS registry_rhesus
FROM ({DEDUP_SQL}) d JOIN ({DONOR_CURRENT_SQL}) r USING (donor_id)
WHERE {_GROUP_SQL.replace('blood_group', 'd.blood_group')} <> {_GROUP_SQL.replace('blood_group', 'r.blood_group')}
   OR {_RHESUS_SQL.replace('rhesus', 'd.rhesus')} <> {_RHESUS_SQL.replace('rhesus', 'r.rhesus')}"""

MONTHLY_TOP10_SQL = f"""
SELECT state, month, facility_id, donations, rank FROM (
  SELECT state, month, facility_id, donations,
         CAST(rank() OVER (PARTITION BY state, month ORDER BY donations DESC) AS INTEGER) AS rank
  FROM (SELECT f.state, CAST(date_trunc('month', donated_at) AS DATE) AS month, facility_id, count(*) AS donations
        FROM ({DEDUP_SQL}) d JOIN facilities f USING (facility_id) GROUP BY 1, 2, 3) c) r
WHERE rank <= 10"""

ROLLING_7DAY_SQL = f"""
WITH daily AS (
  SELECT f.state, {_GROUP_SQL.replace('blood_group', 'd.blood_group')} AS blood_group,
         CAST(donated_at AS DATE) AS day, coalesce(sum(volume_ml), 0)::BIGINT AS day_volume_ml
  FROM ({DEDUP_SQL}) d JOIN facilities f USING (facility_id)
  WHERE NOT deferred AND {_GROUP_SQL.replace('blood_group', 'd.blood_group')} IS NOT NULL GROUP BY 1, 2, 3)
SELECT state, blood_group, day, day_volume_ml,
       sum(day_volume_ml) OVER (PARTITION BY state, blood_group ORDER BY day
                                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS volume_7d_ml
FROM daily"""

CAPACITY_SQL = f"""
SELECT d.facility_id, d.day, d.donations, f.daily_capacity, (d.donations - f.daily_capacity)::BIGINT AS excess
FROM ({DAILY_FACILITY_SQL}) d JOIN facilities f USING (facility_id)
WHERE f.daily_capacity IS NOT NULL AND d.donations > f.daily_capacity"""

MOBILE_SESSIONS_SQL = f"""
WITH m AS (SELECT d.facility_id, d.donated_at, d.donation_id FROM ({DEDUP_SQL}) d
           JOIN facilities f USING (facility_id) WHERE f.facility_type = 'mobile_unit'),
s AS (SELECT *, CASE WHEN lag(donated_at) OVER w IS NULL
                      OR date_diff('microsecond', lag(donated_at) OVER w, donated_at) > 10800000000 THEN 1 ELSE 0 END AS st
      FROM m WINDOW w AS (PARTITION BY facility_id ORDER BY donated_at, donation_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY facility_id ORDER BY donated_at, donation_id ROWS UNBOUNDED PRECEDING) AS sn
      FROM s)
SELECT facility_id, CAST(sn AS INTEGER) AS session_no, min(donated_at) AS session_start,
       max(donated_at) AS session_end, count(*) AS donations
FROM n GROUP BY facility_id, sn"""

LATE_ARRIVALS_SQL = f"""
SELECT facility_id, CAST(date_trunc('month', donated_at) AS DATE) AS month, count(*) AS donations,
       count(*) FILTER (WHERE date_diff('microsecond', donated_at, recorded_at) > 48 * 3600000000) AS late,
       count(*) FILTER (WHERE date_diff('microsecond', donated_at, recorded_at) > 48 * 3600000000) / count(*)
         AS late_share,
       max(date_diff('microsecond', donated_at, recorded_at)) / 3600000000.0 AS max_delay_hours
FROM ({DEDUP_SQL}) d GROUP BY 1, 2"""

DAY_ANOMALIES_SQL = f"""
WITH daily AS ({DAILY_FACILITY_SQL}),
b AS (SELECT facility_id, min(day) AS first_day, max(day) AS last_day FROM daily GROUP BY 1),
g AS (SELECT b.facility_id, b.first_day, CAST(r.day AS DATE) AS day
      FROM b, LATERAL (SELECT unnest(generate_series(b.first_day, b.last_day, INTERVAL 1 DAY)) AS day) r),
f AS (SELECT g.facility_id, g.day, g.first_day, coalesce(d.donations, 0) AS donations
      FROM g LEFT JOIN daily d ON d.facility_id = g.facility_id AND d.day = g.day),
s AS (SELECT *, avg(donations) OVER w AS baseline_mean, stddev_pop(donations) OVER w AS baseline_sd
      FROM f WINDOW w AS (PARTITION BY facility_id ORDER BY day
                          RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT facility_id, day, donations::BIGINT AS donations, baseline_mean, baseline_sd,
       (donations - baseline_mean) / baseline_sd AS z
FROM s WHERE day - first_day >= 28 AND baseline_sd > 0 AND abs(donations - baseline_mean) > 3 * baseline_sd"""

DEFERRAL_BY_AGE_SQL = f"""
SELECT CAST(floor(age_at_donation / 10) * 10 AS INTEGER) AS age_band, donation_type, count(*) AS donations,
       count(*) FILTER (WHERE deferred) AS deferred, count(*) FILTER (WHERE deferred) / count(*) AS rate
FROM ({DEDUP_SQL}) d WHERE age_at_donation BETWEEN 16 AND 75 GROUP BY 1, 2"""

STREAM_DAILY_COUNTS_SQL = f"""
SELECT facility_id, day, donations, deferrals FROM ({DAILY_FACILITY_SQL}) d"""

FIRST_TIME_CHECK_SQL = f"""
SELECT donation_id, donor_id, donated_at, previous_donation_id, previous_donated_at FROM (
  SELECT donation_id, donor_id, donated_at, first_time,
         lag(donation_id) OVER w AS previous_donation_id, lag(donated_at) OVER w AS previous_donated_at
  FROM ({DEDUP_SQL}) d WHERE donor_id IS NOT NULL
  WINDOW w AS (PARTITION BY donor_id ORDER BY donated_at, donation_id)) x
WHERE first_time AND previous_donation_id IS NOT NULL"""

UTILISATION_SQL = f"""
SELECT c.facility_id, c.month, c.donations,
       CAST(f.daily_capacity * day(last_day(c.month)) AS BIGINT) AS capacity_month,
       CASE WHEN f.daily_capacity * day(last_day(c.month)) > 0
            THEN c.donations / (f.daily_capacity * day(last_day(c.month))) END AS utilisation
FROM (SELECT facility_id, CAST(date_trunc('month', donated_at) AS DATE) AS month, count(*) AS donations
      FROM ({DEDUP_SQL}) d GROUP BY 1, 2) c JOIN facilities f USING (facility_id)"""
