"""Marketing campaign deliveries: dated snapshots, customer tables and segments.

Each ``delivery_date`` of ``marketing_feed`` is one daily tab-delimited
extract; the date names the file and is not a field in it.  Deliveries land
as dated bronze snapshots, are promoted unchanged to dated silver snapshots,
and feed a current customer table (newest record per customer) from which
the segment reports are computed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions import trim_space
from vitalake.operators import latest_per_key, number_rows, with_neighbors
from vitalake.operators.upsert import VersionedTable
from vitalake.session import new_workspace, read_table
from vitalake.sources import read_typed, read_snapshot, write_routed, write_snapshot, write_snapshots
from vitalake.sources.lake import SNAPSHOT_COLUMN, Lake, as_date
from vitalake.sources.readers import MissingDatasetError, read_dates, read_snapshots

FEED_TABLE = "marketing_feed"
DATASET = "marketing_campaign"
# Fields of a daily delivery file, in order; the delivery date is in the file's name.
DELIVERY_SCHEMA = """
customer_id bigint, extracted_at timestamp_ntz, birth_year int, education string, marital_status string, income double,
kids_home int, teens_home int, enrolled_on string, recency_days int, spend_wine int, spend_fruit int, spend_meat int,
spend_fish int, spend_sweets int, spend_premium int, purchases_deals int, purchases_web int, purchases_catalog int,
purchases_store int, web_visits_month int, accepted_offers array<int>, complained boolean, responded int"""

SPEND_COLUMNS = ["spend_wine", "spend_fruit", "spend_meat", "spend_fish", "spend_sweets", "spend_premium"]
PURCHASE_COLUMNS = ["purchases_deals", "purchases_web", "purchases_catalog", "purchases_store"]
TRACKED_ATTRIBUTES = ["education", "marital_status", "income", "kids_home", "teens_home"]
NEWEST_ORDER = ["extracted_at", "delivery_date"]

# Marital statuses accepted by validation (compared trimmed, case-insensitive).
MARITAL_STATUSES = ["MARRIED", "PARTNERED", "SINGLE", "DIVORCED", "WIDOWED"]
# Income bounds accepted by validation: above 0 and below this value.
INCOME_LIMIT = 600_000
# Reference year for customer ages in the channel-mix report.
AGE_REFERENCE_YEAR = 2024
# Date fixed for the as-of report when none is given.
DEFAULT_AS_OF = dt.date(2023, 12, 31)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_TABLE)


def _total(columns: list[str]) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def _upper_or_null(c: str) -> Column:
    return F.upper(trim_space(c))


# ---------------------------------------------------------------------------
# Dated snapshots


def delivery(feed: DataFrame, run_date: dt.date) -> DataFrame:
    """The delivery of ``run_date`` (a pushed-down filter), without its date column."""
    return feed.where(F.col("delivery_date") == F.lit(as_date(run_date))).drop("delivery_date")


def bronze_snapshot(spark: SparkSession, feed: DataFrame, lake: Lake, run_date: dt.date) -> DataFrame:
    """Copy one day's delivery into the bronze snapshot of ``run_date``; read it back.

    Only that date is overwritten, so a rerun leaves one copy and other dates
    are untouched.  A date without a delivery fails before writing.
    """
    rows = delivery(feed, run_date)
    if rows.limit(1).count() == 0:
        raise MissingDatasetError(f"no marketing delivery for {as_date(run_date).isoformat()}")
    dataset = lake.path("bronze", DATASET)
    write_snapshot(rows, dataset, run_date, mode="overwrite")
    return read_snapshot(spark, dataset, run_date)


def land_delivery_file(
    spark: SparkSession, path: str, lake: Lake, run_date: dt.date, schema: str = DELIVERY_SCHEMA
) -> DataFrame:
    """Land a tab-delimited delivery as the bronze snapshot of ``run_date``; read it back.

    The file has a header and is read into the declared types, lists included
    (see ``read_typed``).  Only that date is overwritten.  Without a file, or
    with one that does not fit the types, nothing is written.
    """
    dataset = lake.path("bronze", DATASET)
    write_snapshot(read_typed(spark, path, schema, sep="\t"), dataset, run_date, mode="overwrite")
    return read_snapshot(spark, dataset, run_date)


def silver_promote(spark: SparkSession, lake: Lake, run_date: dt.date) -> DataFrame:
    """Append the bronze snapshot of ``run_date``, unchanged, to its silver snapshot.

    Each call adds a folder of its own to the date.
    Fails, leaving silver unchanged, when the bronze snapshot is missing.
    """
    bronze = read_snapshot(spark, lake.path("bronze", DATASET), run_date)
    write_snapshot(bronze, lake.path("silver", DATASET), run_date, mode="append", run_id=f"promote-{uuid.uuid4().hex}")
    return read_snapshot(spark, lake.path("silver", DATASET), run_date)


class DateLog:
    """Processed run dates, one small marker file per finished run."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def done(self) -> set[dt.date]:
        out: set[dt.date] = set()
        for entry in self.table.commits():
            out.update(dt.date.fromisoformat(d) for d in json.loads(entry["label"]))
        return out

    def record(self, dates: list[dt.date]) -> None:
        self.table.record(json.dumps([d.isoformat() for d in dates]))


def daily_backfill(
    spark: SparkSession,
    feed: DataFrame,
    lake: Lake,
    dates_per_run: int = 192,
    stop_after_runs: int | None = None,
) -> DataFrame:
    """Snapshot and promote every delivery date once, in ascending date order.

    Dates are processed in runs of ``dates_per_run`` consecutive dates; each
    run writes all its bronze snapshots in one job and promotes them to
    silver in a second, then records its dates.  A restarted backfill skips
    recorded dates.  Rows are appended to silver in the backfill's own folder
    of each date, so a run interrupted after writing but before recording is
    redone without repeating its rows, and earlier promotions stay.  Returns every silver snapshot,
    with its date as ``snapshot_date``.
    """
    log = DateLog(spark, lake.path("silver", "_backfill_progress"))
    done = log.done()
    # One row per delivery date reaches the driver: bounded by the calendar.
    dates = [r[0] for r in feed.select("delivery_date").distinct().orderBy("delivery_date").collect()]
    pending = [d for d in dates if d not in done]
    runs = 0
    for i in range(0, len(pending), dates_per_run):
        if stop_after_runs is not None and runs >= stop_after_runs:
            break
        chunk = pending[i : i + dates_per_run]
        rows = feed.where(F.col("delivery_date").isin(chunk))
        bronze = lake.path("bronze", DATASET)
        silver = lake.path("silver", DATASET)
        write_snapshots(rows, bronze, "delivery_date", mode="overwrite")
        write_snapshots(read_dates(spark, bronze, chunk), silver, SNAPSHOT_COLUMN, mode="overwrite", run_id="backfill")
        log.record(chunk)
        runs += 1
    silver_rows = read_snapshots(spark, lake.path("silver", DATASET))
    columns = [c for c in feed.columns if c != "delivery_date"]
    return silver_rows.select(SNAPSHOT_COLUMN, *columns)


def _first_delivery(feed: DataFrame) -> dt.date:
    return feed.agg(F.min("delivery_date")).first()[0]


def bronze_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze snapshot of the first delivery date, as read back."""
    feed = _feed(spark, tables_dir)
    lake = Lake.under(new_workspace(spark, "marketing-bronze"))
    return bronze_snapshot(spark, feed, lake, _first_delivery(feed))


def silver_promote_report(spark: SparkSession, tables_dir: str, runs: int = 1) -> DataFrame:
    """Silver snapshot of the first delivery date after ``runs`` promotions."""
    feed = _feed(spark, tables_dir)
    lake = Lake.under(new_workspace(spark, "marketing-silver"))
    run_date = _first_delivery(feed)
    bronze_snapshot(spark, feed, lake, run_date)
    out = None
    for _ in range(max(1, runs)):
        out = silver_promote(spark, lake, run_date)
    return out


def backfill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery backfilled into dated bronze and silver snapshots."""
    lake = Lake.under(new_workspace(spark, "marketing-backfill"))
    return daily_backfill(spark, _feed(spark, tables_dir), lake)


# ---------------------------------------------------------------------------
# Customer tables


def newest_records(rows: DataFrame) -> DataFrame:
    """Newest record per customer by extracted_at, then delivery_date."""
    return latest_per_key(rows, ["customer_id"], NEWEST_ORDER)


def current_customers(spark: SparkSession, feed: DataFrame, root: str, batches: int = 4) -> DataFrame:
    """Merge deliveries in date order into a stored current customer table.

    A record replaces the stored one only if it is newer, so a stale re-send
    in a later delivery never wins.  Merges are committed with a log, so a
    restart resumes after the last merged delivery range.
    """
    table = VersionedTable(spark, root)
    table.merge_in_order(
        feed,
        batch_col="delivery_date",
        merge=lambda stored, batch: newest_records(stored.unionByName(batch)),
        empty_schema=feed.schema,
        batches=batches,
    )
    return table.current(feed.schema).select(*feed.columns)


def customer_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer table: each customer's newest record."""
    return current_customers(spark, _feed(spark, tables_dir), new_workspace(spark, "marketing-current"))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers computed directly (same rows as the stored table)."""
    return newest_records(_feed(spark, tables_dir))


def state_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer table as it stood after delivery date ``as_of``."""
    feed = _feed(spark, tables_dir).where(F.col("delivery_date") <= F.lit(as_date(as_of)))
    return newest_records(feed).select(
        "customer_id", "delivery_date", "extracted_at", "education", "marital_status", "income", "recency_days", "responded"
    )


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer profile versions as validity intervals (slowly changing dimension).

    A row opens a version when its tracked attributes differ (NULL equal to
    NULL) from the customer's previous row.  Neighbours come from
    range-partitioned row numbers, so a customer with a long history is not
    gathered in one task.
    """
    feed = _feed(spark, tables_dir).select("customer_id", *NEWEST_ORDER, *TRACKED_ATTRIBUTES)
    order = [*NEWEST_ORDER, *TRACKED_ATTRIBUTES]
    nb = with_neighbors(feed, ["customer_id"], order, TRACKED_ATTRIBUTES)
    changed = F.lit(False)
    for c in TRACKED_ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = nb.where(~F.col("has_prev") | changed).select("customer_id", *order)
    versions = with_neighbors(starts, ["customer_id"], order, ["extracted_at"], previous=False, following=True)
    return versions.select(
        "customer_id",
        F.col("extracted_at").alias("valid_from"),
        F.col("next_extracted_at").alias("valid_to"),
        *TRACKED_ATTRIBUTES,
        (~F.col("has_next")).alias("is_current"),
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse rows repeated exactly within one delivery, with copy counts."""
    feed = _feed(spark, tables_dir)
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))


def delivery_report_rows(feed: DataFrame) -> DataFrame:
    """What each delivery brought: new customers, newer records of known ones, and stale re-sends.

    Rows are first reduced to one for each customer and delivery, so the
    window over a customer sees at most one row per calendar day, and the
    running total at most one row per delivery.
    """
    seen = feed.groupBy("customer_id", "delivery_date").agg(
        F.count(F.lit(1)).alias("records"), F.max("extracted_at").alias("extracted_at")
    )
    earlier = Window.partitionBy("customer_id").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    known = seen.withColumn("newest", F.max("extracted_at").over(earlier)).withColumn("times", F.count("delivery_date").over(earlier))
    is_new, is_newer = F.col("times") == 0, F.coalesce(F.col("extracted_at") > F.col("newest"), F.lit(False))
    days = known.groupBy("delivery_date").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new & is_newer).alias("updated"),
        F.count_if(~is_new & ~is_newer).alias("stale"),
    )
    so_far = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("known_customers", F.sum("new_customers").over(so_far))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, updated and stale customers of each daily delivery."""
    return delivery_report_rows(_feed(spark, tables_dir))


def offer_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers accepting each of the five earlier offers, and the share.

    One pass of conditional counts gives all five offers; the five-row result
    is then unpivoted, so no join is needed.
    """
    current = _current(spark, tables_dir)
    counts = current.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count(F.when(F.array_contains("accepted_offers", k), 1)).alias(f"o{k}") for k in range(1, 6)],
    )
    pairs = ", ".join(f"{k}, o{k}" for k in range(1, 6))
    long = counts.selectExpr(f"stack(5, {pairs}) as (offer, accepted)", "customers")
    return long.select(
        F.col("offer").cast("int").alias("offer"),
        F.col("accepted").cast("long").alias("accepted"),
        "customers",
        (F.col("accepted") / F.col("customers")).alias("rate"),
    )


def segment_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, total spend and mean income per education and marital status."""
    current = _current(spark, tables_dir)
    return current.groupBy(
        _upper_or_null("education").alias("education"), _upper_or_null("marital_status").alias("marital_status")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(_total(SPEND_COLUMNS)).cast("long").alias("total_spend"),
        F.avg("income").alias("mean_income"),
    )


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile scores 1-5 for recency, frequency and monetary spend.

    Positions come from global row numbers over each ordering (range
    partitioned, no single-task window); the three scores are joined on the
    unique customer id.  The current-customer aggregate is persisted so the
    count and the three numberings compute it once.
    """
    current = _current(spark, tables_dir).select(
        "customer_id",
        "recency_days",
        _total(PURCHASE_COLUMNS).cast("int").alias("frequency"),
        _total(SPEND_COLUMNS).cast("long").alias("monetary"),
    ).persist()
    n = current.count()

    def score(order: list[Column], name: str) -> DataFrame:
        numbered = number_rows(current, order, name="_vl_p")
        s = (F.lit(1) + F.floor(F.lit(5) * (F.col("_vl_p") - 1) / F.lit(n))).cast("int")
        return numbered.select("customer_id", s.alias(name))

    r = score([F.col("recency_days").desc_nulls_first(), F.col("customer_id").asc()], "r_score")
    f = score([F.col("frequency").asc_nulls_first(), F.col("customer_id").asc()], "f_score")
    m = score([F.col("monetary").asc_nulls_first(), F.col("customer_id").asc()], "m_score")
    return current.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")


def quality_status(feed: DataFrame) -> DataFrame:
    """One status per record: the first failing rule, else ``valid``."""
    birth = F.col("birth_year")
    income = F.col("income")
    marital = F.upper(trim_space("marital_status"))
    enrolled = F.col("enrolled_on")
    day_first = F.when(enrolled.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(enrolled, "dd-MM-yyyy"))
    year_first = F.when(enrolled.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(enrolled, "yyyy-MM-dd"))
    status = (
        F.when(birth.isNull() | (birth < 1920) | (birth > F.year("delivery_date") - 16), "bad_birth_year")
        .when(income.isNull() | (income <= 0) | (income >= INCOME_LIMIT), "bad_income")
        .when(~F.coalesce(marital.isin(*MARITAL_STATUSES), F.lit(False)), "bad_marital")
        .when(day_first.isNull() & year_first.isNull(), "bad_enrolment")
        .otherwise("valid")
    )
    return feed.withColumn("status", status)


def quality_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route valid records to a clean dataset and the rest, with a reason, to quarantine."""
    lake = Lake.under(new_workspace(spark, "marketing-quality"))
    routed = write_routed(quality_status(_feed(spark, tables_dir)), lake.path("silver", "marketing_checked"))
    return routed.select("customer_id", "delivery_date", "extracted_at", "status")


def income_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate income quartiles of current customers per education level."""
    current = _current(spark, tables_dir).where(F.col("income").isNotNull())
    pct = F.percentile_approx("income", [0.25, 0.5, 0.75], 10000)
    out = current.groupBy(_upper_or_null("education").alias("education")).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_vl_p")
    )
    return out.select("education", "n", *[F.col("_vl_p")[i].alias(c) for i, c in enumerate(["p25", "p50", "p75"])])


def top_spenders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` current customers with the highest total spend, with positions.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``k``); only those reach the final ordering.
    """
    current = _current(spark, tables_dir).select("customer_id", _total(SPEND_COLUMNS).cast("long").alias("total_spend"))
    top = current.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(k)
    position = F.row_number().over(Window.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()))
    return top.select(position.cast("int").alias("position"), "customer_id", "total_spend")


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per channel and web share by customer age band."""
    current = _current(spark, tables_dir).where(F.col("birth_year").between(1920, 2008))
    band = (F.floor((F.lit(AGE_REFERENCE_YEAR) - F.col("birth_year")) / 10) * 10).cast("int")
    names = {"purchases_deals": "deals", "purchases_web": "web", "purchases_catalog": "catalog", "purchases_store": "store"}
    out = current.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(n) for c, n in names.items()],
    )
    total = F.col("deals") + F.col("web") + F.col("catalog") + F.col("store")
    return out.withColumn("web_share", F.when(total != 0, F.col("web") / total))


# ---------------------------------------------------------------------------
# DuckDB check queries over the landed tables.

_FEED_COLUMNS = (
    "customer_id, extracted_at, birth_year, education, marital_status, income, kids_home, teens_home, "
    "enrolled_on, recency_days, spend_wine, spend_fruit, spend_meat, spend_fish, spend_sweets, spend_premium, "
    "purchases_deals, purchases_web, purchases_catalog, purchases_store, web_visits_month, accepted_offers, "
    "complained, responded"
)

BRONZE_SNAPSHOT_SQL = f"""
SELECT {_FEED_COLUMNS} FROM marketing_feed
WHERE delivery_date = (SELECT min(delivery_date) FROM marketing_feed)"""

SILVER_PROMOTE_SQL = BRONZE_SNAPSHOT_SQL

BACKFILL_SQL = f"SELECT delivery_date AS snapshot_date, {_FEED_COLUMNS} FROM marketing_feed"

# Newest first; ties broken like the Spark side (greatest remaining columns, NULL lowest).
_NEWEST_SQL = "extracted_at DESC, delivery_date DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in _FEED_COLUMNS.split(", ") if c not in ("customer_id", "extracted_at")
)

CURRENT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_NEWEST_SQL}) AS rn
  FROM marketing_feed) r WHERE rn = 1"""

STATE_AS_OF_SQL = f"""
SELECT customer_id, delivery_date, extracted_at, education, marital_status, income, recency_days, responded
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_NEWEST_SQL}) AS rn
      FROM marketing_feed WHERE delivery_date <= DATE '2023-12-31') r WHERE rn = 1"""

_SCD_ORDER = (
    "extracted_at, delivery_date, education NULLS FIRST, marital_status NULLS FIRST, income NULLS FIRST, "
    "kids_home NULLS FIRST, teens_home NULLS FIRST"
)

CUSTOMER_HISTORY_SQL = f"""
WITH o AS (
  SELECT *, lag(education) OVER w AS pe, lag(marital_status) OVER w AS pm, lag(income) OVER w AS pi,
         lag(kids_home) OVER w AS pk, lag(teens_home) OVER w AS pt, row_number() OVER w AS rn
  FROM marketing_feed WINDOW w AS (PARTITION BY customer_id ORDER BY {_SCD_ORDER})),
s AS (SELECT * FROM o WHERE rn = 1 OR education IS DISTINCT FROM pe OR marital_status IS DISTINCT FROM pm
        OR income IS DISTINCT FROM pi OR kids_home IS DISTINCT FROM pk OR teens_home IS DISTINCT FROM pt)
SELECT customer_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY {_SCD_ORDER}) AS valid_to,
       education, marital_status, income, kids_home, teens_home,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY {_SCD_ORDER}) IS NULL AS is_current
FROM s"""

EXACT_DEDUP_SQL = """
SELECT customer_id, delivery_date, extracted_at, birth_year, education, marital_status, income, kids_home,
       teens_home, enrolled_on, recency_days, spend_wine, spend_fruit, spend_meat, spend_fish, spend_sweets,
       spend_premium, purchases_deals, purchases_web, purchases_catalog, purchases_store, web_visits_month,
       accepted_offers, complained, responded, count(*) AS copies
FROM marketing_feed GROUP BY ALL"""

OFFER_ACCEPTANCE_SQL = f"""
SELECT CAST(o.offer AS INTEGER) AS offer,
       (SELECT count(*) FROM ({CURRENT_SQL}) c WHERE list_contains(c.accepted_offers, o.offer)) AS accepted,
       (SELECT count(*) FROM ({CURRENT_SQL}) c) AS customers,
       (SELECT count(*) FROM ({CURRENT_SQL}) c WHERE list_contains(c.accepted_offers, o.offer))
         / (SELECT count(*) FROM ({CURRENT_SQL}) c) AS rate
FROM range(1, 6) AS o(offer)"""

_SPEND_SQL = " + ".join(f"coalesce({c}, 0)" for c in SPEND_COLUMNS)
_PURCHASE_SQL = " + ".join(f"coalesce({c}, 0)" for c in PURCHASE_COLUMNS)

SEGMENT_SPEND_SQL = f"""
SELECT upper(trim(education)) AS education, upper(trim(marital_status)) AS marital_status,
       count(*) AS customers, sum({_SPEND_SQL})::BIGINT AS total_spend, avg(income) AS mean_income
FROM ({CURRENT_SQL}) c GROUP BY 1, 2"""

RFM_SQL = f"""
WITH c AS (SELECT customer_id, recency_days, CAST({_PURCHASE_SQL} AS INTEGER) AS frequency,
                  CAST({_SPEND_SQL} AS BIGINT) AS monetary FROM ({CURRENT_SQL}) x),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) - 1) / n) AS INTEGER)
    AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency NULLS FIRST, customer_id) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary NULLS FIRST, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM c, n"""

QUALITY_SQL = """
SELECT customer_id, delivery_date, extracted_at, CASE
  WHEN birth_year IS NULL OR birth_year < 1920 OR birth_year > year(delivery_date) - 16 THEN 'bad_birth_year'
  WHEN income IS NULL OR income <= 0 OR income >= 600000 THEN 'bad_income'
  WHEN coalesce(upper(trim(marital_status)) NOT IN ('MARRIED', 'PARTNERED', 'SINGLE', 'DIVORCED', 'WIDOWED'), true)
    THEN 'bad_marital'
  WHEN enrolled_on IS NULL OR (
        (NOT regexp_matches(enrolled_on, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
         OR try_strptime(enrolled_on, '%d-%m-%Y') IS NULL)
    AND (NOT regexp_matches(enrolled_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         OR try_strptime(enrolled_on, '%Y-%m-%d') IS NULL)) THEN 'bad_enrolment'
  ELSE 'valid' END AS status
FROM marketing_feed"""

TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS position, customer_id, total_spend
FROM (SELECT customer_id, CAST({_SPEND_SQL} AS BIGINT) AS total_spend FROM ({CURRENT_SQL}) c) t
QUALIFY position <= 100"""

CHANNEL_MIX_SQL = f"""
SELECT CAST(floor((2024 - birth_year) / 10) * 10 AS INTEGER) AS age_band, count(*) AS customers,
       sum(coalesce(purchases_deals, 0))::BIGINT AS deals, sum(coalesce(purchases_web, 0))::BIGINT AS web,
       sum(coalesce(purchases_catalog, 0))::BIGINT AS catalog, sum(coalesce(purchases_store, 0))::BIGINT AS store,
       CASE WHEN sum({_PURCHASE_SQL}) <> 0 THEN sum(coalesce(purchases_web, 0)) / sum({_PURCHASE_SQL}) END AS web_share
FROM ({CURRENT_SQL}) c WHERE birth_year BETWEEN 1920 AND 2008 GROUP BY 1"""

DELIVERY_REPORT_SQL = """
WITH seen AS (SELECT customer_id, delivery_date, count(*) AS records, max(extracted_at) AS newest_now FROM marketing_feed GROUP BY 1, 2),
known AS (SELECT *, max(newest_now) OVER (PARTITION BY customer_id ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
          FROM seen)
SELECT delivery_date, sum(records)::BIGINT AS records, count(*) AS customers, count(*) FILTER (WHERE newest IS NULL) AS new_customers,
       count(*) FILTER (WHERE newest_now > newest) AS updated, count(*) FILTER (WHERE newest_now <= newest) AS stale,
       sum(count(*) FILTER (WHERE newest IS NULL)) OVER (ORDER BY delivery_date)::BIGINT AS known_customers
FROM known GROUP BY 1"""
