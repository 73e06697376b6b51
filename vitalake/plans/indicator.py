"""Child-health indicator feed: landing, silver, gold and indicator reports.

The feed is a set of comma-delimited files exported per country.  In the
landed table each line is one row, with the file name (``feed_file``), its
1-based position (``line_no``), export and arrival times, and the nine text
fields of the file header.  Most files start with a tag record (``index`` 0).

Layers:
    bronze  -- every line as landed, Parquet.
    silver  -- lines with a positive index; label slugged into OBSERVATION,
               year and value truncated to integers; partitioned by
               OBSERVATION and replaced whole on each build.
    gold    -- three immunization series (BCG, HepB, DTP3) labelled and
               limited to 2010-2018.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from vitalake.functions import label_slug, lower_trimmed_or_null, parse_number, to_int, trim_space
from vitalake.functions.text import is_blank, normal_label
from vitalake.operators import (
    collapse_repeats,
    latest_per_key,
    number_rows,
    series_band,
    series_change,
    series_points,
    skip_leading_rows,
)
from vitalake.plans import sql_text as q
from vitalake.session import brought_together, new_workspace, read_table
from vitalake.operators.ordering import count_before
from vitalake.operators.upsert import VersionedTable
from vitalake.sources import read_dataset, read_delimited_lines, read_headerless, read_partition, write_dataset, write_routed
from vitalake.sources.lake import Lake
from vitalake.sources.readers import MissingDatasetError, partition_exists, path_exists

FEED_TABLE = "indicator_feed"

# The file header, and the landed column carrying each header field.
FILE_HEADER = {
    "index": "row_index",
    "GHO (DISPLAY)": "indicator_display",
    "GHO (URL)": "indicator_url",
    "YEAR (DISPLAY)": "year_display",
    "COUNTRY (DISPLAY)": "country_display",
    "SEX (DISPLAY)": "sex_display",
    "Numeric": "numeric",
    "Low": "low",
    "High": "high",
}
RECORD_FIELDS = list(FILE_HEADER.values())

# Silver partitions of the published series and their gold labels.
GOLD_SERIES = {
    "BCG_immunization_coverage_among_1_year_olds_": "BCG",
    "Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_": "HepB",
    "Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_": "DTaP",
}
GOLD_YEARS = (2010, 2018)

SILVER_SCHEMA = "YEAR int, VALUE int, OBSERVATION string"
GOLD_SCHEMA = "YEAR int, VALUE int, Immunization_Type string"
WIDE_SCHEMA = ", ".join(f"_c{i} string" for i in range(7)) + ", OBSERVATION string"

# Order that decides which of two lines is newer.
NEWEST_ORDER = ["exported_at", "feed_file", "line_no"]
OBSERVATION_KEY = ["observation", "country", "year", "sex"]


# ---------------------------------------------------------------------------
# Column helpers


def _as_int(c: Column, dtype: DataType) -> Column:
    return c.cast("long") if isinstance(dtype, NumericType) else to_int(c)


def with_record_names(df: DataFrame) -> DataFrame:
    """Rename file-header columns to the landed names, if the frame has them."""
    for header, name in FILE_HEADER.items():
        if header in df.columns and name not in df.columns:
            df = df.withColumnRenamed(header, name)
    return df


def positive_index(df: DataFrame) -> DataFrame:
    """Lines whose index is above 0; NULL, 0, negative and junk go."""
    dtype = df.schema["row_index"].dataType
    return df.where(_as_int(F.col("row_index"), dtype) > 0)


def keyed_lines(feed: DataFrame) -> DataFrame:
    """Lines with a positive index and their observation key and value.

    observation = label slug; country = trimmed, upper case; year = integer
    conversion of the year text; sex = trimmed, lower case, empty as NULL;
    value = the numeric text read as a number (no truncation).
    """
    return positive_index(feed).select(
        "feed_file",
        "line_no",
        "exported_at",
        label_slug("indicator_display").alias("observation"),
        F.upper(trim_space("country_display")).alias("country"),
        to_int("year_display").alias("year"),
        lower_trimmed_or_null("sex_display").alias("sex"),
        parse_number("numeric").alias("value"),
        "numeric",
    )


def _series_label(c: Column, series: dict[str, str]) -> Column:
    expr = None
    for key, label in series.items():
        expr = F.when(c == key, F.lit(label)) if expr is None else expr.when(c == key, F.lit(label))
    return expr


# ---------------------------------------------------------------------------
# Layer jobs


def land_bronze(feed: DataFrame, bronze_path: str) -> None:
    """Land every line, tag records and repeats included, as Parquet bronze."""
    write_dataset(feed, bronze_path, mode="overwrite")


def land_delimited_files(spark: SparkSession, source: str, bronze_path: str, sep: str = ",") -> None:
    """Land delimited files with a header and inferred types as Parquet bronze.

    Every record is kept, tag records included, with its file name and
    position (``feed_file``, ``line_no``) and the header's columns.
    """
    write_dataset(read_delimited_lines(spark, source, sep=sep), bronze_path, mode="overwrite")


def silver_rows(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver treatment of bronze lines (not yet written), plus ``keep`` columns."""
    lines = positive_index(with_record_names(bronze))
    return lines.select(
        label_slug("indicator_display").alias("OBSERVATION"),
        to_int("year_display").alias("YEAR"),
        to_int("numeric").alias("VALUE"),
        *keep,
    )


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Rebuild silver from bronze and return it as read back.

    Silver is partitioned by OBSERVATION and replaced whole, so partitions
    absent from the new rows vanish.  Empty and NULL slugs share the NULL
    partition.  Rows are rebalanced on the key before writing, so each
    partition gets few files while a hot indicator is still split.
    """
    bronze = read_dataset(spark, bronze_path)
    write_dataset(silver_rows(bronze), silver_path, mode="overwrite", partition_by=["OBSERVATION"])
    return read_silver(spark, silver_path)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return read_dataset(spark, silver_path, schema=SILVER_SCHEMA).select("OBSERVATION", "YEAR", "VALUE")


def check_series_present(spark: SparkSession, silver_path: str, series: dict[str, str]) -> None:
    """Raise naming every requested silver partition that does not exist.

    Only folder metadata is read; no data is scanned.
    """
    missing = [s for s in series if not partition_exists(spark, silver_path, "OBSERVATION", s)]
    if missing:
        raise MissingDatasetError("silver series partition not found: " + ", ".join(f"OBSERVATION={m}" for m in missing))


def gold_rows(silver: DataFrame, series: dict[str, str] = GOLD_SERIES, years: tuple[int, int] = GOLD_YEARS) -> DataFrame:
    """Labelled rows of the chosen series within the year range (ends included)."""
    lo, hi = years
    picked = silver.where(F.col("OBSERVATION").isin(list(series)) & F.col("YEAR").between(lo, hi))
    return picked.select("YEAR", "VALUE", _series_label(F.col("OBSERVATION"), series).alias("Immunization_Type"))


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    series: dict[str, str] = GOLD_SERIES,
    years: tuple[int, int] = GOLD_YEARS,
) -> DataFrame:
    """Publish gold from silver: overwrite, then return it as read back.

    One pruned scan reads only the chosen partitions and pushes the year
    range to Parquet.  A missing series fails the job before anything is
    written.
    """
    check_series_present(spark, silver_path, series)
    silver = read_silver(spark, silver_path)
    write_dataset(gold_rows(silver, series, years), gold_path, mode="overwrite")
    return read_dataset(spark, gold_path, schema=GOLD_SCHEMA)


def read_series(spark: SparkSession, silver_path: str, observation: str) -> DataFrame:
    """YEAR and VALUE of one silver partition; a missing partition is an error."""
    check_series_present(spark, silver_path, {observation: observation})
    silver = read_silver(spark, silver_path)
    return silver.where(F.col("OBSERVATION") == observation).select("YEAR", "VALUE")


def refresh_lake(spark: SparkSession, feed_source: str, lake: Lake, source_format: str = "parquet") -> DataFrame:
    """Run landing, silver and gold in order; return gold as read back.

    ``feed_source`` is the landed line table (``parquet``) or the delimited
    files themselves (``csv``).  Each stage reads what the previous one
    wrote.  A failing stage raises, so later stages do not run and keep
    their layers' previous content.  Every stage overwrites, so a rerun over
    the same files gives the same layers.
    """
    bronze_path = lake.path("bronze", "indicator_observations")
    silver_path = lake.path("silver", "indicator_observations")
    gold_path = lake.path("gold", "immunization_coverage")
    if source_format == "csv":
        land_delimited_files(spark, feed_source, bronze_path)
    else:
        land_bronze(spark.read.parquet(feed_source), bronze_path)
    build_silver(spark, bronze_path, silver_path)
    return build_gold(spark, silver_path, gold_path)


def wide_rows(feed: DataFrame) -> DataFrame:
    """Each file without its first line; eight raw columns under wide names."""
    body = skip_leading_rows(with_record_names(feed), "feed_file", "line_no", n=1)
    return body.select(
        F.col("indicator_display").alias("OBSERVATION"),
        F.col("indicator_url").alias("OBSERVATION(URL)"),
        F.col("year_display").alias("YEAR"),
        F.col("country_display").alias("COUNTRY"),
        F.col("sex_display").alias("GENDER"),
        F.col("numeric").alias("VALUE"),
        F.col("low").alias("MIN VALUE"),
        F.col("high").alias("MAX VALUE"),
    )


def build_wide_bronze(spark: SparkSession, feed: DataFrame, wide_path: str) -> DataFrame:
    """Write the wide variant as headerless CSV partitioned by raw label; read back.

    The dataset is kept apart from the columnar bronze.  CSV trims field
    whitespace and writes empty strings as empty fields, which read back as
    NULL.
    """
    rows = wide_rows(feed).hint("rebalance", "OBSERVATION")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("OBSERVATION").csv(wide_path)
    return read_headerless(spark, wide_path, schema=WIDE_SCHEMA)


# ---------------------------------------------------------------------------
# Report functions over the landed tables: (spark, tables_dir) -> DataFrame


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_TABLE)


def _layers(spark: SparkSession, tables_dir: str, name: str) -> tuple[Lake, DataFrame]:
    lake = Lake.under(new_workspace(spark, name))
    return lake, _feed(spark, tables_dir)


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every feed line, tag records and repeats included, as bronze; read it back."""
    lake, feed = _layers(spark, tables_dir, "indicator-bronze")
    bronze = lake.path("bronze", "indicator_observations")
    land_bronze(feed, bronze)
    return read_dataset(spark, bronze)


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land bronze, rebuild silver, return silver as read back."""
    lake, feed = _layers(spark, tables_dir, "indicator-silver")
    bronze = lake.path("bronze", "indicator_observations")
    land_bronze(feed, bronze)
    return build_silver(spark, bronze, lake.path("silver", "indicator_observations"))


def _silver_in_workspace(spark: SparkSession, tables_dir: str, name: str) -> tuple[Lake, str]:
    """Silver for a report, written straight from the landed lines.

    Bronze is an unchanged copy of the landed lines, so silver built from
    them directly holds the same rows; the reports skip that copy.
    """
    lake, feed = _layers(spark, tables_dir, name)
    silver = lake.path("silver", "indicator_observations")
    write_dataset(silver_rows(feed), silver, mode="overwrite", partition_by=["OBSERVATION"])
    return lake, silver


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, publish gold, return gold as read back."""
    lake, silver = _silver_in_workspace(spark, tables_dir, "immunization-gold")
    return build_gold(spark, silver, lake.path("gold", "immunization_coverage"))


def lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole indicator refresh over fresh layer roots; return gold."""
    lake = Lake.under(new_workspace(spark, "indicator-refresh"))
    lake = Lake(incoming=tables_dir, bronze=lake.bronze, silver=lake.silver, gold=lake.gold)
    return refresh_lake(spark, f"{tables_dir.rstrip('/')}/{FEED_TABLE}.parquet", lake)


def sorted_series(spark: SparkSession, tables_dir: str, observation: str = next(iter(GOLD_SERIES))) -> DataFrame:
    """One silver series, all years, ordered by YEAR with NULL years first."""
    _, silver = _silver_in_workspace(spark, tables_dir, "series-sorted")
    return read_series(spark, silver, observation).orderBy(F.col("YEAR").asc_nulls_first())


def gold_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three labelled series from silver, all years, by label then year."""
    _, silver_path = _silver_in_workspace(spark, tables_dir, "gold-sorted")
    check_series_present(spark, silver_path, GOLD_SERIES)
    silver = read_silver(spark, silver_path)
    rows = silver.where(F.col("OBSERVATION").isin(list(GOLD_SERIES))).select(
        "YEAR", "VALUE", _series_label(F.col("OBSERVATION"), GOLD_SERIES).alias("Immunization_Type")
    )
    return rows.orderBy(F.col("Immunization_Type").asc(), F.col("YEAR").asc_nulls_first())


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of gold, worked out from the landed lines without writing the layers."""
    return gold_rows(silver_rows(_feed(spark, tables_dir)))


def point_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points of gold: mean and count of values per vaccine and year."""
    return series_points(_gold(spark, tables_dir), "Immunization_Type", "YEAR", "VALUE")


def confidence_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart band of gold: 95% normal interval around each vaccine-year mean."""
    return series_band(_gold(spark, tables_dir), "Immunization_Type", "YEAR", "VALUE")


def year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rise or fall of mean coverage since each series' previous observed year."""
    points = series_points(_gold(spark, tables_dir), "Immunization_Type", "YEAR", "VALUE").where(F.col("n") > 0)
    return series_change(points, "Immunization_Type", "YEAR").select(
        "Immunization_Type", "YEAR", "mean_value", "change", "direction"
    )


def wide_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide bronze variant written as partitioned headerless CSV and read back."""
    lake, feed = _layers(spark, tables_dir, "indicator-wide")
    return build_wide_bronze(spark, feed, lake.path("bronze", "indicator_observations_wide"))


def label_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct label of positive-index lines and its partition slug."""
    labels = positive_index(_feed(spark, tables_dir)).select(F.col("indicator_display").alias("label"))
    labels = labels.where(F.col("label").isNotNull()).distinct()
    return labels.select("label", label_slug("label").alias("slug"))


def value_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct value text of positive-index lines and its integer reading."""
    texts = positive_index(_feed(spark, tables_dir)).select(F.col("numeric").alias("text"))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    return texts.select("text", to_int("text").alias("value"))


def row_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number every feed line 1..N in file-name then line order."""
    lines = _feed(spark, tables_dir).select("feed_file", "line_no")
    return number_rows(lines, ["feed_file", "line_no"], name="row_num")


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse exactly repeated lines within each file, with copy counts."""
    feed = _feed(spark, tables_dir)
    out = collapse_repeats(feed, ["feed_file", *RECORD_FIELDS], first_of="line_no", first_name="first_line")
    return out.select("feed_file", "first_line", *RECORD_FIELDS, "copies")


def _key_present() -> Column:
    return F.col("observation").isNotNull() & F.col("country").isNotNull() & F.col("year").isNotNull()


def latest_rows(feed: DataFrame) -> DataFrame:
    """Current indicator table: newest line per observation key.

    Keys with a NULL part form their own groups and are dropped after the
    aggregate, which gives the same rows as dropping their lines first and
    keeps the parsing after the input is spread.
    """
    keyed = keyed_lines(feed)
    newest = latest_per_key(
        keyed.select(*OBSERVATION_KEY, *NEWEST_ORDER, "value"), OBSERVATION_KEY, NEWEST_ORDER
    )
    return newest.where(_key_present()).select(*OBSERVATION_KEY, "value", "feed_file", "exported_at")


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest exported value of each observation across all delivered files."""
    return latest_rows(_feed(spark, tables_dir))


def revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation key: files, lines, distinct values, first and last value."""
    order = F.struct(*NEWEST_ORDER)
    keyed = brought_together(keyed_lines(_feed(spark, tables_dir)).drop("numeric"), OBSERVATION_KEY)
    # Distinct counts run over one row per file and value, not over every line.
    versions = keyed.groupBy(*OBSERVATION_KEY, "feed_file", "value").agg(
        F.count(F.lit(1)).alias("lines"), F.min(order).alias("_first"), F.max(order).alias("_last")
    )
    # Values are counted by rank: a second distinct count would repeat every row and shuffle it again.
    by_value = Window.partitionBy(*OBSERVATION_KEY).orderBy(F.col("value").asc_nulls_last())
    rank = F.when(F.col("value").isNotNull(), F.dense_rank().over(by_value)).cast("long")
    out = versions.withColumn("_rank", rank).groupBy(*OBSERVATION_KEY).agg(
        F.countDistinct("feed_file").alias("files"),
        F.sum("lines").alias("lines"),
        F.coalesce(F.max("_rank"), F.lit(0)).alias("distinct_values"),
        F.min_by("value", "_first").alias("first_value"),
        F.max_by("value", "_last").alias("last_value"),
    )
    out = out.where(_key_present())
    return out.withColumn("changed", ~F.col("first_value").eqNullSafe(F.col("last_value")))


def sex_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female means of each indicator by country and year, and the gap."""
    keyed = keyed_lines(_feed(spark, tables_dir))
    out = keyed.groupBy("observation", "country", "year").agg(
        F.avg(F.when(F.col("sex") == "male", F.col("value"))).alias("male_mean"),
        F.avg(F.when(F.col("sex") == "female", F.col("value"))).alias("female_mean"),
    )
    out = out.where(_key_present() & F.col("male_mean").isNotNull() & F.col("female_mean").isNotNull())
    return out.withColumn("gap", F.col("male_mean") - F.col("female_mean"))


def coverage_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator and country: lines, years with a value, first and last such year."""
    keyed = keyed_lines(_feed(spark, tables_dir))
    valued_year = F.when(F.col("value").isNotNull(), F.col("year"))
    out = keyed.groupBy("observation", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(valued_year).alias("years"),
        F.min(valued_year).alias("first_year"),
        F.max(valued_year).alias("last_year"),
    )
    return out.where(F.col("observation").isNotNull() & F.col("country").isNotNull())


def outlier_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values more than three sample deviations from their country-indicator mean.

    Statistics are an aggregate (one row per indicator and country, a set
    that does not grow with the feed) joined back,
    so no indicator-country group is gathered in one task.
    """
    keyed = keyed_lines(_feed(spark, tables_dir))
    stats = keyed.groupBy("observation", "country").agg(
        F.avg("value").alias("_vl_mean"), F.stddev_samp("value").alias("_vl_sd")
    )
    stats = stats.where(
        F.col("observation").isNotNull() & F.col("country").isNotNull() & F.col("_vl_sd").isNotNull() & (F.col("_vl_sd") > 0)
    )
    joined = keyed.join(stats, ["observation", "country"])
    z = (F.col("value") - F.col("_vl_mean")) / F.col("_vl_sd")
    return joined.withColumn("z", z).where(F.abs(F.col("z")) > 3).select(
        "feed_file", "line_no", "observation", "country", "value", "z"
    )


def value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each indicator's values."""
    keyed = keyed_lines(_feed(spark, tables_dir))
    pct = F.percentile_approx("value", [0.1, 0.5, 0.9], 10000)
    out = keyed.groupBy("observation").agg(F.count("value").alias("n"), pct.alias("_vl_p"))
    out = out.where(F.col("observation").isNotNull() & (F.col("n") > 0))
    return out.select(
        "observation", "n", *[F.col("_vl_p")[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])]
    )


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate countries and country-year-sex keys per indicator (HyperLogLog++)."""
    keyed = keyed_lines(_feed(spark, tables_dir))
    ok = _key_present()
    out = keyed.groupBy("observation").agg(
        F.approx_count_distinct(F.when(ok, F.col("country")), 0.01).alias("countries_approx"),
        F.approx_count_distinct(F.when(ok, F.struct("country", "year", "sex")), 0.01).alias("keys_approx"),
        F.count(F.when(ok, 1)).alias("_vl_lines"),
    )
    return out.where(F.col("_vl_lines") > 0).drop("_vl_lines")


def _file_times(feed: DataFrame) -> DataFrame:
    return feed.groupBy("feed_file").agg(
        F.min("exported_at").alias("exported_at"), F.min("arrived_at").alias("arrived_at")
    )


def _hours_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(3_600_000_000.0)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landing more than a day after export, and how many later exports overtook them."""
    return late_file_rows(_feed(spark, tables_dir))


def late_file_rows(feed: DataFrame) -> DataFrame:
    """Late files of a feed and how many later exports overtook each.

    A file overtakes a late one if it was exported later and arrived earlier.
    With files ranked from the newest export on, the later exports of a file
    are the first ranks, and those are made up of a few blocks whose lengths
    are powers of two.  Every file is listed once for each length, in order of
    block and arrival, so a place in that order tells how many files of a
    block arrived before.  No two files are compared with each other.
    """
    ranked = number_rows(
        _file_times(feed).where("exported_at is not null and arrived_at is not null"),
        [F.desc("exported_at"), "feed_file"],
        name="_vl_rank",
    )
    n_files = ranked.count()
    lengths = F.explode(F.sequence(F.lit(0), F.lit(max(0, n_files.bit_length() - 1))))
    listed = ranked.withColumn("_vl_bits", lengths).select(
        F.struct("_vl_bits", F.expr("shiftright(_vl_rank - 1, _vl_bits)").alias("block"), "arrived_at").alias("_vl_place")
    )
    later = ranked.groupBy("exported_at").agg((F.min("_vl_rank") - 1).alias("_vl_later"))
    late = ranked.withColumn("delay_hours", _hours_between("exported_at", "arrived_at")).where("delay_hours > 24")
    blocks = (
        late.join(later, "exported_at")
        .withColumn("_vl_bits", lengths)
        .withColumn("_vl_blocks", F.expr("shiftright(_vl_later, _vl_bits)"))
        .where("_vl_blocks % 2 = 1")
        .select(
            F.struct("feed_file", "_vl_bits", (F.col("_vl_blocks") - 1).alias("block")).alias("_vl_part"),
            F.struct("_vl_bits", (F.col("_vl_blocks") - 1).alias("block"), "arrived_at").alias("_vl_place"),
        )
    )
    # Listed ahead of a block are all files for each shorter length, and the blocks before it.
    ahead = F.expr(f"_vl_part._vl_bits * {n_files}L + shiftleft(_vl_part.block, _vl_part._vl_bits)")
    overtaken = (
        count_before(blocks, "_vl_part", "_vl_place", listed, "_vl_place", name="_vl_before")
        .groupBy("_vl_part.feed_file")
        .agg(F.sum(F.col("_vl_before") - ahead).alias("overtaken_by"))
    )
    return late.join(overtaken, "feed_file", "left").select(
        "feed_file", "exported_at", "arrived_at", "delay_hours", F.coalesce("overtaken_by", F.lit(0)).cast("long").alias("overtaken_by")
    )


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, tag record, repeats, missing and junk values, arrival delay."""
    feed = _feed(spark, tables_dir)
    idx = F.col("row_index")
    positive = idx > 0
    numeric_missing = F.col("numeric").isNull() | is_blank("numeric")
    numeric_junk = ~numeric_missing & parse_number("numeric").isNull()
    per_file = feed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(idx, F.col("line_no")).alias("_vl_first_index"),
        F.count(F.when(positive & numeric_missing, 1)).alias("missing_values"),
        F.count(F.when(positive & numeric_junk, 1)).alias("junk_values"),
        F.min("exported_at").alias("exported_at"),
        F.min("arrived_at").alias("arrived_at"),
    )
    distinct_lines = (
        collapse_repeats(feed, ["feed_file", *RECORD_FIELDS]).groupBy("feed_file").agg(F.count(F.lit(1)).alias("_vl_distinct"))
    )
    out = per_file.join(distinct_lines, "feed_file")
    return out.select(
        "feed_file",
        "lines",
        F.coalesce(F.col("_vl_first_index") == 0, F.lit(False)).alias("has_tag"),
        (F.col("lines") - F.col("_vl_distinct")).alias("repeated"),
        "missing_values",
        "junk_values",
        _hours_between("exported_at", "arrived_at").alias("delay_hours"),
    )


PROFILED_FIELDS = ["indicator_display", "indicator_url", "year_display", "country_display", "sex_display", "numeric", "low", "high"]


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text field of positive-index lines: NULLs, blanks, distinct values, numbers, longest value."""
    lines = positive_index(_feed(spark, tables_dir))
    pairs = ", ".join(f"'{c}', `{c}`" for c in PROFILED_FIELDS)
    long = lines.selectExpr(f"stack({len(PROFILED_FIELDS)}, {pairs}) as (column_name, v)")
    return long.groupBy("column_name").agg(
        F.count(F.when(F.col("v").isNull(), 1)).alias("nulls"),
        F.count(F.when(is_blank("v"), 1)).alias("blanks"),
        F.countDistinct("v").alias("distinct_values"),
        F.count(parse_number("v")).alias("numbers"),
        F.max(F.length("v")).alias("max_length"),
    )


def _label_lines(feed: DataFrame) -> DataFrame:
    """Line count per distinct non-NULL label of positive-index lines."""
    labels = positive_index(feed).where(F.col("indicator_display").isNotNull())
    return labels.groupBy(F.col("indicator_display").alias("label")).agg(F.count(F.lit(1)).alias("lines"))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of labels grouped by normal form, with the most used spelling.

    Lines are first counted per distinct label (combined map-side); the
    normal form, a pandas UDF, then runs on distinct labels only.
    """
    labels = _label_lines(_feed(spark, tables_dir)).withColumn("norm_label", normal_label("label"))
    w = Window.partitionBy("norm_label").orderBy(F.col("lines").desc(), F.col("label").asc())
    canonical = F.first("label").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return labels.select("label", "norm_label", "lines", canonical.alias("canonical"))


def country_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all indicators that have a numeric value, per country and year."""
    return completeness_rows(_feed(spark, tables_dir))


def completeness_rows(feed: DataFrame) -> DataFrame:
    """Completeness of a feed; spelling variants of a label are one indicator.

    Every country has a row for every year that occurs in the feed.  Lines
    are first reduced to one row per label, country and year.
    """
    lines = (
        positive_index(feed)
        .select(
            F.col("indicator_display").alias("label"),
            F.upper(trim_space("country_display")).alias("country"),
            to_int("year_display").alias("year"),
            parse_number("numeric").isNotNull().alias("has_value"),
        )
        .where("label is not null and country is not null and year is not null")
        .groupBy("label", "country", "year")
        .agg(F.max("has_value").alias("has_value"))
        .persist()
    )
    labels = lines.select("label").distinct().withColumn("indicator", normal_label("label"))
    indicators = labels.agg(F.countDistinct("indicator")).first()[0]
    years = lines.agg(F.collect_set("year")).first()[0]
    reported = (
        lines.where("has_value")
        .join(labels, "label")
        .groupBy("country", "year")
        .agg(F.countDistinct("indicator").alias("reported"))
    )
    every_year = F.explode(F.array(*map(F.lit, years)).cast("array<int>"))
    grid = lines.select("country").distinct().select("country", every_year.alias("year"))
    out = grid.join(reported, ["country", "year"], "left").select(
        "country", "year", F.coalesce("reported", F.lit(0).cast("long")).alias("reported"), F.lit(indicators).cast("long").alias("indicators")
    )
    return out.withColumn("share", F.col("reported") / F.col("indicators"))


def slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs produced by two or more distinct labels, which silver merges."""
    labels = _label_lines(_feed(spark, tables_dir)).withColumn("slug", label_slug("label"))
    out = labels.groupBy("slug").agg(
        F.sort_array(F.collect_list("label")).alias("labels"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("_vl_n")
    )
    return out.where(F.col("_vl_n") >= 2).select("slug", "labels", "lines")


def validation_status(feed: DataFrame) -> DataFrame:
    """One status per line: the first failing rule, else ``valid``."""
    idx = F.col("row_index")
    year = to_int("year_display")
    value, low, high = parse_number("numeric"), parse_number("low"), parse_number("high")
    numeric_present = F.col("numeric").isNotNull() & ~is_blank("numeric")
    status = (
        F.when(idx == 0, "tag")
        .when(idx.isNull() | (idx < 0), "bad_index")
        .when(F.col("indicator_display").isNull() | is_blank("indicator_display"), "missing_label")
        .when(year.isNull() | (year < 1900) | (year > 2100), "bad_year")
        .when(numeric_present & value.isNull(), "bad_value")
        .when(low.isNotNull() & high.isNotNull() & (low > high), "band_reversed")
        .when(value.isNotNull() & low.isNotNull() & high.isNotNull() & ((value < low) | (value > high)), "outside_band")
        .otherwise("valid")
    )
    return feed.withColumn("status", status)


def validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every feed line into a clean dataset and a quarantine."""
    lake, feed = _layers(spark, tables_dir, "indicator-validation")
    routed = write_routed(validation_status(feed), lake.path("silver", "indicator_checked"))
    return routed.select("feed_file", "line_no", "status")


# --- yearly vaccine series per country --------------------------------------


def country_year_wide_rows(feed: DataFrame) -> DataFrame:
    """Mean VALUE of each vaccine series per country and year, 2010-2018."""
    lo, hi = GOLD_YEARS
    lines = positive_index(feed).select(
        label_slug("indicator_display").alias("observation"),
        F.upper(trim_space("country_display")).alias("country"),
        to_int("year_display").alias("year"),
        to_int("numeric").alias("VALUE"),
    )
    lines = lines.where(
        F.col("observation").isin(list(GOLD_SERIES)) & F.col("country").isNotNull() & F.col("year").between(lo, hi)
    )
    aggs = [
        F.avg(F.when(F.col("observation") == key, F.col("VALUE"))).cast("double").alias(label)
        for key, label in GOLD_SERIES.items()
    ]
    return lines.groupBy("country", "year").agg(*aggs).select("country", "year", "BCG", "HepB", "DTaP")


def country_year_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BCG, HepB and DTaP side by side per country and year, 2010-2018."""
    return country_year_wide_rows(_feed(spark, tables_dir))


def yearly_points(feed: DataFrame) -> DataFrame:
    """Long form of the wide table: (country, Immunization_Type, year, mean_value), non-NULL means."""
    wide = country_year_wide_rows(feed)
    labels = list(GOLD_SERIES.values())
    pairs = ", ".join(f"'{c}', `{c}`" for c in labels)
    long = wide.selectExpr("country", "year", f"stack({len(labels)}, {pairs}) as (Immunization_Type, mean_value)")
    return long.where(F.col("mean_value").isNotNull())


def dropout_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BCG-to-DTP3 dropout per country and year."""
    wide = country_year_wide_rows(_feed(spark, tables_dir)).where(F.col("BCG").isNotNull() & F.col("DTaP").isNotNull())
    dropout = F.when(F.col("BCG") != 0, (F.col("BCG") - F.col("DTaP")) / F.col("BCG"))
    return wide.select("country", "year", "BCG", "DTaP", dropout.alias("dropout"))


def coverage_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank countries by mean coverage of each vaccine in each year.

    The window runs over yearly means (countries per year and vaccine), a
    set bounded by the number of countries, not by the feed.
    """
    points = yearly_points(_feed(spark, tables_dir))
    group = Window.partitionBy("year", "Immunization_Type")
    return points.select(
        "year",
        "Immunization_Type",
        "country",
        "mean_value",
        F.rank().over(group.orderBy(F.col("mean_value").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(group).cast("int").alias("countries"),
    )


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-year trailing average of each country's yearly vaccine means."""
    points = yearly_points(_feed(spark, tables_dir))
    w = Window.partitionBy("country", "Immunization_Type").orderBy("year").rangeBetween(-2, 0)
    return points.select(
        "country",
        "Immunization_Type",
        "year",
        "mean_value",
        F.avg("mean_value").over(w).alias("avg3"),
        F.count(F.lit(1)).over(w).cast("int").alias("points"),
    )


def trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares yearly slope of each country's vaccine means, 2010-2018."""
    points = yearly_points(_feed(spark, tables_dir))
    out = points.groupBy("country", "Immunization_Type").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.regr_slope("mean_value", F.col("year").cast("double")).alias("slope"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    slope = F.when(F.col("n_years") >= 2, F.col("slope"))
    return out.select("country", "Immunization_Type", "n_years", slope.alias("slope"), "first_year", "last_year")


def missing_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years 2010-2018 without a reported value, per country and vaccine series.

    Candidate years come from exploding a fixed year list per (country,
    series) pair, and reported years are removed by an anti-join on the full
    key; no pair of tables is crossed.
    """
    lo, hi = GOLD_YEARS
    lines = positive_index(_feed(spark, tables_dir)).select(
        label_slug("indicator_display").alias("observation"),
        F.upper(trim_space("country_display")).alias("country"),
        to_int("year_display").alias("year"),
        to_int("numeric").alias("VALUE"),
    )
    lines = lines.where(F.col("observation").isin(list(GOLD_SERIES)) & F.col("country").isNotNull())
    lines = lines.withColumn("Immunization_Type", _series_label(F.col("observation"), GOLD_SERIES))
    pairs = lines.select("country", "Immunization_Type").distinct()
    grid = pairs.withColumn("year", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    reported = lines.where(F.col("VALUE").isNotNull() & F.col("year").between(lo, hi)).select(
        "country", "Immunization_Type", "year"
    ).distinct()
    return grid.join(reported, ["country", "Immunization_Type", "year"], "left_anti")


def merge_files_in_arrival_order(
    spark: SparkSession, feed: DataFrame, root: str, merges: int = 8, stop_after: int | None = None
) -> DataFrame:
    """Keep a stored current indicator table up to date, file by file, in arrival order.

    Files not yet merged (an anti-join against the merged-file list) are
    ranked by (arrived_at, feed_file) and grouped into ``merges`` consecutive
    batches.  Their keyed lines are parsed once and landed partitioned by
    batch number, so each merge reads only its own batch.  A merge keeps,
    per observation key, the line greatest in (exported_at, feed_file,
    line_no) among the stored row and the batch, so a late file with older
    exports changes nothing; because that rule is a maximum, merging a batch
    of files at once equals merging them one by one.  The merged-file list
    is written before the version is committed, under an id that the commit
    repeats, and a list without a commit does not count.  So after a stop no
    file is applied twice or skipped.
    File names never pass through the driver.
    """
    table = VersionedTable(spark, root)
    merged_path = f"{root}/_merged_files"
    entries = table.commits()
    files = _file_times(feed).select("feed_file", "arrived_at")
    if entries and path_exists(spark, merged_path):
        committed = spark.createDataFrame([(entry["label"],) for entry in entries], "merge_id string")
        done = spark.read.parquet(merged_path).join(committed, "merge_id", "left_semi")
        files = files.join(done.select("feed_file"), "feed_file", "left_anti")
    ranked = number_rows(files, ["arrived_at", "feed_file"], name="arrival_rank")
    pending = ranked.count()
    keyed = keyed_lines(feed).select(*OBSERVATION_KEY, "value", "feed_file", "exported_at", "line_no")
    schema = keyed.schema
    if pending:
        per = -(-pending // max(1, merges))
        batches = ranked.select("feed_file", ((F.col("arrival_rank") - 1) / per).cast("int").alias("merge_no"))
        staged = f"{root}/_batches-{uuid.uuid4().hex[:8]}"
        write_dataset(keyed.join(batches, "feed_file"), staged, partition_by=["merge_no"])
        lines = spark.read.parquet(staged)
        count = 0
        for k in range(-(-pending // per)):
            if stop_after is not None and count >= stop_after:
                break
            merge_id = uuid.uuid4().hex
            batch_files = batches.where(F.col("merge_no") == k).select("feed_file", F.lit(merge_id).alias("merge_id"))
            batch_files.write.mode("append").parquet(merged_path)
            batch = lines.where(F.col("merge_no") == k).drop("merge_no")
            stored = table.current(schema)
            table.commit(latest_per_key(stored.unionByName(batch), OBSERVATION_KEY, NEWEST_ORDER), merge_id)
            count += 1
    current = table.current(schema).where(
        F.col("observation").isNotNull() & F.col("country").isNotNull() & F.col("year").isNotNull()
    )
    return current.select(*OBSERVATION_KEY, "value", "feed_file", "exported_at")


def current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current indicator table built by merging landed files in arrival order."""
    return merge_files_in_arrival_order(
        spark, _feed(spark, tables_dir), new_workspace(spark, "indicator-current"), merges=4
    )


def gold_by_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold built the step-by-step way: three partition reads, tags, union, year filter.

    Gives the same rows as ``build_gold``; Catalyst still prunes each read to
    its partition and pushes the year range into every union branch.
    """
    _, silver = _silver_in_workspace(spark, tables_dir, "gold-union")
    parts = [
        read_partition(spark, silver, "OBSERVATION", key, schema=SILVER_SCHEMA).withColumn(
            "Immunization_Type", F.lit(label)
        )
        for key, label in GOLD_SERIES.items()
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.union(part)
    lo, hi = GOLD_YEARS
    return combined.where((F.col("YEAR") >= lo) & (F.col("YEAR") <= hi))


# ---------------------------------------------------------------------------
# DuckDB check queries over the landed tables (views named as the tables).

_KEYED_SQL = f"""
  SELECT feed_file, line_no, exported_at,
         {q.slug('indicator_display')} AS observation,
         {q.country('country_display')} AS country,
         {q.to_int('year_display')} AS year,
         {q.sex('sex_display')} AS sex,
         {q.number('numeric')} AS value
  FROM indicator_feed WHERE row_index > 0"""

BRONZE_SQL = "SELECT * FROM indicator_feed"

LABEL_SLUG_SQL = f"""
SELECT label, {q.slug('label')} AS slug
FROM (SELECT DISTINCT indicator_display AS label FROM indicator_feed
      WHERE row_index > 0 AND indicator_display IS NOT NULL)"""

VALUE_CAST_SQL = f"""
SELECT text, {q.to_int('text')} AS value
FROM (SELECT DISTINCT numeric AS text FROM indicator_feed WHERE row_index > 0 AND numeric IS NOT NULL)"""

SILVER_SQL = f"""
SELECT nullif({q.slug('indicator_display')}, '') AS OBSERVATION,
       {q.to_int('year_display')} AS YEAR, {q.to_int('numeric')} AS VALUE
FROM indicator_feed WHERE row_index > 0"""

GOLD_SQL = f"""
SELECT YEAR, VALUE, CASE OBSERVATION
  WHEN 'BCG_immunization_coverage_among_1_year_olds_' THEN 'BCG'
  WHEN 'Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_' THEN 'HepB'
  WHEN 'Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_' THEN 'DTaP' END
  AS Immunization_Type
FROM ({SILVER_SQL}) s
WHERE OBSERVATION IN ('BCG_immunization_coverage_among_1_year_olds_',
  'Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_',
  'Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_')
  AND YEAR BETWEEN 2010 AND 2018"""

SERIES_SORTED_SQL = f"""
SELECT YEAR, VALUE FROM ({SILVER_SQL}) s
WHERE OBSERVATION = 'BCG_immunization_coverage_among_1_year_olds_'"""

GOLD_SORTED_SQL = f"""
SELECT YEAR, VALUE, CASE OBSERVATION
  WHEN 'BCG_immunization_coverage_among_1_year_olds_' THEN 'BCG'
  WHEN 'Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_' THEN 'HepB'
  ELSE 'DTaP' END AS Immunization_Type
FROM ({SILVER_SQL}) s
WHERE OBSERVATION IN ('BCG_immunization_coverage_among_1_year_olds_',
  'Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_',
  'Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_')"""

POINT_MEAN_SQL = f"""
SELECT Immunization_Type, YEAR, avg(VALUE)::DOUBLE AS mean_value, count(VALUE) AS n
FROM ({GOLD_SQL}) g GROUP BY 1, 2"""

CONFIDENCE_BAND_SQL = f"""
SELECT Immunization_Type, YEAR, avg(VALUE)::DOUBLE AS mean_value, count(VALUE) AS n,
  CASE WHEN count(VALUE) >= 2 THEN avg(VALUE) - 1.96 * stddev_samp(VALUE) / sqrt(count(VALUE)) END AS band_low,
  CASE WHEN count(VALUE) >= 2 THEN avg(VALUE) + 1.96 * stddev_samp(VALUE) / sqrt(count(VALUE)) END AS band_high
FROM ({GOLD_SQL}) g GROUP BY 1, 2"""

YEAR_CHANGE_SQL = f"""
SELECT Immunization_Type, YEAR, mean_value, change,
  CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
FROM (SELECT *, mean_value - lag(mean_value) OVER (PARTITION BY Immunization_Type ORDER BY YEAR) AS change
      FROM ({POINT_MEAN_SQL}) p WHERE n > 0) c"""

WIDE_BRONZE_SQL = """
SELECT nullif(trim(indicator_url), '') AS _c0, nullif(trim(year_display), '') AS _c1,
       nullif(trim(country_display), '') AS _c2, nullif(trim(sex_display), '') AS _c3,
       nullif(trim(numeric), '') AS _c4, nullif(trim(low), '') AS _c5, nullif(trim(high), '') AS _c6,
       nullif(indicator_display, '') AS OBSERVATION
FROM (SELECT *, min(line_no) OVER (PARTITION BY feed_file) AS first_line FROM indicator_feed) f
WHERE line_no > first_line"""

ROW_NUMBERING_SQL = """
SELECT feed_file, line_no, row_number() OVER (ORDER BY feed_file COLLATE "C", line_no) AS row_num
FROM indicator_feed"""

EXACT_DEDUP_SQL = """
SELECT feed_file, min(line_no) AS first_line, row_index, indicator_display, indicator_url, year_display,
       country_display, sex_display, numeric, low, high, count(*) AS copies
FROM indicator_feed
GROUP BY feed_file, row_index, indicator_display, indicator_url, year_display, country_display, sex_display,
         numeric, low, high"""

LATEST_OBSERVATION_SQL = f"""
SELECT observation, country, year, sex, value, feed_file, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY observation, country, year, sex
                                   ORDER BY exported_at DESC, feed_file COLLATE "C" DESC, line_no DESC) AS rn
      FROM ({_KEYED_SQL}) k
      WHERE observation IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL) r
WHERE rn = 1"""

REVISION_LOG_SQL = f"""
SELECT observation, country, year, sex, count(DISTINCT feed_file) AS files, count(*) AS lines,
       count(DISTINCT value) AS distinct_values, any_value(fv) AS first_value, any_value(lv) AS last_value,
       any_value(fv) IS DISTINCT FROM any_value(lv) AS changed
FROM (SELECT *, first_value(value) OVER (PARTITION BY observation, country, year, sex
                                         ORDER BY exported_at, feed_file, line_no) AS fv,
                first_value(value) OVER (PARTITION BY observation, country, year, sex
                                         ORDER BY exported_at DESC, feed_file DESC, line_no DESC) AS lv
      FROM ({_KEYED_SQL}) k
      WHERE observation IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL) w
GROUP BY 1, 2, 3, 4"""

SEX_GAP_SQL = f"""
SELECT observation, country, year, male_mean, female_mean, male_mean - female_mean AS gap
FROM (SELECT observation, country, year,
             avg(CASE WHEN sex = 'male' THEN value END) AS male_mean,
             avg(CASE WHEN sex = 'female' THEN value END) AS female_mean
      FROM ({_KEYED_SQL}) k
      WHERE observation IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
      GROUP BY 1, 2, 3) g
WHERE male_mean IS NOT NULL AND female_mean IS NOT NULL"""

COVERAGE_MATRIX_SQL = f"""
SELECT observation, country, count(*) AS lines,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN year END) AS years,
       min(CASE WHEN value IS NOT NULL THEN year END) AS first_year,
       max(CASE WHEN value IS NOT NULL THEN year END) AS last_year
FROM ({_KEYED_SQL}) k
WHERE observation IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2"""

OUTLIER_VALUES_SQL = f"""
SELECT feed_file, line_no, observation, country, value, z
FROM (SELECT *, (value - avg(value) OVER w) / stddev_samp(value) OVER w AS z,
             stddev_samp(value) OVER w AS sd
      FROM ({_KEYED_SQL}) k
      WHERE observation IS NOT NULL AND country IS NOT NULL AND value IS NOT NULL
      WINDOW w AS (PARTITION BY observation, country)) s
WHERE sd > 0 AND abs(z) > 3"""

_WIDE_CORE_SQL = f"""
  SELECT country, year,
    avg(CASE WHEN observation = 'BCG_immunization_coverage_among_1_year_olds_' THEN v END)::DOUBLE AS BCG,
    avg(CASE WHEN observation = 'Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_' THEN v END)::DOUBLE AS HepB,
    avg(CASE WHEN observation = 'Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_'
             THEN v END)::DOUBLE AS DTaP
  FROM (SELECT {q.slug('indicator_display')} AS observation, {q.country('country_display')} AS country,
               {q.to_int('year_display')} AS year, {q.to_int('numeric')} AS v
        FROM indicator_feed WHERE row_index > 0) l
  WHERE observation IN ('BCG_immunization_coverage_among_1_year_olds_',
    'Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_',
    'Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_')
    AND country IS NOT NULL AND year BETWEEN 2010 AND 2018
  GROUP BY country, year"""

COUNTRY_YEAR_WIDE_SQL = f"SELECT country, year, BCG, HepB, DTaP FROM ({_WIDE_CORE_SQL}) w"

DROPOUT_RATE_SQL = f"""
SELECT country, year, BCG, DTaP, CASE WHEN BCG <> 0 THEN (BCG - DTaP) / BCG END AS dropout
FROM ({_WIDE_CORE_SQL}) w WHERE BCG IS NOT NULL AND DTaP IS NOT NULL"""

_POINTS_SQL = f"""
  SELECT country, year, 'BCG' AS Immunization_Type, BCG AS mean_value FROM ({_WIDE_CORE_SQL}) w WHERE BCG IS NOT NULL
  UNION ALL SELECT country, year, 'HepB', HepB FROM ({_WIDE_CORE_SQL}) w WHERE HepB IS NOT NULL
  UNION ALL SELECT country, year, 'DTaP', DTaP FROM ({_WIDE_CORE_SQL}) w WHERE DTaP IS NOT NULL"""

COVERAGE_RANK_SQL = f"""
SELECT year, Immunization_Type, country, mean_value,
       CAST(rank() OVER (PARTITION BY year, Immunization_Type ORDER BY mean_value DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY year, Immunization_Type) AS INTEGER) AS countries
FROM ({_POINTS_SQL}) p"""

MOVING_AVERAGE_SQL = f"""
SELECT country, Immunization_Type, year, mean_value,
       avg(mean_value) OVER w AS avg3, CAST(count(*) OVER w AS INTEGER) AS points
FROM ({_POINTS_SQL}) p
WINDOW w AS (PARTITION BY country, Immunization_Type ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

TREND_SLOPE_SQL = f"""
SELECT country, Immunization_Type, CAST(count(*) AS INTEGER) AS n_years,
       CASE WHEN count(*) >= 2 THEN regr_slope(mean_value, year) END AS slope,
       min(year) AS first_year, max(year) AS last_year
FROM ({_POINTS_SQL}) p GROUP BY 1, 2"""

MISSING_YEARS_SQL = f"""
WITH lines AS (
  SELECT {q.country('country_display')} AS country,
         CASE {q.slug('indicator_display')}
           WHEN 'BCG_immunization_coverage_among_1_year_olds_' THEN 'BCG'
           WHEN 'Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_' THEN 'HepB'
           WHEN 'Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_' THEN 'DTaP'
         END AS Immunization_Type,
         {q.to_int('year_display')} AS year, {q.to_int('numeric')} AS v
  FROM indicator_feed WHERE row_index > 0),
pairs AS (SELECT DISTINCT country, Immunization_Type FROM lines
          WHERE Immunization_Type IS NOT NULL AND country IS NOT NULL)
SELECT p.country, p.Immunization_Type, CAST(y.year AS INTEGER) AS year
FROM pairs p, range(2010, 2019) AS y(year)
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.country = p.country AND l.Immunization_Type = p.Immunization_Type
                  AND l.year = y.year AND l.v IS NOT NULL)"""

LATE_FILES_SQL = """
WITH f AS (SELECT feed_file, min(exported_at) AS exported_at, min(arrived_at) AS arrived_at
           FROM indicator_feed GROUP BY feed_file)
SELECT a.feed_file, a.exported_at, a.arrived_at,
       date_diff('microsecond', a.exported_at, a.arrived_at) / 3600000000.0 AS delay_hours,
       (SELECT count(*) FROM f b WHERE b.feed_file <> a.feed_file AND b.exported_at > a.exported_at
                                 AND b.arrived_at < a.arrived_at) AS overtaken_by
FROM f a WHERE date_diff('microsecond', a.exported_at, a.arrived_at) > 24 * 3600000000"""

FILE_PROFILE_SQL = f"""
WITH d AS (SELECT feed_file, count(*) AS n FROM (SELECT DISTINCT feed_file, row_index, indicator_display,
             indicator_url, year_display, country_display, sex_display, numeric, low, high FROM indicator_feed) x
           GROUP BY feed_file)
SELECT f.feed_file, count(*) AS lines,
       coalesce(any_value(first_index) = 0, false) AS has_tag,
       count(*) - any_value(d.n) AS repeated,
       count(*) FILTER (WHERE row_index > 0 AND (numeric IS NULL OR {q.trim_ws('numeric')} = '')) AS missing_values,
       count(*) FILTER (WHERE row_index > 0 AND numeric IS NOT NULL AND {q.trim_ws('numeric')} <> ''
                        AND {q.number('numeric')} IS NULL) AS junk_values,
       date_diff('microsecond', min(exported_at), min(arrived_at)) / 3600000000.0 AS delay_hours
FROM (SELECT *, first_value(row_index) OVER (PARTITION BY feed_file ORDER BY line_no) AS first_index
      FROM indicator_feed) f JOIN d USING (feed_file) GROUP BY f.feed_file"""

_COLUMN_PROFILE_PART = """
SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {trim} = '') AS blanks,
       count(DISTINCT {c}) AS distinct_values, count({num}) AS numbers,
       CAST(max(length({c})) AS INTEGER) AS max_length
FROM indicator_feed WHERE row_index > 0"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _COLUMN_PROFILE_PART.format(c=c, trim=q.trim_ws(c), num=q.number(c)) for c in PROFILED_FIELDS
)

SLUG_COLLISION_SQL = f"""
SELECT slug, list_sort(list(label)) AS labels, sum(lines)::BIGINT AS lines
FROM (SELECT indicator_display AS label, {q.slug('indicator_display')} AS slug, count(*) AS lines
      FROM indicator_feed WHERE row_index > 0 AND indicator_display IS NOT NULL GROUP BY 1, 2) l
GROUP BY slug HAVING count(*) >= 2"""

VALIDATION_SQL = f"""
SELECT feed_file, line_no, CASE
  WHEN row_index = 0 THEN 'tag'
  WHEN row_index IS NULL OR row_index < 0 THEN 'bad_index'
  WHEN indicator_display IS NULL OR {q.trim_ws('indicator_display')} = '' THEN 'missing_label'
  WHEN {q.to_int('year_display')} IS NULL OR {q.to_int('year_display')} NOT BETWEEN 1900 AND 2100 THEN 'bad_year'
  WHEN numeric IS NOT NULL AND {q.trim_ws('numeric')} <> '' AND {q.number('numeric')} IS NULL THEN 'bad_value'
  WHEN {q.number('low')} > {q.number('high')} THEN 'band_reversed'
  WHEN {q.number('low')} IS NOT NULL AND {q.number('high')} IS NOT NULL
       AND ({q.number('numeric')} < {q.number('low')} OR {q.number('numeric')} > {q.number('high')}) THEN 'outside_band'
  ELSE 'valid' END AS status
FROM indicator_feed"""
