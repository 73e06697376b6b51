"""Which child-health indicators move together over countries and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions import lower_trimmed_or_null, normal_label, parse_number, to_int, trim_space
from vitalake.operators import latest_per_key
from vitalake.plans.indicator import NEWEST_ORDER, positive_index
from vitalake.session import read_table


def current_values(feed: DataFrame) -> DataFrame:
    """Newest value of each indicator, country, year and sex; spelling variants of a label are one indicator.

    Each distinct label is put into its normal form once.  Lines are reduced
    to the newest of each spelling before that, so the join that names the
    indicator sees few rows.
    """
    place = ["country", "year", "sex"]
    lines = positive_index(feed).select(
        F.col("indicator_display").alias("label"),
        F.upper(trim_space("country_display")).alias("country"),
        to_int("year_display").alias("year"),
        lower_trimmed_or_null("sex_display").alias("sex"),
        *NEWEST_ORDER,
        parse_number("numeric").alias("value"),
    )
    spelled = latest_per_key(lines, ["label", *place], NEWEST_ORDER).where("label is not null and country is not null and year is not null")
    names = positive_index(feed).select(F.col("indicator_display").alias("label")).where("label is not null").distinct()
    named = spelled.join(names.withColumn("indicator", normal_label("label")), "label").drop("label")
    return latest_per_key(named, ["indicator", *place], NEWEST_ORDER).select("indicator", *place, "value")


def pair_correlation_rows(values: DataFrame) -> DataFrame:
    """Pearson correlation of every two indicators over the places where both have a value.

    ``values`` has indicator, country, year, sex and value, one row for each
    key.  A place holds at most one row per indicator, so pairs grow with the
    places, not with their square.  Spark merges the centred sums of partial
    results, so large values lose no precision.  ``r`` is NULL where the
    values of one side are all equal.
    """
    # Structs are equal also where both have no sex.
    known = values.where("value is not null").select("indicator", F.struct("country", "year", "sex").alias("place"), "value")
    one = known.select(F.col("indicator").alias("indicator_a"), "place", F.col("value").alias("a"))
    other = known.select(F.col("indicator").alias("indicator_b"), "place", F.col("value").alias("b"))
    pairs = one.join(other, "place").where("indicator_a < indicator_b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    share = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    r = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share)), 6)
    return pairs.groupBy("indicator_a", "indicator_b").agg(F.count(F.lit(1)).alias("n"), F.when(varies, r).alias("r"))


def pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of all pairs of indicators in the feed."""
    return pair_correlation_rows(current_values(read_table(spark, tables_dir, "indicator_feed")))
