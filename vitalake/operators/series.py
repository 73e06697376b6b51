"""Yearly series: chart points, confidence bands, changes; leading-row skips.

A line chart of value against year, one line per series, shows a mean per
(series, year) and a band around it.  These operators compute that content
as tables.  Their windows run over aggregated points (series x years), whose
size does not grow with the number of input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.ordering import number_rows

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.96


def series_points(df: DataFrame, series: str, x: str, y: str) -> DataFrame:
    """Mean and count of non-NULL ``y`` per (series, x); mean NULL when none."""
    return df.groupBy(series, x).agg(
        F.avg(y).cast("double").alias("mean_value"), F.count(y).alias("n")
    )


def series_band(df: DataFrame, series: str, x: str, y: str, z: float = Z_95) -> DataFrame:
    """Points plus a normal interval mean +- z * s / sqrt(n); NULL when n < 2."""
    agg = df.groupBy(series, x).agg(
        F.avg(y).cast("double").alias("mean_value"),
        F.count(y).alias("n"),
        F.stddev_samp(y).alias("_vl_sd"),
    )
    half = F.lit(z) * F.col("_vl_sd") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return agg.select(
        series,
        x,
        "mean_value",
        "n",
        F.when(ok, F.col("mean_value") - half).alias("band_low"),
        F.when(ok, F.col("mean_value") + half).alias("band_high"),
    )


def series_change(points: DataFrame, series: str, x: str, value: str = "mean_value") -> DataFrame:
    """Change since the series' previous observed point and its direction.

    Missing x values are skipped, not filled.  ``direction`` is up, down or
    flat; NULL at a series' first point.
    """
    w = Window.partitionBy(series).orderBy(x)
    change = F.col(value) - F.lag(value).over(w)
    out = points.withColumn("change", change.cast("double"))
    direction = (
        F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").when(F.col("change") == 0, "flat")
    )
    return out.withColumn("direction", direction)


def skip_leading_rows(df: DataFrame, file_col: str, position_col: str, n: int = 1) -> DataFrame:
    """Drop the ``n`` lines with the smallest positions in each file.

    For one line, the per-file minimum is an aggregate (combined map-side,
    one row per file) joined back.  For more,
    rows are numbered globally in (file, position) order and each file's
    first number is subtracted, which never puts a whole file in one task.
    """
    if n <= 0:
        return df
    if n == 1:
        firsts = df.groupBy(file_col).agg(F.min(position_col).alias("_vl_first"))
        joined = df.join(firsts, file_col)
        return joined.where(F.col(position_col) > F.col("_vl_first")).drop("_vl_first")
    numbered = number_rows(df, [file_col, position_col], name="_vl_row")
    starts = numbered.groupBy(file_col).agg(F.min("_vl_row").alias("_vl_first"))
    joined = numbered.join(starts, file_col)
    return joined.where(F.col("_vl_row") - F.col("_vl_first") >= n).drop("_vl_row", "_vl_first")
