"""Collapse exact repeats into one row with a copy count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.session import brought_together


def collapse_repeats(
    df: DataFrame,
    fields: Sequence[str],
    first_of: str | None = None,
    first_name: str = "first_line",
    copies_name: str = "copies",
) -> DataFrame:
    """One row per group of rows equal in ``fields`` (NULL equals NULL).

    Adds ``copies`` (group size) and, when ``first_of`` is given, the smallest
    value of that column in the group.  Equal rows meet in one task, which
    holds one row for all of them.
    """
    aggs = [F.count(F.lit(1)).alias(copies_name)]
    if first_of is not None:
        aggs.insert(0, F.min(first_of).alias(first_name))
    return brought_together(df, fields).groupBy(*fields).agg(*aggs)
