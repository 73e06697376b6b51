"""Physical plans: pruning, pushdown, no Python in cleaning, no single-partition data paths."""

import os

from pyspark.sql import functions as F

from vitalake.operators import number_rows, with_neighbors
from vitalake.plans import indicator
from vitalake.sources.lake import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _while_reading(df) -> list[str]:
    """For each scan of a file, the steps that run in its tasks, before rows are shuffled."""
    return [branch.rpartition("Exchange")[2] for branch in _plan(df).split("FileScan")[:-1]]


def _silver(spark, small_tables, workdir):
    lake = Lake.under(workdir)
    feed = spark.read.parquet(os.path.join(small_tables, "indicator_feed.parquet"))
    indicator.land_bronze(feed, lake.path("bronze", "obs"))
    indicator.build_silver(spark, lake.path("bronze", "obs"), lake.path("silver", "obs"))
    return lake.path("silver", "obs")


def test_gold_prunes_partitions_and_pushes_year_range(spark, small_tables, workdir):
    silver = indicator.read_silver(spark, _silver(spark, small_tables, workdir))
    plan = _plan(indicator.gold_rows(silver))
    assert "PartitionFilters: [OBSERVATION" in plan and " IN (BCG_immunization" in plan
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "GreaterThanOrEqual(YEAR,2010)" in pushed and "LessThanOrEqual(YEAR,2018)" in pushed


def test_union_gold_prunes_each_branch(spark, small_tables, workdir):
    silver_path = _silver(spark, small_tables, workdir)
    from vitalake.sources import read_partition

    part = read_partition(spark, silver_path, "OBSERVATION", next(iter(indicator.GOLD_SERIES)), schema=indicator.SILVER_SCHEMA)
    plan = _plan(part.where(F.col("YEAR") >= 2010))
    assert "PartitionFilters: [isnotnull(OBSERVATION" in plan or "PartitionFilters: [(OBSERVATION" in plan
    assert "GreaterThanOrEqual(YEAR,2010)" in plan


def test_cleaning_runs_without_python(spark, small_tables):
    feed = spark.read.parquet(os.path.join(small_tables, "indicator_feed.parquet"))
    for df in (indicator.silver_rows(feed), indicator.keyed_lines(feed), indicator.validation_status(feed)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "WholeStageCodegen" in df._jdf.queryExecution().executedPlan().toString() or "*(" in plan


def test_silver_scan_reads_only_needed_columns(spark, small_tables):
    feed = spark.read.parquet(os.path.join(small_tables, "indicator_feed.parquet"))
    plan = _plan(indicator.silver_rows(feed))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "indicator_url" not in schema and "country_display" not in schema and "numeric" in schema


def test_row_numbers_and_neighbours_never_use_a_single_partition(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"))
    for out in (number_rows(df, ["k", "t"]), with_neighbors(df, ["k"], ["t"], ["t"], following=True)):
        lines = _plan(out).split("\n")
        # The only single-partition exchange gathers the per-partition counts
        # (one row per partition) that become row-number offsets.
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "HashAggregate(keys=[_groupingexpression" in lines[i + 1]


def test_size_checked_broadcast_of_facilities(spark, small_tables):
    from vitalake.plans import donations

    df = donations.state_group_monthly(spark, small_tables)
    assert "BroadcastHashJoin" in _plan(df)


def test_sorted_reports_are_in_order(spark, small_tables):
    from vitalake.plans import indicator

    years = [r["YEAR"] for r in indicator.sorted_series(spark, small_tables).collect()]
    assert len(set(years)) > 1 and years == sorted(years, key=lambda y: (y is not None, y))
    keys = [(r["Immunization_Type"], r["YEAR"]) for r in indicator.gold_sorted(spark, small_tables).collect()]
    assert len(set(keys)) > 3 and keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1]))


def test_lines_are_not_collapsed_in_the_tasks_that_read_them(spark, small_tables):
    (steps,) = _while_reading(indicator.exact_dedup(spark, small_tables))
    assert "Aggregate" not in steps and "Sort" not in steps


def test_file_profile_holds_no_whole_lines_while_reading(spark, small_tables):
    branches = _while_reading(indicator.file_profile(spark, small_tables))
    grouped = [step for steps in branches for step in steps.splitlines() if "Aggregate" in step]
    assert len(branches) == 2 and grouped and not any("indicator_url#" in step for step in grouped)


def test_revision_log_shuffles_lines_once(spark, small_tables):
    log = indicator.revision_log(spark, small_tables)
    (steps,) = _while_reading(log)
    assert "Aggregate" not in steps and "Sort" not in steps
    assert _plan(log).count("Exchange") == 1 and "Expand" not in _plan(log)
