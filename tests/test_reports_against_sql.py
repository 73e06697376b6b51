"""Every report with check SQL equals DuckDB over the same tables.

Runs on the smallest table folder and on the folder of odd rows (NULLs,
repeated rows, repeated keys).
"""

import os

import pytest

from tests.compare import compare
from vitalake.plans import donations as d
from vitalake.plans import indicator as i
from vitalake.plans import marketing as m

CASES = [
    (i.bronze_landing, i.BRONZE_SQL),
    (i.label_slugs, i.LABEL_SLUG_SQL),
    (i.value_casts, i.VALUE_CAST_SQL),
    (i.silver_build, i.SILVER_SQL),
    (i.gold_build, i.GOLD_SQL),
    (i.gold_by_union, i.GOLD_SQL),
    (i.lake_refresh, i.GOLD_SQL),
    (i.sorted_series, i.SERIES_SORTED_SQL),
    (i.gold_sorted, i.GOLD_SORTED_SQL),
    (i.point_mean, i.POINT_MEAN_SQL),
    (i.confidence_band, i.CONFIDENCE_BAND_SQL),
    (i.year_change, i.YEAR_CHANGE_SQL),
    (i.wide_bronze, i.WIDE_BRONZE_SQL),
    (i.row_numbering, i.ROW_NUMBERING_SQL),
    (i.exact_dedup, i.EXACT_DEDUP_SQL),
    (i.latest_observation, i.LATEST_OBSERVATION_SQL),
    (i.current_upsert, i.LATEST_OBSERVATION_SQL),
    (i.revision_log, i.REVISION_LOG_SQL),
    (i.sex_gap, i.SEX_GAP_SQL),
    (i.coverage_matrix, i.COVERAGE_MATRIX_SQL),
    (i.outlier_values, i.OUTLIER_VALUES_SQL),
    (i.country_year_wide, i.COUNTRY_YEAR_WIDE_SQL),
    (i.dropout_rate, i.DROPOUT_RATE_SQL),
    (i.coverage_rank, i.COVERAGE_RANK_SQL),
    (i.moving_average, i.MOVING_AVERAGE_SQL),
    (i.trend_slope, i.TREND_SLOPE_SQL),
    (i.missing_years, i.MISSING_YEARS_SQL),
    (i.late_files, i.LATE_FILES_SQL),
    (i.file_profile, i.FILE_PROFILE_SQL),
    (i.column_profile, i.COLUMN_PROFILE_SQL),
    (i.slug_collisions, i.SLUG_COLLISION_SQL),
    (i.validation_quarantine, i.VALIDATION_SQL),
    (m.bronze_snapshot_report, m.BRONZE_SNAPSHOT_SQL),
    (m.silver_promote_report, m.SILVER_PROMOTE_SQL),
    (m.backfill_report, m.BACKFILL_SQL),
    (m.customer_current, m.CURRENT_SQL),
    (m.state_as_of, m.STATE_AS_OF_SQL),
    (m.customer_history, m.CUSTOMER_HISTORY_SQL),
    (m.exact_dedup, m.EXACT_DEDUP_SQL),
    (m.offer_acceptance, m.OFFER_ACCEPTANCE_SQL),
    (m.segment_spend, m.SEGMENT_SPEND_SQL),
    (m.rfm_segments, m.RFM_SQL),
    (m.quality_quarantine, m.QUALITY_SQL),
    (m.top_spenders, m.TOP_SPENDERS_SQL),
    (m.channel_mix, m.CHANNEL_MIX_SQL),
    (d.donations_dedup, d.DEDUP_SQL),
    (d.daily_facility, d.DAILY_FACILITY_SQL),
    (d.state_group_monthly, d.STATE_GROUP_MONTHLY_SQL),
    (d.donor_current, d.DONOR_CURRENT_SQL),
    (d.donor_history, d.DONOR_HISTORY_SQL),
    (d.return_intervals, d.RETURN_INTERVALS_SQL),
    (d.min_interval_violations, d.MIN_INTERVAL_SQL),
    (d.retention_cohorts, d.RETENTION_SQL),
    (d.group_mismatch, d.GROUP_MISMATCH_SQL),
    (d.monthly_top10, d.MONTHLY_TOP10_SQL),
    (d.rolling_7day_volume, d.ROLLING_7DAY_SQL),
    (d.capacity_breaches, d.CAPACITY_SQL),
    (d.mobile_sessions, d.MOBILE_SESSIONS_SQL),
    (d.late_arrivals, d.LATE_ARRIVALS_SQL),
    (d.day_anomalies, d.DAY_ANOMALIES_SQL),
    (d.deferral_by_age, d.DEFERRAL_BY_AGE_SQL),
    (d.first_time_check, d.FIRST_TIME_CHECK_SQL),
    (d.utilisation_monthly, d.UTILISATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_report_equals_sql(spark, data_dir, folder, fn, sql):
    tables = os.path.join(data_dir, folder)
    ok, msg = compare(fn(spark, tables), sql, tables)
    assert ok, msg
