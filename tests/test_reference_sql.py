"""Every query with reference SQL equals it, on the smallest scale and on the odd tables."""

import pytest

from kpiwatch.plans import activity, kpi_reports, kpi_signals, tenant_signals
from kpiwatch.plans import board_reference_sql as B
from kpiwatch.plans import kpi_reference_sql as K
from kpiwatch.plans import signal_reference_sql as T

from tests.helpers import assert_same, duck

CASES = [
    (kpi_reports.monthly_kpis, K.MONTHLY_KPIS_SQL),
    (kpi_reports.monthly_kpis_subscription_churn, K.MONTHLY_KPIS_SUBSCRIPTION_CHURN_SQL),
    (kpi_reports.monthly_kpis_without_churn, K.MONTHLY_KPIS_WITHOUT_CHURN_SQL),
    (kpi_reports.monthly_kpis_matched_churn, K.MONTHLY_KPIS_MATCHED_CHURN_SQL),
    (kpi_reports.segment_monthly_kpis, K.SEGMENT_MONTHLY_KPIS_SQL),
    (kpi_reports.quarterly_kpis, K.QUARTERLY_KPIS_SQL),
    (kpi_reports.lifecycle_rows, K.LIFECYCLE_ROWS_SQL),
    (kpi_reports.subscription_month_memberships, K.SUBSCRIPTION_MONTH_MEMBERSHIPS_SQL),
    (kpi_reports.lifecycle_snapshot, K.LIFECYCLE_SNAPSHOT_SQL),
    (activity.revenue_cohorts_by_referral, K.REVENUE_COHORTS_BY_REFERRAL_SQL),
    (kpi_reports.kpi_growth_padded, B.KPI_GROWTH_PADDED_SQL),
    (kpi_reports.caution_rollup, B.CAUTION_ROLLUP_SQL),
    (kpi_reports.period_coverage, B.PERIOD_COVERAGE_SQL),
    (kpi_signals.metric_band_run, B.METRIC_BAND_RUN_SQL),
    (kpi_signals.board_build, B.BOARD_BUILD_SQL),
    (kpi_signals.segment_scenario_bands, B.SEGMENT_SCENARIO_BANDS_SQL),
    (kpi_signals.event_log_merge, B.EVENT_LOG_MERGE_SQL),
    (kpi_signals.event_timeline, B.EVENT_TIMELINE_SQL),
    (kpi_signals.event_asof, B.EVENT_ASOF_SQL),
    (kpi_signals.event_explained_alerts, B.EVENT_EXPLAINED_ALERTS_SQL),
    (kpi_signals.visible_events, B.VISIBLE_EVENTS_SQL),
    (kpi_signals.month_distance_report, B.MONTH_DISTANCE_SQL),
    (tenant_signals.scenario_normalize, B.SCENARIO_NORMALIZE_SQL),
    (activity.subscriptions_current, B.SUBSCRIPTIONS_CURRENT_SQL),
    (activity.subscriptions_ingest, B.SUBSCRIPTIONS_INGEST_SQL),
    (activity.churn_ingest, B.CHURN_INGEST_SQL),
    (activity.beta_feature_adoption, B.BETA_FEATURE_ADOPTION_SQL),
    (activity.usage_daily_signals, B.USAGE_DAILY_SIGNALS_SQL),
    (activity.support_weekly_signals, B.SUPPORT_WEEKLY_SIGNALS_SQL),
    (tenant_signals.readings_upsert, T.READINGS_UPSERT_SQL),
    (tenant_signals.signal_bands, T.SIGNAL_BANDS_SQL),
    (tenant_signals.band_alerts, T.BAND_ALERTS_SQL),
    (tenant_signals.band_signal_counts, T.BAND_SIGNAL_COUNTS_SQL),
    (tenant_signals.last_n_view, T.LAST_N_VIEW_SQL),
    (tenant_signals.latest_observation, T.LATEST_OBSERVATION_SQL),
    (tenant_signals.momentum_changes, T.MOMENTUM_CHANGES_SQL),
    (tenant_signals.persistence_streaks, T.PERSISTENCE_STREAKS_SQL),
    (tenant_signals.baseline_shift, T.BASELINE_SHIFT_SQL),
    (tenant_signals.baseline_alerts, T.BASELINE_ALERTS_SQL),
    (tenant_signals.baseline_segments_report, T.BASELINE_SEGMENTS_SQL),
    (tenant_signals.series_envelope, T.SERIES_ENVELOPE_SQL),
    (tenant_signals.range_tone, T.RANGE_TONE_SQL),
    (tenant_signals.change_tone, T.CHANGE_TONE_SQL),
    (tenant_signals.momentum_tone, T.MOMENTUM_TONE_SQL),
    (tenant_signals.persistence_read, T.PERSISTENCE_READ_SQL),
    (tenant_signals.display_labels, T.DISPLAY_LABELS_SQL),
    (tenant_signals.scenario_sweep, T.SCENARIO_SWEEP_SQL),
    (tenant_signals.rebased_bands, T.REBASED_BANDS_SQL),
    (kpi_reports.metric_long_form, B.METRIC_LONG_FORM_SQL),
    (kpi_signals.signal_timeline, T.SIGNAL_TIMELINE_SQL),
    (tenant_signals.tenant_signal_timeline, T.TENANT_SIGNAL_TIMELINE_SQL),
    (kpi_signals.segment_signal_timeline, T.SEGMENT_SIGNAL_TIMELINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


KPI_CASES = CASES[:10]


@pytest.mark.parametrize("fn,sql", KPI_CASES, ids=[f.__name__ for f, _ in KPI_CASES])
def test_kpis_match_reference_at_small_scale(spark, small_dir, fn, sql):
    assert_same(fn(spark, small_dir), duck(small_dir), sql)


def test_momentum_story_codes(spark, odd_dir):
    got = tenant_signals.momentum_story(spark, odd_dir)
    assert_same(got, duck(odd_dir), T.MOMENTUM_STORY_CODES_SQL, ["tenant_id", "metric", "period", "code"])


SUMMARY_COLUMNS = ["status", "latest_month", "latest_value", "range_tone", "previous_change", "seasonal_change",
                   "momentum_tone", "streak", "persistence_tone", "baseline_status", "baseline_shift", "caution",
                   "range_code", "momentum_code", "persistence_code", "baseline_code"]


def test_signal_summary_matches_reference_except_wording(spark, odd_dir):
    got = kpi_signals.signal_summary(spark, odd_dir)
    assert got.filter("narrative IS NULL").count() == 0
    assert_same(got, duck(odd_dir), T.SIGNAL_SUMMARY_SQL, ["metric", *SUMMARY_COLUMNS])


def test_tenant_signal_summary_matches_reference_except_wording(spark, odd_dir):
    got = tenant_signals.tenant_signal_summary(spark, odd_dir)
    assert_same(got, duck(odd_dir), T.TENANT_SIGNAL_SUMMARY_SQL, ["tenant_id", "metric", *SUMMARY_COLUMNS])


def test_quarterly_signal_bands_match_reference_up_to_exact_ties(spark, small_dir):
    from kpiwatch.plans.board_reference_sql import _BOARD

    from tests.helpers import rows_of_sql, rows_of_spark
    sql = "WITH kpi AS (" + K.QUARTERLY_KPIS_SQL + "),\n" + _BOARD.format(keys="", prev=3, minh=3).strip()
    got = kpi_signals.quarterly_signal_bands(spark, small_dir)
    numbers = ["scenario_id", "metric", "month", "value", "center", "upper", "lower"]
    con = duck(small_dir)
    assert rows_of_spark(got, numbers) == rows_of_sql(con, sql, numbers)
    a = {r[:3]: r for r in rows_of_spark(got, numbers + ["signal"])}
    b = {r[:3]: r for r in rows_of_sql(con, sql, numbers + ["signal"])}
    for key, row in a.items():
        if row[-1] != b[key][-1]:
            value, upper, lower = row[3], row[5], row[6]
            near = min(abs(value - upper), abs(value - lower))
            assert near <= 1e-9 * max(1.0, abs(value)), (key, row, b[key])


def test_segment_signal_summary_matches_reference_except_wording(spark, odd_dir):
    got = kpi_signals.segment_signal_summary(spark, odd_dir)
    assert_same(got, duck(odd_dir), T.SEGMENT_SIGNAL_SUMMARY_SQL, ["segment", "metric", *SUMMARY_COLUMNS])
