"""Reports on accounts, feature errors, events and scenarios equal their SQL and keep their laws."""

import pytest

from kpiwatch.plans import account_reference_sql as sql
from kpiwatch.plans import account_reports, activity, kpi_signals, tenant_signals

from tests.helpers import assert_same, duck

CASES = [
    (account_reports.upgrade_funnel_by_industry, sql.UPGRADE_FUNNEL_BY_INDUSTRY_SQL),
    (account_reports.support_latency_by_plan, sql.SUPPORT_LATENCY_BY_PLAN_SQL),
    (activity.feature_error_signals, sql.FEATURE_ERROR_SIGNALS_SQL),
    (tenant_signals.scenario_backtest, sql.SCENARIO_BACKTEST_SQL),
    (tenant_signals.event_impact, sql.EVENT_IMPACT_SQL),
]


@pytest.mark.parametrize("report, reference", CASES, ids=[report.__name__ for report, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_equals_its_sql(spark, request, report, reference, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(report(spark, data_dir), duck(data_dir), reference)


def test_a_user_scenario_at_the_board_multiplier_repeats_the_board(spark, small_dir, tmp_path):
    for name in ("subscriptions", "churn_events", "metric_catalog"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    spark.createDataFrame([(1, "Mine", "1.25"), (2, "Wide", "3")], "position int, label string, multiplier string").write.parquet(
        str(tmp_path / "band_scenarios.parquet"))
    cards = kpi_signals.user_scenario_summary(spark, str(tmp_path)).collect()
    board = {r.metric: r for r in kpi_signals.signal_summary(spark, small_dir).collect()}
    assert len(cards) == 10
    for card in cards:
        same = board[card.metric].asDict() if card.k == 1.25 else {"latest_value": board[card.metric].latest_value}
        assert {name: card[name] for name in same} == same
        assert card.k == 1.25 or card.streak <= board[card.metric].streak
        assert card.upper - card.center == pytest.approx(card.center - card.lower)
    kpi_signals.run_user_scenario_board(spark, str(tmp_path), str(tmp_path / "board"))
    assert spark.read.parquet(str(tmp_path / "board")).select("scenario_id").distinct().count() == 2


def test_seasonal_momentum_looks_back_a_year_at_each_frequency(spark, small_dir):
    found = activity.seasonal_momentum_by_frequency(spark, small_dir).where("value IS NOT NULL").orderBy("period").collect()
    lags = {"daily": 365, "weekly": 52, "quarterly": 4}
    assert {r.frequency for r in found} == set(lags)
    for series in {(r.frequency, r.series) for r in found}:
        rows = [r for r in found if (r.frequency, r.series) == series]
        for i, row in enumerate(rows):
            for name, lag in (("previous_change", 1), ("seasonal_change", lags[row.frequency])):
                assert row[name] == (rows[i].value - rows[i - lag].value if i >= lag else None)
