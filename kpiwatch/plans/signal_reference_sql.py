"""Reference SQL (DuckDB dialect) for the tenant-series signal queries.

Written straight from the definitions with plain window functions (finite
rows are filtered and joined back instead of partitioned), so tests can
compare the Spark plans against an independent formulation.
"""

# Latest reading per (tenant, metric, period); non-finite values as NULL.
_SERIES = """
ids AS (
  SELECT tenant_id, metric, period, count(DISTINCT reading_id) - 1 AS restatements
  FROM metric_readings GROUP BY ALL
),
cur AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY tenant_id, metric, period
                                   ORDER BY recorded_at DESC, reading_id DESC) AS rn
    FROM metric_readings r) WHERE rn = 1
),
series AS (
  SELECT c.tenant_id, c.metric, c.period, c.segment,
         CASE WHEN isnan(c.value) OR isinf(c.value) THEN NULL ELSE c.value END AS value,
         c.recorded_at, c.reading_id, CAST(i.restatements AS INTEGER) AS restatements,
         m.direction, m.value_format
  FROM cur c JOIN ids i USING (tenant_id, metric, period)
  LEFT JOIN metric_catalog m ON m.metric = c.metric
)"""

# Rolling bands: centre, deviation (0 for a flat window), signal for multiplier {k}.
_BANDS = """
stats AS (
  SELECT *, count(value) OVER w AS n_, min(value) OVER w AS lo_, max(value) OVER w AS hi_,
         avg(value) OVER w AS mean_, stddev_samp(value) OVER w AS sd_
  FROM series
  WINDOW w AS (PARTITION BY tenant_id, metric ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
banded AS (
  SELECT *, center + {k} * dev AS upper, center - {k} * dev AS lower FROM (
    SELECT *, CASE WHEN n_ >= 6 THEN CASE WHEN lo_ = hi_ THEN lo_ ELSE mean_ END END AS center,
              CASE WHEN n_ >= 6 THEN CASE WHEN lo_ = hi_ THEN 0.0 ELSE sd_ END END AS dev
    FROM stats)
),
sig AS (
  SELECT *, CASE WHEN center IS NULL THEN 'warming_up' WHEN value > upper THEN 'above_band'
                 WHEN value < lower THEN 'below_band' ELSE 'normal' END AS signal
  FROM banded
)"""

# Signals over finite rows, joined back to every row.
_FINITE = """
fin AS (
  SELECT tenant_id, metric, period, value,
    row_number() OVER wf AS rn,
    value - lag(value, 1) OVER wf AS previous_change,
    value - lag(value, 12) OVER wf AS seasonal_change,
    avg(value) OVER (wf ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ra_,
    avg(value) OVER (wf ROWS BETWEEN 14 PRECEDING AND 3 PRECEDING) AS ba_,
    stddev_samp(value) OVER (wf ROWS BETWEEN 14 PRECEDING AND 3 PRECEDING) AS bsd_
  FROM series WHERE value IS NOT NULL
  WINDOW wf AS (PARTITION BY tenant_id, metric ORDER BY period)
),
fin2 AS (
  SELECT *, CASE WHEN rn >= 15 THEN ra_ END AS recent_average,
            CASE WHEN rn >= 15 THEN ba_ END AS baseline_average,
            CASE WHEN rn >= 15 THEN greatest(1.5 * bsd_, 0.05 * abs(ba_), 0.0001) END AS threshold
  FROM fin
),
allrows AS (
  SELECT s.*, f.rn, f.previous_change, f.seasonal_change, f.recent_average, f.baseline_average,
         f.recent_average - f.baseline_average AS shift, f.threshold
  FROM sig s LEFT JOIN fin2 f USING (tenant_id, metric, period)
),
judged AS (
  SELECT *,
    CASE WHEN value IS NULL THEN NULL
         WHEN shift IS NULL THEN 'insufficient_history'
         WHEN abs(shift) <= threshold THEN 'none'
         WHEN (CASE WHEN lower(trim(direction)) = 'lower' THEN -shift ELSE shift END) > 0 THEN 'positive'
         ELSE 'negative' END AS status
  FROM allrows
),
streaks AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN CAST(rn - COALESCE(max(CASE WHEN signal NOT IN ('above_band', 'below_band') THEN rn END)
            OVER (PARTITION BY tenant_id, metric, value IS NULL ORDER BY period
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) END AS streak
  FROM judged
)"""


def _with(k: float, *parts: str) -> str:
    return "WITH " + ",\n".join(p.format(k=k).strip() for p in parts)


READINGS_UPSERT_SQL = _with(1.25, _SERIES) + """
SELECT tenant_id, metric, period, segment, value, recorded_at, reading_id, restatements FROM series
"""

SIGNAL_BANDS_SQL = _with(2.0, _SERIES, _BANDS) + """
SELECT tenant_id, metric, period, value, center, upper, lower, signal FROM sig
"""

BAND_ALERTS_SQL = _with(1.25, _SERIES, _BANDS) + """
SELECT tenant_id, metric, period, value, CASE WHEN signal = 'above_band' THEN 'above' ELSE 'below' END AS side,
       upper, lower
FROM sig WHERE signal IN ('above_band', 'below_band')
"""

BAND_SIGNAL_COUNTS_SQL = _with(1.25, _SERIES, _BANDS) + """
SELECT tenant_id, metric, signal, periods,
       CAST(row_number() OVER (PARTITION BY tenant_id, metric ORDER BY periods DESC, signal) AS INTEGER) AS rank
FROM (SELECT tenant_id, metric, signal, count(*) AS periods FROM sig GROUP BY ALL)
"""

LAST_N_VIEW_SQL = _with(1.25, _SERIES, _BANDS) + """
SELECT tenant_id, metric, period, value, center, upper, lower, signal FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, metric ORDER BY period DESC) AS rk FROM sig)
WHERE rk <= 18
"""

LATEST_OBSERVATION_SQL = _with(1.25, _SERIES) + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, metric ORDER BY period DESC) AS rk
  FROM series WHERE value IS NOT NULL
),
keys AS (SELECT DISTINCT tenant_id, metric FROM series)
SELECT k.tenant_id, k.metric, CASE WHEN a.period IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       a.period AS latest_period, a.value AS latest_value, b.period AS previous_period, b.value AS previous_value
FROM keys k
LEFT JOIN ranked a ON a.tenant_id = k.tenant_id AND a.metric = k.metric AND a.rk = 1
LEFT JOIN ranked b ON b.tenant_id = k.tenant_id AND b.metric = k.metric AND b.rk = 2
"""

MOMENTUM_CHANGES_SQL = _with(1.25, _SERIES, _BANDS, _FINITE) + """
SELECT tenant_id, metric, period, value, previous_change, seasonal_change FROM allrows
"""

PERSISTENCE_STREAKS_SQL = _with(1.25, _SERIES, _BANDS, _FINITE) + """
SELECT tenant_id, metric, period, value, signal, streak FROM streaks
"""

BASELINE_SHIFT_SQL = _with(1.25, _SERIES, _BANDS, _FINITE) + """
SELECT tenant_id, metric, period, recent_average, baseline_average, shift, threshold, status,
       CASE status WHEN 'positive' THEN 'opportunity' WHEN 'negative' THEN 'risk' ELSE 'normal' END AS tone
FROM judged WHERE value IS NOT NULL
"""

BASELINE_ALERTS_SQL = _with(1.25, _SERIES, _BANDS, _FINITE) + """
SELECT tenant_id, metric, period, shift, status,
       CASE status WHEN 'positive' THEN 'opportunity' ELSE 'risk' END AS tone,
       min(CASE WHEN shift IS NOT NULL THEN period END) OVER (PARTITION BY tenant_id, metric) AS first_ready_period
FROM judged QUALIFY status IN ('positive', 'negative')
"""

BASELINE_SEGMENTS_SQL = _with(1.25, _SERIES, _BANDS, _FINITE) + """
SELECT tenant_id, metric, period, previous_period, mean_shift,
       (CASE WHEN lower(trim(direction)) = 'lower' THEN -mean_shift ELSE mean_shift END) > 0 AS favourable
FROM (
  SELECT *, lag(period) OVER w AS previous_period, (shift + lag(shift) OVER w) / 2 AS mean_shift,
         lag(shift) OVER w AS ps
  FROM judged WINDOW w AS (PARTITION BY tenant_id, metric ORDER BY period))
WHERE shift IS NOT NULL AND ps IS NOT NULL
"""

SERIES_ENVELOPE_SQL = _with(1.25, _SERIES, _BANDS, _FINITE) + """
SELECT tenant_id, metric,
  least(min(value), min(upper), min(lower)) AS low,
  greatest(max(value), max(upper), max(lower)) AS high,
  greatest(max(abs(previous_change)), max(abs(seasonal_change))) AS max_abs_change,
  least(min(recent_average), min(baseline_average)) AS baseline_low,
  greatest(max(recent_average), max(baseline_average)) AS baseline_high
FROM allrows GROUP BY tenant_id, metric
"""

RANGE_TONE_SQL = _with(1.25, _SERIES, _BANDS) + """
SELECT tenant_id, metric, period, signal, tone,
       CASE tone WHEN 'risk' THEN 'Risk' WHEN 'opportunity' THEN 'Opportunity' ELSE 'Normal' END AS tone_label
FROM (
  SELECT *, CASE WHEN signal = 'above_band' THEN CASE WHEN lower(trim(direction)) = 'lower' THEN 'risk' ELSE 'opportunity' END
                 WHEN signal = 'below_band' THEN CASE WHEN lower(trim(direction)) = 'lower' THEN 'opportunity' ELSE 'risk' END
                 ELSE 'normal' END AS tone
  FROM sig)
"""

_TONES = """
toned AS (
  SELECT *,
    CASE WHEN previous_change IS NULL THEN NULL WHEN previous_change = 0 THEN 'normal'
         WHEN (previous_change > 0) = (lower(trim(direction)) = 'lower') THEN 'risk' ELSE 'opportunity' END AS previous_tone,
    CASE WHEN seasonal_change IS NULL THEN NULL WHEN seasonal_change = 0 THEN 'normal'
         WHEN (seasonal_change > 0) = (lower(trim(direction)) = 'lower') THEN 'risk' ELSE 'opportunity' END AS seasonal_tone
  FROM allrows
)"""

CHANGE_TONE_SQL = _with(1.25, _SERIES, _BANDS, _FINITE, _TONES) + """
SELECT tenant_id, metric, period, previous_change, seasonal_change, previous_tone, seasonal_tone FROM toned
"""

MOMENTUM_TONE_SQL = _with(1.25, _SERIES, _BANDS, _FINITE, _TONES) + """
SELECT tenant_id, metric, period, momentum_tone,
       CASE momentum_tone WHEN 'risk' THEN 'Early risk' WHEN 'opportunity' THEN 'Early opportunity'
            ELSE 'No early signal' END AS momentum_label
FROM (
  SELECT *, CASE WHEN previous_tone = 'risk' OR seasonal_tone = 'risk' THEN 'risk'
                 WHEN previous_tone = 'opportunity' OR seasonal_tone = 'opportunity' THEN 'opportunity'
                 ELSE 'normal' END AS momentum_tone
  FROM toned)
"""

MOMENTUM_STORY_CODES_SQL = _with(1.25, _SERIES, _BANDS, _FINITE, _TONES) + """
SELECT tenant_id, metric, period,
  CASE WHEN previous_tone IS NULL AND seasonal_tone IS NULL THEN 'no_history'
       WHEN previous_tone = 'risk' AND seasonal_tone = 'risk' THEN 'both_risk'
       WHEN previous_tone = 'opportunity' AND seasonal_tone = 'opportunity' THEN 'both_opportunity'
       WHEN previous_tone = 'risk' AND seasonal_tone = 'opportunity' THEN 'previous_risk_seasonal_opportunity'
       WHEN previous_tone = 'opportunity' AND seasonal_tone = 'risk' THEN 'previous_opportunity_seasonal_risk'
       WHEN previous_tone = 'risk' THEN 'previous_risk'
       WHEN previous_tone = 'opportunity' THEN 'previous_opportunity'
       WHEN seasonal_tone = 'risk' THEN 'seasonal_risk'
       ELSE 'seasonal_other' END AS code
FROM toned WHERE value IS NOT NULL
"""

PERSISTENCE_READ_SQL = _with(1.25, _SERIES, _BANDS, _FINITE) + """
SELECT tenant_id, metric, period, streak,
  CASE WHEN streak = 0 THEN 'none' WHEN streak = 1 THEN 'single' ELSE 'repeated' END AS level,
  CASE WHEN streak = 0 THEN 'normal'
       WHEN signal = 'above_band' THEN CASE WHEN lower(trim(direction)) = 'lower' THEN 'risk' ELSE 'opportunity' END
       WHEN signal = 'below_band' THEN CASE WHEN lower(trim(direction)) = 'lower' THEN 'opportunity' ELSE 'risk' END
       ELSE 'normal' END AS persistence_tone,
  CASE WHEN streak = 0 THEN 'No repeated signal' WHEN streak = 1 THEN 'Single-period signal'
       ELSE 'Repeated signal' END AS level_label
FROM streaks WHERE value IS NOT NULL
"""

DISPLAY_LABELS_SQL = _with(1.25, _SERIES, _BANDS) + """
SELECT tenant_id, metric, period,
  CASE metric WHEN 'mrr' THEN 'MRR' WHEN 'arr' THEN 'ARR' WHEN 'arpu' THEN 'ARPU' WHEN 'ltv' THEN 'LTV'
    WHEN 'mrr_growth_rate' THEN 'MRR Growth' WHEN 'arpu_growth_rate' THEN 'ARPU Growth'
    WHEN 'active_customers' THEN 'Active Customers' WHEN 'active_customer_growth_rate' THEN 'Customer Growth'
    WHEN 'new_customers' THEN 'New Customers' WHEN 'net_customer_adds' THEN 'Net Customer Adds'
    WHEN 'customer_churn_rate' THEN 'Customer Churn' WHEN 'revenue_churn_rate' THEN 'Revenue Churn'
    WHEN 'churned_customers' THEN 'Churned Customers' WHEN 'churned_mrr' THEN 'Churned MRR'
    ELSE (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ') FROM (SELECT unnest(string_split(metric, '_')) AS w))
  END AS metric_label,
  replace(signal, '_', ' ') AS signal_label,
  strftime(period, '%Y-%m') AS period_label
FROM sig
"""

# The five KPI signals of the monthly KPI table as one "series" per metric.
def _kpi_series():
    from kpiwatch.plans.kpi_reference_sql import MONTHLY_KPIS_SQL
    return "kpi AS (" + MONTHLY_KPIS_SQL + """),
long AS (
  SELECT * FROM (SELECT month, mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                        customer_churn_rate, revenue_churn_rate, customer_churn_caution, revenue_churn_caution FROM kpi)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                                              customer_churn_rate, revenue_churn_rate))
),
series AS (
  SELECT 'all' AS tenant_id, l.metric, l.month AS period, CAST(NULL AS VARCHAR) AS segment, l.value,
         m.direction, m.value_format,
         CASE l.metric WHEN 'customer_churn_rate' THEN l.customer_churn_caution
                       WHEN 'revenue_churn_rate' THEN l.revenue_churn_caution ELSE false END AS caution
  FROM long l LEFT JOIN metric_catalog m USING (metric)
)"""


def _events():
    from kpiwatch.plans.board_reference_sql import _EVENTS
    return _EVENTS


_TIMELINE_TAIL = """
SELECT {cols} s.value, s.center, s.upper, s.lower, s.signal, s.previous_change, s.seasonal_change,
  s.recent_average, s.baseline_average, s.shift, s.status AS baseline_status, a.event_id, a.label AS event_label,
  COALESCE((year(s.period) * 12 + month(s.period)) - (year(a.event_month) * 12 + month(a.event_month)) BETWEEN 0 AND 3,
           false) AS explained,
  {caution} AS caution
FROM judged s JOIN asof_ev a USING (tenant_id, metric, period)
"""

_ASOF = """
asof_ev AS (
  SELECT * FROM (
    SELECT s.tenant_id, s.metric, s.period, e.event_id, e.label, e.month AS event_month,
           row_number() OVER (PARTITION BY s.tenant_id, s.metric, s.period ORDER BY e.month DESC, e.seq DESC) AS rk
    FROM series s LEFT JOIN events e
      ON e.month <= s.period {scope}
  ) WHERE rk = 1
)"""

SIGNAL_TIMELINE_SQL = ("WITH " + _events().strip() + ",\n" + _kpi_series() + ",\n"
                       + ",\n".join(p.format(k=1.25).strip() for p in (_BANDS, _FINITE))
                       + ",\n" + _ASOF.format(scope="").strip()
                       + _TIMELINE_TAIL.format(cols="s.metric, s.period AS month,", caution="s.caution"))

TENANT_SIGNAL_TIMELINE_SQL = ("WITH " + _events().strip() + ",\n"
                              + ",\n".join(p.format(k=1.25).strip() for p in (_SERIES, _BANDS, _FINITE))
                              + ",\n" + _ASOF.format(
                                  scope="AND (e.scope IS NULL OR lower(trim(e.scope)) = lower(trim(s.segment)))").strip()
                              + _TIMELINE_TAIL.format(cols="s.tenant_id, s.metric, s.period,", caution="false"))

_CARD = """
lat AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, metric ORDER BY period DESC) AS rk,
           count(*) OVER (PARTITION BY tenant_id, metric) AS n_view,
           bool_or({flag}) OVER (PARTITION BY tenant_id, metric) AS any_flag
    FROM streaks WHERE value IS NOT NULL) WHERE rk = 1
),
keyset AS (SELECT DISTINCT tenant_id, metric FROM series),
c1 AS (
  SELECT k.tenant_id, k.metric, l.period, l.value, l.signal, l.seasonal_change, l.shift, l.baseline_average,
    l.status AS baseline_status, l.n_view, l.any_flag, {flag_latest} AS own_flag,
    CASE WHEN l.n_view >= 2 THEN l.previous_change END AS prev,
    least(l.streak, l.n_view) AS streak_v,
    lower(trim(l.direction)) = 'lower' AS low,
    CASE WHEN l.signal = 'above_band' THEN CASE WHEN lower(trim(l.direction)) = 'lower' THEN 'risk' ELSE 'opportunity' END
         WHEN l.signal = 'below_band' THEN CASE WHEN lower(trim(l.direction)) = 'lower' THEN 'opportunity' ELSE 'risk' END
         WHEN l.signal IS NOT NULL THEN 'normal' END AS rt
  FROM keyset k LEFT JOIN lat l USING (tenant_id, metric)
),
c2 AS (
  SELECT *,
    CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 'normal'
         WHEN (prev > 0) = COALESCE(low, false) THEN 'risk' ELSE 'opportunity' END AS pt,
    CASE WHEN seasonal_change IS NULL THEN NULL WHEN seasonal_change = 0 THEN 'normal'
         WHEN (seasonal_change > 0) = COALESCE(low, false) THEN 'risk' ELSE 'opportunity' END AS st
  FROM c1
)
SELECT {keys} CASE WHEN period IS NULL THEN 'no_data' ELSE 'ok' END AS status,
  period AS latest_month, value AS latest_value, rt AS range_tone, prev AS previous_change,
  seasonal_change,
  CASE WHEN period IS NULL THEN NULL WHEN pt = 'risk' OR st = 'risk' THEN 'risk'
       WHEN pt = 'opportunity' OR st = 'opportunity' THEN 'opportunity' ELSE 'normal' END AS momentum_tone,
  CAST(streak_v AS INTEGER) AS streak,
  CASE WHEN period IS NULL THEN NULL WHEN streak_v = 0 THEN 'normal' ELSE rt END AS persistence_tone,
  baseline_status, shift AS baseline_shift,
  {caution} AS caution,
  CASE WHEN period IS NULL THEN NULL WHEN signal = 'warming_up' THEN 'warming_up' WHEN signal = 'normal' THEN 'in_band'
       WHEN metric IN ('mrr_growth_rate', 'arpu_growth_rate', 'active_customer_growth_rate') THEN
         CASE WHEN rt = 'risk' AND value < 0 THEN metric || '.risk_negative'
              WHEN rt = 'risk' THEN metric || '.risk_positive' ELSE metric || '.opportunity' END
       WHEN metric IN ('customer_churn_rate', 'revenue_churn_rate') THEN
         CASE WHEN rt = 'risk' THEN metric || '.risk' ELSE metric || '.opportunity' END
       ELSE 'outside_range' END AS range_code,
  CASE WHEN period IS NULL THEN NULL
       WHEN pt IS NULL AND st IS NULL THEN 'no_history'
       WHEN pt = 'risk' AND st = 'risk' THEN 'both_risk'
       WHEN pt = 'opportunity' AND st = 'opportunity' THEN 'both_opportunity'
       WHEN pt = 'risk' AND st = 'opportunity' THEN 'previous_risk_seasonal_opportunity'
       WHEN pt = 'opportunity' AND st = 'risk' THEN 'previous_opportunity_seasonal_risk'
       WHEN pt = 'risk' THEN 'previous_risk' WHEN pt = 'opportunity' THEN 'previous_opportunity'
       WHEN st = 'risk' THEN 'seasonal_risk' ELSE 'seasonal_other' END AS momentum_code,
  CASE WHEN period IS NULL THEN NULL WHEN streak_v = 0 THEN 'no_break'
       WHEN streak_v = 1 THEN CASE WHEN rt = 'risk' THEN 'fresh_risk' ELSE 'fresh_favourable' END
       ELSE CASE WHEN rt = 'risk' THEN 'lasting_risk' ELSE 'lasting_favourable' END END AS persistence_code,
  CASE WHEN period IS NULL THEN NULL WHEN shift IS NULL THEN 'insufficient_history'
       WHEN abs(shift) <= greatest(0.01 * abs(baseline_average), 0.0001) THEN 'flat'
       WHEN metric IN ('mrr_growth_rate', 'arpu_growth_rate', 'active_customer_growth_rate',
                       'customer_churn_rate', 'revenue_churn_rate')
         THEN metric || CASE WHEN shift < 0 THEN '.down' ELSE '.up' END
       ELSE 'generic' END AS baseline_code
FROM c2
"""

_KPI_CAUTION = """CASE WHEN period IS NULL THEN NULL
       WHEN own_flag AND metric = 'customer_churn_rate' THEN 'small_customer_base'
       WHEN own_flag AND metric = 'revenue_churn_rate' THEN 'small_mrr_or_high_churn'
       WHEN metric IN ('customer_churn_rate', 'revenue_churn_rate') AND any_flag THEN 'flagged_in_view' END"""

SIGNAL_SUMMARY_SQL = ("WITH " + _kpi_series() + ",\n"
                      + ",\n".join(p.format(k=1.25).strip() for p in (_BANDS, _FINITE)) + ",\n"
                      + _CARD.format(keys="metric,", flag="caution", flag_latest="l.caution",
                                     caution=_KPI_CAUTION).strip())

TENANT_SIGNAL_SUMMARY_SQL = ("WITH " + ",\n".join(p.format(k=1.25).strip() for p in (_SERIES, _BANDS, _FINITE))
                             + ",\n" + _CARD.format(keys="tenant_id, metric,", flag="false", flag_latest="false",
                                                    caution="CAST(NULL AS VARCHAR)").strip())

_STATS = """
stats AS (
  SELECT *, count(value) OVER w AS n_, min(value) OVER w AS lo_, max(value) OVER w AS hi_,
         avg(value) OVER w AS mean_, stddev_samp(value) OVER w AS sd_
  FROM series
  WINDOW w AS (PARTITION BY {part} ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
cd AS (
  SELECT *, CASE WHEN n_ >= 6 THEN CASE WHEN lo_ = hi_ THEN lo_ ELSE mean_ END END AS center,
            CASE WHEN n_ >= 6 THEN CASE WHEN lo_ = hi_ THEN 0.0 ELSE sd_ END END AS dev
  FROM stats
)"""


def _scenarios():
    from kpiwatch.plans.board_reference_sql import SCENARIO_NORMALIZE_SQL
    return "scen AS (" + SCENARIO_NORMALIZE_SQL + ")"


SCENARIO_SWEEP_SQL = ("WITH " + _SERIES.strip() + ",\n" + _STATS.format(part="tenant_id, metric").strip() + ",\n"
                      + _scenarios() + """
SELECT scen.scenario_id, tenant_id, metric, period, value, center,
       center + scen.k * dev AS upper, center - scen.k * dev AS lower,
       CASE WHEN center IS NULL THEN 'warming_up' WHEN value > center + scen.k * dev THEN 'above_band'
            WHEN value < center - scen.k * dev THEN 'below_band' ELSE 'normal' END AS signal
FROM cd CROSS JOIN scen
""")

REBASED_BANDS_SQL = ("WITH " + _events().strip() + ",\n" + _SERIES.strip().replace("series AS (", "series0 AS (") + """,
series AS (
  SELECT * FROM (
    SELECT s.*, e.month AS regime_start,
           row_number() OVER (PARTITION BY s.tenant_id, s.metric, s.period ORDER BY e.month DESC NULLS LAST) AS rk_
    FROM series0 s LEFT JOIN events e
      ON e.rebase AND e.month <= s.period
     AND (e.scope IS NULL OR lower(trim(e.scope)) = lower(trim(s.segment)))
  ) WHERE rk_ = 1
),
""" + _STATS.format(part="tenant_id, metric, regime_start").strip() + """
SELECT tenant_id, metric, period, value, regime_start, center, center + 1.25 * dev AS upper,
       center - 1.25 * dev AS lower,
       CASE WHEN center IS NULL THEN 'warming_up' WHEN value > center + 1.25 * dev THEN 'above_band'
            WHEN value < center - 1.25 * dev THEN 'below_band' ELSE 'normal' END AS signal
FROM cd
""")


def _segment_kpi_series():
    from kpiwatch.plans.kpi_reference_sql import SEGMENT_MONTHLY_KPIS_SQL
    return "kpi AS (" + SEGMENT_MONTHLY_KPIS_SQL + """),
long AS (
  SELECT * FROM (SELECT segment, month, mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                        customer_churn_rate, revenue_churn_rate, customer_churn_caution, revenue_churn_caution FROM kpi)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                                              customer_churn_rate, revenue_churn_rate))
),
series AS (
  SELECT COALESCE(l.segment, '~no segment~') AS tenant_id, l.metric, l.month AS period, l.segment, l.value,
         m.direction, m.value_format,
         CASE l.metric WHEN 'customer_churn_rate' THEN l.customer_churn_caution
                       WHEN 'revenue_churn_rate' THEN l.revenue_churn_caution ELSE false END AS caution
  FROM long l LEFT JOIN metric_catalog m USING (metric)
)"""


SEGMENT_SIGNAL_TIMELINE_SQL = ("WITH " + _events().strip() + ",\n" + _segment_kpi_series() + ",\n"
                               + ",\n".join(p.format(k=1.25).strip() for p in (_BANDS, _FINITE))
                               + ",\n" + _ASOF.format(
                                   scope="AND (e.scope IS NULL OR lower(trim(e.scope)) = lower(trim(s.segment)))").strip()
                               + _TIMELINE_TAIL.format(cols="s.segment, s.metric, s.period AS month,",
                                                       caution="s.caution"))

SEGMENT_SIGNAL_SUMMARY_SQL = ("WITH " + _segment_kpi_series() + ",\n"
                              + ",\n".join(p.format(k=1.25).strip() for p in (_BANDS, _FINITE)) + ",\n"
                              + _CARD.format(keys="CASE WHEN tenant_id = '~no segment~' THEN NULL ELSE tenant_id END "
                                                  "AS segment, metric,",
                                             flag="caution", flag_latest="l.caution", caution=_KPI_CAUTION).strip())
