"""Reference SQL (DuckDB dialect) for the KPI signal, event and activity queries."""

from kpiwatch.plans.kpi_reference_sql import MONTHLY_KPIS_SQL, SEGMENT_MONTHLY_KPIS_SQL

# Current events after applying the add/remove log in change order.
_EVENTS = """
ops AS (
  SELECT * FROM business_events
  WHERE lower(trim(action)) = 'remove'
     OR (lower(trim(action)) = 'add' AND event_date IS NOT NULL AND trim(label) <> '')
),
last_op AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY change_id DESC) AS rk FROM ops)
  WHERE rk = 1
),
events AS (
  SELECT event_id, CAST(date_trunc('month', event_date) AS DATE) AS month, trim(label) AS label,
         COALESCE(rebase, false) AS rebase, scope, CAST(change_id AS BIGINT) AS seq
  FROM last_op WHERE lower(trim(action)) = 'add'
)"""

EVENT_LOG_MERGE_SQL = "WITH " + _EVENTS.strip() + "\nSELECT * FROM events\n"

EVENT_TIMELINE_SQL = "WITH " + _EVENTS.strip() + """
SELECT CAST(row_number() OVER (ORDER BY month, seq) AS INTEGER) AS position, event_id, month, label, seq
FROM events
"""

_KPI = "kpi AS (" + MONTHLY_KPIS_SQL + ")"

EVENT_ASOF_SQL = "WITH " + _EVENTS.strip() + ",\n" + _KPI + """,
pick AS (
  SELECT k.month, e.event_id, e.month AS event_month, e.label,
         row_number() OVER (PARTITION BY k.month ORDER BY e.month DESC, e.seq DESC) AS rk
  FROM kpi k LEFT JOIN events e ON e.month <= k.month
)
SELECT month, event_id, event_month, label,
       CAST((year(month) * 12 + month(month)) - (year(event_month) * 12 + month(event_month)) AS INTEGER) AS months_since
FROM pick WHERE rk = 1
"""

VISIBLE_EVENTS_SQL = "WITH " + _EVENTS.strip() + ",\n" + _KPI + """
SELECT event_id, month, label FROM events WHERE month IN (SELECT month FROM kpi)
"""

MONTH_DISTANCE_SQL = "WITH " + _EVENTS.strip() + ",\n" + _KPI + """
SELECT e.event_id, k.month,
       CAST((year(k.month) * 12 + month(k.month)) - (year(e.month) * 12 + month(e.month)) AS INTEGER) AS distance
FROM events e CROSS JOIN kpi k
"""

# The five KPI signals of a KPI table in long form, banded for the three board scenarios.
_BOARD = """
long AS (
  SELECT * FROM (SELECT {keys} month, mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                        customer_churn_rate, revenue_churn_rate FROM kpi)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                                              customer_churn_rate, revenue_churn_rate))
),
st AS (
  SELECT *, count(value) OVER w AS n_, min(value) OVER w AS lo_, max(value) OVER w AS hi_,
         avg(value) OVER w AS mean_, stddev_samp(value) OVER w AS sd_
  FROM long WINDOW w AS (PARTITION BY {keys} metric ORDER BY month ROWS BETWEEN {prev} PRECEDING AND CURRENT ROW)
),
st2 AS (
  SELECT *, CASE WHEN n_ >= {minh} THEN CASE WHEN lo_ = hi_ THEN lo_ ELSE mean_ END END AS center,
            CASE WHEN n_ >= {minh} THEN CASE WHEN lo_ = hi_ THEN 0.0 ELSE sd_ END END AS dev
  FROM st
),
sc AS (SELECT * FROM (VALUES ('early_signal', 0.75), ('normal', 1.25), ('flexible', 1.5)) t(scenario_id, k)),
b AS (
  SELECT {keys} sc.scenario_id, metric, month, value, center, center + sc.k * dev AS upper, center - sc.k * dev AS lower
  FROM st2 CROSS JOIN sc
)
SELECT {keys} scenario_id, metric, month, value, center, upper, lower,
  CASE WHEN center IS NULL THEN 'warming_up' WHEN value > upper THEN 'above_band'
       WHEN value < lower THEN 'below_band' ELSE 'normal' END AS signal
FROM b
"""

BOARD_BUILD_SQL = "WITH " + _KPI + ",\n" + _BOARD.format(keys="", prev=11, minh=6).strip()

SEGMENT_SCENARIO_BANDS_SQL = ("WITH kpi AS (" + SEGMENT_MONTHLY_KPIS_SQL + "),\n"
                              + _BOARD.format(keys="segment,", prev=11, minh=6).strip())

METRIC_BAND_RUN_SQL = "WITH " + _KPI + """,
st AS (
  SELECT *, count(mrr) OVER w AS n_, min(mrr) OVER w AS lo_, max(mrr) OVER w AS hi_,
         avg(mrr) OVER w AS mean_, stddev_samp(mrr) OVER w AS sd_
  FROM kpi WINDOW w AS (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
st2 AS (
  SELECT *, CASE WHEN n_ >= 6 THEN CASE WHEN lo_ = hi_ THEN lo_ ELSE mean_ END END AS mrr_center_band,
            CASE WHEN n_ >= 6 THEN CASE WHEN lo_ = hi_ THEN 0.0 ELSE sd_ END END AS dev
  FROM st
)
SELECT * EXCLUDE (n_, lo_, hi_, mean_, sd_, dev, mrr_upper_band, mrr_lower_band), mrr_upper_band, mrr_lower_band,
  CASE WHEN mrr_center_band IS NULL THEN 'warming_up' WHEN mrr > mrr_upper_band THEN 'above_band'
       WHEN mrr < mrr_lower_band THEN 'below_band' ELSE 'normal' END AS mrr_signal
FROM (SELECT *, mrr_center_band + 2.0 * dev AS mrr_upper_band, mrr_center_band - 2.0 * dev AS mrr_lower_band FROM st2)
"""

EVENT_EXPLAINED_ALERTS_SQL = "WITH " + _EVENTS.strip() + ",\n" + _KPI + ",\n" + """
board AS (WITH """ + _BOARD.format(keys="", prev=11, minh=6).strip() + """),
asof_ev AS (
  SELECT * FROM (
    SELECT k.month, e.event_id, e.month AS event_month,
           row_number() OVER (PARTITION BY k.month ORDER BY e.month DESC, e.seq DESC) AS rk
    FROM kpi k LEFT JOIN events e ON e.month <= k.month) WHERE rk = 1
)
SELECT b.metric, b.month, b.value, CASE WHEN b.signal = 'above_band' THEN 'above' ELSE 'below' END AS side,
  a.event_id,
  COALESCE((year(b.month) * 12 + month(b.month)) - (year(a.event_month) * 12 + month(a.event_month)) BETWEEN 0 AND 3,
           false) AS explained
FROM board b JOIN asof_ev a USING (month)
WHERE b.scenario_id = 'normal' AND b.signal IN ('above_band', 'below_band')
"""

CAUTION_ROLLUP_SQL = "WITH " + _KPI + """
SELECT 'customer_churn_rate' AS metric,
  count(*) FILTER (WHERE customer_churn_rate IS NOT NULL AND customer_churn_caution) AS flagged_periods,
  min(month) FILTER (WHERE customer_churn_rate IS NOT NULL AND customer_churn_caution) AS first_flagged,
  max(month) FILTER (WHERE customer_churn_rate IS NOT NULL AND customer_churn_caution) AS last_flagged
FROM kpi
UNION ALL
SELECT 'revenue_churn_rate',
  count(*) FILTER (WHERE revenue_churn_rate IS NOT NULL AND revenue_churn_caution),
  min(month) FILTER (WHERE revenue_churn_rate IS NOT NULL AND revenue_churn_caution),
  max(month) FILTER (WHERE revenue_churn_rate IS NOT NULL AND revenue_churn_caution)
FROM kpi
"""

PERIOD_COVERAGE_SQL = "WITH " + _KPI + """
SELECT min(month) AS first_month, max(month) AS last_month,
       strftime(min(month), '%b %Y') AS first_label, strftime(max(month), '%b %Y') AS last_label
FROM kpi
"""

KPI_GROWTH_PADDED_SQL = "WITH " + _KPI + """,
f AS (
  SELECT month,
    last_value(mrr IGNORE NULLS) OVER w AS fm, last_value(arpu IGNORE NULLS) OVER w AS fa,
    last_value(CAST(active_customers AS DOUBLE) IGNORE NULLS) OVER w AS fc
  FROM kpi WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT month,
  CASE WHEN lag(fm) OVER o <> 0 THEN fm / lag(fm) OVER o - 1 END AS mrr_growth_rate,
  CASE WHEN lag(fa) OVER o <> 0 THEN fa / lag(fa) OVER o - 1 END AS arpu_growth_rate,
  CASE WHEN lag(fc) OVER o <> 0 THEN fc / lag(fc) OVER o - 1 END AS active_customer_growth_rate
FROM f WINDOW o AS (ORDER BY month)
"""

SCENARIO_NORMALIZE_SQL = """
WITH top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY position) - 1 AS INTEGER) AS scenario_index
  FROM band_scenarios ORDER BY position LIMIT 8
),
parsed AS (
  SELECT scenario_index,
    CASE WHEN trim(label) IS NULL OR trim(label) = '' THEN 'Scenario ' || (scenario_index + 1)
         ELSE trim(label) END AS label,
    TRY_CAST(trim(multiplier) AS DOUBLE) AS k0
  FROM top
),
k AS (
  SELECT *, CASE WHEN k0 IS NULL OR isnan(k0) OR isinf(k0) OR k0 = 0 THEN 1.25 ELSE k0 END AS k1 FROM parsed
)
SELECT scenario_index,
  COALESCE(NULLIF(trim(regexp_replace(lower(label), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'scenario')
    || '_' || scenario_index AS scenario_id,
  label, CAST(round(CAST(CAST(greatest(0.1, k1) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS k
FROM k
"""

SUBSCRIPTIONS_CURRENT_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rk FROM subscriptions)
WHERE rk = 1
"""

CHURN_INGEST_SQL = """
SELECT c.churn_event_id, c.account_id, c.churn_date, CAST(date_trunc('month', c.churn_date) AS DATE) AS churn_month,
  lower(trim(c.reason_code)) AS reason_code, c.refund_amount_usd, c.is_reactivation,
  NULLIF(regexp_replace(c.feedback_text, '^\\s+|\\s+$', '', 'g'), '') AS feedback_text,
  c.reported_at,
  CAST(CAST(timezone('UTC', c.reported_at) AS DATE) - c.churn_date AS INTEGER) AS days_late,
  a.account_id IS NULL AS is_orphan
FROM (SELECT DISTINCT * FROM churn_events) c LEFT JOIN accounts a ON a.account_id = c.account_id
"""

SUBSCRIPTIONS_INGEST_SQL = """
WITH t AS (
  SELECT DISTINCT subscription_id, account_id, start_date, end_date,
    TRY_CAST(trim(mrr_amount) AS DECIMAL(18,2)) AS mrr, updated_at
  FROM subscriptions
)
SELECT t.*, list_sort(list_filter([
    CASE WHEN mrr IS NULL THEN 'bad_amount' END,
    CASE WHEN end_date < start_date THEN 'end_before_start' END,
    CASE WHEN t.account_id IS NULL THEN 'missing_account' END,
    CASE WHEN start_date IS NULL THEN 'missing_start' END,
    CASE WHEN t.account_id IS NOT NULL AND a.account_id IS NULL THEN 'unknown_account' END], lambda x: x IS NOT NULL)) AS issues
FROM t LEFT JOIN accounts a ON a.account_id = t.account_id
"""

BETA_FEATURE_ADOPTION_SQL = """
WITH u AS (SELECT DISTINCT * FROM feature_usage),
m AS (SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS month FROM u),
act AS (SELECT month, count(DISTINCT subscription_id) AS active FROM m GROUP BY month)
SELECT replace(lower(trim(feature_name)), ' ', '_') AS feature, m.month,
  count(DISTINCT subscription_id) AS subscriptions, CAST(sum(usage_count) AS BIGINT) AS usage_count,
  count(DISTINCT subscription_id) / any_value(act.active) AS share
FROM m JOIN act USING (month)
WHERE is_beta_feature AND feature_name IS NOT NULL
GROUP BY 1, 2
"""

USAGE_DAILY_SIGNALS_SQL = """
WITH u AS (SELECT DISTINCT * FROM feature_usage WHERE feature_name IS NOT NULL),
d AS (
  SELECT replace(lower(trim(feature_name)), ' ', '_') AS feature, usage_date,
         CAST(sum(COALESCE(usage_count, 0)) AS BIGINT) AS value
  FROM u GROUP BY 1, 2
),
days AS (
  SELECT feature, CAST(unnest(generate_series(CAST(min(usage_date) AS TIMESTAMP), CAST(max(usage_date) AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS DATE) AS usage_date
  FROM d GROUP BY feature
),
s AS (SELECT feature, usage_date, COALESCE(value, 0) AS value FROM days LEFT JOIN d USING (feature, usage_date)),
st AS (
  SELECT *, count(value) OVER w AS n_, min(value) OVER w AS lo_, max(value) OVER w AS hi_,
         avg(value) OVER w AS mean_, stddev_samp(value) OVER w AS sd_
  FROM s WINDOW w AS (PARTITION BY feature ORDER BY usage_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)
),
b AS (
  SELECT *, center + 1.25 * dev AS upper, center - 1.25 * dev AS lower FROM (
    SELECT *, CASE WHEN n_ >= 182 THEN CASE WHEN lo_ = hi_ THEN lo_ ELSE mean_ END END AS center,
              CASE WHEN n_ >= 182 THEN CASE WHEN lo_ = hi_ THEN 0.0 ELSE sd_ END END AS dev FROM st)
)
SELECT feature, usage_date, value, center, upper, lower,
  CASE WHEN center IS NULL THEN 'warming_up' WHEN value > upper THEN 'above_band'
       WHEN value < lower THEN 'below_band' ELSE 'normal' END AS signal
FROM b
"""

SUPPORT_WEEKLY_SIGNALS_SQL = """
WITH t AS (
  SELECT lower(trim(priority)) AS priority,
         CAST(date_trunc('week', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS week_start
  FROM support_tickets
),
w AS (SELECT priority, week_start, count(*) AS value FROM t GROUP BY ALL),
weeks AS (
  SELECT priority, CAST(unnest(generate_series(CAST(min(week_start) AS TIMESTAMP), CAST(max(week_start) AS TIMESTAMP),
                                               INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM w GROUP BY priority
),
s AS (
  SELECT k.priority, k.week_start, CAST(COALESCE(w.value, 0) AS BIGINT) AS value
  FROM weeks k LEFT JOIN w ON k.priority IS NOT DISTINCT FROM w.priority AND k.week_start = w.week_start
),
st AS (
  SELECT *, count(value) OVER x AS n_, min(value) OVER x AS lo_, max(value) OVER x AS hi_,
         avg(value) OVER x AS mean_, stddev_samp(value) OVER x AS sd_
  FROM s WINDOW x AS (PARTITION BY priority ORDER BY week_start ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
),
b AS (
  SELECT *, center + 1.25 * dev AS upper, center - 1.25 * dev AS lower FROM (
    SELECT *, CASE WHEN n_ >= 26 THEN CASE WHEN lo_ = hi_ THEN lo_ ELSE mean_ END END AS center,
              CASE WHEN n_ >= 26 THEN CASE WHEN lo_ = hi_ THEN 0.0 ELSE sd_ END END AS dev FROM st)
)
SELECT priority, week_start, value, center, upper, lower,
  CASE WHEN center IS NULL THEN 'warming_up' WHEN value > upper THEN 'above_band'
       WHEN value < lower THEN 'below_band' ELSE 'normal' END AS signal
FROM b
"""

USAGE_STREAM_DAILY_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT * FROM feature_usage)
SELECT usage_date, replace(lower(trim(feature_name)), ' ', '_') AS feature,
  CAST(count(*) AS BIGINT) AS events,
  CAST(COALESCE(sum(usage_count), 0) AS BIGINT) AS usage_count,
  CAST(COALESCE(sum(usage_duration_secs), 0) AS BIGINT) AS duration_secs,
  CAST(COALESCE(sum(error_count), 0) AS BIGINT) AS errors,
  CAST(count(DISTINCT subscription_id) AS BIGINT) AS subscriptions
FROM u GROUP BY 1, 2
"""

METRIC_LONG_FORM_SQL = "WITH " + _KPI + """,
long AS (
  SELECT * FROM (SELECT month, mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                        customer_churn_rate, revenue_churn_rate FROM kpi)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (mrr_growth_rate, arpu_growth_rate, active_customer_growth_rate,
                                              customer_churn_rate, revenue_churn_rate))
)
SELECT l.metric, l.month, l.value, c.label, c.value_format, c.direction
FROM long l LEFT JOIN metric_catalog c USING (metric)
"""
