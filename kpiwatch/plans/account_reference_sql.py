"""Reference SQL (DuckDB) of the account, feature error, event impact and scenario reports."""

UPGRADE_FUNNEL_BY_INDUSTRY_SQL = """
WITH subs AS (
  SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) = 1),
ranks(tier, place) AS (VALUES ('basic', 1), ('pro', 2), ('enterprise', 3))
SELECT lower(trim(a.industry)) AS industry, lower(trim(a.plan_tier)) AS initial_tier,
  count(DISTINCT a.account_id) AS accounts,
  count(DISTINCT a.account_id) FILTER (s.subscription_id IS NOT NULL) AS subscribed,
  count(DISTINCT a.account_id) FILTER (r.place > o.place) AS higher_tier,
  count(DISTINCT a.account_id) FILTER (s.upgrade_flag) AS upgraded_mid_cycle,
  count(DISTINCT a.account_id) FILTER (r.place > o.place) / nullif(count(DISTINCT a.account_id) FILTER (s.subscription_id IS NOT NULL), 0)
    AS upgrade_rate
FROM accounts a LEFT JOIN subs s USING (account_id)
LEFT JOIN ranks o ON o.tier = lower(trim(a.plan_tier)) LEFT JOIN ranks r ON r.tier = lower(trim(s.plan_tier))
GROUP BY 1, 2
"""

SUPPORT_LATENCY_BY_PLAN_SQL = """
WITH t AS (
  SELECT lower(trim(a.plan_tier)) AS plan_tier,
    CASE WHEN a.seats < 1 THEN 0 ELSE CAST(10 ** floor(log10(a.seats)) AS int) END AS seat_band,
    CASE WHEN first_response_time_minutes >= 0 THEN first_response_time_minutes END AS response,
    CASE WHEN resolution_time_hours >= 0 AND isfinite(resolution_time_hours) THEN resolution_time_hours END AS resolution
  FROM support_tickets LEFT JOIN accounts a USING (account_id))
SELECT plan_tier, seat_band, count(*) AS tickets,
  quantile_disc(response, 0.5) AS response_p50, quantile_disc(response, 0.9) AS response_p90,
  quantile_disc(resolution, 0.5) AS resolution_p50, quantile_disc(resolution, 0.9) AS resolution_p90
FROM t GROUP BY 1, 2
"""

FEATURE_ERROR_SIGNALS_SQL = """
WITH u AS (
  SELECT DISTINCT ON (usage_id) replace(lower(trim(feature_name)), ' ', '_') AS feature, usage_date, error_count
  FROM feature_usage WHERE feature_name IS NOT NULL),
days AS (
  SELECT feature, CAST(unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY)) AS date) AS usage_date
  FROM u GROUP BY feature),
v AS (
  SELECT feature, usage_date, sum(error_count) / count(error_count) AS value
  FROM days LEFT JOIN u USING (feature, usage_date) GROUP BY ALL),
w AS (
  SELECT *, count(value) OVER r AS n, avg(value) OVER r AS mean, stddev_samp(value) OVER r AS dev,
    min(value) OVER r AS lo, max(value) OVER r AS hi
  FROM v WINDOW r AS (PARTITION BY feature ORDER BY usage_date ROWS 364 PRECEDING)),
b AS (
  SELECT feature, usage_date, value, CASE WHEN n >= 182 THEN mean END AS center,
    CASE WHEN lo = hi THEN 0 ELSE dev END * 1.25 AS reach FROM w)
SELECT feature, usage_date, value, center, center + reach AS upper, center - reach AS lower,
  CASE WHEN center IS NULL THEN 'warming_up' WHEN value > center + reach THEN 'above_band'
    WHEN value < center - reach THEN 'below_band' ELSE 'normal' END AS signal
FROM b
"""

# Non-null readings of each series with its number and the baseline shift at each of them.
_SHIFTS = """
readings AS (
  SELECT tenant_id, metric, period, segment, CASE WHEN isfinite(value) THEN value END AS value FROM metric_readings
  QUALIFY row_number() OVER (PARTITION BY tenant_id, metric, period ORDER BY recorded_at DESC, reading_id DESC) = 1),
shifts AS (
  SELECT *, row_number() OVER s AS place,
    CASE WHEN row_number() OVER s >= 15 THEN avg(value) OVER recent - avg(value) OVER base END AS shift,
    greatest(1.5 * stddev_samp(value) OVER base, 0.05 * abs(avg(value) OVER base), 0.0001) AS threshold
  FROM readings WHERE value IS NOT NULL
  WINDOW s AS (PARTITION BY tenant_id, metric ORDER BY period),
    recent AS (PARTITION BY tenant_id, metric ORDER BY period ROWS 2 PRECEDING),
    base AS (PARTITION BY tenant_id, metric ORDER BY period ROWS BETWEEN 14 PRECEDING AND 3 PRECEDING))
"""

SCENARIO_BACKTEST_SQL = f"""
WITH {_SHIFTS},
sides AS (
  SELECT *, CASE WHEN abs(shift) > threshold THEN sign(shift) ELSE 0 END AS side FROM shifts),
onsets AS (
  SELECT tenant_id, metric, place, side <> 0 AND side <> coalesce(lag(side) OVER s, 0) AS onset, period FROM sides
  WINDOW s AS (PARTITION BY tenant_id, metric ORDER BY place)),
stats AS (
  SELECT tenant_id, metric, period, value, count(value) OVER r AS n, avg(value) OVER r AS mean,
    CASE WHEN min(value) OVER r = max(value) OVER r THEN 0 ELSE stddev_samp(value) OVER r END AS dev
  FROM readings WINDOW r AS (PARTITION BY tenant_id, metric ORDER BY period ROWS 11 PRECEDING)),
points AS (
  SELECT o.*, scenario_id, coalesce(n >= 6 AND abs(value - mean) > k * dev, false) AS alert
  FROM onsets o JOIN stats USING (tenant_id, metric, period),
    (VALUES ('early_signal', 0.75), ('normal', 1.25), ('flexible', 1.5)) AS scenarios(scenario_id, k))
SELECT scenario_id, metric, count(*) FILTER (alert) AS alerts, count(*) FILTER (onset) AS onsets,
  count(*) FILTER (onset AND EXISTS (
    SELECT 1 FROM points q WHERE q.alert AND q.scenario_id = p.scenario_id AND q.tenant_id = p.tenant_id AND q.metric = p.metric
      AND q.place BETWEEN p.place - 2 AND p.place)) AS caught,
  count(*) FILTER (alert AND NOT EXISTS (
    SELECT 1 FROM points q WHERE q.onset AND q.scenario_id = p.scenario_id AND q.tenant_id = p.tenant_id AND q.metric = p.metric
      AND q.place BETWEEN p.place AND p.place + 2)) AS unconfirmed
FROM points p GROUP BY 1, 2
"""

EVENT_IMPACT_SQL = f"""
WITH {_SHIFTS},
changes AS (
  SELECT * FROM business_events
  WHERE lower(trim(action)) = 'remove' OR (lower(trim(action)) = 'add' AND event_date IS NOT NULL AND trim(label) <> '')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY change_id DESC) = 1),
events AS (
  SELECT event_id, CAST(date_trunc('month', event_date) AS date) AS month, trim(label) AS label, scope
  FROM changes WHERE lower(trim(action)) = 'add'),
thirds AS (
  SELECT e.event_id, e.month, e.label, e.scope, s.*, c.direction
  FROM events e JOIN shifts s ON s.period >= e.month JOIN metric_catalog c ON c.metric = s.metric
  QUALIFY row_number() OVER (PARTITION BY e.event_id, s.tenant_id, s.metric ORDER BY s.period) = 3),
judged AS (
  SELECT event_id, metric, month, label, CASE WHEN abs(shift) <= threshold THEN 0
    ELSE sign(shift) * CASE WHEN lower(trim(direction)) = 'lower' THEN -1 ELSE 1 END END AS verdict
  FROM thirds WHERE shift IS NOT NULL AND (scope IS NULL OR lower(trim(scope)) = lower(trim(segment))))
SELECT event_id, metric, month, label, count(*) AS series, count(*) FILTER (verdict = 1) AS positive,
  count(*) FILTER (verdict = -1) AS negative, count(*) FILTER (verdict = 0) AS unchanged
FROM judged GROUP BY ALL
"""
