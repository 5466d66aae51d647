"""Reference SQL (DuckDB) of account health, churn records, retention, and the causes of alerts, row by row."""

from kpiwatch.plans.kpi_reference_sql import _CURRENT_TERMS, LIFECYCLE_ROWS_SQL, MONTHLY_KPIS_SQL
from kpiwatch.plans.signal_reference_sql import TENANT_SIGNAL_TIMELINE_SQL

ACCOUNT_HEALTH_SQL = "WITH " + _CURRENT_TERMS.format(grain="month").strip() + """,
day AS (SELECT DATE '2026-12-31' AS d),
used AS (
  SELECT t.account_id, u.usage_date, u.usage_count, u.error_count
  FROM (SELECT DISTINCT * FROM feature_usage) u JOIN terms t USING (subscription_id)),
tickets AS (SELECT DISTINCT * FROM support_tickets)
SELECT a.account_id,
  (SELECT count(*) FROM terms t WHERE t.account_id = a.account_id AND t.start_date <= d AND (t.end_date IS NULL OR t.end_date > d))
    AS active_subscriptions,
  coalesce((SELECT sum(amount) FROM terms t
            WHERE t.account_id = a.account_id AND t.start_date <= d AND (t.end_date IS NULL OR t.end_date > d)), 0) AS mrr,
  (SELECT max(churn_date) FROM churn_events c WHERE c.account_id = a.account_id AND c.churn_date <= d) AS last_churn_date,
  coalesce((SELECT sum(usage_count) FROM used u WHERE u.account_id = a.account_id AND usage_date BETWEEN d - 27 AND d), 0) AS usage,
  coalesce((SELECT sum(usage_count) FROM used u WHERE u.account_id = a.account_id AND usage_date BETWEEN d - 55 AND d - 28), 0)
    AS previous_usage,
  coalesce((SELECT sum(error_count) FROM used u WHERE u.account_id = a.account_id AND usage_date BETWEEN d - 27 AND d), 0) AS errors,
  (SELECT count(*) FROM tickets s WHERE s.account_id = a.account_id AND CAST(submitted_at AS date) BETWEEN d - 27 AND d) AS tickets,
  (SELECT count(*) FROM tickets s WHERE s.account_id = a.account_id AND CAST(submitted_at AS date) <= d
     AND (closed_at IS NULL OR CAST(closed_at AS date) > d)) AS open_tickets
FROM (SELECT DISTINCT account_id FROM accounts) a, day
"""

CHURN_RECONCILIATION_SQL = "WITH " + _CURRENT_TERMS.format(grain="month").strip() + """,
ends AS (
  SELECT subscription_id, account_id, amount AS mrr, end_p AS books_end,
    (SELECT CAST(date_trunc('month', min(churn_date)) AS date) FROM churn_events c
     WHERE c.account_id = t.account_id AND (t.start_date IS NULL OR c.churn_date >= t.start_date)) AS account_end,
    (SELECT CAST(date_trunc('month', min(cancelled_at)) AS date) FROM cancellations x
     WHERE x.subscription_id = t.subscription_id) AS cancellation_end
  FROM terms t),
counted AS (
  SELECT *, CAST(books_end IS NOT NULL AS int) + CAST(account_end IS NOT NULL AS int) + CAST(cancellation_end IS NOT NULL AS int) AS known,
    date_diff('month', least(books_end, account_end, cancellation_end), greatest(books_end, account_end, cancellation_end)) AS months_apart
  FROM ends)
SELECT * EXCLUDE (known, months_apart), CASE WHEN known = 0 THEN 'open' WHEN known = 1 THEN 'single'
  WHEN months_apart = 0 THEN 'agreed' ELSE 'conflict' END AS verdict, months_apart
FROM counted
"""

REVENUE_RETENTION_SQL = "WITH life AS (" + LIFECYCLE_ROWS_SQL + """),
months AS (
  SELECT CAST(unnest(generate_series(CAST(min(start_period) AS timestamp),
    CAST(greatest(max(start_period), max(inactive_period)) AS timestamp), INTERVAL 1 MONTH)) AS date) AS month FROM life),
active AS (
  SELECT account_id, month, sum(amount) AS revenue
  FROM months JOIN life ON start_period <= month AND (inactive_period IS NULL OR inactive_period > month)
  WHERE account_id IS NOT NULL GROUP BY ALL)
SELECT lower(trim(industry)) AS segment, m.month, count(*) AS base_accounts, count(n.account_id) AS retained_accounts,
  sum(b.revenue) AS base_mrr, sum(coalesce(n.revenue, 0)) AS current_mrr, sum(least(b.revenue, coalesce(n.revenue, 0))) AS kept_mrr,
  CAST(sum(coalesce(n.revenue, 0)) AS double) / CAST(sum(b.revenue) AS double) AS net_retention,
  CAST(sum(least(b.revenue, coalesce(n.revenue, 0))) AS double) / CAST(sum(b.revenue) AS double) AS gross_retention
FROM months m JOIN active b ON b.month = m.month - INTERVAL 12 MONTH AND b.revenue > 0
LEFT JOIN active n ON n.account_id = b.account_id AND n.month = m.month
LEFT JOIN accounts a ON a.account_id = b.account_id
GROUP BY 1, 2
"""

ALERT_INCIDENTS_SQL = "WITH timeline AS (" + TENANT_SIGNAL_TIMELINE_SQL + """),
points AS (
  SELECT t.*, signal IN ('above_band', 'below_band') AS alert, max(period) OVER s AS newest,
    abs(value - center) / ((upper - center) / 1.25) AS deviation,
    CASE WHEN (signal = 'above_band') = (lower(trim(direction)) = 'higher') THEN 'opportunity' WHEN direction IS NOT NULL THEN 'risk' END AS tone
  FROM timeline t LEFT JOIN metric_catalog USING (metric) WHERE value IS NOT NULL
  WINDOW s AS (PARTITION BY tenant_id, metric)),
runs AS (SELECT *, count(*) FILTER (NOT alert) OVER (PARTITION BY tenant_id, metric ORDER BY period) AS run FROM points)
SELECT tenant_id, metric, min(period) AS first_month, max(period) AS last_month, count(*) AS periods,
  first(period ORDER BY deviation DESC, period) AS peak_month, max(deviation) AS peak_deviation,
  first(tone ORDER BY deviation DESC, period) AS tone, bool_or(period = newest) AS is_open,
  first(CASE WHEN explained THEN event_id END ORDER BY period) AS event_id
FROM runs WHERE alert GROUP BY tenant_id, metric, run
"""

ALERT_DRIVERS_SQL = "WITH kpi AS (" + MONTHLY_KPIS_SQL + "), life AS (" + LIFECYCLE_ROWS_SQL + """),
tagged AS (SELECT life.*, lower(trim(industry)) AS segment FROM life LEFT JOIN accounts USING (account_id)),
own AS (
  SELECT s.segment, k.month,
    coalesce(sum(amount) FILTER (start_period <= month AND (inactive_period IS NULL OR inactive_period > month)), 0) AS mrr,
    count(DISTINCT account_id) FILTER (start_period <= month AND (inactive_period IS NULL OR inactive_period > month)) AS active,
    count(DISTINCT account_id) FILTER (inactive_period = month) AS churned,
    coalesce(sum(amount) FILTER (inactive_period = month), 0) AS lost
  FROM (SELECT DISTINCT segment FROM tagged) s CROSS JOIN kpi k JOIN tagged t ON t.segment IS NOT DISTINCT FROM s.segment
  GROUP BY 1, 2),
parts AS (
  SELECT o.segment, o.month, unnest([
    {'metric': 'mrr_growth_rate', 'value': mrr_growth_rate,
     'part': CAST(o.mrr - lag(o.mrr) OVER w AS double) / nullif(k.starting_mrr, 0)},
    {'metric': 'active_customer_growth_rate', 'value': active_customer_growth_rate,
     'part': (o.active - lag(o.active) OVER w) / nullif(k.starting_customers, 0)},
    {'metric': 'customer_churn_rate', 'value': customer_churn_rate, 'part': o.churned / nullif(k.starting_customers, 0)},
    {'metric': 'revenue_churn_rate', 'value': revenue_churn_rate, 'part': CAST(o.lost AS double) / nullif(k.starting_mrr, 0)}],
    recursive := true)
  FROM own o JOIN kpi k USING (month) WINDOW w AS (PARTITION BY o.segment ORDER BY o.month)),
usual AS (
  SELECT *, avg(CASE WHEN value IS NOT NULL THEN part END) OVER w AS usual, count(value) OVER w AS known,
    avg(value) OVER w AS center, stddev_samp(value) OVER w * 1.25 AS reach
  FROM parts WINDOW w AS (PARTITION BY segment, metric ORDER BY month ROWS 11 PRECEDING))
SELECT metric, month, CASE WHEN value > center THEN 'above' ELSE 'below' END AS side, segment,
  part AS contribution, usual, part - usual AS excess
FROM usual WHERE known >= 6 AND abs(value - center) > reach
"""

LEADING_INDICATORS_SQL = """
WITH readings AS (
  SELECT tenant_id, metric, period, CASE WHEN isfinite(value) THEN value END AS value FROM metric_readings
  QUALIFY row_number() OVER (PARTITION BY tenant_id, metric, period ORDER BY recorded_at DESC, reading_id DESC) = 1),
changes AS (
  SELECT a.tenant_id, a.metric, a.period, a.value - b.value AS change
  FROM readings a JOIN readings b ON a.tenant_id = b.tenant_id AND a.metric = b.metric AND b.period = a.period - INTERVAL 1 MONTH
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL),
scaled AS (
  SELECT tenant_id, metric, period, change / sqrt(avg(change * change) OVER (PARTITION BY tenant_id, metric)) AS change FROM changes
  QUALIFY avg(change * change) OVER (PARTITION BY tenant_id, metric) > 0),
names AS (SELECT DISTINCT metric FROM scaled),
pairs AS (
  SELECT x.metric AS leader, y.metric AS follower, date_diff('month', x.period, y.period) AS lag, x.change AS x, y.change AS y
  FROM scaled x JOIN scaled y ON x.tenant_id = y.tenant_id AND date_diff('month', x.period, y.period) BETWEEN 0 AND 6)
SELECT l.metric AS leader, f.metric AS follower, g.lag, count(x) AS pairs,
  CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM names l CROSS JOIN names f CROSS JOIN range(7) g(lag)
LEFT JOIN pairs p ON p.leader = l.metric AND p.follower = f.metric AND p.lag = g.lag
GROUP BY 1, 2, 3
"""
