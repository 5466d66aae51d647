"""Reference SQL (DuckDB dialect) for the KPI tables, written in the naive form.

Each month is compared with every lifecycle row (spine x lifecycle), which is
independent of the interval-delta plan the library runs on Spark.  Tests run
these statements over the same tables and compare the results.
"""

# Latest version of each subscription and its typed terms, at month grain.
_CURRENT_TERMS = """
subs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
    FROM subscriptions) WHERE rn = 1
),
terms AS (
  SELECT subscription_id, account_id, start_date, end_date,
         CAST(date_trunc('{grain}', start_date) AS DATE) AS s,
         CAST(date_trunc('{grain}', end_date) AS DATE) AS end_p,
         COALESCE(TRY_CAST(trim(mrr_amount) AS DECIMAL(18,2)), 0) AS amount
  FROM subs
)"""

# Lifecycle rows joined to distinct account churn events.
_ACCOUNT_LIFE = """
churn AS (
  SELECT account_id, CAST(date_trunc('{grain}', churn_date) AS DATE) AS c
  FROM (SELECT DISTINCT churn_event_id, account_id, churn_date FROM churn_events)
  WHERE account_id IS NOT NULL
),
life AS (
  SELECT {seg} t.account_id, t.s, COALESCE(c.c, t.end_p) AS e, t.amount
  FROM terms t LEFT JOIN churn c ON t.account_id = c.account_id
)"""

# KPI columns from lifecycle rows, by the definitions, month by month.
_KPI_TAIL = """
bounds AS (SELECT {segk} min(s) AS lo, greatest(max(s), max(e)) AS hi FROM life {segg}),
spine AS (
  SELECT {segk} CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                       INTERVAL {step} MONTH)) AS DATE) AS month
  FROM bounds WHERE lo IS NOT NULL
),
base AS (
  SELECT {segm} m.month,
    COALESCE(sum(CASE WHEN l.s <= m.month AND (l.e IS NULL OR l.e > m.month) THEN l.amount END), 0) AS mrr_d,
    COALESCE(sum(CASE WHEN l.s < m.month AND (l.e IS NULL OR l.e >= m.month) THEN l.amount END), 0) AS smrr_d,
    COALESCE(sum(CASE WHEN l.e = m.month THEN l.amount END), 0) AS cmrr_d,
    count(DISTINCT CASE WHEN l.s <= m.month AND (l.e IS NULL OR l.e > m.month) THEN l.account_id END) AS active_customers,
    count(DISTINCT CASE WHEN l.s < m.month AND (l.e IS NULL OR l.e >= m.month) THEN l.account_id END) AS starting_customers,
    count(DISTINCT CASE WHEN l.e = m.month THEN l.account_id END) AS churned_customers,
    count(DISTINCT CASE WHEN l.s = m.month THEN l.account_id END) AS new_customers
  FROM spine m JOIN life l ON {segjoin}
  GROUP BY {segm} m.month
),
k1 AS (
  SELECT {segb} month,
    CAST(mrr_d AS DOUBLE) AS mrr, CAST(mrr_d * 12 AS DOUBLE) AS arr,
    CAST(active_customers AS BIGINT) AS active_customers,
    CAST(starting_customers AS BIGINT) AS starting_customers,
    CAST(new_customers AS BIGINT) AS new_customers,
    CAST(new_customers - churned_customers AS BIGINT) AS net_customer_adds,
    CASE WHEN active_customers <> 0 THEN CAST(mrr_d AS DOUBLE) / active_customers END AS arpu,
    CASE WHEN starting_customers <> 0 THEN CAST(churned_customers AS DOUBLE) / starting_customers END AS customer_churn_rate,
    CASE WHEN smrr_d <> 0 THEN CAST(cmrr_d AS DOUBLE) / CAST(smrr_d AS DOUBLE) END AS revenue_churn_rate,
    CAST(churned_customers AS BIGINT) AS churned_customers,
    CAST(smrr_d AS DOUBLE) AS starting_mrr, CAST(cmrr_d AS DOUBLE) AS churned_mrr
  FROM base
),
k2 AS (
  SELECT *,
    CASE WHEN lag(mrr) OVER w <> 0 THEN mrr / lag(mrr) OVER w - 1 END AS mrr_growth_rate,
    CASE WHEN lag(arpu) OVER w <> 0 THEN arpu / lag(arpu) OVER w - 1 END AS arpu_growth_rate,
    CASE WHEN lag(active_customers) OVER w <> 0
         THEN CAST(active_customers AS DOUBLE) / lag(active_customers) OVER w - 1 END AS active_customer_growth_rate,
    CASE WHEN count(customer_churn_rate) OVER w6 >= 3 THEN avg(customer_churn_rate) OVER w6 END
      AS customer_churn_rate_smoothed_6p
  FROM k1
  WINDOW w AS ({segp} ORDER BY month),
         w6 AS ({segp} ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT {segb} month, mrr, arr, active_customers, starting_customers, new_customers, net_customer_adds,
  arpu, customer_churn_rate, revenue_churn_rate,
  CASE WHEN customer_churn_rate > 0 THEN arpu * 0.8 / customer_churn_rate END AS ltv_raw,
  churned_customers, starting_mrr, churned_mrr, mrr_growth_rate, arpu_growth_rate,
  active_customer_growth_rate,
  starting_customers < 20 AS customer_churn_caution,
  (starting_mrr < 10000 OR COALESCE(revenue_churn_rate > 1, false)) AS revenue_churn_caution,
  customer_churn_rate_smoothed_6p,
  CASE WHEN customer_churn_rate_smoothed_6p > 0 THEN arpu * 0.8 / customer_churn_rate_smoothed_6p END AS ltv,
  (starting_customers < 20 OR customer_churn_rate_smoothed_6p IS NULL) AS ltv_caution
FROM k2
"""

_NO_SEGMENT = dict(seg="", segk="", segg="", segm="", segb="", segp="", segjoin="true")
_SEGMENT = dict(seg="a.segment,", segk="segment,", segg="GROUP BY segment", segm="m.segment,",
                segb="segment,", segp="PARTITION BY segment",
                segjoin="m.segment IS NOT DISTINCT FROM l.segment")


def _kpi_sql(life: str, grain: str = "month", step: int = 1, segment: bool = False) -> str:
    parts = _SEGMENT if segment else _NO_SEGMENT
    head = "WITH " + _CURRENT_TERMS.format(grain=grain).strip() + ",\n" + life.format(grain=grain, **parts).strip()
    return head + ",\n" + _KPI_TAIL.format(step=step, **parts).strip()


MONTHLY_KPIS_SQL = _kpi_sql(_ACCOUNT_LIFE)

QUARTERLY_KPIS_SQL = _kpi_sql(_ACCOUNT_LIFE, grain="quarter", step=3)

MONTHLY_KPIS_WITHOUT_CHURN_SQL = _kpi_sql("""
life AS (SELECT account_id, s, end_p AS e, amount FROM terms)""")

MONTHLY_KPIS_SUBSCRIPTION_CHURN_SQL = _kpi_sql("""
cancel AS (
  SELECT subscription_id,
         CAST(date_trunc('month', CAST(timezone('UTC', cancelled_at) AS DATE)) AS DATE) AS c
  FROM cancellations
),
life AS (
  SELECT t.account_id, t.s, COALESCE(c.c, t.end_p) AS e, t.amount
  FROM terms t LEFT JOIN cancel c ON t.subscription_id = c.subscription_id
)""")

MONTHLY_KPIS_MATCHED_CHURN_SQL = _kpi_sql("""
firsts AS (
  SELECT t.subscription_id, min(ce.churn_date) AS churn_date
  FROM terms t JOIN churn_events ce
    ON t.account_id = ce.account_id AND ce.churn_date >= t.start_date
  GROUP BY t.subscription_id
),
life AS (
  SELECT t.account_id, t.s,
         CASE WHEN f.churn_date IS NULL THEN t.end_p
              WHEN t.end_p IS NULL THEN CAST(date_trunc('month', f.churn_date) AS DATE)
              ELSE least(t.end_p, CAST(date_trunc('month', f.churn_date) AS DATE)) END AS e,
         t.amount
  FROM terms t LEFT JOIN firsts f ON t.subscription_id = f.subscription_id
)""")

SEGMENT_MONTHLY_KPIS_SQL = _kpi_sql("""
churn AS (
  SELECT account_id, CAST(date_trunc('month', churn_date) AS DATE) AS c
  FROM (SELECT DISTINCT churn_event_id, account_id, churn_date FROM churn_events)
  WHERE account_id IS NOT NULL
),
life AS (
  SELECT {seg} t.account_id, t.s, COALESCE(c.c, t.end_p) AS e, t.amount
  FROM terms t LEFT JOIN churn c ON t.account_id = c.account_id
  LEFT JOIN (SELECT account_id, lower(trim(industry)) AS segment FROM accounts) a
    ON t.account_id = a.account_id
)""", segment=True)

LIFECYCLE_ROWS_SQL = "WITH " + _CURRENT_TERMS.format(grain="month").strip() + """,
churn AS (
  SELECT account_id, CAST(date_trunc('month', churn_date) AS DATE) AS c
  FROM (SELECT DISTINCT churn_event_id, account_id, churn_date FROM churn_events)
  WHERE account_id IS NOT NULL
)
SELECT t.subscription_id, t.account_id, t.s AS start_period,
       COALESCE(c.c, t.end_p) AS inactive_period, t.amount
FROM terms t LEFT JOIN churn c ON t.account_id = c.account_id
"""

SUBSCRIPTION_MONTH_MEMBERSHIPS_SQL = "WITH rows AS (" + LIFECYCLE_ROWS_SQL + """),
bounds AS (SELECT greatest(max(start_period), max(inactive_period)) AS hi FROM rows)
SELECT subscription_id, account_id, CAST(m AS DATE) AS month, amount
FROM rows, bounds,
     unnest(generate_series(CAST(start_period AS TIMESTAMP),
                            CAST(COALESCE(inactive_period - INTERVAL 1 MONTH, hi) AS TIMESTAMP),
                            INTERVAL 1 MONTH)) AS g(m)
WHERE start_period IS NOT NULL AND (inactive_period IS NULL OR inactive_period > start_period)
"""

LIFECYCLE_SNAPSHOT_SQL = "WITH rows AS (" + LIFECYCLE_ROWS_SQL + """)
SELECT subscription_id, account_id, start_period, inactive_period,
  COALESCE(start_period <= DATE '2024-06-01', false)
    AND COALESCE(inactive_period IS NULL OR inactive_period > DATE '2024-06-01', false) AS is_active,
  COALESCE(start_period < DATE '2024-06-01', false)
    AND COALESCE(inactive_period IS NULL OR inactive_period >= DATE '2024-06-01', false) AS is_starting,
  COALESCE(inactive_period = DATE '2024-06-01', false) AS is_churned,
  COALESCE(start_period = DATE '2024-06-01', false) AS is_new
FROM rows
"""

REVENUE_COHORTS_BY_REFERRAL_SQL = "WITH kpi AS (" + MONTHLY_KPIS_SQL + "), rows AS (" + LIFECYCLE_ROWS_SQL + """),
cohort_of AS (
  SELECT account_id, lower(trim(referral_source)) AS referral_source,
         CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
  FROM accounts
),
cohorts AS (SELECT referral_source, cohort_month, count(*) AS cohort_accounts FROM cohort_of GROUP BY ALL),
grid AS (SELECT c.*, k.month FROM cohorts c JOIN kpi k ON k.month >= c.cohort_month),
tagged AS (SELECT r.*, c.referral_source, c.cohort_month FROM rows r JOIN cohort_of c USING (account_id))
SELECT g.referral_source, g.cohort_month, g.month, CAST(g.cohort_accounts AS BIGINT) AS cohort_accounts,
  count(DISTINCT CASE WHEN t.start_period <= g.month AND (t.inactive_period IS NULL OR t.inactive_period > g.month)
                      THEN t.account_id END) AS active_accounts,
  CAST(COALESCE(sum(CASE WHEN t.start_period <= g.month AND (t.inactive_period IS NULL OR t.inactive_period > g.month)
                         THEN t.amount END), 0) AS DECIMAL(38,2)) AS mrr
FROM grid g LEFT JOIN tagged t
  ON t.referral_source IS NOT DISTINCT FROM g.referral_source AND t.cohort_month = g.cohort_month
GROUP BY g.referral_source, g.cohort_month, g.month, g.cohort_accounts
"""
