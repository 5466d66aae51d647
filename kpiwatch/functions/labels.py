"""Human labels for metric names, signal classes and periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the known metrics; other names are title-cased.
METRIC_LABELS = {
    "mrr": "MRR",
    "arr": "ARR",
    "arpu": "ARPU",
    "ltv": "LTV",
    "mrr_growth_rate": "MRR Growth",
    "arpu_growth_rate": "ARPU Growth",
    "active_customers": "Active Customers",
    "active_customer_growth_rate": "Customer Growth",
    "new_customers": "New Customers",
    "net_customer_adds": "Net Customer Adds",
    "customer_churn_rate": "Customer Churn",
    "revenue_churn_rate": "Revenue Churn",
    "churned_customers": "Churned Customers",
    "churned_mrr": "Churned MRR",
}


def metric_label(metric: Column) -> Column:
    known = F.create_map(*[x for k, v in METRIC_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(known[metric], F.initcap(F.regexp_replace(metric, "_", " ")))


def signal_label(signal: Column) -> Column:
    return F.regexp_replace(signal, "_", " ")


def period_label(period: Column) -> Column:
    return F.date_format(period, "yyyy-MM")


def month_year_label(month: Column) -> Column:
    """``Jan 2023`` style label."""
    return F.date_format(month, "MMM yyyy")
