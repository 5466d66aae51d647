"""kpiwatch: subscription KPIs and time-series signal bands on Spark.

The package turns raw subscription, churn and metric tables into monthly
KPI tables, rolling signal bands, momentum/persistence/baseline signals and
plain-language verdicts, all as lazy Spark DataFrames.

Sub-packages:

* ``sources``   -- declared schemas, table readers, header binding, sinks.
* ``functions`` -- Column-level helpers (tones, stories, formats, labels).
* ``operators`` -- DataFrame -> DataFrame building blocks (lifecycle, KPIs,
  bands, signals, events, readings, views).
* ``plans``     -- end-to-end jobs over a data folder, one per report.
* ``streaming`` -- Structured Streaming variants of the ingest jobs.
"""

__version__ = "0.1.0"
