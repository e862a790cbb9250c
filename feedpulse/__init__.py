"""feedpulse: product analytics for feed and messenger event logs on Apache Spark.

The package turns two raw event logs (feed views and likes, messenger sends) and a
long table of 15-minute metric points into daily engagement slices, KPI reports,
audience and cohort tables, and anomaly alerts, in batch or with Structured Streaming.

Layout:

- ``sources``: declared schemas, table readers and validating ingest.
- ``functions``: column expressions shared by all operators (time buckets,
  safe ratios, half-to-even rounding, percent changes).
- ``operators``: DataFrame-to-DataFrame transformations, one per table the product
  computes.
- ``sinks``: partitioned and keyed table writers.
- ``plans``: the scheduled jobs, composing operators, sinks and a job clock.
- ``streaming``: incremental versions of the jobs over logs read as streams.
"""

__version__ = "0.1.0"
