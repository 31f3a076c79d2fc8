"""pitwall: motorsport timing analytics on Apache Spark.

The package turns raw timing tables (event calendar, laps, weather samples,
session classifications and entry lists) into cleaned current views,
per-driver features, learned finishing-order forecasts and their evaluation,
all as Spark DataFrame plans that handle every series, season and event in
one pass.

Layout:

- ``sources``: declared table schemas, readers, batch ingestion.
- ``functions``: column expressions shared by every job.
- ``operators``: relational building blocks (current views, calendar
  selection, lap and weather statistics, history joins, diagnostics).
- ``plans``: end-to-end jobs (training sets, model training, scoring,
  evaluation and walk-forward backtests).
- ``streaming``: Structured Streaming versions of the live jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
