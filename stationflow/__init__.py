"""stationflow: bike-share station availability analytics on Apache Spark.

The package turns landed API pages and topic records into a duplicate-free
snapshot history, keeps each station's latest state, maintains hourly and
daily rollups and 24-hour rankings, and computes network indicators, quality
audits, sequence analyses and forecasts -- all as DataFrame jobs.

Layout:

* ``functions``  -- reusable Column expressions (exact rounding, time buckets,
  derived station fields).
* ``sources``    -- table readers, page collection and message encode/decode.
* ``operators``  -- pure ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- jobs that compose operators and write tables
  (ingest, refresh cycle, backfills, maintenance).
* ``streaming``  -- Structured Streaming versions of the loaders and monitors.
* ``jobs``       -- one ``(spark, data_dir, **params)`` entry point per query.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
