"""quarry: Spark jobs for a mining-company star-schema warehouse.

The package turns the warehouse's reports, time-series analytics, table
changes and data-quality pipelines into lazy DataFrame plans:

* ``quarry.sources``   -- reading warehouse tables (Parquet) and streams.
* ``quarry.functions`` -- column expressions: rounding, safe ratios, date keys,
  text decoding and ordered validation rules.
* ``quarry.operators`` -- reusable DataFrame -> DataFrame operators (joins,
  aggregates, windows, set operations, table changes, data quality, layout).
* ``quarry.plans``     -- the named jobs, each a function of
  ``(spark, warehouse_root)`` returning a DataFrame.
* ``quarry.streaming`` -- Structured Streaming jobs over telemetry.
"""

__version__ = "0.1.0"
