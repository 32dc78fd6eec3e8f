"""shoplytics: Spark jobs for an online shop's traffic, orders and message streams.

The package is organised by layer:

* ``sources``   - reading tables, text files and topics; writing sinks.
* ``functions`` - column expressions (lenient number parsing, minute keys,
  page-type integers, key/value token parsing) built only from Spark's
  built-in functions so they stay inside whole-stage code generation.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (funnel metrics,
  series windows, key/value windows, data-quality checks, forest scoring).
* ``plans``     - whole jobs composed from operators, each taking a SparkSession
  and a folder of Parquet tables.
* ``streaming`` - Structured Streaming versions of the window jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
