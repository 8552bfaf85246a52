"""Service-call and incident analytics on Spark.

The package turns the raw exports of an emergency dispatch system (one row per
unit dispatched to a call) and its incident reports into typed tables and
answers operational questions with the DataFrame API and Spark SQL.

Subpackages:

* ``functions`` - column expressions: strict date parsing, text normalization.
* ``sources`` - table, CSV and Parquet readers and writers, shared storage.
* ``operators`` - reusable table operators: profiling, version selection,
  skew-safe ordered scans, connected components.
* ``plans`` - the analyses themselves, one function per question, each with a
  ``run_*`` job taking ``(spark, root)`` where ``root`` holds the tables.
* ``streaming`` - Structured Streaming ingest, dedupe, counts and upserts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
