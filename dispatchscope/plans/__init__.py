"""The analyses. Each question is a function from DataFrames to a DataFrame,
plus a ``run_*`` job of ``(spark, root)`` that reads the tables under ``root``.
Where a question's result can be stated in SQL, a ``*_SQL`` constant beside it
gives that statement for DuckDB over the same tables, used as a test oracle."""
