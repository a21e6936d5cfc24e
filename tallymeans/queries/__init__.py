"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

A query selects tables and parameters and delegates to the rest of the library. Any output is
written to a new folder under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL
have a matching ``<NAME>_SQL`` statement in DuckDB's dialect, which the tests use as the reference
implementation.
"""
