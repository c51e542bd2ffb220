"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables in :mod:`quilate.sources.tables` as ``<name>.parquet``. Queries
that run a job write its output to a new folder under ``spark.checkpoint.dir``. Each module has a
``*_sql`` counterpart with DuckDB reference queries, and the tests compare their results.
"""
