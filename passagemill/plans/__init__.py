"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables defined in `passagemill.sources.tables`. Plans that write data use a
new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB reference
queries that independently verify the results of the corresponding plan module.
"""
