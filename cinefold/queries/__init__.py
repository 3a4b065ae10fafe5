"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet input tables listed in ``cinefold.sources.inputs``. Queries that
write tables use a temporary warehouse; call the underlying job to persist them. The ``sql``
directory contains independent DuckDB reference implementations of most queries.
"""
