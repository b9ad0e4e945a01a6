"""Predefined analyses of a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains one ``<table>.parquet`` for each input in ``growthloom.sources.schemas``. Analyses that
write intermediate results use a new directory under ``spark.checkpoint.dir``. Where possible, a companion
``<name>_sql`` module provides equivalent DuckDB SQL queries, and the tests compare the results.
"""
