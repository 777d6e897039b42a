"""Runnable jobs and reports.

Each ``run_*(spark, root)`` reads the input tables stored under ``root``
(one Parquet dataset per table) and returns a DataFrame; ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables, for comparison tests."""
