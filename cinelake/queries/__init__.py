"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of catalog tables.

Queries that run a write job send its output to shared scratch storage, which lasts for the lifetime
of the application. To keep the output, call the job directly with your own output directory.

Each query that can be expressed in SQL is defined next to an equivalent DuckDB statement, which
the tests use as a reference.
"""
