"""Spark jobs built from the operators.

Each entry point takes ``(spark, data_dir)``, runs on a directory of exports and returns its result.
Jobs that write tables take an optional ``warehouse_dir`` and default to scratch storage.
The ``.sql`` files contain equivalent DuckDB queries that the tests use as a reference.
"""
