"""Predefined jobs for the recap tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that also write
files accept an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Modules ending in ``_sql`` contain independent DuckDB reference queries used by the tests.
"""
