"""Predefined jobs for the hospital and gene tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
data, models or reports also take ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries that the tests use
as reference implementations.
"""
