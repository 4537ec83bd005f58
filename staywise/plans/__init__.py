"""Batch jobs. Each takes a SparkSession and an input path, and returns its main result as a DataFrame.

Jobs that write results take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``x_sql`` module holds the DuckDB reference queries that the tests
use to verify the jobs in module ``x``.
"""
