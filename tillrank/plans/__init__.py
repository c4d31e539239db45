"""Runnable jobs.

Every job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Modules ending in ``_sql`` contain the DuckDB reference queries that
the tests use to verify the corresponding job module.
"""
