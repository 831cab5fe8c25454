"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job give it a new output directory under ``spark.checkpoint.dir``. Each group of
queries has a companion ``_sql`` module that defines the expected results in DuckDB SQL for testing.
"""
