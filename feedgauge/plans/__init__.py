"""Named queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
