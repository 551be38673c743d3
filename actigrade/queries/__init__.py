"""Predefined queries over a study directory. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the study's tables as `NAME.parquet`. Queries that write files use a new directory
under `spark.checkpoint.dir`; the jobs in `actigrade.plans` take the output path as an argument instead.
The `*_sql` modules contain the equivalent DuckDB SQL, which the tests use as a reference.
"""
