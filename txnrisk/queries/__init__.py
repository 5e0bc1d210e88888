"""Predefined queries over a data folder: functions of `(spark, data_dir)` that return a DataFrame.

Queries that run an end-to-end job write to a new folder under `spark.checkpoint.dir`; to choose the paths, call the
job in `txnrisk.plans` or `txnrisk.streaming`. Queries that can be expressed in plain SQL have a matching `*_SQL`
constant with a DuckDB reference implementation, and the tests compare the two.
"""
