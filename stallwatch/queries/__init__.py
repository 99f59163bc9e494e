"""Predefined queries: functions of (spark, data_dir) that run one job over an archive folder.

Jobs that publish tables write to a new folder under `spark.checkpoint.dir`, and the query reads its result
back from there. The files in `sql/` contain equivalent DuckDB SQL queries, used by the tests.
"""
