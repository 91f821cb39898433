"""Predefined queries. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

Queries call the plans and jobs with default parameters. Jobs that write tables are given a new
directory under `spark.checkpoint.dir`. Each module has a companion `_sql` module with equivalent
DuckDB SQL, which the tests use as the reference implementation.

Queries that call `open_star` also accept the directory of a published warehouse, in which case they
read its stored fact table instead of joining the source tables again.
"""
