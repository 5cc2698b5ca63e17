"""Predefined queries that run the jobs and reports against a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. The input is never modified: jobs write
to a new scratch directory, and the query returns their output. Each module has a companion `*_sql`
module that defines the exact expected results in DuckDB SQL, which the tests compare against.
"""
