"""Batch jobs and analyses.

Each module defines DataFrame transformations, followed by `*_query(spark, data_dir)` functions that
run them with default settings on a folder of tables. The matching `*_sql` module defines equivalent
DuckDB SQL queries, which the tests use as reference implementations.
"""
