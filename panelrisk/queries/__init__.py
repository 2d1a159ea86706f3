"""Predefined reports and job runs over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in plain
SQL have a DuckDB equivalent in the corresponding ``*_sql`` module.
"""
