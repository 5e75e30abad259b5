"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to
a new work folder. Where a result can be expressed in SQL, the matching ``_sql`` module contains a
DuckDB reference query, and the tests compare the two results.
"""
