"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Each module has a matching ``*_sql`` module with equivalent DuckDB queries. These omit the
partitioning logic and serve as reference implementations for the tests.
"""
