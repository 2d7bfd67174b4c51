"""Predefined queries. Each takes a SparkSession and a Parquet data directory and returns a DataFrame.

Each ``<topic>_sql`` module holds the DuckDB reference queries that tests compare ``<topic>`` against.
"""
