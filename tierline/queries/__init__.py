"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that write tables use a new scratch warehouse and return the stored data. Where a result can be
expressed in SQL, an equivalent DuckDB statement is defined next to the query, and the tests compare the two.
"""
