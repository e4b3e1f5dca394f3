"""Incremental bronze, silver and gold tables on plain Apache Spark and Parquet."""
