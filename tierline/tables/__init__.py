"""Parquet tables registered in the Spark catalog, and their write operations."""
