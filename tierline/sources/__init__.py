"""Source readers for datasets, CSV and Parquet landing files, and broker topics."""
