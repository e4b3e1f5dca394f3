"""The two data products, each with its layer definitions and a job that keeps its tables up to date."""
