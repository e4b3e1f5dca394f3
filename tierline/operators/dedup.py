"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null keys are grouped together and nulls sort first.

    Spark plans this filter as a window group limit that runs before the shuffle, so even a heavily
    skewed key shuffles only one row per task. `order_by` should break all ties between distinct
    rows; otherwise the result is nondeterministic.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, treating null as lowest."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per key by descending `order_by`, with their rank. Ties share a rank and are all kept."""
    ranked = df.withColumn(
        rank_col, F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(order_by)))
    )
    return ranked.where(F.col(rank_col) <= n)


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], arrival_col: str
) -> DataFrame:
    """Deduplicate on `columns`, adding the row count as `copies` and the earliest arrival as `first_<arrival_col>`."""
    return df.groupBy(*columns).agg(
        F.count("*").alias("copies"), F.min(arrival_col).alias(f"first_{arrival_col}")
    )
