"""Detect skewed keys and partitions, and mitigate skew with salting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.keys import random_bucket
from tierline.session import materialize

_MERGE_GROUPS = 256


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return `value`, `estimated_rows` and `share` for values that make up `min_share` of the non-null rows.

    Each task keeps a fixed-size frequent-items sketch, which avoids a shuffle by key. The count error is
    less than a quarter of `min_share` of the rows: every value with at least that share is reported, and
    none with less than half of it.
    """
    top_k = math.ceil(8 / min_share)
    # Merge sketches in groups, so that no task receives one from every task of a large scan.
    groups_df = (
        df.select(
            value.alias("value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("value").alias("rows"),
            F.expr(
                f"approx_top_k(value, {top_k}, {4 * top_k}) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    return (
        groups_df.agg(
            F.sum("rows").alias("total"), F.flatten(F.collect_list("top")).alias("top")
        )
        .select("total", F.inline("top"))
        .groupBy("item", "total")
        .agg(F.sum("count").alias("estimated_rows"))
        .selectExpr(
            "item AS value", "estimated_rows", "estimated_rows / total AS share"
        )
        .where(F.col("share") >= 0.75 * min_share)
    )


def key_profile(df: DataFrame, key: str, top_k: int = 20) -> DataFrame:
    """Return the `top_k` most frequent values of `key`, with exact counts and their ratio to the median count.

    The exact median keeps one counter per distinct count, and n rows have at most sqrt(2n) distinct counts.
    """
    counts_df = df.groupBy(key).agg(F.count("*").alias("row_count"))
    stats_df = counts_df.selectExpr(
        "struct(sum(row_count) AS total, median(row_count) AS median)"
    )
    top_keys_df = (
        counts_df.select(F.col(key).cast("string").alias("key_value"), "row_count")
        .orderBy(F.desc("row_count"), "key_value")
        .limit(top_k)
    )
    return top_keys_df.withColumn("overall", stats_df.scalar()).select(
        F.lit(key).alias("key_column"),
        "key_value",
        "row_count",
        (F.col("row_count") / F.col("overall.total")).alias("row_share"),
        (F.col("row_count") / F.col("overall.median")).alias("times_median"),
    )


def partition_profile(df: DataFrame, partition_column: str | None = None) -> DataFrame:
    """Summarize partition skew in one row: the non-empty partition count and the largest size versus the median.

    Uses the current Spark partitions by default. To assess a shuffle without running it, pass a
    `partition_column` that holds each row's target partition.
    """
    sizes_df = df.groupBy(partition_column or F.spark_partition_id()).agg(
        F.count("*").alias("size")
    )
    return sizes_df.selectExpr(
        "count(*) AS partition_count",
        "coalesce(sum(size), 0) AS row_count",
        "max(size) AS largest_rows",
        "max(size) / median(size) AS times_median",
    )


def add_random_salt(df: DataFrame, key: str, num_salts: int, seed: int) -> DataFrame:
    """Add a random `salt` in [0, `num_salts`) and `new_key`: `<key>_<salt>`, or just the salt for a null key.

    Unlike a hash, this also splits identical rows. The result is materialized because a retried task or another
    branch of the plan could otherwise generate different salts, causing a shuffle to lose or duplicate rows.
    """
    salted_df = materialize(df.withColumn("salt", random_bucket(num_salts, seed)))
    return salted_df.withColumn("new_key", F.concat_ws("_", key, "salt"))
