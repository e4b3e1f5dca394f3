"""Skew detection and table layout queries for balanced partitions and data skipping."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.keys import hash_bucket, suffixed_key
from tierline.operators import sharding, skew
from tierline.operators.joins import join_dimension
from tierline.operators.quality import ConstraintViolationError, violates_rule
from tierline.operators.sharding import SHARD_COLUMN
from tierline.plans.retail.layers import with_invoice_date
from tierline.queries.common import DATED_LINES_CTE, FIRST_LOAD_CONDITION
from tierline.sources.datasets import read_dataset
from tierline.tables.compaction import optimize, read_with_shards
from tierline.tables.warehouse import Warehouse


def key_skew(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most frequent values of the main join and grouping keys, with row counts relative to the median."""
    readings, lines = (
        read_dataset(spark, data_dir, name) for name in ("bpm_readings", "invoice_feed")
    )
    device_skew = skew.key_profile(readings, "device_id", top)
    return device_skew.union(skew.key_profile(lines, "country", top)).union(
        skew.key_profile(lines, "customerid", top)
    )


KEY_SKEW_SQL = """
WITH counts AS (
    SELECT 'device_id' AS key_column, device_id::TEXT AS key_value, count(*) AS row_count FROM bpm_readings GROUP BY 2
    UNION ALL SELECT 'country', country, count(*) FROM invoice_feed GROUP BY 2
    UNION ALL SELECT 'customerid', customerid::TEXT, count(*) FROM invoice_feed GROUP BY 2)
SELECT *, row_count / sum(row_count) OVER w AS row_share, row_count / median(row_count) OVER w AS times_median
FROM counts WINDOW w AS (PARTITION BY key_column)
QUALIFY row_number() OVER (PARTITION BY key_column ORDER BY row_count DESC, key_value NULLS FIRST) <= 20
"""


def hot_devices(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find devices that account for at least `min_share` of the readings, using approximate counts."""
    hot_keys = skew.frequent_values(
        read_dataset(spark, data_dir, "bpm_readings"), F.col("device_id"), min_share
    )
    return hot_keys.selectExpr("value AS device_id", "estimated_rows")


def salting_effect(
    spark: SparkSession, data_dir: str, num_partitions: int = 16, num_salts: int = 64
) -> DataFrame:
    """Estimate the partition skew from shuffling invoice lines by country, with and without salting."""
    lines, country = read_dataset(spark, data_dir, "invoice_feed"), F.col("country")
    lines = lines.withColumn(
        "salted_country", suffixed_key(country, hash_bucket(["line_id"], num_salts))
    )

    def profile_shuffle(key: str) -> DataFrame:
        partition_stats = skew.partition_profile(
            sharding.shard_by_key(lines, [key], num_partitions), SHARD_COLUMN
        )
        return partition_stats.select(F.lit(key).alias("shuffle_key"), "*")

    return profile_shuffle("country").union(profile_shuffle("salted_country"))


def randomly_salted_lines(
    spark: SparkSession, data_dir: str, num_salts: int = 5, seed: int = 0
) -> DataFrame:
    """Add a uniform random salt to the country key and rebalance the invoice lines by the salted key."""
    lines = read_dataset(spark, data_dir, "invoice_feed").select("line_id", "country")
    salted = skew.add_random_salt(lines, "country", num_salts, seed)
    key_counts = salted.groupBy("new_key").agg(F.count("*").alias("key_rows"))
    rebalanced = join_dimension(salted, key_counts, ["new_key"], "inner").hint(
        "rebalance", "new_key"
    )
    return rebalanced.select(*salted.columns, "key_rows")


def monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoice lines partitioned by year and month, and summarize each partition."""
    partition_cols = ["invoice_year", "invoice_month"]
    lines = with_invoice_date(read_dataset(spark, data_dir, "invoice_feed"))
    partitioned = (
        Warehouse.scratch(spark)
        .table("invoice_lines")
        .replace(lines, partition_by=partition_cols)
        .read()
    )
    return partitioned.groupBy(*partition_cols).agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("units"),
        F.min("line_id").alias("min_line_id"),
        F.max("line_id").alias("max_line_id"),
    )


MONTHLY_FOLDERS_SQL = f"""
WITH {DATED_LINES_CTE}
SELECT year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month, count(*) AS row_count,
       sum(quantity)::BIGINT AS units, min(line_id) AS min_line_id, max(line_id) AS max_line_id
FROM dated_lines GROUP BY ALL
"""


def _write_shards(sharded: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
    table = Warehouse.scratch(sharded.sparkSession).table("shards")
    return table.replace(sharded, partition_by=[SHARD_COLUMN], sort_by=sort_by).read()


def even_shards(spark: SparkSession, data_dir: str, num_shards: int = 24) -> DataFrame:
    """Write the invoice lines to equal-sized shards and return each line's shard assignment."""
    sharded = sharding.shard_evenly(
        read_dataset(spark, data_dir, "invoice_feed"), ["line_id"], num_shards
    )
    return _write_shards(sharded).select("line_id", "country", SHARD_COLUMN)


def customer_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 3
) -> DataFrame:
    """Write the invoice lines sharded by customer and return each customer's shard assignment and row count."""
    sharded = sharding.shard_by_key(
        read_dataset(spark, data_dir, "invoice_feed"), ["customerid"], num_shards
    )
    return (
        _write_shards(sharded)
        .groupBy("customerid", SHARD_COLUMN)
        .agg(F.count("*").alias("row_count"))
    )


def date_shards(spark: SparkSession, data_dir: str, num_shards: int = 100) -> DataFrame:
    """Write the orders to sorted date-range shards of similar size and return each order's shard assignment."""
    sharded = sharding.shard_by_range(
        read_dataset(spark, data_dir, "orders"), ["o_orderdate"], num_shards
    )
    return _write_shards(sharded, sort_by=["o_orderdate"]).select(
        "o_orderkey", "o_orderdate", SHARD_COLUMN
    )


def zorder_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 64
) -> DataFrame:
    """Write the invoice lines in Z-order so that a filter on either customer or load time skips most shards."""
    zorder_cols = ["customerid", "load_time"]
    sharded = sharding.shard_by_zorder(
        read_dataset(spark, data_dir, "invoice_feed"), zorder_cols, num_shards
    )
    return _write_shards(sharded, sort_by=zorder_cols).select(
        "line_id", *zorder_cols, SHARD_COLUMN
    )


def optimized_table(
    spark: SparkSession, data_dir: str, num_shards: int = 64
) -> DataFrame:
    """Load a table with a check constraint and a generated column, Z-order it in place, then append more rows."""
    columns = ["line_id", "customerid", "load_time", "quantity", "unitprice"]
    constraint = "quantity > 0"
    feed = read_dataset(spark, data_dir, "invoice_feed").select(*columns)
    table = Warehouse.scratch(spark).table("invoice_lines")
    table_options = {
        "generated": {"amount": "quantity * unitprice"},
        "constraints": {"positive_quantity": constraint},
    }
    table.declare(f"{feed.schema.toDDL()}, amount double", **table_options)
    valid_lines = feed.where(constraint)
    is_before_cutoff = F.expr("load_time < TIMESTAMP_NTZ '2022-10-01 00:00:00'")
    for load_filter in (
        F.expr(FIRST_LOAD_CONDITION),
        is_before_cutoff & ~F.expr(FIRST_LOAD_CONDITION),
    ):
        table.append(valid_lines.where(load_filter))
    optimize(table, ["customerid", "load_time"], num_shards)
    table.append(valid_lines.where(~is_before_cutoff))
    with suppress(ConstraintViolationError):
        table.append(feed.where(violates_rule(constraint)))
    return read_with_shards(table)
