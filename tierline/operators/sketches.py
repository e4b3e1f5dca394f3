"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of about 0.8% in 8 KB.
_REGISTER_BITS = 14


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the exact `record_count` and the approximate percentiles for each key.

    `percentiles` maps output column names to fractions. Each estimate is an input value near that rank.
    """
    estimates = F.percentile_approx(
        value_column, list(percentiles.values()), round(1 / rank_error)
    )
    aggregated_df = df.groupBy(*keys).agg(
        F.count(value_column).alias("record_count"), estimates.alias("_estimates")
    )
    percentile_columns = [
        F.col("_estimates")[i].alias(name) for i, name in enumerate(percentiles)
    ]
    return aggregated_df.select(*keys, "record_count", *percentile_columns)


def rolling_approx_distinct(
    df: DataFrame, date_column: str, value_column: str, days: int
) -> DataFrame:
    """Estimate distinct counts for each date with data (`daily`) and for its last `days` days (`trailing`).

    The input is scanned once. Only the daily sketches are replicated across the rolling windows.
    """
    sketch = F.hll_sketch_agg(value_column, _REGISTER_BITS).alias("_sketch")
    daily_df = (
        df.dropna(subset=[date_column, value_column]).groupBy(date_column).agg(sketch)
    )
    exploded_df = daily_df.withColumn("_age", F.explode(F.lit(list(range(days)))))
    merged_df = exploded_df.groupBy(
        F.date_add(date_column, "_age").alias(date_column)
    ).agg(
        F.max(F.when(F.col("_age") == 0, F.hll_sketch_estimate("_sketch"))).alias(
            "daily"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("trailing"),
    )
    return merged_df.where("daily IS NOT NULL")
