"""Reshaping operators: set aggregation, pivots and dense cross-tabulation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.keys import hash_bucket
from tierline.operators.joins import join_dimension
from tierline.session import materialize, get_shuffle_parallelism

_GRID_BLOCK_SIZE = 1000


def collect_sets(
    df: DataFrame, keys: Sequence[str], arrays: Mapping[str, Column]
) -> DataFrame:
    """Collect the distinct non-null elements of each named array expression into a sorted array per key.

    All arrays must have the same element type. Elements are deduplicated globally first, so the task
    that aggregates a key receives only the elements of its result.
    """

    def tag_elements(name: str, values: Column) -> Column:
        tag = F.lit(name).alias("_set")
        return F.transform(
            F.coalesce(values, F.array()),
            lambda value: F.struct(tag, value.alias("_member")),
        )

    elements = F.inline_outer(
        F.concat(*(tag_elements(name, values) for name, values in arrays.items()))
    )
    deduplicated = df.select(*keys, elements).distinct()
    return deduplicated.groupBy(*keys).agg(
        *(
            F.sort_array(
                F.collect_list(F.when(F.col("_set") == name, F.col("_member")))
            ).alias(name)
            for name in arrays
        )
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str, str],
    value: Column,
) -> DataFrame:
    """Pivot on `pivot_col` and sum `value` per key. `aliases` maps pivot values to output column names.

    Every key gets a row, and cells with no values are null. Conditional aggregation needs one shuffle,
    whereas `GroupedData.pivot` needs two.
    """
    sums = [
        F.sum(F.when(F.col(pivot_col) == pivot_value, value)).alias(name)
        for pivot_value, name in aliases.items()
    ]
    return df.groupBy(*keys).agg(*sums)


def unpivot(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot `columns` from wide to long format, dropping null values."""
    return df.unpivot(list(keys), list(columns), variable_col, value_col).where(
        F.col(value_col).isNotNull()
    )


def count_grid(
    df: DataFrame,
    row_key: str,
    col_key: str,
    count_col: str,
    block_size: int = _GRID_BLOCK_SIZE,
) -> DataFrame:
    """Count rows for every combination of two columns' non-null values, filling missing combinations with 0.

    Only observed combinations are shuffled. The `col_key` values are grouped into blocks of about
    `block_size`, and the zero-count rows are generated when each block is exploded in the final step.
    """
    counts = materialize(
        df.groupBy(row_key, col_key).agg(F.count("*").alias(count_col))
    )
    labels = counts.select(col_key).dropna().distinct()
    num_blocks = max(math.ceil(labels.count() / block_size), 1)
    block_id = hash_bucket([col_key], num_blocks).alias("_block")
    blocks = labels.groupBy(block_id).agg(F.collect_list(col_key).alias("_labels"))

    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
        "_block"
    )
    placeholders = (
        counts.select(row_key).dropna().distinct().select(row_key, all_block_ids)
    )
    observed = counts.dropna().select(
        row_key, block_id, F.struct(col_key, count_col).alias("_cell")
    )
    sparse_counts = (
        observed.unionByName(placeholders, allowMissingColumns=True)
        .repartition(get_shuffle_parallelism(df.sparkSession), row_key, "_block")
        .groupBy(row_key, "_block")
        .agg(F.map_from_entries(F.collect_list("_cell")).alias("_counts"))
    )
    cells = join_dimension(sparse_counts, blocks, ["_block"], "inner").withColumn(
        col_key, F.explode("_labels")
    )
    return cells.select(
        row_key,
        col_key,
        F.coalesce(F.try_element_at("_counts", col_key), F.lit(0)).alias(count_col),
    )
