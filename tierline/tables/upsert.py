"""Incremental upserts and merges by key, with a cost that scales with the size of the change.

New keys are appended as a new load. Only the load partitions that contain a replaced row are
rewritten, and a no-op change writes nothing, so replays are idempotent.
The initial load may contain years of data, so it is split to keep an update from rewriting all of it.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from tierline.functions.keys import hash_bucket
from tierline.operators.joins import join_null_safe
from tierline.operators.merge import Merge
from tierline.session import cached
from tierline.tables.table import LOAD_ID, Table

Reducer = Callable[[DataFrame], DataFrame]
# Takes the full initial load and returns a column that assigns each row a zero-based split number.
SplitStrategy = Callable[[DataFrame], Column]

# Spark config key for the target number of rows per bucket in `split_by_key`.
ROWS_PER_LOAD_KEY = "spark.tierline.rowsPerLoad"

_DEFAULT_ROWS_PER_LOAD = 1_000_000
_AGE_FACTOR = 4


def split_by_age(timestamp: Column) -> SplitStrategy:
    """Return a strategy that buckets rows by age: the last 4, 16, 64 days and so on.

    Use it when updates mostly affect recent rows. An update rewrites a date range of a few times
    the row's age, regardless of how much history the table holds.
    """

    def assign_bucket(df: DataFrame) -> Column:
        epoch_day = F.unix_date(timestamp.cast("date"))
        # Use a high percentile instead of the maximum, which a bad clock could put far in the future.
        latest_day = df.agg(F.percentile_approx(epoch_day, 0.999)).first()[0] or 0
        return F.floor(
            F.log(float(_AGE_FACTOR), F.greatest(latest_day - epoch_day, F.lit(1)))
        )

    return assign_bucket


def split_by_key(keys: Sequence[str]) -> SplitStrategy:
    """Return a strategy that hashes `keys` into buckets of a fixed target size.

    Use it when updates can affect any row. Each changed key rewrites one bucket.
    """

    def assign_bucket(df: DataFrame) -> Column:
        rows_per_load = int(
            df.sparkSession.conf.get(ROWS_PER_LOAD_KEY, str(_DEFAULT_ROWS_PER_LOAD))
        )
        return hash_bucket(keys, max(math.ceil(df.count() / rows_per_load), 1))

    return assign_bucket


def backfill(table: Table, df: DataFrame, split_strategy: SplitStrategy | None) -> None:
    """Write the initial data to an empty table, with one load per bucket of `split_strategy`."""
    if split_strategy is None:
        table.append(df)
        return
    with cached(df):
        table.rewrite_partitions(
            (), df.withColumn(LOAD_ID, -split_strategy(df).cast("int"))
        )


def read_candidate_rows(
    table: Table, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows that could match `keys_df` on `keys`, including their load IDs.

    Keys that are partition columns enable partition pruning. For other keys, the min and max values
    in `keys_df` allow row groups to be skipped using Parquet statistics.
    """
    partition_by = table.definition.partition_by
    key_types = {key: keys_df.schema[key].dataType for key in keys}
    partition_keys = [key for key in keys if key in partition_by]
    range_keys = [
        key
        for key in keys
        if isinstance(key_types[key], IntegralType | DateType | TimestampNTZType)
    ]

    def build_key_stats(key: str) -> Column:
        values = (
            F.collect_set(key)
            if key in partition_keys
            else F.array(F.min(key), F.max(key))
        )
        return F.struct(values.cast("array<string>"), F.bool_or(F.isnull(key))).alias(
            key
        )

    def build_predicate(key: str, string_values: list[str], has_null: bool) -> Column:
        values = [F.lit(value).cast(key_types[key]) for value in string_values]
        predicate = (
            F.col(key).isin(values)
            if key in partition_keys
            else F.col(key).between(*values)
        )
        return predicate | F.isnull(key) if has_null else predicate

    existing_df = table.read_partitions()
    if not partition_keys and not range_keys:
        return existing_df
    key_stats = (
        keys_df.agg(*map(build_key_stats, dict.fromkeys(partition_keys + range_keys)))
        .first()
        .asDict()
    )
    return existing_df.where(
        reduce(and_, (build_predicate(key, *stats) for key, stats in key_stats.items()))
    )


def lookup(table: Table, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that match `keys_df` on `keys`, including their load IDs. The join is null-safe."""
    return join_null_safe(
        read_candidate_rows(table, keys_df, keys),
        keys_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def reconcile(table: Table, existing_df: DataFrame, desired_df: DataFrame) -> int:
    """Replace `existing_df`, as returned by `lookup`, with `desired_df`.

    Return the number of existing rows that were replaced or deleted.
    """
    columns = desired_df.columns
    diff_df = (
        existing_df.select(*columns, LOAD_ID)
        .unionByName(desired_df, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(
            F.collect_list(LOAD_ID).alias("_loads"),
            F.count_if(F.isnull(LOAD_ID)).cast("int").alias("_copies"),
        )
        .where("size(_loads) <> _copies")
    )
    with cached(diff_df) as changes_df:
        # Find all affected partitions in one pass. Pure inserts have a null load ID (the last partition value).
        exploded_df = changes_df.select(
            *columns, F.explode_outer("_loads").alias(LOAD_ID)
        )
        change_counts = table.partitions_of(exploded_df)
        to_rewrite = {
            partition: count
            for partition, count in change_counts.items()
            if partition[-1] is not None
        }
        inserts_df = changes_df.selectExpr(
            "*", "explode(array_repeat(0, _copies)) AS _copy"
        ).select(*columns)
        if to_rewrite:
            deletes_df = exploded_df.dropna(subset=[LOAD_ID])
            retained_df = join_null_safe(
                table.read_partitions(to_rewrite),
                deletes_df,
                deletes_df.columns,
                "left_anti",
            )
            table.rewrite_partitions(
                to_rewrite,
                table.writable(retained_df).unionByName(
                    inserts_df, allowMissingColumns=True
                ),
            )
        elif change_counts:
            table.append(inserts_df)
    return sum(to_rewrite.values())


def replace_by_keys(
    table: Table,
    desired_df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    split_strategy: SplitStrategy | None = None,
) -> None:
    """Replace all rows that match `keys_df` on `keys` with `desired_df`."""
    table.open_for_loads()
    if table.is_empty():
        backfill(table, desired_df, split_strategy)
    else:
        reconcile(table, lookup(table, keys_df, keys), desired_df)


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    reducer: Reducer,
    split_strategy: SplitStrategy | None = None,
) -> int:
    """Upsert `df` into a table with one row per key and return the number of existing rows replaced.

    `reducer` reduces its input to one row per key, such as the latest or the maximum. If it is
    insensitive to input order and duplicates, so is the resulting table.
    """
    table.open_for_loads()
    if table.is_empty():
        backfill(table, reducer(df), split_strategy)
        return 0
    with cached(reducer(df)) as source_df, cached(
        lookup(table, source_df, keys)
    ) as existing_df:
        return reconcile(
            table,
            existing_df,
            reducer(source_df.unionByName(existing_df.select(*source_df.columns))),
        )


def merge_into(table: Table, source_df: DataFrame, merge: Merge) -> None:
    """Apply `merge` to `table` atomically. On failure, the table is unchanged.

    Only the source keys are looked up, unless the merge deletes rows missing from the source.
    """
    if (
        merge.delete_missing_when != "false"
        or LOAD_ID not in table.definition.partition_by
    ):
        table.overwrite(merge.apply(table.writable(table.read()), source_df))
        return
    with cached(source_df):
        to_rewrite = table.partitions_of(lookup(table, source_df, merge.keys))
        table.rewrite_partitions(
            to_rewrite,
            merge.apply(table.writable(table.read_partitions(to_rewrite)), source_df),
        )
