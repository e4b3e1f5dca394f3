"""Appends with per-write constraint validation or surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.keys import hash_bucket
from tierline.operators.joins import join_dimension
from tierline.operators.quality import failure_counts
from tierline.session import get_shuffle_parallelism
from tierline.tables.table import Table


def append_valid_writes(
    table: Table, df: DataFrame, write_keys: Sequence[str], results_table: Table
) -> DataFrame:
    """Group rows into writes by `write_keys`, and append the writes that satisfy the table's constraints.

    A single invalid row rejects its whole write. Overwrites `results_table` with one row per write and
    returns it. Each row has the write's `row_count`, a violation count column per constraint, the names
    of the `violated` constraints, and whether the write was `accepted`.
    """
    constraints = table.definition.constraints
    counts_df = df.groupBy(*write_keys).agg(
        F.count("*").alias("row_count"), *failure_counts(constraints)
    )
    violated = F.array(*(F.when(F.col(name) > 0, name) for name in constraints)).cast(
        "array<string>"
    )
    results_df = counts_df.withColumn("violated", F.array_compact(violated))
    results_table.replace(results_df.withColumn("accepted", F.size("violated") == 0))

    join_key = F.struct(*write_keys)
    accepted_df = (
        results_table.read().where("accepted").select(join_key.alias("_write"))
    )
    table.append(
        join_dimension(
            df.withColumn("_write", join_key), accepted_df, ["_write"], "inner"
        ).drop("_write")
    )
    return results_table.read()


def append_with_identity(
    table: Table, df: DataFrame, keys: Sequence[str], identity_column: str
) -> None:
    """Append one row per new non-null key, with a surrogate key in `identity_column` above the current maximum.

    Rows are numbered within hash buckets, whose IDs are interleaved. This avoids sending all new keys to one
    task and keeps IDs deterministic across retries. The only gaps come from slightly uneven bucket sizes.
    """
    new_df = df.dropna(subset=list(keys)).dropDuplicates(list(keys))
    max_id = 0
    if not table.is_empty():
        max_id = table.read().agg(F.max(identity_column)).first()[0]
        new_df = new_df.join(table.read(), list(keys), "left_anti")
    num_buckets = 4 * get_shuffle_parallelism(table.spark)
    bucket = hash_bucket(keys, num_buckets)
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long") - 1
    )
    table.append(
        new_df.withColumn(
            identity_column, max_id + 1 + row_index * num_buckets + bucket
        )
    )
