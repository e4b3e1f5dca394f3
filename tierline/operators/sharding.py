"""Assign rows to numbered shards, which a table then stores as separate files.

The shard is a column, not a Spark partition. It depends only on the row, so it is deterministic across
retries, and a large shard can still be written by multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.keys import hash_bucket
from tierline.operators.ranges import RangeBoundaries, sample_for_boundaries
from tierline.session import materialize

SHARD_COLUMN = "shard_no"

_ZORDER_BITS = 8


def shard_evenly(
    df: DataFrame, id_columns: Sequence[str], num_shards: int
) -> DataFrame:
    """Assign evenly sized shards regardless of data skew. `id_columns` must uniquely identify a row."""
    return df.withColumn(SHARD_COLUMN, hash_bucket(id_columns, num_shards))


def shard_by_key(df: DataFrame, keys: Sequence[str], num_shards: int) -> DataFrame:
    """Assign shards by key hash, using the same numbering as `repartition` and `bucketBy`."""
    return df.withColumn(SHARD_COLUMN, F.pmod(F.hash(*keys), F.lit(num_shards)))


def shard_by_range(df: DataFrame, columns: Sequence[str], num_shards: int) -> DataFrame:
    """Assign similarly sized shards by contiguous ranges of `columns`. Equal values share a shard."""
    return RangeBoundaries.sampled(df, columns, num_shards).numbered(df, SHARD_COLUMN)


def shard_by_zorder(
    df: DataFrame, columns: Sequence[str], num_shards: int
) -> DataFrame:
    """Assign shards by Z-order, so that a filter on any of `columns` can skip most shards.

    The Z-value interleaves the bits of each value's quantile instead of the value itself, which makes
    it independent of data types and skew.
    """
    num_bits = min(_ZORDER_BITS, 63 // len(columns))
    sample_df = materialize(
        sample_for_boundaries(df.select(*columns), max(2**num_bits, num_shards))
    )
    quantiles = {
        f"_quantile_{i}": RangeBoundaries.sampled(sample_df, [name], 2**num_bits, True)
        for i, name in enumerate(columns)
    }

    def add_z_value(input_df: DataFrame) -> DataFrame:
        for name, boundaries in quantiles.items():
            input_df = boundaries.numbered(input_df, name)
        return input_df.withColumn(
            "_curve", _interleave_bits(list(quantiles), num_bits)
        ).drop(*quantiles)

    z_boundaries = RangeBoundaries.sampled(
        add_z_value(sample_df), ["_curve", *columns], num_shards, is_sample=True
    )
    return z_boundaries.numbered(add_z_value(df), SHARD_COLUMN).drop("_curve")


def _interleave_bits(columns: Sequence[str], num_bits: int) -> Column:
    terms = [
        f"shiftleft(bigint(getbit({name}, {bit})), {bit * len(columns) + offset})"
        for bit in range(num_bits)
        for offset, name in enumerate(reversed(columns))
    ]
    return F.expr(" | ".join(terms))
