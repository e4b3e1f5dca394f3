"""Skew-aware equi-joins that choose a join strategy from measured data sizes."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tierline.functions.names import column
from tierline.operators.skew import frequent_values
from tierline.session import materialize, materialize_if_needed, get_shuffle_parallelism

# Session config key for the broadcast threshold, in bytes of in-memory data.
MAX_BROADCAST_BYTES = "spark.tierline.maxBroadcastBytes"
SHUFFLE_STRATEGIES = ("merge", "shuffle_hash")

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_HASH_TABLE_BYTES = 128 * 2**20
_SALTS_PER_TASK = 4
# Keys below this fraction of rows are not salted; adaptive query execution splits their partitions.
_MIN_HOT_KEY_FRACTION = 0.001
# The measured size of one Bloom filter row, and the shifts that extract bit positions from a key's hash.
_FILTER_ROW_BYTES = 32
_FILTER_SHIFTS = (46, 52, 58)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. The result keeps the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` from its rows. File sizes understate it because of compression."""
    return df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0


def _estimate_row_bytes(df: DataFrame) -> Column:
    def estimate_field_bytes(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return 8 + 8 * F.coalesce(
                F.octet_length(F.to_json(value)).cast("long"), F.lit(0)
            )
        if isinstance(field.dataType, StringType | BinaryType):
            return 8 + F.coalesce(F.octet_length(value).cast("long"), F.lit(0))
        return F.lit(8)

    return sum(map(estimate_field_bytes, df.schema), F.lit(16))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the session's `MAX_BROADCAST_BYTES`."""
    return measure_size_bytes(df) <= _broadcast_limit(df.sparkSession)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def _join_key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash `keys` after casting them to their types in `facts`, so both sides of a join hash consistently."""
    return F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `facts` (including null) to reduce skew.

    Each hot key gets salt buckets in proportion to its frequency, and only its dimension rows are
    replicated to them. A fact's salt is a hash of `spread_by` (all columns by default), so it is
    deterministic across task retries; pass a row identifier if `facts` can contain duplicates. To
    detect hot keys on a cheaper DataFrame with a similar key distribution, pass it as `like`.
    """
    _require_inner_or_left_join(how)
    total_salts = _SALTS_PER_TASK * get_shuffle_parallelism(facts.sparkSession)
    key_hash = _join_key_hash(facts, keys)
    hot_keys = frequent_values(
        like or facts, key_hash, max(1 / total_salts, _MIN_HOT_KEY_FRACTION)
    ).collect()
    if not hot_keys:
        return facts.join(dimension, list(keys), how)
    hot_hashes = [row.value for row in hot_keys]
    salt_counts = F.map_from_arrays(
        F.lit(hot_hashes),
        F.lit([math.ceil(row.share * total_salts) for row in hot_keys]),
    )
    num_salts = F.when(key_hash.isin(hot_hashes), salt_counts[key_hash]).otherwise(1)
    hashable_cols = [
        column(name) for name, dtype in facts.dtypes if "map<" not in dtype
    ]
    salt = F.pmod(F.xxhash64(*(spread_by or hashable_cols)), num_salts).cast("int")
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_dimension, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if its measured size allows and using `join_salted` otherwise.

    `how` is inner, left, right or full. Right and full joins can neither broadcast the dimension nor salt hot
    keys, so unmatched dimension rows come from a separate anti join against the facts' distinct keys.
    """
    dimension = materialize_if_needed(dimension)
    if how in ("right", "full"):
        joined = join_dimension(
            facts, dimension, keys, "inner" if how == "right" else "left", like=like
        )
        return joined.unionByName(
            anti_join(dimension, facts, keys), allowMissingColumns=True
        )
    _require_inner_or_left_join(how)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return join_salted(facts, dimension, keys, how, like=like)


def bloom_prefilter(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `facts` whose key is in `dimension`, plus false positives, without shuffling `facts`.

    Builds a blocked Bloom filter from the dimension keys: a table of 64-bit words capped at the broadcast
    threshold. Beyond that size, additional keys only increase the false positive rate.
    """
    key_hash = _join_key_hash(facts, keys)
    block = F.pmod(
        key_hash,
        F.lit(max(_broadcast_limit(facts.sparkSession) // _FILTER_ROW_BYTES, 1)),
    )
    positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64
        for shift in _FILTER_SHIFTS
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
    bloom_filter = dimension.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block == F.col("_block")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_selective(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join optimized for wide or expensive facts with a low match rate.

    If the dimension is too large to broadcast, only rows that pass `bloom_prefilter` are materialized, scanned
    for hot keys and shuffled. Either way, the facts are computed only once.
    """
    dimension = materialize_if_needed(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys))
    return join_salted(
        materialize(bloom_prefilter(facts, dimension, keys)), dimension, keys, "inner"
    )


def join_large(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
    hash_table_bytes: int = _HASH_TABLE_BYTES,
) -> DataFrame:
    """Join two tables of any size. By default, Spark chooses the strategy from runtime statistics.

    `merge` sorts both sides and spills as needed. `shuffle_hash` avoids the sorts, but its hash tables cannot
    spill, so `right` is measured and repartitioned if any partition exceeds `hash_table_bytes`. If a hot key
    keeps a partition over that limit, the join falls back to sort-merge.
    """
    if strategy is not None and strategy not in SHUFFLE_STRATEGIES:
        raise ValueError(
            f"The strategy must be one of {SHUFFLE_STRATEGIES}, not {strategy!r}."
        )
    if strategy == "shuffle_hash":
        right, partitions = materialize_if_needed(right), int(
            right.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if (
            largest_bytes := _largest_partition_bytes(right, keys, partitions)
        ) > hash_table_bytes:
            partitions *= math.ceil(2 * largest_bytes / hash_table_bytes)
            if _largest_partition_bytes(right, keys, partitions) > hash_table_bytes:
                strategy = "merge"
            else:
                left, right = (
                    side.repartition(partitions, *keys) for side in (left, right)
                )
    return left.join(right.hint(strategy) if strategy else right, list(keys), how)


def _largest_partition_bytes(
    df: DataFrame, keys: Sequence[str], partitions: int
) -> int:
    sizes = df.groupBy(F.pmod(F.hash(*keys), F.lit(partitions))).agg(
        F.sum(_estimate_row_bytes(df)).alias("size")
    )
    return sizes.agg(F.max("size")).first()[0] or 0


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with no matching key in `other`. Null keys never match."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti")


def join_star_schema(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join `facts` to each dimension, keeping all fact rows. `dimensions` maps join keys to dimension tables."""
    enriched = facts
    for key, dimension in dimensions.items():
        enriched = join_dimension(enriched, dimension, [key], like=facts)
    return enriched


def drill_across(facts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum the additive measures of several fact tables by their shared keys, filling missing measures with 0.

    The tables are unioned and aggregated rather than joined, which avoids join fan-out.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), facts
    )
    measures = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    )


def _require_inner_or_left_join(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"A {how!r} join is not supported here.")
