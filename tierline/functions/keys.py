"""Key expressions for bucketing and salting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(columns: Sequence[str | Column], num_buckets: int) -> Column:
    """Return a deterministic bucket ID in [0, `num_buckets`) that is stable across task retries.

    The hash differs from Spark's shuffle hash, so rows in a single partition still spread across all buckets.
    """
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def random_bucket(num_buckets: int, seed: int) -> Column:
    """Return a random bucket ID in [0, `num_buckets`). For shuffle partitioning, use `hash_bucket` instead."""
    return (F.rand(seed) * num_buckets).cast("int")


def suffixed_key(key: Column, suffix: Column) -> Column:
    """Return the string `<key>_<suffix>`. A null key stays null so that it cannot collide with a real key."""
    return F.concat(key.cast("string"), F.lit("_"), suffix.cast("string"))
