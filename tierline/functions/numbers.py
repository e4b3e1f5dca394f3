"""Numeric helpers that handle NaN, infinities and nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def descending_sort_key(value: Column) -> Column:
    """Return a key that, sorted ascending, orders `value` descending with NaN first and nulls last."""
    sort_priority = F.when(value.isNull(), 2).when(F.isnan(value), 0).otherwise(1)
    return F.struct(sort_priority.alias("band"), (0 - value).alias("negated"))


def add_skipping_nulls(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as SQL `sum` does. The result is null only if both are null."""
    return F.coalesce(left + right, left, right)
