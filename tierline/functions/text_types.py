"""Strict parsing of raw strings into typed values.

A plain cast accepts padding, `1e3`, `NaN`, `yes` or `2021-3`, which hides bad data. Here a value is
cast only if it matches the standard format for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE_PATTERNS = {
    "int": r"\A[+-]?\d+\z",
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?\d+(?:\.\d+)?\z",
    "boolean": r"\A(?i:true|false)\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp_ntz": r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z",
}


def parse_as(text: Column, type_name: str) -> Column:
    """Parse `text` as `type_name`, returning null if it is malformed or out of range."""
    if type_name == "string":
        return text
    if type_name not in _TYPE_PATTERNS:
        raise ValueError(
            f"Text cannot be read as {type_name!r}; use string, {', '.join(_TYPE_PATTERNS)}."
        )
    return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def is_type_mismatch(text: Column, type_name: str) -> Column:
    """Return true where `text` cannot be parsed as `type_name`. Null is valid for every type."""
    return text.isNotNull() & parse_as(text, type_name).isNull()
