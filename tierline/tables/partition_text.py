"""Lossless encoding of string partition values.

Spark stores a partition value only as an escaped folder name. An empty string is read back as null, and a value
too long for a folder name fails the write. Such values are written to the null partition instead, with the original
string in a companion column. `decode_partition_values` restores them, as does the `<table>_exact` view for SQL.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierline.functions.names import identifier

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# The file system limit on name length, and the characters that Spark percent-encodes as three bytes.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def get_storage_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """Return the physical schema: data and companion columns, followed by partition columns."""
    companions = [
        StructField(name, StringType())
        for name in _get_companion_columns(schema, partition_by).values()
    ]
    data_fields = [field for field in schema if field.name not in partition_by]
    return StructType(
        [*data_fields, *companions, *(schema[name] for name in partition_by)]
    )


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Move partition values that cannot be stored in a folder name into their companion columns."""
    for name, companion in _get_companion_columns(df.schema, partition_by).items():
        value = F.col(name)
        size = (
            len(f"{name}=".encode())
            + F.octet_length(value)
            + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN))
        )
        is_path_safe = (
            (size <= _MAX_NAME_BYTES)
            & ~value.isin("", NULL_FOLDER)
            & ~value.contains("\0")
        )
        df = df.withColumns(
            {name: F.when(is_path_safe, value), companion: F.when(~is_path_safe, value)}
        )
    return df


def decode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Restore partition values from their companion columns, reversing `encode_partition_values`."""
    companions = _get_companion_columns(df.schema, partition_by)
    if not companions:
        return df
    decoded = {
        name: F.coalesce(name, companion) for name, companion in companions.items()
    }
    # Decode only the null partitions, so that partition pruning still applies to all the others.
    is_null_partition = reduce(or_, map(F.isnull, companions))
    return (
        df.where(~is_null_partition)
        .union(df.where(is_null_partition).withColumns(decoded))
        .drop(*companions.values())
    )


def publish_decoded_view(
    spark: SparkSession, table: str, schema: StructType, partition_by: Sequence[str]
) -> None:
    """Create a SQL view equivalent to `decode_partition_values`, if the table has string partition columns."""
    companions = {
        identifier(name): identifier(companion)
        for name, companion in _get_companion_columns(schema, partition_by).items()
    }
    if not companions:
        return
    columns = list(map(identifier, schema.names))
    decoded = [
        f"coalesce({name}, {companions[name]})" if name in companions else name
        for name in columns
    ]
    is_null_partition = " OR ".join(f"{name} IS NULL" for name in companions)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table}_exact AS
        SELECT {", ".join(columns)} FROM {table} WHERE NOT ({is_null_partition})
        UNION ALL SELECT {", ".join(decoded)} FROM {table} WHERE {is_null_partition}""")
    spark.catalog.refreshTable(table)


def _get_companion_columns(
    schema: StructType, partition_by: Sequence[str]
) -> dict[str, str]:
    return {
        name: f"{name}_verbatim"
        for name in partition_by
        if isinstance(schema[name].dataType, StringType)
    }
