"""Helpers for native Spark catalog objects: plain tables, bucketed tables and views."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.files import Location
from tierline.functions.names import text_literal

_VIEW_KINDS = {
    "permanent": "VIEW",
    "global": "GLOBAL TEMPORARY VIEW",
    "session": "TEMPORARY VIEW",
}

_INVENTORY_SCHEMA = pa.schema(
    dict.fromkeys(("object_kind", "stored_name", "comment", "location"), pa.string())
    | {"member_count": pa.int32(), "row_count": pa.int64()}
)


@dataclass(frozen=True)
class Description:
    """Catalog metadata for a table. `kind` is managed, external or view; a view has no location."""

    kind: str
    location: Location | None
    columns: list[tuple[str, str]]


def create_schema(spark: SparkSession, name: str, comment: str, location: str) -> None:
    """Create a schema whose managed tables are stored under `location`."""
    spark.sql(
        f"CREATE SCHEMA {name} COMMENT {text_literal(comment)} LOCATION {text_literal(location)}"
    )


def create_table_as(df: DataFrame, name: str, location: str | None = None) -> None:
    """Save `df` as a managed table, or as an external table at `location` whose files remain if it is dropped."""
    writer = df.write.format("parquet")
    (writer.option("path", location) if location else writer).saveAsTable(name)


def create_bucketed_table(
    df: DataFrame, name: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Save `df` as a table bucketed by `keys`, so that joins and aggregations on them avoid a shuffle.

    Rebalancing by bucket first writes one file per small bucket and splits skewed buckets across tasks.
    """
    rebalanced_df = df.withColumn(
        "_bucket", F.pmod(F.hash(*keys), F.lit(num_buckets))
    ).hint("rebalance", "_bucket")
    rebalanced_df.drop("_bucket").write.format("parquet").bucketBy(
        num_buckets, *keys
    ).sortBy(*keys).saveAsTable(name)
    return df.sparkSession.table(name)


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    scope: Literal["permanent", "global", "session"],
) -> str:
    """Create or replace a permanent, global temporary or session-scoped view from a SQL query.

    Returns the name to use when querying the view.
    """
    spark.sql(f"CREATE OR REPLACE {_VIEW_KINDS[scope]} {name} AS {query}")
    return (
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
        if scope == "global"
        else name
    )


def describe_table(spark: SparkSession, name: str) -> Description:
    """Return the kind, location, and column names and types of a table or view."""
    rows = [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    ]
    details = dict(rows[rows.index(("# Detailed Table Information", "")) :])
    location = Location(spark, details["Location"]) if "Location" in details else None
    return Description(
        details["Type"].lower(), location, rows[: len(spark.table(name).columns)]
    )


def describe_schema(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a schema's catalog, name, location and other properties."""
    return dict(spark.sql(f"DESCRIBE SCHEMA EXTENDED {name}").collect())


def describe_catalog(spark: SparkSession) -> dict[str, list[str]]:
    """Return the tables and permanent views of each schema in the current catalog."""
    return {
        row.namespace: _list_tables(spark, row.namespace)
        for row in spark.sql("SHOW SCHEMAS").collect()
    }


def build_inventory(spark: SparkSession, pattern: str = "*") -> DataFrame:
    """Return one row each for the current catalog, its schemas matching `pattern`, and their tables and views.

    The columns are `object_kind`, `stored_name`, `comment` (schemas only), `location`, `member_count` (the number of
    schemas, tables and views, or columns that the object contains) and `row_count` (tables and views only).
    """
    schemas = [
        row.namespace
        for row in spark.sql(f"SHOW SCHEMAS LIKE {text_literal(pattern)}").collect()
    ]
    entries = [
        ("catalog", spark.catalog.currentCatalog(), None, None, len(schemas), None)
    ]
    for schema in schemas:
        details, table_names = describe_schema(spark, schema), _list_tables(
            spark, schema
        )
        entries.append(
            (
                "schema",
                schema,
                details["Comment"] or None,
                details["Location"],
                len(table_names),
                None,
            )
        )
        for name in (f"{schema}.{table_name}" for table_name in table_names):
            metadata = describe_table(spark, name)
            kind, location = (
                ("view", None)
                if metadata.kind == "view"
                else ("table", metadata.location.uri)
            )
            entries.append(
                (
                    kind,
                    name,
                    None,
                    location,
                    len(metadata.columns),
                    spark.table(name).count(),
                )
            )
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), schema=_INVENTORY_SCHEMA)
    )


def _list_tables(spark: SparkSession, schema: str) -> list[str]:
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
        if not row.isTemporary
    ]
