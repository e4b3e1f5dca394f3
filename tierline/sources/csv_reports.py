"""Data quality reports for tables written by a CSV loader."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import column
from tierline.sources.csv_loader import schema_store
from tierline.sources.csv_types import RESCUED_DATA, rescued_values
from tierline.tables.warehouse import Warehouse


def rescue_report(bronze: DataFrame, file_col: str) -> DataFrame:
    """Count rescued values by file, column, raw value and expected type."""
    rescued = bronze.where(F.col(RESCUED_DATA).isNotNull()).select(
        file_col, F.inline(rescued_values())
    )
    renamed = rescued.withColumnsRenamed(
        {"column": "column_name", "value": "raw_value", "type": "expected_type"}
    )
    return renamed.groupBy(file_col, "column_name", "raw_value", "expected_type").agg(
        F.count("*").alias("occurrences")
    )


def column_report(warehouse: Warehouse, table_name: str, file_col: str) -> DataFrame:
    """Report each header's first file, first load time, file count, and filled and null row counts.

    Rescued values count as filled. The loader must have `log_files` enabled and add a `load_time` audit column.
    """
    files = warehouse.table(f"{table_name}_files").read()
    headers = files.select(
        file_col,
        "load_time",
        F.explode(F.array_distinct("header")).alias("column_name"),
    )
    header_stats = headers.groupBy("column_name").agg(
        F.min_by(file_col, F.struct("load_time", file_col)).alias(f"first_{file_col}"),
        F.min("load_time").alias("first_seen"),
        F.count("*").alias("file_count"),
    )

    schema = schema_store(warehouse, table_name).latest()
    column_names = (
        schema.column_names(taken=files.drop("header").columns) if schema else {}
    )
    return header_stats.join(
        _completeness_counts(warehouse.table(table_name).read(), column_names),
        "column_name",
    )


def _completeness_counts(
    bronze: DataFrame, column_names: Mapping[str, str]
) -> DataFrame:
    def count_filled(header: str) -> Column:
        return F.count_if(
            column(column_names[header]).isNotNull()
            | F.array_contains("_rescued_headers", header)
        )

    counts = F.array(
        *(F.struct(F.lit(header), count_filled(header)) for header in column_names)
    )
    totals = bronze.withColumn("_rescued_headers", rescued_values()["column"]).agg(
        F.count("*").alias("total"),
        counts.cast("array<struct<column_name string, filled_rows bigint>>").alias(
            "counts"
        ),
    )
    return totals.selectExpr("inline(counts)", "total").selectExpr(
        "column_name", "filled_rows", "total - filled_rows AS null_rows"
    )
