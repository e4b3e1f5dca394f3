"""Infer CSV column types, cast records, rescue mismatched values and validate files."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import column
from tierline.functions.text_types import is_type_mismatch, parse_as
from tierline.operators.joins import join_dimension
from tierline.sources.csv_schema import CsvSchema
from tierline.sources.csv_text import (
    LINE_COLUMNS,
    field_by_name,
    field_at,
    fields_by_name,
)
from tierline.tables.table import Table

# Inference picks the first type that matches all of a column's values, falling back to string.
INFERRED_TYPES = ("bigint", "double", "boolean", "date")

RESCUED_DATA = "_rescued_data"
_RESCUED_SCHEMA = "file string, values array<struct<column string, value string, type string, reason string>>"


def infer_types(
    lines: DataFrame, by: Sequence[str] = (), known: Collection[str] = ()
) -> DataFrame:
    """Return the `value_count`, `inferred_type` and lowest header `position` for each group and `column_name`.

    Scans all values rather than sampling. Columns in `known` are skipped.
    """
    cells = lines.select(
        *by, "fields", F.posexplode("header").alias("position", "column_name")
    )
    values = cells.where(~F.col("column_name").isin("", *known)).withColumn(
        "value", field_at(F.col("position"))
    )
    inferred_type = F.when(F.count("value") == 0, "string")
    for type_name in INFERRED_TYPES:
        inferred_type = inferred_type.when(
            ~F.bool_or(is_type_mismatch(F.col("value"), type_name)), type_name
        )
    return values.groupBy(*by, "column_name").agg(
        F.count("value").alias("value_count"),
        inferred_type.otherwise("string").alias("inferred_type"),
        F.min("position").alias("position"),
    )


def cast_records(lines: DataFrame, schema: CsvSchema, file_col: str) -> DataFrame:
    """Return one row per record, replacing `header` and `fields` with the schema's typed columns.

    A value that fails to cast becomes null and the row is retained. The raw value, failure reason and
    `file_col` value are stored as JSON in `_rescued_data`, which is null for valid rows.
    """
    extra_cols = [name for name in lines.columns if name not in LINE_COLUMNS]
    names = schema.column_names(taken=extra_cols)
    types = schema.types
    # Whole-stage codegen fuses plain projections into one method, too large for the JVM to compile at a dozen columns.
    # These two each contain a higher-order function, so Spark keeps them separate and generates short methods.
    df = lines.where("is_record").select(
        *extra_cols, fields_by_name(types).alias("_texts")
    )
    raw = {header: F.get("_texts", i) for i, header in enumerate(types)}
    typed = {header: parse_as(raw[header], types[header]) for header in types}
    invalid = {
        header: raw[header].isNull() != typed[header].isNull()
        for header in types
        if types[header] != "string"
    }

    def build_rescued_entry(header: str) -> Column:
        details = F.struct(
            F.lit(header).alias("column"),
            raw[header].alias("value"),
            F.lit(types[header]).alias("type"),
            F.lit(f"not a valid {types[header]}").alias("reason"),
        )
        return F.when(invalid[header], details)

    rescued = F.lit(None).cast("string")
    if invalid:
        entries = F.array_compact(F.array(*map(build_rescued_entry, invalid))).alias(
            "values"
        )
        rescued_json = F.to_json(
            F.struct(F.col(file_col).cast("string").alias("file"), entries)
        )
        rescued = F.when(
            F.array_contains(F.array(*invalid.values()), True), rescued_json
        )
    return df.select(
        *(typed[header].alias(names[header]) for header in types),
        *extra_cols,
        rescued.alias(RESCUED_DATA),
    )


def rescued_values() -> Column:
    """Parse a row's rescued data into an array of (`column`, `value`, `type`, `reason`), or null if there is none."""
    return F.from_json(RESCUED_DATA, _RESCUED_SCHEMA)["values"]


def rescued_text(header_name: str) -> Column:
    """Return the raw rescued value for the given header, or null if there is none."""
    return F.get(
        F.filter(rescued_values(), lambda entry: entry["column"] == header_name), 0
    )["value"]


def drop_rescued_value(header_name: str) -> Column:
    """Return `_rescued_data` without the given header's entry, or null if no entries remain."""
    remaining = F.filter(rescued_values(), lambda entry: entry["column"] != header_name)
    file = F.from_json(RESCUED_DATA, _RESCUED_SCHEMA)["file"]
    return F.when(
        F.size(remaining) > 0,
        F.to_json(F.struct(file.alias("file"), remaining.alias("values"))),
    )


def validate_files(
    lines: DataFrame, file_col: str, types: Mapping[str, str]
) -> DataFrame:
    """Return each file's `record_count` and a `verdict` of wrong_columns, wrong_types or accepted.

    The header must list each key of `types` exactly once, in any order, and every value must match its column type.
    """
    has_expected_columns = F.sort_array("header").eqNullSafe(F.lit(sorted(types)))
    checked_types = {
        header: type_name
        for header, type_name in types.items()
        if type_name != "string"
    }
    raw_values = lines.select(
        file_col,
        "is_record",
        (~F.col("is_record") & has_expected_columns).alias("_right_columns"),
        *(
            field_by_name(header).alias(f"_raw_{i}")
            for i, header in enumerate(checked_types)
        ),
    )
    mismatches = (
        is_type_mismatch(F.col(f"_raw_{i}"), type_name)
        for i, type_name in enumerate(checked_types.values())
    )
    verdict = (
        F.when(~F.bool_or("_right_columns"), "wrong_columns")
        .when(F.bool_or(reduce(or_, mismatches, F.lit(False))), "wrong_types")
        .otherwise("accepted")
    )
    return raw_values.groupBy(file_col).agg(
        verdict.alias("verdict"), F.count_if("is_record").alias("record_count")
    )


def append_valid_files(
    table: Table,
    lines: DataFrame,
    file_col: str,
    types: Mapping[str, str],
    validation_table: Table,
) -> DataFrame:
    """Append records from the files that pass `validate_files`, skipping rejected files entirely.

    Overwrites `validation_table` with the validation results and returns them.
    """
    validation_results = validation_table.replace(
        validate_files(lines, file_col, types)
    ).read()
    valid_files = validation_results.where("verdict = 'accepted'").select(file_col)
    records = cast_records(lines, CsvSchema(types), file_col).drop(RESCUED_DATA)
    table.append(join_dimension(records, valid_files, [file_col], "inner"))
    return validation_results
