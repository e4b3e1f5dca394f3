"""CSV ingestion queries for files whose schema is not known in advance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.operators.quality import standardize
from tierline.plans.retail.layers import INVOICE_COLUMNS
from tierline.queries.common import (
    CSV_CTE,
    read_archived_files,
    field_sql,
    type_mismatch_sql,
    strict_cast_sql,
)
from tierline.sources import csv_reports
from tierline.sources.csv_loader import CsvLoader, NewColumnsError, store_folder_schemas
from tierline.sources.csv_repair import RECOVERED_COLUMN, widen_column
from tierline.sources.csv_text import explode_lines
from tierline.sources.csv_types import (
    INFERRED_TYPES,
    RESCUED_DATA,
    append_valid_files,
    rescued_text,
)
from tierline.sources.datasets import read_dataset
from tierline.sources.landing import split_by_arrival, land_files, stamp_archived
from tierline.streaming import triggers
from tierline.tables.warehouse import Warehouse

MEMBER_HINTS = {"id": "bigint", "name": "string", "age": "int"}


def _load_members(warehouse: Warehouse, data_dir: str, **hints: str) -> CsvLoader:
    folder = warehouse.root / "landing"
    loader = CsvLoader(
        folder.uri,
        "member_raw",
        hints=MEMBER_HINTS | {"city": "string"} | hints,
        stamps=stamp_archived,
    )
    for batch in split_by_arrival(
        read_archived_files(warehouse.spark, data_dir, "members")
    ):
        land_files(batch, folder)
        loader.load(warehouse)
    return loader


def _read_members(
    warehouse: Warehouse, loader: CsvLoader, fields_ddl: str
) -> DataFrame:
    """Read `file_id`, `recovered_fields` and the `fields_ddl` columns (by exact header), each with `rescued_<name>`."""
    schema, column_names = StructType.fromDDL(fields_ddl), loader.column_names(
        warehouse
    )
    source_columns = {header: column_names.get(header) for header in schema.names} | {
        "recovered_fields": RECOVERED_COLUMN
    }
    rescued_columns = {
        f"rescued_{header}": rescued_text(header) for header in schema.names
    }
    schema = StructType.fromDDL(
        f"file_id bigint, recovered_fields array<string>, {RESCUED_DATA} string, {fields_ddl}"
    )
    return standardize(
        warehouse.table(loader.table).read(), schema, source_columns
    ).withColumns(rescued_columns)


def incremental_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member files incrementally, restarting the stream for each batch.

    The first batch sets the types, later values with mismatched types are rescued, and new columns evolve the schema.
    """
    warehouse = Warehouse.scratch(spark)
    members = _read_members(
        warehouse,
        _load_members(warehouse, data_dir),
        "id bigint, name string, age int, city string",
    )
    return members.select(
        "file_id", "id", "name", "age", "city", "rescued_id", "rescued_age"
    )


MEMBERS_SQL = f"""
WITH {CSV_CTE},
texts AS (
    SELECT file_id, {field_sql("id")} AS raw_id, {field_sql("name")} AS name,
           {field_sql("age")} AS raw_age, {field_sql("city")} AS city
    FROM csv_records WHERE folder = 'members')
SELECT file_id, {strict_cast_sql("raw_id", "bigint")} AS id, name, {strict_cast_sql("raw_age", "int")} AS age, city,
       CASE WHEN {type_mismatch_sql("raw_id", "bigint")} THEN raw_id END AS rescued_id,
       CASE WHEN {type_mismatch_sql("raw_age", "int")} THEN raw_age END AS rescued_age
FROM texts
"""


def repaired_members(
    spark: SparkSession, data_dir: str, field: str = "points", widened: str = "double"
) -> DataFrame:
    """Load the member files with `field` as bigint, then widen its type and backfill it from the rescued data."""
    warehouse = Warehouse.scratch(spark)
    loader = _load_members(warehouse, data_dir, **{field: "bigint"})
    widen_column(warehouse, loader, field, widened)
    is_recovered = (
        F.array_contains("recovered_fields", field).eqNullSafe(True).alias("recovered")
    )
    members = _read_members(warehouse, loader, f"id bigint, age int, {field} {widened}")
    return members.select(
        "file_id", "id", "age", field, is_recovered, f"rescued_{field}", "rescued_age"
    )


REPAIRED_MEMBERS_SQL = f"""
WITH {CSV_CTE},
texts AS (
    SELECT file_id, {field_sql("id")} AS raw_id, {field_sql("age")} AS raw_age, {field_sql("points")} AS raw
    FROM csv_records WHERE folder = 'members')
SELECT file_id, {strict_cast_sql("raw_id", "bigint")} AS id, {strict_cast_sql("raw_age", "int")} AS age,
       {strict_cast_sql("raw", "double")} AS points, points IS NOT NULL AND {type_mismatch_sql("raw", "bigint")} AS recovered,
       CASE WHEN points IS NULL THEN raw END AS rescued_points,
       CASE WHEN {type_mismatch_sql("raw_age", "int")} THEN raw_age END AS rescued_age
FROM texts
"""


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing folder's column types from all its files, apply schema hints and store the schemas."""
    files = read_dataset(spark, data_dir, "landing_files").select("folder", "csv_text")
    return store_folder_schemas(
        Warehouse.scratch(spark),
        explode_lines(files, "csv_text"),
        {"members": MEMBER_HINTS},
    )


COLUMN_TYPES_SQL = f"""
WITH {CSV_CTE},
inferred AS (
    SELECT folder, column_name, count(value) AS value_count,
           CASE WHEN count(value) = 0 THEN 'string'
                {" ".join(f"WHEN NOT bool_or({type_mismatch_sql('value', name)}) THEN '{name}'" for name in INFERRED_TYPES)}
                ELSE 'string' END AS inferred_type
    FROM (FROM csv_cells UNION ALL BY NAME FROM csv_columns) WHERE column_name IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN folder <> 'members' THEN inferred_type
               WHEN column_name = 'id' THEN 'bigint' WHEN column_name = 'name' THEN 'string'
               WHEN column_name = 'age' THEN 'int' ELSE inferred_type END AS final_type
FROM inferred
"""


def rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all member files with the schema inferred from the earliest batch and report the rescued values."""
    warehouse = Warehouse.scratch(spark)
    folder = warehouse.root / "landing"
    loader = CsvLoader(
        folder.uri,
        "member_raw",
        hints=MEMBER_HINTS,
        type_new_columns=False,
        stamps=stamp_archived,
    )
    for batch in split_by_arrival(read_archived_files(spark, data_dir, "members")):
        land_files(batch, folder)
        loader.load(warehouse, triggers.once)
    return csv_reports.rescue_report(warehouse.table(loader.table).read(), "file_id")


RESCUED_VALUES_SQL = f"""
WITH {CSV_CTE},
earliest AS (SELECT * FROM landing_files WHERE folder = 'members' QUALIFY arrived_at = min(arrived_at) OVER ()),
stored_types AS (WITH landing_files AS (FROM earliest) SELECT column_name, final_type FROM ({COLUMN_TYPES_SQL}))
SELECT file_id, column_name, value AS raw_value, final_type AS expected_type, count(*) AS occurrences
FROM csv_cells JOIN stored_types USING (column_name)
WHERE folder = 'members' AND CASE final_type
    {" ".join(f"WHEN '{name}' THEN {type_mismatch_sql('value', name)}" for name in ("int", *INFERRED_TYPES))} END
GROUP BY ALL
"""


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member files, failing and retrying on new columns, and return per-column statistics."""
    warehouse = Warehouse.scratch(spark)
    folder = warehouse.root / "landing"
    loader = CsvLoader(
        folder.uri,
        "member_raw",
        stop_on_new_columns=True,
        log_files=True,
        stamps=stamp_archived,
    )
    for batch in split_by_arrival(read_archived_files(spark, data_dir, "members")):
        land_files(batch, folder)
        _load_with_schema_evolution(loader, warehouse)
    return csv_reports.column_report(warehouse, loader.table, "file_id")


def _load_with_schema_evolution(loader: CsvLoader, warehouse: Warehouse) -> None:
    while True:
        try:
            loader.load(warehouse)
        except NewColumnsError:
            continue
        return


SCHEMA_EVOLUTION_SQL = f"""
WITH {CSV_CTE},
appearances AS (
    SELECT column_name, first(file_id ORDER BY arrived_at, file_id) AS first_file_id,
           min(arrived_at) AS first_seen, count(DISTINCT file_id) AS file_count
    FROM csv_columns WHERE folder = 'members' AND column_name IS NOT NULL GROUP BY ALL),
filled AS (SELECT column_name, count(value) AS n FROM csv_cells WHERE folder = 'members' GROUP BY ALL)
SELECT appearances.*, coalesce(n, 0) AS filled_rows,
       (SELECT count(*) FROM csv_records WHERE folder = 'members') - coalesce(n, 0) AS null_rows
FROM appearances LEFT JOIN filled USING (column_name)
"""


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append invoice files with schema enforcement, rejecting the entire file on a column or type mismatch."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table("invoice_lines")
    lines = explode_lines(
        read_archived_files(spark, data_dir, "invoices").select("file_id", "csv_text"),
        "csv_text",
    )
    validation_results = append_valid_files(
        table, lines, "file_id", INVOICE_COLUMNS, warehouse.table("file_verdicts")
    )
    written_counts = (
        table.read().groupBy("file_id").agg(F.count("*").alias("rows_written"))
    )
    return validation_results.join(written_counts, "file_id", "left").fillna(
        {"rows_written": 0}
    )


FILE_VERDICTS_SQL = f"""
WITH {CSV_CTE},
checked AS (
    SELECT file_id, count(*) AS n, bool_or(
        {type_mismatch_sql(field_sql("InvoiceNo"), "bigint")} OR {type_mismatch_sql(field_sql("CustomerID"), "bigint")} OR
        {type_mismatch_sql(field_sql("Quantity"), "int")} OR {type_mismatch_sql(field_sql("UnitPrice"), "double")}) AS misfit
    FROM csv_records GROUP BY ALL),
judged AS (
    SELECT file_id, coalesce(n, 0) AS record_count,
           CASE WHEN list_sort(lines[1]) IS DISTINCT FROM {sorted(INVOICE_COLUMNS)} THEN 'wrong_columns'
                WHEN misfit THEN 'wrong_types' ELSE 'accepted' END AS verdict
    FROM csv_files LEFT JOIN checked USING (file_id) WHERE folder = 'invoices')
SELECT file_id, verdict, record_count, CASE WHEN verdict = 'accepted' THEN record_count ELSE 0 END AS rows_written
FROM judged
"""
