"""Table DDL and DML: merges, constraints, generated columns, overwrites and views."""

from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.joins import join_null_safe
from tierline.operators.merge import Merge, source_assignments
from tierline.operators.quality import SchemaMismatchError, not_null_rules
from tierline.queries.common import FIRST_LOAD_CONDITION, PAYROLL_CTE, read_payroll_log
from tierline.sources.datasets import read_dataset
from tierline.tables import catalog
from tierline.tables.guarded import append_valid_writes, append_with_identity
from tierline.tables.soft_delete import AmendedTable
from tierline.tables.upsert import merge_into
from tierline.tables.warehouse import Warehouse

_STAFF_COLUMNS = ("emp_id", "name", "age", "dept_id", "salary")
_LAYER_COMMENTS = {
    "bronze": "raw data",
    "silver": "filtered, cleaned data",
    "gold": "business level aggregation",
}


def merged_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payroll into the staff table: update matches, insert new rows and delete rows not in the source."""
    staff = Warehouse.scratch(spark).table("staff")
    staff.append(
        read_dataset(spark, data_dir, "employees").selectExpr(
            *_STAFF_COLUMNS, "string(NULL) AS merge_action"
        )
    )
    merge = Merge(
        keys=["emp_id"],
        update=source_assignments("name", "age")
        | {"merge_action": "coalesce(target.merge_action, 'updated')"},
        insert=source_assignments("emp_id", "name", "age")
        | {"merge_action": "'inserted'"},
        delete_missing_when="true",
    )
    merge_into(staff, read_payroll_log(spark, data_dir).state(), merge)
    return staff.read()


MERGED_STAFF_SQL = f"""
WITH {PAYROLL_CTE}
SELECT p.emp_id, p.name, p.age, e.dept_id, e.salary,
       CASE WHEN e.emp_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM payroll p LEFT JOIN employees e ON e.emp_id = p.emp_id
"""


def taxed_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the employees and upsert the payroll into a table that computes `tax` on every write."""
    salaries = Warehouse.scratch(spark).table("salaries")
    salaries.declare(
        "emp_id bigint, name string, salary double, tax double",
        generated={"tax": "salary * 0.2"},
    )
    salaries.append(
        read_dataset(spark, data_dir, "employees").select("emp_id", "name", "salary")
    )
    merge = Merge(
        ["emp_id"],
        update=source_assignments("name", "salary"),
        insert=source_assignments("emp_id", "name", "salary"),
    )
    merge_into(salaries, read_payroll_log(spark, data_dir).state(), merge)
    return salaries.read()


TAXED_SALARIES_SQL = f"""
WITH {PAYROLL_CTE}
SELECT *, salary * 0.2 AS tax FROM (
    SELECT emp_id, name, salary FROM payroll
    UNION ALL SELECT emp_id, name, salary FROM employees ANTI JOIN payroll USING (emp_id))
"""


def checked_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append employees in one batch per department, rejecting a batch if any row violates a table constraint."""
    warehouse = Warehouse.scratch(spark)
    employees = read_dataset(spark, data_dir, "employees").select(*_STAFF_COLUMNS)
    constraints = not_null_rules("emp_id", "name") | {"is_adult": "age >= 18"}
    staff = warehouse.table("staff").declare(employees.schema, constraints=constraints)
    write_results = append_valid_writes(
        staff, employees, ["dept_id"], warehouse.table("staff_writes")
    )
    return join_null_safe(
        write_results, staff.read().groupBy("dept_id").count(), ["dept_id"], "left"
    ).selectExpr(
        "dept_id",
        "row_count",
        "name_not_null AS null_names",
        "is_adult AS failed_age_checks",
        "accepted",
        "coalesce(count, 0) AS rows_written",
    )


CHECKED_WRITES_SQL = """
WITH writes AS (
    SELECT dept_id, count(*) AS row_count, count(*) FILTER (name IS NULL) AS null_names,
           count(*) FILTER (age IS NULL OR age < 18) AS failed_age_checks
    FROM employees GROUP BY ALL)
SELECT *, null_names + failed_age_checks = 0 AS accepted, CASE WHEN accepted THEN row_count ELSE 0 END AS rows_written
FROM writes
"""


def customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign monotonically increasing surrogate keys to new customers across two successive loads."""
    table = Warehouse.scratch(spark).table("customer_keys")
    table.declare("customer_id bigint, load_no int, customer_key bigint")
    feed = read_dataset(spark, data_dir, "customer_feed")
    for load_no, load_filter in enumerate(
        [FIRST_LOAD_CONDITION, f"NOT {FIRST_LOAD_CONDITION}"], start=1
    ):
        customers = feed.where(load_filter).selectExpr(
            "customerid AS customer_id", f"{load_no} AS load_no"
        )
        append_with_identity(table, customers, ["customer_id"], "customer_key")
    return table.read()


def amended_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and update invoice lines without rewriting data files (merge-on-read), and return the result."""
    warehouse = Warehouse.scratch(spark)
    table = AmendedTable(
        warehouse.table("invoice_lines"),
        warehouse.table("invoice_line_amendments"),
        ["line_id"],
    )
    table.base.append(read_dataset(spark, data_dir, "invoice_feed"))
    table.delete("quantity <= 0")
    table.update("country IS NULL", {"country": "'Unspecified'"})
    return table.read().select("line_id", "invoiceno", "quantity", "country")


AMENDED_LINES_SQL = """
SELECT line_id, invoiceno, quantity, coalesce(country, 'Unspecified') AS country
FROM invoice_feed WHERE quantity > 0 OR quantity IS NULL
"""


def replaced_by_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of all employees, then replace its data and schema with its own per-department summary."""
    staff = (
        Warehouse.scratch(spark)
        .table("staff")
        .replace(read_dataset(spark, data_dir, "employees"))
    )
    aggs = [F.count("*").alias("headcount"), F.sum("salary").alias("total_salary")]
    return staff.replace(staff.read().groupBy("dept_id").agg(*aggs)).read()


DEPARTMENT_SUMMARY_SQL = """
SELECT dept_id, count(*) AS headcount, sum(salary) AS total_salary FROM employees GROUP BY ALL
"""


def appended_after_replacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table, append, replace its data and schema, and append again. An old-schema append is rejected."""
    feed = read_dataset(spark, data_dir, "invoice_feed")
    table = Warehouse.scratch(spark).table("invoice_lines")
    is_oldest = F.expr("load_time < TIMESTAMP_NTZ '2021-07-01 00:00:00'")
    is_first_load = F.expr(FIRST_LOAD_CONDITION)
    old_columns = ("line_id", "country", "quantity", "unitprice")
    new_columns = ("line_id", "country", "quantity * unitprice AS amount")
    table.replace(feed.where(is_oldest).select(*old_columns))
    table.append(feed.where(is_first_load & ~is_oldest).select(*old_columns))
    table.replace(table.read().selectExpr(*new_columns))
    table.append(feed.where(~is_first_load).selectExpr(*new_columns))
    with suppress(SchemaMismatchError):
        table.append(feed.where(is_oldest).select(*old_columns))
    return spark.table(table.name).select(*table.schema.names)


LINE_AMOUNTS_SQL = (
    "SELECT line_id, country, quantity * unitprice AS amount FROM invoice_feed"
)


def overwritten_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staff table with the payroll extract. A second overwrite with a different schema is rejected."""
    employees = read_dataset(spark, data_dir, "employees")
    staff = (
        Warehouse.scratch(spark)
        .table("staff")
        .replace(employees.select(*_STAFF_COLUMNS))
    )
    staff.overwrite(read_payroll_log(spark, data_dir).state().select(*_STAFF_COLUMNS))
    with suppress(SchemaMismatchError):
        staff.overwrite(employees.select(*_STAFF_COLUMNS, "skills"))
    return staff.read()


PAYROLL_EXTRACT_SQL = (
    f"WITH {PAYROLL_CTE} SELECT emp_id, name, age, dept_id, salary FROM payroll"
)


def table_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, describe and drop managed and external employee tables, and report whether their data files remain."""
    warehouse = Warehouse.scratch(spark)
    employees = read_dataset(spark, data_dir, "employees").select(
        "emp_id", "name", "age", "salary"
    )
    rows = []
    for table, location in (
        ("staff_managed", None),
        ("staff_external", (warehouse.root / "external").uri),
    ):
        name = warehouse.qualified(table)
        catalog.create_table_as(employees, name, location)
        metadata, row_count = (
            catalog.describe_table(spark, name),
            spark.table(name).count(),
        )
        spark.sql(f"DROP TABLE {name}")
        stats = {
            "row_count": row_count,
            "data_kept": metadata.location.last("*.parquet") is not None,
        }
        rows += [
            {
                "table_kind": metadata.kind,
                "column_name": column,
                "column_no": position,
                "data_type": data_type,
            }
            | stats
            for position, (column, data_type) in enumerate(metadata.columns, start=1)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "column_no", F.col("column_no").cast("int")
    )


TABLE_KINDS_SQL = """
SELECT table_kind, unnest(['emp_id', 'name', 'age', 'salary']) AS column_name, unnest([1, 2, 3, 4]) AS column_no,
       unnest(['bigint', 'string', 'int', 'double']) AS data_type,
       (SELECT count(*) FROM employees) AS row_count, table_kind = 'external' AS data_kept
FROM (VALUES ('managed'), ('external')) kinds(table_kind)
"""


def layered_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate bronze, silver and gold schemas, and list their catalog objects."""
    warehouse = Warehouse.scratch(spark)
    prefix = f"{warehouse.schema}_"
    for layer, comment in _LAYER_COMMENTS.items():
        catalog.create_schema(
            spark, prefix + layer, comment, (warehouse.root / layer).uri
        )
    for feed in ("customer", "invoice"):
        catalog.create_table_as(
            read_dataset(spark, data_dir, f"{feed}_feed"), f"{prefix}bronze.{feed}_raw"
        )
    valid_lines = spark.table(f"{prefix}bronze.invoice_raw").where(
        "invoiceno IS NOT NULL AND quantity > 0"
    )
    catalog.create_table_as(valid_lines, f"{prefix}silver.invoice_cleaned")
    totals_sql = f"SELECT country, sum(quantity) AS units FROM {prefix}silver.invoice_cleaned GROUP BY country"
    catalog.create_view(spark, f"{prefix}gold.country_units", totals_sql, "permanent")
    object_name_expr = f"if(object_kind = 'catalog', 'catalog', substr(stored_name, {len(prefix) + 1})) AS object_name"
    return catalog.build_inventory(spark, f"{prefix}*").selectExpr(
        object_name_expr, "*"
    )


def viewed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read totals per country through three nested views, including rows appended after the views were created."""
    warehouse = Warehouse.scratch(spark)
    feed = read_dataset(spark, data_dir, "invoice_feed")
    table = warehouse.table("invoice_lines")
    table.append(feed.where(FIRST_LOAD_CONDITION))
    valid_sql = (
        f"SELECT * FROM {table.name} WHERE invoiceno IS NOT NULL AND quantity > 0"
    )
    valid_view = catalog.create_view(
        spark, warehouse.qualified("valid_lines"), valid_sql, "permanent"
    )
    totals_sql = f"""
        SELECT country, count(*) AS line_count, count(DISTINCT invoiceno) AS invoice_count, sum(quantity) AS units
        FROM {valid_view} GROUP BY country"""
    totals_view = catalog.create_view(
        spark, f"{warehouse.schema}_totals", totals_sql, "global"
    )
    report_view = catalog.create_view(
        spark, f"{warehouse.schema}_report", f"SELECT * FROM {totals_view}", "session"
    )
    table.append(feed.where(f"NOT {FIRST_LOAD_CONDITION}"))
    return spark.table(report_view)


VALID_LINE_TOTALS_SQL = """
SELECT country, count(*) AS line_count, count(DISTINCT invoiceno) AS invoice_count, sum(quantity)::BIGINT AS units
FROM invoice_feed WHERE invoiceno IS NOT NULL AND quantity > 0 GROUP BY ALL
"""
