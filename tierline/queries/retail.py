"""Queries that build and report on the retail job's tables."""

from datetime import date
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import day_of
from tierline.operators.dedup import deduplicate_with_counts
from tierline.plans.retail import job, layers, reports
from tierline.queries.common import (
    CSV_CTE,
    DATED_LINES_CTE,
    FACT_CTE,
    read_archived_files,
    field_sql,
    type_mismatch_sql,
    strict_cast_sql,
)
from tierline.session import materialize, run_concurrently
from tierline.sources.csv_types import rescued_values
from tierline.sources.datasets import read_dataset, stream_dataset
from tierline.sources.landing import land_files, stamp_archived
from tierline.streaming.sinks import Sinks
from tierline.streaming.triggers import Trigger, on_arrival
from tierline.tables.warehouse import Warehouse

_RAW_INVOICE_COLUMNS = [header.lower() for header in layers.INVOICE_COLUMNS]
_INVOICE_TABLES = ("invoice_raw", "invoice_cleaned", "invoices")
_TABLES = (
    "customer_raw",
    "customer_cleaned",
    "customers",
    *_INVOICE_TABLES,
    job.DAILY_SALES,
)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer CSV files and ingest each file once into `customer_raw`."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = warehouse.root / "landing"
    land_files(
        read_archived_files(spark, data_dir, "customers"), landing_dir / "customers"
    )
    bronze = job.customer_loader(landing_dir, stamp_archived).load(warehouse)
    return bronze.read().select("file_id", "customerid", "customername", "load_time")


BRONZE_CUSTOMERS_SQL = f"""
WITH {CSV_CTE}
SELECT file_id, {strict_cast_sql(field_sql("CustomerID"), "bigint")} AS customerid,
       {field_sql("CustomerName")} AS customername, arrived_at AS load_time
FROM csv_records WHERE folder = 'customers'
"""


def bronze_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the invoice CSV files, ingest each file once into `invoice_raw`, and count rescued values per line."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = warehouse.root / "landing"
    land_files(
        read_archived_files(spark, data_dir, "invoices"), landing_dir / "invoices"
    )
    bronze = job.invoice_loader(landing_dir, stamp_archived).load(warehouse)
    rescued_count = F.coalesce(F.array_size(rescued_values()), F.lit(0)).alias(
        "rescued_count"
    )
    return bronze.read().select(
        "file_id", *_RAW_INVOICE_COLUMNS, "load_time", rescued_count
    )


BRONZE_INVOICES_SQL = f"""
WITH {CSV_CTE},
texts AS (
    SELECT file_id, arrived_at, {", ".join(f"{field_sql(name)} AS raw_{name}" for name in layers.INVOICE_COLUMNS)}
    FROM csv_records WHERE folder = 'invoices')
SELECT file_id, {strict_cast_sql("raw_invoiceno", "bigint")} AS invoiceno, raw_stockcode AS stockcode,
       raw_description AS description, {strict_cast_sql("raw_quantity", "int")} AS quantity,
       raw_invoicedate AS invoicedate, {strict_cast_sql("raw_unitprice", "double")} AS unitprice,
       {strict_cast_sql("raw_customerid", "bigint")} AS customerid, raw_country AS country, arrived_at AS load_time,
       {type_mismatch_sql("raw_invoiceno", "bigint")}::INT + {type_mismatch_sql("raw_quantity", "int")}::INT
       + {type_mismatch_sql("raw_unitprice", "double")}::INT + {type_mismatch_sql("raw_customerid", "bigint")}::INT
       AS rescued_count
FROM texts
"""


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer feed into `customer_cleaned`, dropping rows with a null customer ID."""
    feed = stream_dataset(spark, data_dir, "customer_feed")
    return (
        job.load_clean_customers(Warehouse.scratch(spark), feed).read().drop("line_id")
    )


CUSTOMERS_CLEAN_SQL = """
SELECT customerid AS customer_id, customername AS customer_name, load_time
FROM customer_feed WHERE customerid IS NOT NULL
"""


def invoices_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice feed into `invoice_cleaned`, keeping lines with an invoice number and a positive quantity."""
    feed = stream_dataset(spark, data_dir, "invoice_feed")
    return (
        job.load_clean_invoices(Warehouse.scratch(spark), feed).read().drop("line_id")
    )


INVOICES_CLEAN_SQL = f"""
WITH {DATED_LINES_CTE}
SELECT invoiceno AS invoice_no, stockcode AS stock_code, description, quantity, invoice_date,
       unitprice AS unit_price, customerid AS customer_id, country,
       year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month, load_time
FROM dated_lines WHERE invoiceno IS NOT NULL AND quantity > 0
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer feed into `customers`, an SCD Type 2 table that tracks name changes."""
    warehouse = Warehouse.scratch(spark)
    customers = layers.clean_customers(stream_dataset(spark, data_dir, "customer_feed"))
    job.start_customer_history(Sinks(warehouse), customers).finish()
    return warehouse.table("customers").read()


CUSTOMER_HISTORY_SQL = """
WITH per_load AS (
    SELECT * FROM customer_feed WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, load_time ORDER BY line_id DESC) = 1),
openings AS (
    SELECT * FROM per_load WINDOW w AS (PARTITION BY customerid ORDER BY load_time)
    QUALIFY row_number() OVER w = 1 OR customername IS DISTINCT FROM lag(customername) OVER w)
SELECT customerid AS customer_id, customername AS customer_name, load_time AS valid_from,
       lead(load_time) OVER w AS valid_to, lead(load_time) OVER w IS NULL AS is_current
FROM openings WINDOW w AS (PARTITION BY customerid ORDER BY load_time)
"""


def _build_fact_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    lines = layers.clean_invoices(stream_dataset(spark, data_dir, "invoice_feed"))
    job.start_invoice_fact(Sinks(warehouse), lines).finish()
    return warehouse


def invoice_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the invoice feed into `invoices`, keeping the last loaded record per invoice, product and date."""
    fact = (
        _build_fact_warehouse(spark, data_dir).table("invoices").read().drop("line_id")
    )
    return fact.select(*dict.fromkeys([*layers.FACT_KEY, *fact.columns]))


INVOICE_FACT_SQL = f"""
WITH {FACT_CTE}
SELECT invoiceno AS invoice_no, stockcode AS stock_code, invoice_date, description, quantity,
       unitprice AS unit_price, customerid AS customer_id, country,
       year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month, load_time
FROM fact
"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice fact table and aggregate it into the gold table of daily UK sales for 2022."""
    return job.write_daily_sales(_build_fact_warehouse(spark, data_dir)).read()


DAILY_SALES_SQL = f"""
WITH {FACT_CTE}
SELECT country, year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month,
       invoice_date, round(sum(quantity * unitprice), 2) AS total_sales
FROM fact WHERE country = 'United Kingdom' AND year(invoice_date) = 2022
GROUP BY ALL
"""


def _write_landing_files(
    warehouse: Warehouse, data_dir: str, file_filter: Column
) -> str:
    """Land the customer and invoice files matching `file_filter` and return the landing directory URI."""
    spark = warehouse.spark
    landing_dir = warehouse.root / "landing"
    archives = {
        folder: read_archived_files(spark, data_dir, folder).where(file_filter)
        for folder in ("customers", "invoices")
    }
    run_concurrently(
        spark,
        [
            partial(land_files, files, landing_dir / folder)
            for folder, files in archives.items()
        ],
    )
    return landing_dir.uri


def medallion_run(
    spark: SparkSession, data_dir: str, restart_on: date = date(2022, 12, 29)
) -> DataFrame:
    """Run the retail job on files arriving before `restart_on`, restart it on the rest, and return the gold table."""
    warehouse = Warehouse.scratch(spark)
    is_first_run = day_of("arrived_at") < restart_on
    job.run_retail(
        warehouse,
        _write_landing_files(warehouse, data_dir, is_first_run),
        stamp_archived,
    )
    return job.run_retail(
        warehouse,
        _write_landing_files(warehouse, data_dir, ~is_first_run),
        stamp_archived,
    ).read()


DAILY_SALES_FROM_FILES_SQL = f"""
WITH invoice_feed AS (
    SELECT *, row_number() OVER (
        ORDER BY quantity NULLS FIRST, unitprice NULLS FIRST, country NULLS FIRST) AS line_id
    FROM ({BRONZE_INVOICES_SQL}))
SELECT * FROM ({DAILY_SALES_SQL})
"""


def continuous_run(
    spark: SparkSession,
    data_dir: str,
    second_delivery_on: date = date(2022, 7, 1),
    trigger: Trigger = on_arrival,
) -> DataFrame:
    """Run the retail job continuously over two file deliveries and return row counts and units per table after each."""
    warehouse = Warehouse.scratch(spark)
    is_first_delivery = day_of("arrived_at") < second_delivery_on

    def get_table_stats(table_name: str) -> DataFrame:
        spark.catalog.refreshTable(warehouse.qualified(table_name))
        units_expr = (
            "sum(quantity)" if table_name in _INVOICE_TABLES else "bigint(NULL)"
        )
        df = spark.table(warehouse.qualified(table_name))
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"{units_expr} AS units",
        )

    def snapshot_table_stats(delivery_no: int) -> DataFrame:
        stats = reduce(DataFrame.union, map(get_table_stats, _TABLES))
        return materialize(stats.select(F.lit(delivery_no).alias("delivery_no"), "*"))

    with job.retail_job(
        warehouse,
        _write_landing_files(warehouse, data_dir, is_first_delivery),
        stamp_archived,
    ).running(trigger) as running_job:
        running_job.wait_until_idle()
        first_snapshot = snapshot_table_stats(1)
        _write_landing_files(warehouse, data_dir, ~is_first_delivery)
        running_job.wait_until_idle()
        return first_snapshot.union(snapshot_table_stats(2))


_TABLE_SIZES_SQL = f"""
WITH customer_feed AS (
    SELECT *, row_number() OVER (ORDER BY customername NULLS FIRST) AS line_id FROM ({BRONZE_CUSTOMERS_SQL})),
invoice_feed AS (
    SELECT *, row_number() OVER (
        ORDER BY quantity NULLS FIRST, unitprice NULLS FIRST, country NULLS FIRST) AS line_id
    FROM ({BRONZE_INVOICES_SQL}))
SELECT 'customer_raw' AS table_name, count(*) AS row_count, NULL::BIGINT AS units FROM customer_feed
UNION ALL SELECT 'customer_cleaned', count(*), NULL FROM ({CUSTOMERS_CLEAN_SQL})
UNION ALL SELECT 'customers', count(*), NULL FROM ({CUSTOMER_HISTORY_SQL})
UNION ALL SELECT 'invoice_raw', count(*), sum(quantity)::BIGINT FROM invoice_feed
UNION ALL SELECT 'invoice_cleaned', count(*), sum(quantity)::BIGINT FROM ({INVOICES_CLEAN_SQL})
UNION ALL SELECT 'invoices', count(*), sum(quantity)::BIGINT FROM ({INVOICE_FACT_SQL})
UNION ALL SELECT 'daily_sales_uk_2022', count(*), NULL FROM ({DAILY_SALES_SQL})
"""

TABLE_GROWTH_SQL = f"""
WITH first_files AS (FROM landing_files WHERE arrived_at < '2022-07-01')
SELECT 1 AS delivery_no, * FROM (WITH landing_files AS (FROM first_files) FROM ({_TABLE_SIZES_SQL}))
UNION ALL SELECT 2, * FROM ({_TABLE_SIZES_SQL})
"""


def nightly_increment(
    spark: SparkSession, data_dir: str, batch_date: date = date(2022, 12, 29)
) -> DataFrame:
    """Upsert the lines loaded before, on and after `batch_date` into the fact table and return metrics per run.

    The `batch_date` increment is applied twice to simulate a retry after a lost acknowledgement.
    The `invoice_runs` table also records each run's duration.
    """
    warehouse = Warehouse.scratch(spark)
    feed = read_dataset(spark, data_dir, "invoice_feed")
    day = day_of("load_time")
    run_log = warehouse.table("invoice_runs")
    for run_no, lines in enumerate(
        map(feed.where, (day < batch_date, day == batch_date, day > batch_date))
    ):
        metrics = job.apply_increment(warehouse, lines)
        if run_no == 1:
            job.apply_increment(warehouse, lines)
        *counts, seconds = metrics
        count_cols = [
            F.lit(count).cast("long").alias(name)
            for count, name in zip(counts, metrics._fields)
        ]
        totals = (
            warehouse.table("invoices")
            .read()
            .selectExpr("count(*) fact_rows", "coalesce(sum(quantity), 0) units")
        )
        run_cols = F.lit(run_no).alias("run_no"), lines.agg(
            F.count("*")
        ).scalar().alias("input_rows")
        run_log.append(
            totals.select(*run_cols, *count_cols, "*", F.lit(seconds).alias("seconds"))
        )
    return run_log.read().drop("seconds")


INCREMENT_COUNTS_SQL = f"""
WITH {DATED_LINES_CTE},
lines AS (
    SELECT *, 1 + sign(load_time::DATE - DATE '2022-12-29') AS run, invoiceno IS NOT NULL AND quantity > 0 AS is_valid
    FROM dated_lines),
winners AS (
    FROM lines WHERE is_valid QUALIFY row_number() OVER (
        PARTITION BY invoiceno, stockcode, invoice_date, run ORDER BY load_time DESC, line_id DESC) = 1),
steps AS (
    SELECT run, quantity, lag(quantity) OVER (PARTITION BY invoiceno, stockcode, invoice_date ORDER BY run) AS old
    FROM winners)
SELECT run_no, (SELECT count(*) FROM lines WHERE run = run_no) AS input_rows,
       count(*) FILTER (run = run_no AND old IS NULL) AS added_rows,
       count(old) FILTER (run = run_no) AS replaced_rows, count(run) - count(old) AS fact_rows,
       coalesce(sum(quantity - coalesce(old, 0)), 0)::BIGINT AS units
FROM (VALUES (0), (1), (2)) runs(run_no) LEFT JOIN steps ON run <= run_no GROUP BY run_no
"""


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice feed into daily sales per country, updating totals for late-arriving lines and corrections."""
    warehouse = Warehouse.scratch(spark)
    lines = layers.clean_invoices(stream_dataset(spark, data_dir, "invoice_feed"))
    job.start_daily_sales_refresh(Sinks(warehouse), lines).finish()
    return warehouse.table("daily_sales").read()


DAILY_SALES_BY_COUNTRY_SQL = f"""
WITH {FACT_CTE}
SELECT country, invoice_date, count(*) AS line_count, round(sum(quantity * unitprice), 2) AS total_sales
FROM fact GROUP BY ALL
"""


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cleaned invoice lines into running totals per country, without deduplication."""
    warehouse = Warehouse.scratch(spark)
    lines = layers.clean_invoices(stream_dataset(spark, data_dir, "invoice_feed"))
    job.start_country_totals(Sinks(warehouse), lines).finish()
    return warehouse.table("country_totals").read()


COUNTRY_TOTALS_SQL = """
SELECT country, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(quantity * unitprice) AS amount
FROM invoice_feed WHERE invoiceno IS NOT NULL AND quantity > 0 GROUP BY ALL
"""


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and dropped rows per data quality rule and load."""
    customers, invoices = (
        read_dataset(spark, data_dir, name)
        for name in ("customer_feed", "invoice_feed")
    )
    return reports.expectation_report(customers, invoices)


EXPECTATION_METRICS_SQL = """
WITH checked AS (
    SELECT 'valid_customer' AS rule_name, load_time, customerid IS NOT NULL AS passed FROM customer_feed
    UNION ALL
    SELECT 'valid_invoice_and_qty', load_time, (invoiceno IS NOT NULL AND quantity > 0) IS TRUE FROM invoice_feed)
SELECT rule_name, load_time, count(*) FILTER (passed) AS passed_rows, count(*) FILTER (NOT passed) AS dropped_rows,
       count(*) FILTER (NOT passed) / count(*) AS dropped_share
FROM checked GROUP BY ALL
"""


def distinct_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice lines across all loads, adding each line's occurrence count and first load time."""
    return deduplicate_with_counts(
        read_dataset(spark, data_dir, "invoice_feed"), _RAW_INVOICE_COLUMNS, "load_time"
    )


DISTINCT_INVOICE_LINES_SQL = """
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
       count(*) AS copies, min(load_time) AS first_load_time
FROM invoice_feed GROUP BY ALL
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each load that were dropped, superseded or retained in the fact table."""
    feed = read_dataset(spark, data_dir, "invoice_feed")
    return reports.reconcile_layers(feed, layers.build_invoice_fact(feed))


LAYER_RECONCILIATION_SQL = f"""
WITH {FACT_CTE},
fates AS (
    SELECT i.load_time, (i.invoiceno IS NOT NULL AND i.quantity > 0) IS TRUE AS passed,
           fact.line_id IS NOT NULL AS won, fact.invoice_date
    FROM invoice_feed i LEFT JOIN fact ON fact.line_id = i.line_id)
SELECT load_time, count(*) AS bronze_rows, count(*) FILTER (NOT passed) AS dropped_rows,
       count(*) FILTER (passed AND NOT won) AS superseded_rows, count(*) FILTER (won) AS fact_rows,
       count(*) FILTER (won AND invoice_date IS NULL) AS undated_fact_rows
FROM fates GROUP BY ALL
"""


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by units sold for each country and year."""
    return reports.top_products(
        layers.build_invoice_fact(read_dataset(spark, data_dir, "invoice_feed")), count
    )


TOP_PRODUCTS_SQL = f"""
WITH {FACT_CTE},
products AS (
    SELECT country, year(invoice_date)::INT AS invoice_year, stockcode AS stock_code, sum(quantity)::BIGINT AS units
    FROM fact WHERE country IS NOT NULL AND stockcode IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY country, invoice_year ORDER BY units DESC))::INT AS units_rank
FROM products QUALIFY units_rank <= 10
"""


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer, using the customer's name as of each line's load time."""
    fact = layers.build_invoice_fact(read_dataset(spark, data_dir, "invoice_feed"))
    customers = layers.clean_customers(read_dataset(spark, data_dir, "customer_feed"))
    return reports.sales_by_customer_version(fact, customers)


SALES_BY_CUSTOMER_VERSION_SQL = f"""
WITH {FACT_CTE},
credited AS (
    SELECT fact.*, c.line_id IS NOT NULL AS known, c.customername
    FROM fact LEFT JOIN customer_feed c ON c.customerid = fact.customerid AND c.load_time <= fact.load_time
    QUALIFY row_number() OVER (PARTITION BY fact.line_id ORDER BY c.load_time DESC, c.line_id DESC) = 1)
SELECT customerid AS customer_id, known, customername AS customer_name,
       count(*) AS line_count, sum(quantity * unitprice) AS amount
FROM credited GROUP BY ALL
"""


def sales_reports(
    spark: SparkSession,
    data_dir: str,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Report sales by country, product and month, persisting the fact rows at `level` to avoid recomputation."""
    fact = layers.build_invoice_fact(read_dataset(spark, data_dir, "invoice_feed"))
    return reports.write_sales_reports(
        fact, Warehouse.scratch(spark).table("sales_reports"), level
    ).read()


SALES_REPORTS_SQL = f"""
WITH {FACT_CTE},
labelled AS (
    SELECT 'country' AS report, country AS group_value, * FROM fact
    UNION ALL SELECT 'product', stockcode, * FROM fact
    UNION ALL SELECT 'month', strftime(invoice_date, '%Y-%m'), * FROM fact)
SELECT report, group_value, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       count(DISTINCT invoiceno) AS invoice_count
FROM labelled GROUP BY ALL
"""
