"""The retail job and its individual stages.

    customers/*.csv -> customer_raw -> customer_cleaned -> customers (all versions)
    invoices/*.csv  -> invoice_raw  -> invoice_cleaned  -> invoices (latest lines) -> daily_sales_uk_2022

The job either processes its backlog and stops, or runs continuously. Both modes are incremental.
"""

import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.files import Location
from tierline.plans.retail import layers
from tierline.sources.csv_loader import (
    CsvLoader,
    AuditColumnsFactory,
    stamp_modified_time,
)
from tierline.streaming.jobs import Job
from tierline.streaming.runs import StreamRun
from tierline.streaming.sinks import Sinks
from tierline.streaming.triggers import Trigger, available_now
from tierline.tables.sink_table import SinkTable
from tierline.tables.table import BatchId, Table
from tierline.tables.upsert import split_by_age, lookup, replace_by_keys, upsert
from tierline.tables.warehouse import Warehouse

DAILY_SALES = "daily_sales_uk_2022"

# The year is derived from the date. Including it in the key lets an upsert prune other years' partitions.
_STORED_FACT_KEY = (*layers.FACT_KEY, "invoice_year")


def customer_loader(
    landing_zone: Location, audit_columns: AuditColumnsFactory = stamp_modified_time
) -> CsvLoader:
    """Create a loader that ingests the landing zone's `customers/` directory into `customer_raw`."""
    return CsvLoader(
        (landing_zone / "customers").uri,
        "customer_raw",
        layers.CUSTOMER_COLUMNS,
        stamps=audit_columns,
    )


def invoice_loader(
    landing_zone: Location, audit_columns: AuditColumnsFactory = stamp_modified_time
) -> CsvLoader:
    """Create a loader that ingests the landing zone's `invoices/` directory into `invoice_raw`."""
    return CsvLoader(
        (landing_zone / "invoices").uri,
        "invoice_raw",
        layers.INVOICE_COLUMNS,
        stamps=audit_columns,
    )


def _clean_customer_table(warehouse: Warehouse, customers: DataFrame) -> SinkTable:
    return warehouse.sink_table("customer_cleaned", customers.schema)


def _clean_invoice_table(warehouse: Warehouse, lines: DataFrame) -> SinkTable:
    return warehouse.sink_table(
        "invoice_cleaned", lines.schema, layers.INVOICE_PARTITIONS, gather=True
    )


def load_clean_customers(warehouse: Warehouse, raw: DataFrame) -> SinkTable:
    """Append the valid rows of a stream of bronze customers to `customer_cleaned`."""
    customers = layers.clean_customers(raw)
    table = _clean_customer_table(warehouse, customers)
    Sinks(warehouse).append(customers, table).finish()
    return table


def load_clean_invoices(warehouse: Warehouse, raw: DataFrame) -> SinkTable:
    """Append the valid rows of a stream of bronze invoice lines to `invoice_cleaned`."""
    lines = layers.clean_invoices(raw)
    table = _clean_invoice_table(warehouse, lines)
    Sinks(warehouse).append(lines, table).finish()
    return table


def start_customer_history(sinks: Sinks, customers: DataFrame) -> StreamRun:
    """Apply a stream of clean customers to the SCD Type 2 dimension `customers`."""
    return sinks.history(customers, "customers", layers.customer_changes(customers))


def _declare_fact_table(
    warehouse: Warehouse, lines: DataFrame, partition_by: Sequence[str]
) -> Table:
    return warehouse.table("invoices").declare(
        lines.schema, partition_by=partition_by, sort_by=["invoice_date"]
    )


def _upsert_fact_lines(fact_table: Table, lines: DataFrame) -> int:
    return upsert(
        fact_table,
        lines,
        _STORED_FACT_KEY,
        layers.winning_lines,
        split_by_age(F.col("load_time")),
    )


def start_invoice_fact(
    sinks: Sinks,
    lines: DataFrame,
    partition_by: Sequence[str] = layers.INVOICE_PARTITIONS,
) -> StreamRun:
    """Upsert a stream of clean invoice lines into the fact table `invoices`."""
    fact_table = _declare_fact_table(sinks.warehouse, lines, partition_by)
    return sinks.each_batch(
        lines, "invoices", lambda batch_df, _: _upsert_fact_lines(fact_table, batch_df)
    )


class IncrementMetrics(NamedTuple):
    """Metrics for one fact table load. `rewritten_rows` counts unchanged rows that shared a file with a replaced row."""

    added_rows: int
    replaced_rows: int
    rewritten_rows: int
    seconds: float


def apply_increment(warehouse: Warehouse, raw: DataFrame) -> IncrementMetrics:
    """Upsert a batch of bronze invoice lines into `invoices` and return row counts for the files written."""
    lines = layers.clean_invoices(raw)
    fact_table = _declare_fact_table(warehouse, lines, layers.INVOICE_PARTITIONS)
    before = fact_table.definition.folders
    start_time = time.monotonic()
    replaced_rows = _upsert_fact_lines(fact_table, lines)
    after = fact_table.definition.folders
    elapsed_seconds = time.monotonic() - start_time
    new_partitions = after.keys() - before.keys()
    rewritten_partitions = {
        part for part in after if before.get(part, after[part]) != after[part]
    }
    loaded_rows, rewritten_rows = (
        fact_table.read_partitions(parts).count() if parts else 0
        for parts in (new_partitions, rewritten_partitions)
    )
    return IncrementMetrics(
        loaded_rows - replaced_rows, replaced_rows, rewritten_rows, elapsed_seconds
    )


def start_daily_sales_refresh(sinks: Sinks, lines: DataFrame) -> StreamRun:
    """Upsert like `start_invoice_fact`, and also refresh `daily_sales` for all countries after each batch.

    A correction never changes a line's date, so only the dates in a batch are affected. Their totals are
    recomputed from the fact table instead of being adjusted, which makes replays idempotent.
    """
    fact_table = _declare_fact_table(sinks.warehouse, lines, layers.INVOICE_PARTITIONS)
    keys = ["country", "invoice_date"]
    gold_table = sinks.warehouse.table("daily_sales").declare(
        layers.sales_by(lines, keys).schema
    )

    def recompute_affected_dates(batch_df: DataFrame) -> None:
        affected_df = lookup(fact_table, batch_df, ["invoice_year", "invoice_date"])
        replace_by_keys(
            gold_table, layers.sales_by(affected_df, keys), batch_df, ["invoice_date"]
        )

    return sinks.derived(
        lines,
        gold_table,
        store=lambda batch_df, _: _upsert_fact_lines(fact_table, batch_df),
        build=lambda: layers.sales_by(fact_table.read(), keys),
        update=recompute_affected_dates,
    )


def start_country_totals(sinks: Sinks, lines: DataFrame) -> StreamRun:
    """Maintain `country_totals` over all clean lines as delivered, including duplicates and corrections."""
    return sinks.whole_result(layers.totals_by_country(lines), "country_totals")


def write_daily_sales(
    warehouse: Warehouse,
    table_name: str = DAILY_SALES,
    country: str = "United Kingdom",
    year: int = 2022,
) -> Table:
    """Overwrite a gold table of daily sales, reading only the fact partitions for `country` and `year`."""
    return warehouse.table(table_name).replace(
        layers.daily_sales(warehouse.table("invoices").read(), country, year)
    )


def retail_job(
    warehouse: Warehouse,
    landing_path: str,
    audit_columns: AuditColumnsFactory = stamp_modified_time,
    fact_partitions: Sequence[str] = layers.INVOICE_PARTITIONS,
) -> Job:
    """Build the job that streams the `customers` and `invoices` files under `landing_path` through all layers.

    The warehouse defines the target schema and checkpoint location. Gold is refreshed after each fact upsert.
    """
    landing_zone = Location(warehouse.spark, landing_path)

    def start_customer_streams(sinks: Sinks) -> Iterator[StreamRun]:
        yield customer_loader(landing_zone, audit_columns).start(sinks)
        clean_df = layers.clean_customers(warehouse.table("customer_raw").stream())
        silver_table = _clean_customer_table(warehouse, clean_df)
        yield sinks.append(clean_df, silver_table)
        yield start_customer_history(sinks, silver_table.stream())

    def start_invoice_streams(sinks: Sinks) -> Iterator[StreamRun]:
        yield invoice_loader(landing_zone, audit_columns).start(sinks)
        clean_df = layers.clean_invoices(warehouse.table("invoice_raw").stream())
        silver_table = _clean_invoice_table(warehouse, clean_df)
        yield sinks.append(clean_df, silver_table)
        _declare_fact_table(warehouse, clean_df, fact_partitions)
        if not warehouse.table(DAILY_SALES).exists():
            write_daily_sales(warehouse)
        yield sinks.each_batch(
            silver_table.stream(), "invoices", upsert_and_refresh_sales
        )

    def upsert_and_refresh_sales(lines: DataFrame, _: BatchId) -> None:
        _upsert_fact_lines(warehouse.table("invoices"), lines)
        write_daily_sales(warehouse)

    return Job(warehouse, [start_customer_streams, start_invoice_streams])


def run_retail(
    warehouse: Warehouse,
    landing_path: str,
    audit_columns: AuditColumnsFactory = stamp_modified_time,
    trigger: Trigger = available_now,
) -> Table:
    """Run `retail_job` until its backlog is processed, and return the gold table."""
    retail_job(warehouse, landing_path, audit_columns).run_backlog(trigger)
    return warehouse.table(DAILY_SALES)
