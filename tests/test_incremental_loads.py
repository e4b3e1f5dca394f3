"""Incremental loads match the batch result despite out-of-order rows, restarts and replays."""

import random
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    connect_duckdb,
    delete_last_commits,
)
from tierline.plans.retail import job, layers
from tierline.plans.wearables import loads, monitoring, silver
from tierline.queries import retail, wearables
from tierline.sources.datasets import SCHEMAS, read_dataset
from tierline.streaming.sinks import Sinks
from tierline.tables.table import Table
from tierline.tables.warehouse import Warehouse

NUM_BATCHES = 3


def make_shuffled_batches(spark, data_dir: str, dataset: str) -> list[list]:
    rows = read_dataset(spark, data_dir, dataset).collect()
    random.Random(4).shuffle(rows)
    return [rows[offset::NUM_BATCHES] for offset in range(NUM_BATCHES)]


def run_incrementally(warehouse, data_dir: str, dataset: str, run_load) -> None:
    source = FileStreamSource(warehouse, dataset, SCHEMAS[dataset])
    for batch in [[], *make_shuffled_batches(warehouse.spark, data_dir, dataset)]:
        source.deliver(batch)
        run_load(source.stream())
        delete_last_commits(warehouse)
    run_load(source.stream())


def assert_table_matches_sql(table, sql: str, data_dir: str) -> None:
    assert_matches_sql(
        table.read().select(*connect_duckdb(data_dir).sql(sql).columns), sql, data_dir
    )


def make_customer_loader(start_query):
    return lambda sinks, raw_df: start_query(sinks, layers.clean_customers(raw_df))


def make_invoice_loader(start_query):
    return lambda sinks, raw_df: start_query(sinks, layers.clean_invoices(raw_df))


LOADS = {
    "customers": (
        "customer_feed",
        make_customer_loader(job.start_customer_history),
        retail.CUSTOMER_HISTORY_SQL,
    ),
    "invoices": (
        "invoice_feed",
        make_invoice_loader(job.start_invoice_fact),
        retail.INVOICE_FACT_SQL,
    ),
    "daily_sales": (
        "invoice_feed",
        make_invoice_loader(job.start_daily_sales_refresh),
        retail.DAILY_SALES_BY_COUNTRY_SQL,
    ),
    "country_totals": (
        "invoice_feed",
        make_invoice_loader(job.start_country_totals),
        retail.COUNTRY_TOTALS_SQL,
    ),
    "user_profiles": (
        "profile_changes",
        loads.start_profiles,
        wearables.CURRENT_PROFILES_SQL,
    ),
    "user_profile_history": (
        "profile_changes",
        loads.start_profile_history,
        wearables.PROFILE_HISTORY_SQL,
    ),
    "heart_rates": ("bpm_readings", loads.start_readings, wearables.CLEAN_READINGS_SQL),
    "heart_rate_windows": (
        "bpm_readings",
        monitoring.start_rate_monitor,
        wearables.RATE_WINDOWS_SQL,
    ),
    "device_totals": (
        "bpm_readings",
        monitoring.start_device_totals,
        wearables.DEVICE_TOTALS_SQL,
    ),
    "visits": ("gym_visits", loads.start_visits, wearables.CLEAN_VISITS_SQL),
    "sessions": (
        "workout_events",
        loads.start_sessions,
        wearables.WORKOUT_SESSIONS_SQL,
    ),
}


@pytest.fixture(scope="module")
def loaded_tables(spark, odd_dir) -> dict[str, Future]:
    """Return a future for each table's load. Loads run concurrently because a single load leaves Spark mostly idle."""

    def load_table(table_name: str) -> Table:
        dataset, start_query, _ = LOADS[table_name]
        warehouse = Warehouse.scratch(spark)
        run_incrementally(
            warehouse,
            odd_dir,
            dataset,
            lambda stream: start_query(Sinks(warehouse), stream).finish(),
        )
        return warehouse.table(table_name)

    with ThreadPoolExecutor(6) as pool:
        return {table_name: pool.submit(load_table, table_name) for table_name in LOADS}


@pytest.mark.parametrize("table", LOADS)
def test_keyed_table_matches_batch_result(loaded_tables, odd_dir, table):
    assert_table_matches_sql(loaded_tables[table].result(), LOADS[table][2], odd_dir)


@pytest.mark.parametrize(
    ("source", "load", "sql"),
    [
        ("customer_feed", job.load_clean_customers, retail.CUSTOMERS_CLEAN_SQL),
        ("invoice_feed", job.load_clean_invoices, retail.INVOICES_CLEAN_SQL),
    ],
    ids=["customers", "invoices"],
)
def test_append_only_table_matches_batch_result(warehouse, odd_dir, source, load, sql):
    tables = []
    run_incrementally(
        warehouse,
        odd_dir,
        source,
        lambda stream: tables.append(load(warehouse, stream)),
    )
    assert_table_matches_sql(tables[-1], sql, odd_dir)
    assert warehouse.spark.table(tables[-1].name).count() == tables[-1].read().count()


def test_raw_and_typed_records_match_batch_result(warehouse, odd_dir):
    def run_load(records_df):
        loads.start_raw_records(Sinks(warehouse), records_df).finish()
        loads.start_typed_records(
            Sinks(warehouse), loads.raw_record_table(warehouse).stream()
        ).finish()

    run_incrementally(warehouse, odd_dir, "topic_records", run_load)
    assert_matches_sql(
        loads.read_typed_records(warehouse), wearables.DECODED_RECORDS_SQL, odd_dir
    )
    source_df = read_dataset(warehouse.spark, odd_dir, "topic_records")
    raw_df = loads.raw_record_table(warehouse).read()
    assert (
        raw_df.exceptAll(source_df).isEmpty() and source_df.exceptAll(raw_df).isEmpty()
    )
    assert (
        warehouse.table(loads.REJECTED_RECORDS)
        .read()
        .select(*raw_df.columns)
        .exceptAll(raw_df)
        .isEmpty()
    )


@pytest.mark.parametrize("turns", ["rrreee", "eeerrr", "rerere"])
def test_stream_join_is_independent_of_arrival_order(spark, warehouse, odd_dir, turns):
    datasets = {"r": "bpm_readings", "e": "workout_events"}
    feeds = {
        feed_id: FileStreamSource(warehouse, name, SCHEMAS[name])
        for feed_id, name in datasets.items()
    }
    pending_batches = {
        feed_id: make_shuffled_batches(spark, odd_dir, name)
        for feed_id, name in datasets.items()
    }
    owners_df = silver.owners(
        read_dataset(spark, odd_dir, "device_registrations"), "device_id"
    )
    for batch_index, feed_id in enumerate(turns):
        feeds[feed_id].deliver(pending_batches[feed_id].pop())
        monitoring.start_session_readings(
            Sinks(warehouse), feeds["r"].stream(), feeds["e"].stream(), owners_df
        ).finish()
        if batch_index == 4:
            delete_last_commits(warehouse)
    assert_table_matches_sql(
        warehouse.table("session_readings"), wearables.SESSION_READINGS_SQL, odd_dir
    )


def test_gold_recovers_from_crash_between_fact_and_gold_writes(
    spark, warehouse, odd_dir, monkeypatch
):
    source = FileStreamSource(warehouse, "invoices", SCHEMAS["invoice_feed"])
    for batch in make_shuffled_batches(spark, odd_dir, "invoice_feed"):
        source.deliver(batch)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            for write_method in ("append", "rewrite_partitions"):
                patch.setattr(
                    warehouse.table("daily_sales"), write_method, lambda *_: 1 / 0
                )
            job.start_daily_sales_refresh(
                Sinks(warehouse), layers.clean_invoices(source.stream())
            ).finish()
        job.start_daily_sales_refresh(
            Sinks(warehouse), layers.clean_invoices(source.stream())
        ).finish()
    assert_table_matches_sql(
        warehouse.table("daily_sales"), retail.DAILY_SALES_BY_COUNTRY_SQL, odd_dir
    )
