"""Incremental loads for the wearable tables. All streams resume from their checkpoints."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.times import day_of, month_of
from tierline.operators.joins import join_null_safe
from tierline.plans.wearables import silver
from tierline.plans.wearables.feeds import TOPICS
from tierline.session import (
    cached,
    materialize,
    releasing_intermediates,
    run_concurrently,
)
from tierline.sources.datasets import SCHEMAS
from tierline.sources.topics import OK, RECORD_ID_COLUMNS, decode
from tierline.streaming.runs import StreamRun
from tierline.streaming.sinks import Sinks
from tierline.tables.history import HistoryTable
from tierline.tables.sink_table import SinkTable
from tierline.tables.table import BatchId, Table
from tierline.tables.upsert import (
    Reducer,
    split_by_age,
    split_by_key,
    lookup,
    replace_by_keys,
    upsert,
)
from tierline.tables.warehouse import Warehouse

REJECTED_RECORDS = "rejected_records"

# Each partition column is derived from the key. Including it in the upsert key enables partition pruning.
STORED_READING_KEY = (*silver.READING_KEY, "reading_date")
_STORED_VISIT_KEY = (*silver.VISIT_KEY, "login_month")
_STORED_RECORD_KEY = (*RECORD_ID_COLUMNS, "record_time", "record_month")

_VISIT_SCHEMA = """
    mac_address string, gym string, login_time timestamp_ntz, logout_time timestamp_ntz, status string,
    minutes_in_gym double, login_month date"""
_SESSION_SCHEMA = f"""
    user_id bigint, workout_id bigint, session_id bigint, start_time timestamp_ntz, stop_time timestamp_ntz,
    {silver.LAST_STOP} timestamp_ntz, status string, minutes double"""


def raw_record_table(warehouse: Warehouse) -> SinkTable:
    """Return the bronze table of raw broker records."""
    return warehouse.sink_table(
        "topic_raw", StructType.fromDDL(SCHEMAS["topic_records"]), ["topic"]
    )


def start_raw_records(sinks: Sinks, records: DataFrame) -> StreamRun:
    """Append a stream of broker records to `topic_raw`, unchanged."""
    return sinks.append(records, raw_record_table(sinks.warehouse))


def load_registrations(warehouse: Warehouse, batch: DataFrame) -> Table:
    """Append a batch of registrations to bronze, skipping rows that were already loaded."""
    bronze = warehouse.table("registration_raw").declare(batch.schema)
    with releasing_intermediates():
        if not bronze.is_empty():
            batch = materialize(
                join_null_safe(
                    batch, bronze.read().distinct(), batch.columns, "left_anti"
                )
            )
        if not batch.isEmpty():
            bronze.append(batch)
    return bronze


def device_owner_table(warehouse: Warehouse) -> Table:
    """Get or create the silver table `device_owners`."""
    schema = "device_id bigint, user_id bigint, mac_address string, registration_timestamp timestamp_ntz"
    return warehouse.table("device_owners").declare(f"{schema}, owner_count bigint")


def address_owner_table(warehouse: Warehouse) -> Table:
    """Get or create the silver table `address_owners`."""
    return warehouse.table("address_owners").declare(
        "mac_address string, user_id bigint"
    )


def store_device_owners(warehouse: Warehouse, new: DataFrame) -> None:
    """Recompute the owners of the devices in the `new` registrations, which must already be in bronze."""
    _refresh_owners(
        warehouse,
        device_owner_table(warehouse),
        new,
        "device_id",
        silver.device_registry,
    )


def store_address_owners(warehouse: Warehouse, new: DataFrame) -> None:
    """Recompute the owners of the MAC addresses in the `new` registrations, which must already be in bronze."""
    resolve_owners = partial(silver.owners, key="mac_address")
    _refresh_owners(
        warehouse, address_owner_table(warehouse), new, "mac_address", resolve_owners
    )


def _refresh_owners(
    warehouse: Warehouse,
    table: Table,
    new: DataFrame,
    key: str,
    resolve_owners: Reducer,
) -> None:
    bronze = warehouse.table("registration_raw")
    registrations = bronze.read() if table.is_empty() else lookup(bronze, new, [key])
    replace_by_keys(
        table, resolve_owners(registrations), new, [key], split_by_key([key])
    )


def start_typed_records(sinks: Sinks, records: DataFrame) -> StreamRun:
    """Decode and deduplicate records into one `<topic>_records` table per topic.

    Records that fail to decode go to the dead-letter table `rejected_records` with their raw bytes and `status`.
    """
    decoded = decode(records, TOPICS).withColumn(
        "record_month", month_of("record_time")
    )
    is_ok = F.col("status") == OK
    decoded = decoded.withColumns(
        {name: F.when(~is_ok, F.col(name)) for name in ("record_key", "record_value")}
    )

    def split_by_table(df: DataFrame) -> dict[str, DataFrame]:
        typed = {
            f"{topic}_records": df.where(is_ok & (F.col("topic") == topic)).select(
                *_STORED_RECORD_KEY, *fields
            )
            for topic, fields in TOPICS.items()
        }
        rejected = df.where(~is_ok).select(
            *_STORED_RECORD_KEY, "status", "record_key", "record_value"
        )
        return {**typed, REJECTED_RECORDS: rejected}

    tables = {
        name: sinks.warehouse.table(name).declare(
            df.schema, partition_by=["record_month"]
        )
        for name, df in split_by_table(decoded).items()
    }

    def upsert_records(table_name: str, df: DataFrame) -> None:
        upsert(tables[table_name], df, _STORED_RECORD_KEY, DataFrame.distinct)

    def process_batch(batch: DataFrame, _: BatchId) -> None:
        with cached(batch, eager=True):
            run_concurrently(
                batch.sparkSession,
                [
                    partial(upsert_records, name, df)
                    for name, df in split_by_table(batch).items()
                ],
            )

    return sinks.each_batch(decoded, "typed_records", process_batch)


def read_typed_records(warehouse: Warehouse) -> DataFrame:
    """Return the ID, status and topic fields of every record written by `start_typed_records`."""
    records = (
        warehouse.table(REJECTED_RECORDS).read().select(*RECORD_ID_COLUMNS, "status")
    )
    for topic, fields in TOPICS.items():
        typed = (
            warehouse.table(f"{topic}_records")
            .read()
            .select(*RECORD_ID_COLUMNS, F.lit(OK).alias("status"), *fields)
        )
        records = records.unionByName(typed, allowMissingColumns=True)
    return records.withColumnRenamed("timestamp", "event_time")


def start_profiles(sinks: Sinks, changes: DataFrame) -> StreamRun:
    """Start a stream that maintains each user's current profile in `user_profiles`."""
    return sinks.current(
        silver.filter_valid_profile_changes(changes),
        "user_profiles",
        silver.PROFILE_CHANGES,
    )


def start_profile_history(sinks: Sinks, changes: DataFrame) -> StreamRun:
    """Start a stream that records every version of each profile in `user_profile_history`."""
    return sinks.history(
        silver.filter_valid_profile_changes(changes),
        "user_profile_history",
        silver.PROFILE_CHANGES,
    )


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add `reading_date`, the partition column of the reading tables."""
    return readings.withColumn("reading_date", day_of("reading_time"))


def profile_history_table(warehouse: Warehouse, changes: DataFrame) -> HistoryTable:
    """Get or create the silver table `user_profile_history`, deriving its schema from `changes`."""
    return HistoryTable.declared(
        warehouse, "user_profile_history", changes, silver.PROFILE_CHANGES
    )


def reading_table(warehouse: Warehouse) -> Table:
    """Get or create the silver table `heart_rates`."""
    schema = f"{SCHEMAS['bpm_readings']}, reading_date date"
    return warehouse.table("heart_rates").declare(schema, partition_by=["reading_date"])


def store_readings(table: Table, readings: DataFrame) -> None:
    """Upsert valid readings, which must include `reading_date`, into the `reading_table`."""
    upsert(table, readings, STORED_READING_KEY, silver.first_readings)


def start_readings(sinks: Sinks, readings: DataFrame) -> StreamRun:
    """Start a stream that upserts valid readings into `heart_rates`, deduplicated by device and timestamp."""
    return _start(
        sinks,
        with_reading_date(silver.filter_valid_readings(readings)),
        reading_table(sinks.warehouse),
        store_readings,
    )


def visit_table(warehouse: Warehouse) -> Table:
    """Get or create the silver table `visits`."""
    return warehouse.table("visits").declare(
        _VISIT_SCHEMA, partition_by=["login_month"]
    )


def store_visits(table: Table, visits: DataFrame) -> None:
    """Upsert valid gym logins and logouts into the `visit_table`."""

    def merge_visits(df: DataFrame) -> DataFrame:
        return silver.consolidate_visits(df).withColumn(
            "login_month", month_of("login_time")
        )

    upsert(table, visits, _STORED_VISIT_KEY, merge_visits)


def start_visits(sinks: Sinks, visits: DataFrame) -> StreamRun:
    """Start a stream that maintains one row per gym visit in `visits`, closing it when its logout arrives."""
    return _start(
        sinks,
        silver.filter_valid_visits(visits),
        visit_table(sinks.warehouse),
        store_visits,
    )


def session_table(warehouse: Warehouse) -> Table:
    """Get or create the silver table `sessions`."""
    return warehouse.table("sessions").declare(_SESSION_SCHEMA)


def store_sessions(table: Table, ends: DataFrame) -> None:
    """Upsert partial sessions (`ends`) into the `session_table`, pairing starts with stops."""
    upsert(
        table,
        ends,
        silver.SESSION_KEY,
        silver.pair_ends,
        split_by_age(F.coalesce("start_time", "stop_time")),
    )


def start_sessions(sinks: Sinks, events: DataFrame) -> StreamRun:
    """Start a stream that maintains one row per workout session in `sessions`.

    Incomplete sessions are stored too, and updated when the missing start or stop event arrives.
    """
    return _start(
        sinks,
        silver.to_partial_sessions(events),
        session_table(sinks.warehouse),
        store_sessions,
    )


def _start(
    sinks: Sinks,
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[Table, DataFrame], None],
) -> StreamRun:
    return sinks.each_batch(
        stream, table.folder.name, lambda batch, _: write_batch(table, batch)
    )
