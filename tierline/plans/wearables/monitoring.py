"""Streams that update health metrics as readings and workout events arrive.

The wearable job updates `RateWindows` and `SessionReadings` from its own silver tables. Each can also run as a
standalone stream. A standalone stream writes silver tables itself, so give it a dedicated warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.times import minutes_between
from tierline.plans.wearables import gold, loads, silver
from tierline.plans.wearables.scope import UserDayScope
from tierline.session import cached, materialize_if_needed, get_shuffle_parallelism
from tierline.streaming.runs import StreamRun
from tierline.streaming.sessions import sessionize_stream
from tierline.streaming.sinks import Sinks
from tierline.tables.sink_table import SinkTable
from tierline.tables.table import BatchId, Table
from tierline.tables.upsert import read_candidate_rows, lookup, replace_by_keys
from tierline.tables.warehouse import Warehouse

_STATE_BUCKETS_PER_TASK = 8

_WINDOW_KEY = ["device_id", "window_start", "reading_date"]
_WINDOW_SCHEMA = """
    device_id bigint, window_start timestamp_ntz, reading_date date, record_count bigint, min_bpm double,
    avg_bpm double, max_bpm double, last_reading timestamp_ntz"""

_SESSION_READING_SCHEMA = """
    user_id bigint, workout_id bigint, session_id bigint, device_id bigint, reading_time timestamp_ntz,
    heart_rate double, seconds_into_session double, reading_date date"""

_LIVE_SESSION_SCHEMA = """
    user_id bigint, workout_id bigint, session_id bigint, start_time timestamp_ntz, stop_time timestamp_ntz,
    status string, minutes double"""


def start_device_totals(sinks: Sinks, readings: DataFrame) -> StreamRun:
    """Start a stream that maintains running per-device statistics of the delivered readings in `device_totals`."""
    valid_readings = readings.where(
        f"device_id IS NOT NULL AND {silver.VALID_RATE_CONDITION}"
    )
    totals = valid_readings.groupBy("device_id").agg(
        *gold.rate_statistics(), F.max("reading_time").alias("last_reading")
    )
    return sinks.changed_rows(totals, "device_totals", ["device_id"])


@dataclass(frozen=True)
class RateWindows:
    """Maintains a `table` of statistics per device and tumbling window of `minutes`, from the silver `readings`.

    A watermark would drop late readings, and without one Spark's state would grow unbounded. Instead, the
    windows affected by new readings are recomputed.
    """

    table: Table
    readings: Table
    minutes: int

    @classmethod
    def declared(cls, warehouse: Warehouse, minutes: int | None) -> RateWindows | None:
        """Get or create the warehouse's rate windows. The window length cannot change once set.

        Return None if the warehouse has no rate windows and `minutes` is not given.
        """
        table = warehouse.table("heart_rate_windows")
        stored = table.definition.properties.get("minutes") if table.exists() else None
        if minutes and not stored:
            table.declare(_WINDOW_SCHEMA, partition_by=["reading_date"]).set_properties(
                {"minutes": minutes}
            )
        elif minutes and minutes != stored:
            raise ValueError(
                f"{table.name} has windows of {stored} minutes, not of {minutes}."
            )
        return (
            cls(table, loads.reading_table(warehouse), minutes or stored)
            if minutes or stored
            else None
        )

    def build(self) -> DataFrame:
        """Compute the statistics for all windows from the full readings table."""
        return self._statistics(
            gold.with_window_start(self.readings.read(), self.minutes)
        )

    def update(self, new_readings: DataFrame) -> None:
        """Recompute the windows affected by `new_readings`, which must be stored already and include `reading_date`."""
        if self.table.is_empty():
            self.table.append(self.build())
            return
        affected_keys = (
            gold.with_window_start(new_readings, self.minutes)
            .select(*_WINDOW_KEY)
            .distinct()
        )
        candidates = gold.with_window_start(
            read_candidate_rows(self.readings, new_readings, ["reading_date"]),
            self.minutes,
        )
        replace_by_keys(
            self.table,
            self._statistics(candidates.join(affected_keys, _WINDOW_KEY, "left_semi")),
            affected_keys,
            _WINDOW_KEY,
        )

    @staticmethod
    def _statistics(windowed: DataFrame) -> DataFrame:
        return windowed.groupBy(*_WINDOW_KEY).agg(
            *gold.rate_statistics(), F.max("reading_time").alias("last_reading")
        )


def start_rate_monitor(
    sinks: Sinks, readings: DataFrame, minutes: int = 5
) -> StreamRun:
    """Start a stream that cleans readings and maintains their `RateWindows` in `heart_rate_windows`."""
    windows = RateWindows.declared(sinks.warehouse, minutes)
    return sinks.derived(
        loads.with_reading_date(silver.filter_valid_readings(readings)),
        windows.table,
        store=lambda batch, _: loads.store_readings(windows.readings, batch),
        build=windows.build,
        update=windows.update,
    )


@dataclass(frozen=True)
class SessionReadings:
    """Maintains a `table` of silver readings joined to the stored sessions that contain them."""

    table: Table
    readings: Table
    sessions: Table

    @classmethod
    def declared(cls, warehouse: Warehouse) -> SessionReadings:
        table = warehouse.table("session_readings").declare(
            _SESSION_READING_SCHEMA, partition_by=["reading_date"]
        )
        return cls(
            table, loads.reading_table(warehouse), loads.session_table(warehouse)
        )

    def build(self, device_owners: DataFrame) -> DataFrame:
        """Join all stored readings to their sessions."""
        return loads.with_reading_date(
            gold.session_readings(
                self.readings.read(), self.sessions.read(), device_owners
            )
        )

    def update(self, scope: UserDayScope) -> None:
        """Recompute and replace the rows for the user-days in `scope`."""
        matches = loads.with_reading_date(
            gold.session_readings(scope.readings, scope.sessions, scope.owners)
        )
        replace_by_keys(self.table, matches, scope.pairs, scope.pairs.columns)


def start_session_readings(
    sinks: Sinks, readings: DataFrame, events: DataFrame, device_owners: DataFrame
) -> StreamRun:
    """Join the reading and event streams into `session_readings`, matching each cleaned reading to its sessions.

    Spark's stream-stream join cannot retract a match when an earlier start or stop event arrives late.
    Instead, each micro-batch is stored and the join is recomputed for the affected user-days.
    """
    session_readings = SessionReadings.declared(sinks.warehouse)
    valid_readings = loads.with_reading_date(silver.filter_valid_readings(readings))

    def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_reading = F.isnotnull("device_id")
        return batch.where(is_reading).select(*valid_readings.columns), batch.where(
            ~is_reading
        ).drop(*valid_readings.columns)

    def upsert_batch(batch: DataFrame, _: BatchId) -> None:
        # The first upsert populates the cache, so caching needs no separate scan.
        with cached(batch):
            new_readings, partial_sessions = split_batch(batch)
            loads.store_sessions(session_readings.sessions, partial_sessions)
            loads.store_readings(session_readings.readings, new_readings)

    def recompute_matches(batch: DataFrame) -> None:
        new_readings, partial_sessions = split_batch(batch)
        changed_sessions = lookup(
            session_readings.sessions, partial_sessions, silver.SESSION_KEY
        )
        owners = materialize_if_needed(device_owners.select("device_id", "user_id"))
        session_readings.update(
            UserDayScope.affected(
                session_readings.readings,
                session_readings.sessions,
                owners,
                new_readings,
                changed_sessions,
            )
        )

    combined = valid_readings.unionByName(
        silver.to_partial_sessions(events), allowMissingColumns=True
    )
    return sinks.derived(
        combined,
        session_readings.table,
        store=upsert_batch,
        build=partial(session_readings.build, device_owners),
        update=recompute_matches,
    )


def live_status(warehouse: Warehouse) -> DataFrame:
    """Return each device's owner, reading counts and latest window. Requires a job with monitoring enabled."""
    windows = warehouse.table("heart_rate_windows").read()
    latest = F.max(
        F.struct("window_start", "avg_bpm", "max_bpm", "last_reading")
    ).alias("latest")
    devices = windows.groupBy("device_id").agg(
        F.sum("record_count").alias("record_count"), latest
    )
    matched_readings = (
        warehouse.table("session_readings")
        .read()
        .select(*silver.READING_KEY)
        .distinct()
    )
    owners = warehouse.table("device_owners").read().select("device_id", "user_id")
    return (
        devices.join(matched_readings.groupBy("device_id").count(), "device_id", "left")
        .join(owners, "device_id", "left")
        .selectExpr(
            "device_id",
            "user_id",
            "record_count",
            "latest.last_reading",
            "coalesce(count, 0) AS session_readings",
            "latest.window_start",
            "latest.avg_bpm AS window_avg_bpm",
            "latest.max_bpm AS window_max_bpm",
        )
    )


def live_session_table(warehouse: Warehouse) -> SinkTable:
    """Return the sink table for ended sessions. Rejected events go to a separate `status` partition."""
    return warehouse.sink_table(
        "live_sessions", StructType.fromDDL(_LIVE_SESSION_SCHEMA), ["status"]
    )


def start_live_sessions(
    sinks: Sinks,
    events: DataFrame,
    lateness: timedelta = timedelta(hours=1),
    max_length: timedelta = timedelta(hours=12),
    memory: timedelta = timedelta(hours=24),
) -> StreamRun:
    """Append each workout to `live_sessions` soon after it ends. The `sessions` table holds the complete record.

    The first run derives the state bucket count from the cluster's parallelism and persists it next to the checkpoint.
    """
    bucket_count_path = sinks.warehouse.checkpoints / "live_sessions_buckets"
    if not bucket_count_path.exists():
        with bucket_count_path.staged() as staging_path:
            staging_path.write_text(
                str(
                    _STATE_BUCKETS_PER_TASK
                    * get_shuffle_parallelism(sinks.warehouse.spark)
                )
            )
    flagged_events = silver.filter_valid_events(events).withColumn(
        "is_start", F.col("action") == "start"
    )
    limits = {"lateness": lateness, "max_length": max_length, "memory": memory}
    ended_sessions = sessionize_stream(
        flagged_events,
        silver.SESSION_KEY,
        **limits,
        buckets=int(bucket_count_path.read_text()),
    )
    minutes = F.when(
        F.col("status") == "closed",
        minutes_between(F.col("start_time"), F.col("stop_time")),
    )
    return sinks.append(
        ended_sessions.withColumn("minutes", minutes),
        live_session_table(sinks.warehouse),
    )
