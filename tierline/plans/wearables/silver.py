"""Transformations for the wearable silver tables.

Each feed has a row-level validation that works on batches and streams, and a reducer that returns one
row per key. Reducers accept their own output and are insensitive to ordering and duplicates, so merging
batches incrementally into a table gives the same rows as a full recompute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import minutes_between
from tierline.operators.changes import ChangeFeed
from tierline.operators.dedup import first_per_key, latest_per_key
from tierline.operators.quality import expect_or_drop

READING_KEY = ("device_id", "reading_time")
VISIT_KEY = ("mac_address", "gym", "login_time")
SESSION_KEY = ("user_id", "workout_id", "session_id")

# A session's latest stop time. Late events only move its start and stop earlier, so this bounds all its past intervals.
LAST_STOP = "last_stop_time"

PROFILE_CHANGES = ChangeFeed(
    keys=["user_id"],
    values=["name", "age", "sex", "city", "state"],
    sequence="changed_at",
    tie_breakers=["message_id"],
    delete_when="user_type = 'delete'",
)

_REGISTRATION_ORDER = ("registration_timestamp", "user_id")


def _not_null_sql(*columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


# Spark sorts NaN above infinity, so the upper bound excludes both.
VALID_RATE_CONDITION = "heart_rate > 0 AND heart_rate < double('inf')"

PROFILE_RULES = {
    "valid_profile_change": "user_id IS NOT NULL AND user_type IN ('new', 'update', 'delete')"
}
READING_RULES = {
    "valid_reading": f"{_not_null_sql(*READING_KEY)} AND {VALID_RATE_CONDITION}"
}
VISIT_RULES = {"valid_visit": _not_null_sql(*VISIT_KEY)}
EVENT_RULES = {
    "valid_workout_event": f"{_not_null_sql(*SESSION_KEY, 'event_time')} AND action IN ('start', 'stop')"
}


def owners(registrations: DataFrame, key: str) -> DataFrame:
    """Map each `device_id` or `mac_address` to the `user_id` of its latest registration."""
    valid_registrations = registrations.where(_not_null_sql(key, "user_id"))
    return latest_per_key(valid_registrations, [key], _REGISTRATION_ORDER).select(
        key, "user_id"
    )


def device_registry(registrations: DataFrame) -> DataFrame:
    """Return each device's latest registration and the number of distinct users it has been registered to."""
    registration = F.struct(*_REGISTRATION_ORDER, "mac_address")
    devices = (
        registrations.where(_not_null_sql("device_id", "user_id"))
        .groupBy("device_id")
        .agg(
            F.max(registration).alias("latest"),
            F.count_distinct("user_id").alias("owner_count"),
        )
    )
    return devices.select(
        "device_id",
        "latest.user_id",
        "latest.mac_address",
        "latest.registration_timestamp",
        "owner_count",
    )


def filter_valid_profile_changes(changes: DataFrame) -> DataFrame:
    """Keep change records with a non-null user ID and a recognized change type."""
    return expect_or_drop(changes, PROFILE_RULES)


def current_profiles(changes: DataFrame) -> DataFrame:
    """Return the current profiles after applying the full change feed."""
    return PROFILE_CHANGES.current(filter_valid_profile_changes(changes))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a device ID, a timestamp and a finite, positive heart rate."""
    return expect_or_drop(readings, READING_RULES)


def first_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by device and reading time, keeping the first received and breaking ties by lowest heart rate."""
    return first_per_key(readings, READING_KEY, ["received_at", "heart_rate"])


def clean_readings(readings: DataFrame) -> DataFrame:
    """Build the silver readings by validating and deduplicating the full feed."""
    return first_readings(filter_valid_readings(readings))


def filter_valid_visits(visits: DataFrame) -> DataFrame:
    """Keep visits whose key columns are all non-null."""
    return expect_or_drop(visits, VISIT_RULES)


def consolidate_visits(visits: DataFrame) -> DataFrame:
    """Return one row per visit with its latest logout, `status` (open, closed or invalid) and duration."""
    login = F.col("login_time")
    logout = F.col("logout_time")
    return (
        visits.groupBy(*VISIT_KEY)
        .agg(F.max(logout).alias("logout_time"))
        .withColumn(
            "status",
            F.when(logout.isNull(), "open")
            .when(logout > login, "closed")
            .otherwise("invalid"),
        )
        .withColumn(
            "minutes_in_gym", F.when(logout > login, minutes_between(login, logout))
        )
    )


def clean_visits(visits: DataFrame) -> DataFrame:
    """Build the silver visits by validating and consolidating the full feed."""
    return consolidate_visits(filter_valid_visits(visits))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep start and stop events with a non-null session key and event time."""
    return expect_or_drop(events, EVENT_RULES)


def to_partial_sessions(events: DataFrame) -> DataFrame:
    """Convert each valid event to a partial session with either `start_time` or `stop_time` set."""
    bounds = [
        F.when(F.col("action") == action, F.col("event_time")).alias(f"{action}_time")
        for action in ("start", "stop")
    ]
    return (
        filter_valid_events(events)
        .select(*SESSION_KEY, *bounds)
        .withColumn(LAST_STOP, F.col("stop_time"))
    )


def pair_ends(ends: DataFrame) -> DataFrame:
    """Merge partial sessions into one row per session with its earliest start, earliest stop, `status` and duration."""
    start = F.col("start_time")
    stop = F.col("stop_time")
    status = (
        F.when(start.isNull(), "no_start")
        .when(stop.isNull(), "no_stop")
        .when(stop > start, "closed")
    )
    return (
        ends.groupBy(*SESSION_KEY)
        .agg(
            F.min(start).alias("start_time"),
            F.min(stop).alias("stop_time"),
            F.max(LAST_STOP).alias(LAST_STOP),
        )
        .withColumn("status", status.otherwise("invalid"))
        .withColumn("minutes", F.when(stop > start, minutes_between(start, stop)))
    )


def sessions(events: DataFrame) -> DataFrame:
    """Build the silver sessions from the full event feed."""
    return pair_ends(to_partial_sessions(events)).drop(LAST_STOP)
