"""Queries that build the wearables pipeline's tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import day_of
from tierline.plans.wearables import gold, loads, monitoring, silver
from tierline.plans.wearables.feeds import FeedBatch
from tierline.plans.wearables.refresh import (
    GYM_SUMMARY,
    WORKOUT_SUMMARY,
    WearableTables,
)
from tierline.queries.common import (
    ADDRESS_OWNERS_CTE,
    DEVICE_OWNERS_CTE,
    PROFILES_CTE,
    READINGS_CTE,
    SESSIONS_CTE,
    VISITS_CTE,
)
from tierline.session import releasing_intermediates
from tierline.sources.datasets import read_dataset, stream_dataset
from tierline.streaming.sinks import Sinks
from tierline.tables.table import BatchId
from tierline.tables.warehouse import Warehouse

# Arrival timestamp column for each feed.
_ARRIVAL_TIMES = {
    "bpm_readings": "received_at",
    "workout_events": "received_at",
    "gym_visits": "received_at",
    "profile_changes": "changed_at",
    "device_registrations": "registration_timestamp",
}


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream broker records into bronze, decode them into one table per topic, and return the combined records."""
    warehouse = Warehouse.scratch(spark)
    loads.start_raw_records(
        Sinks(warehouse), stream_dataset(spark, data_dir, "topic_records")
    ).finish()
    loads.start_typed_records(
        Sinks(warehouse), loads.raw_record_table(warehouse).stream()
    ).finish()
    return loads.read_typed_records(warehouse)


DECODED_RECORDS_SQL = """
WITH texts AS (SELECT DISTINCT topic, partition_no, offset_no, try(decode(record_value)) AS text FROM topic_records),
judged AS (
    SELECT *, CASE WHEN topic NOT IN ('profile', 'bpm', 'gym', 'workout') THEN 'unknown_topic'
                   WHEN try(json_type(text)) = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status
    FROM texts),
payloads AS (
    SELECT *, CASE WHEN status = 'ok' AND topic = 'profile' THEN text END AS p,
              CASE WHEN status = 'ok' AND topic = 'bpm' THEN text END AS b,
              CASE WHEN status = 'ok' AND topic = 'gym' THEN text END AS g,
              CASE WHEN status = 'ok' AND topic = 'workout' THEN text END AS w
    FROM judged)
SELECT topic, partition_no, offset_no, status,
       try_cast(coalesce(p, w) ->> 'user_id' AS BIGINT) AS user_id, p ->> 'name' AS name,
       try_cast(p ->> 'age' AS INT) AS age, p ->> 'sex' AS sex, p ->> 'city' AS city, p ->> 'state' AS state,
       p ->> 'user_type' AS user_type, try_cast(b ->> 'device_id' AS BIGINT) AS device_id,
       epoch_ms(try_cast(coalesce(b, w) ->> 'timestamp' AS BIGINT)) AS event_time,
       try_cast(b ->> 'heart_rate' AS DOUBLE) AS heart_rate, g ->> 'mac_address' AS mac_address, g ->> 'gym' AS gym,
       epoch_ms(try_cast(g ->> 'login_time' AS BIGINT)) AS login_time,
       epoch_ms(try_cast(g ->> 'logout_time' AS BIGINT)) AS logout_time,
       try_cast(w ->> 'workout_id' AS BIGINT) AS workout_id, w ->> 'action' AS action,
       try_cast(w ->> 'session_id' AS BIGINT) AS session_id
FROM payloads
"""


def device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device registrations into bronze and each device's current owner into silver."""
    warehouse = Warehouse.scratch(spark)
    bronze = loads.load_registrations(
        warehouse, read_dataset(spark, data_dir, "device_registrations")
    )
    loads.store_device_owners(warehouse, bronze.read())
    return warehouse.table("device_owners").read()


DEVICE_REGISTRY_SQL = """
SELECT device_id, user_id, mac_address, registration_timestamp,
       count(DISTINCT user_id) OVER (PARTITION BY device_id) AS owner_count
FROM device_registrations WHERE device_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY registration_timestamp DESC NULLS LAST, user_id DESC, mac_address DESC NULLS LAST) = 1
"""


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of profile inserts, updates and deletes to a table of current profiles."""
    warehouse = Warehouse.scratch(spark)
    loads.start_profiles(
        Sinks(warehouse), stream_dataset(spark, data_dir, "profile_changes")
    ).finish()
    return warehouse.table("user_profiles").read()


CURRENT_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT user_id, name, age, sex, city, state, changed_at FROM profiles"


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 profile history from the CDC stream; a delete closes the current version."""
    warehouse = Warehouse.scratch(spark)
    loads.start_profile_history(
        Sinks(warehouse), stream_dataset(spark, data_dir, "profile_changes")
    ).finish()
    return warehouse.table("user_profile_history").read()


PROFILE_HISTORY_SQL = """
WITH messages AS (
    SELECT *, CASE WHEN user_type <> 'delete' THEN struct_pack(name, age, sex, city, state) END AS profile
    FROM profile_changes WHERE user_id IS NOT NULL AND user_type IN ('new', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY message_id DESC) = 1),
turns AS (
    SELECT * FROM messages
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY changed_at)),
spans AS (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to FROM turns)
SELECT user_id, name, age, sex, city, state, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans WHERE user_type <> 'delete'
"""


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the heart-rate stream into one reading per device and timestamp."""
    warehouse = Warehouse.scratch(spark)
    loads.start_readings(
        Sinks(warehouse), stream_dataset(spark, data_dir, "bpm_readings")
    ).finish()
    return warehouse.table("heart_rates").read().drop("reading_date")


CLEAN_READINGS_SQL = f"WITH {READINGS_CTE} SELECT * FROM readings"


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per visit from the gym login stream, updating visits as logouts arrive."""
    warehouse = Warehouse.scratch(spark)
    loads.start_visits(
        Sinks(warehouse), stream_dataset(spark, data_dir, "gym_visits")
    ).finish()
    return warehouse.table("visits").read().drop("login_month")


CLEAN_VISITS_SQL = f"""
WITH {VISITS_CTE}
SELECT *, CASE WHEN logout_time IS NULL THEN 'open'
               WHEN logout_time > login_time THEN 'closed' ELSE 'invalid' END AS status,
       CASE WHEN status = 'closed' THEN (epoch_us(logout_time) - epoch_us(login_time)) / 6e7 END AS minutes_in_gym
FROM all_visits
"""


def workout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair streamed start and stop events into sessions, including incomplete sessions."""
    warehouse = Warehouse.scratch(spark)
    loads.start_sessions(
        Sinks(warehouse), stream_dataset(spark, data_dir, "workout_events")
    ).finish()
    return warehouse.table("sessions").read().drop(silver.LAST_STOP)


WORKOUT_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT *, CASE WHEN start_time IS NULL THEN 'no_start' WHEN stop_time IS NULL THEN 'no_stop'
               WHEN stop_time > start_time THEN 'closed' ELSE 'invalid' END AS status,
       CASE WHEN status = 'closed' THEN (epoch_us(stop_time) - epoch_us(start_time)) / 6e7 END AS minutes
FROM all_sessions
"""


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit sessions soon after they end, time out those with no stop, and quarantine out-of-window events."""
    warehouse = Warehouse.scratch(spark)
    monitoring.start_live_sessions(
        Sinks(warehouse), stream_dataset(spark, data_dir, "workout_events")
    ).finish()
    return monitoring.live_session_table(warehouse).read()


def device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running heart-rate statistics per device, writing only the devices updated in each batch."""
    warehouse = Warehouse.scratch(spark)
    monitoring.start_device_totals(
        Sinks(warehouse), stream_dataset(spark, data_dir, "bpm_readings")
    ).finish()
    return warehouse.table("device_totals").read()


_RATE_STATISTICS = "count(*) AS record_count, min(heart_rate) AS min_bpm, avg(heart_rate) AS avg_bpm, max(heart_rate) AS max_bpm"

DEVICE_TOTALS_SQL = f"""
SELECT device_id, {_RATE_STATISTICS}, max(reading_time) AS last_reading
FROM bpm_readings WHERE device_id IS NOT NULL AND isfinite(heart_rate) AND heart_rate > 0 GROUP BY ALL
"""


def rate_windows(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Aggregate heart rates per device in tumbling windows, updating the results as late readings arrive."""
    warehouse = Warehouse.scratch(spark)
    monitoring.start_rate_monitor(
        Sinks(warehouse), stream_dataset(spark, data_dir, "bpm_readings"), minutes
    ).finish()
    return (
        warehouse.table("heart_rate_windows")
        .read()
        .drop("reading_date", "last_reading")
    )


RATE_WINDOWS_SQL = f"""
WITH {READINGS_CTE}
SELECT device_id, time_bucket(INTERVAL 5 MINUTE, reading_time) AS window_start, {_RATE_STATISTICS}
FROM readings GROUP BY ALL
"""


def session_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the heart-rate stream to the workout stream, tagging each reading with its sessions."""
    warehouse = Warehouse.scratch(spark)
    readings, events = (
        stream_dataset(spark, data_dir, name)
        for name in ("bpm_readings", "workout_events")
    )
    owners = silver.owners(
        read_dataset(spark, data_dir, "device_registrations"), "device_id"
    )
    monitoring.start_session_readings(
        Sinks(warehouse), readings, events, owners
    ).finish()
    return warehouse.table("session_readings").read().drop("reading_date")


SESSION_READINGS_SQL = f"""
WITH {READINGS_CTE}, {DEVICE_OWNERS_CTE}, {SESSIONS_CTE}
SELECT user_id, workout_id, session_id, device_id, reading_time, heart_rate,
       (epoch_us(reading_time) - epoch_us(start_time)) / 1e6 AS seconds_into_session
FROM readings JOIN device_owners USING (device_id) JOIN sessions USING (user_id)
WHERE start_time <= reading_time AND reading_time < stop_time
"""


def workout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of heart rates per workout session and day, with demographics."""
    summary = gold.workout_summary(
        silver.clean_readings(read_dataset(spark, data_dir, "bpm_readings")),
        silver.sessions(read_dataset(spark, data_dir, "workout_events")),
        silver.owners(
            read_dataset(spark, data_dir, "device_registrations"), "device_id"
        ),
        silver.current_profiles(read_dataset(spark, data_dir, "profile_changes")),
    )
    return Warehouse.scratch(spark).table(WORKOUT_SUMMARY).replace(summary).read()


WORKOUT_SUMMARY_SQL = f"""
WITH {PROFILES_CTE}
SELECT user_id, reading_time::DATE AS date, workout_id, session_id, age, sex, city, state, {_RATE_STATISTICS}
FROM ({SESSION_READINGS_SQL}) LEFT JOIN profiles USING (user_id) GROUP BY ALL
"""


def gym_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of minutes in the gym and minutes exercising, per visit and workout."""
    summary = gold.gym_summary(
        silver.clean_visits(read_dataset(spark, data_dir, "gym_visits")),
        silver.sessions(read_dataset(spark, data_dir, "workout_events")),
        silver.owners(
            read_dataset(spark, data_dir, "device_registrations"), "mac_address"
        ),
    )
    return Warehouse.scratch(spark).table(GYM_SUMMARY).replace(summary).read()


GYM_SUMMARY_SQL = f"""
WITH {VISITS_CTE}, {ADDRESS_OWNERS_CTE}, {SESSIONS_CTE}
SELECT gym, mac_address, login_time::DATE AS date, workout_id AS workout,
       (epoch_us(logout_time) - epoch_us(login_time)) / 6e7 AS minutes_in_gym,
       coalesce(sum(epoch_us(least(stop_time, logout_time)) - epoch_us(greatest(start_time, login_time)))
                FILTER (workout_id IS NOT NULL), 0) / 6e7 AS minutes_exercising
FROM visits LEFT JOIN address_owners USING (mac_address)
LEFT JOIN sessions ON sessions.user_id = address_owners.user_id AND start_time < logout_time AND login_time < stop_time
GROUP BY gym, mac_address, login_time, logout_time, workout_id
"""


def gold_refresh(
    spark: SparkSession, data_dir: str, day: date = date(2024, 4, 28)
) -> DataFrame:
    """Build the gold tables incrementally from three batches: rows that arrived before, on and after `day`.

    Returns the changes each run made to the workout summary.
    """

    def read_batch(run_no: int) -> FeedBatch:
        def read_feed(name: str) -> DataFrame:
            assigned_run = F.coalesce(
                1 + F.signum(F.datediff(day_of(_ARRIVAL_TIMES[name]), F.lit(day))),
                F.lit(0),
            )
            return read_dataset(spark, data_dir, name).where(assigned_run == run_no)

        return FeedBatch(*map(read_feed, FeedBatch._fields))

    warehouse = Warehouse.scratch(spark)
    tables = WearableTables(warehouse, read_batch(0))
    before = tables.workout_summary.read().limit(0)
    changes = []
    for run_no, batch in enumerate(map(read_batch, range(3))):
        loads.load_registrations(warehouse, batch.device_registrations)
        with releasing_intermediates():
            tables.apply(batch, BatchId("refresh", run_no))
        after = tables.workout_summary.clone_to(
            warehouse.table(f"summary_after_{run_no}"), deep=False
        ).read()
        changes.append(
            gold.summary_changes(before, after).select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
        before = after
    return reduce(DataFrame.union, changes)


def _summary_before_sql(cutoff: str) -> str:
    filters = {
        feed: f"coalesce({time_col} < '{cutoff}', true)"
        for feed, time_col in _ARRIVAL_TIMES.items()
    }
    feed_ctes = ", ".join(
        f"{feed} AS (FROM main.{feed} WHERE {condition})"
        for feed, condition in filters.items()
    )
    return f"WITH {feed_ctes} FROM ({WORKOUT_SUMMARY_SQL})"


SUMMARY_CHANGES_SQL = f"""
WITH states AS (
    SELECT *, struct_pack(age, sex, city, state, record_count, min_bpm, max_bpm) AS compared FROM (
        SELECT 0 AS run_no, * FROM ({_summary_before_sql("2024-04-28")})
        UNION ALL SELECT 1, * FROM ({_summary_before_sql("2024-04-29")})
        UNION ALL SELECT 2, * FROM ({WORKOUT_SUMMARY_SQL}))),
previous AS (
    SELECT run_no + 1 AS run_no, user_id, date, workout_id, session_id, compared AS old FROM states WHERE run_no < 2)
SELECT run_no, user_id, date, workout_id, session_id,
       CASE WHEN old IS NULL THEN 'insert' WHEN compared IS NULL THEN 'delete' ELSE 'update' END AS op,
       age, sex, city, state, record_count, min_bpm, avg_bpm, max_bpm
FROM states FULL JOIN previous USING (run_no, user_id, date, workout_id, session_id)
WHERE old IS DISTINCT FROM compared
"""

FEEDS_FROM_TOPICS_CTE = f"""
decoded AS (
    SELECT * FROM ({DECODED_RECORDS_SQL})
    JOIN (SELECT DISTINCT topic, partition_no, offset_no, record_time FROM topic_records)
    USING (topic, partition_no, offset_no) WHERE status = 'ok'),
bpm_readings AS (
    SELECT device_id, event_time AS reading_time, heart_rate, record_time AS received_at
    FROM decoded WHERE topic = 'bpm'),
gym_visits AS (SELECT * FROM decoded WHERE topic = 'gym'),
workout_events AS (SELECT * FROM decoded WHERE topic = 'workout'),
profile_changes AS (
    SELECT user_id, name, age, sex, city, state, user_type,
           record_time AS changed_at, [partition_no, offset_no] AS message_id
    FROM decoded WHERE topic = 'profile')"""

WORKOUT_SUMMARY_FROM_TOPICS_SQL = (
    f"WITH {FEEDS_FROM_TOPICS_CTE} SELECT * FROM ({WORKOUT_SUMMARY_SQL})"
)
GYM_SUMMARY_FROM_TOPICS_SQL = (
    f"WITH {FEEDS_FROM_TOPICS_CTE} SELECT * FROM ({GYM_SUMMARY_SQL})"
)

LIVE_STATUS_SQL = f"""
WITH {FEEDS_FROM_TOPICS_CTE}, {READINGS_CTE}, {DEVICE_OWNERS_CTE},
devices AS (SELECT device_id, count(*) AS total, max(reading_time) AS last_reading FROM readings GROUP BY ALL),
matched AS (SELECT device_id, count(DISTINCT reading_time) AS inside FROM ({SESSION_READINGS_SQL}) GROUP BY ALL),
latest AS (FROM ({RATE_WINDOWS_SQL}) QUALIFY window_start = max(window_start) OVER (PARTITION BY device_id))
SELECT device_id, user_id, total AS record_count, last_reading, coalesce(inside, 0) AS session_readings,
       window_start, avg_bpm AS window_avg_bpm, max_bpm AS window_max_bpm
FROM devices JOIN latest USING (device_id) LEFT JOIN matched USING (device_id) LEFT JOIN device_owners USING (device_id)
"""
