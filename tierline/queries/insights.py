"""Monitoring and analysis of the wearable feeds."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import day_of
from tierline.operators import sketches
from tierline.operators.quality import expect_or_drop, not_null_rules
from tierline.plans.wearables import gold, insights, silver
from tierline.plans.wearables.expected_rate import ExpectedRateModel
from tierline.queries.common import (
    ADDRESS_OWNERS_CTE,
    DEVICE_OWNERS_CTE,
    READINGS_CTE,
    VISITS_CTE,
)
from tierline.queries.wearables import workout_summary
from tierline.sources.datasets import read_dataset, stream_dataset
from tierline.sources.topics import audit_offsets
from tierline.streaming.runs import read_audit
from tierline.streaming.sinks import Sinks
from tierline.tables.warehouse import Warehouse

# The event-time column for each feed, marking when a row was ready to be sent.
_EVENT_TIMES = {
    "bpm_readings": "reading_time",
    "gym_visits": "logout_time",
    "workout_events": "event_time",
}


def feed_quality(
    spark: SparkSession, data_dir: str, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count incomplete, duplicate and late-arriving rows per feed and day."""

    def build_report(feed: str) -> DataFrame:
        daily_metrics = insights.feed_quality(
            read_dataset(spark, data_dir, feed), _EVENT_TIMES[feed], late_after
        )
        return daily_metrics.select(F.lit(feed).alias("feed"), "*")

    return reduce(DataFrame.union, map(build_report, _EVENT_TIMES))


FEED_QUALITY_SQL = """
WITH deliveries AS (
    SELECT 'bpm_readings' AS feed, received_at, reading_time AS due,
           [device_id::TEXT, reading_time::TEXT, (heart_rate + 0)::TEXT] AS payload FROM bpm_readings
    UNION ALL SELECT 'gym_visits', received_at, logout_time,
           [mac_address, gym, login_time::TEXT, logout_time::TEXT] FROM gym_visits
    UNION ALL SELECT 'workout_events', received_at, event_time,
           [user_id::TEXT, workout_id::TEXT, event_time::TEXT, action, session_id::TEXT] FROM workout_events),
numbered AS (SELECT *, row_number() OVER (PARTITION BY feed, payload ORDER BY received_at) AS n FROM deliveries)
SELECT feed, received_at::DATE AS received_date, count(*) AS row_count,
       count(*) FILTER (list_count(payload) < len(payload)) AS incomplete_rows,
       count(*) FILTER (n > 1) AS repeated_rows,
       count(*) FILTER (received_at > due + INTERVAL 1 HOUR) AS late_rows
FROM numbered GROUP BY ALL
"""


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and redelivered records per topic and partition."""
    return audit_offsets(read_dataset(spark, data_dir, "topic_records"))


OFFSET_AUDIT_SQL = """
WITH offsets AS (SELECT topic, partition_no, offset_no, count(*) AS n FROM topic_records GROUP BY ALL),
gaps AS (
    SELECT *, coalesce(offset_no - 1 - lag(offset_no) OVER (
        PARTITION BY topic, partition_no ORDER BY offset_no), 0) AS gap
    FROM offsets)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS record_count, sum(n - 1)::BIGINT AS redelivered, sum(gap)::BIGINT AS missing_offsets,
       count(*) FILTER (gap > 0) AS gap_count, max(gap) AS longest_gap
FROM gaps GROUP BY ALL
"""


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gym visits with a non-null MAC address into a table and return audit metrics and the stored row count."""
    warehouse = Warehouse.scratch(spark)
    visits = expect_or_drop(
        stream_dataset(spark, data_dir, "gym_visits"), not_null_rules("mac_address")
    )
    table = warehouse.sink_table("gym_visit_raw", visits.schema)
    stream_status = (
        Sinks(warehouse).append(visits, table, "gym_visits_load").finish().inspect()
    )
    return read_audit(warehouse).agg(
        F.lit(stream_status["name"]).alias("stream_name"),
        F.expr("coalesce(sum(input_rows), 0) AS input_rows"),
        F.lit(table.read().count()).cast("long").alias("stored_rows"),
        F.lit(stream_status["is_active"]).alias("is_active"),
        F.expr("count_if(input_rows > 0) AS batch_count"),
    )


def visit_heart_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member's heart rate statistics for each gym visit."""
    registrations = read_dataset(spark, data_dir, "device_registrations")
    return gold.visit_heart_rates(
        silver.clean_visits(read_dataset(spark, data_dir, "gym_visits")),
        silver.clean_readings(read_dataset(spark, data_dir, "bpm_readings")),
        silver.owners(registrations, "mac_address"),
        silver.owners(registrations, "device_id"),
    )


VISIT_HEART_RATES_SQL = f"""
WITH {VISITS_CTE}, {READINGS_CTE}, {ADDRESS_OWNERS_CTE}, {DEVICE_OWNERS_CTE},
owned AS (SELECT * FROM readings JOIN device_owners USING (device_id))
SELECT mac_address, gym, login_time, address_owners.user_id,
       count(heart_rate) AS record_count, avg(heart_rate) AS avg_bpm, max(heart_rate) AS max_bpm
FROM visits LEFT JOIN address_owners USING (mac_address)
LEFT JOIN owned ON owned.user_id = address_owners.user_id AND login_time <= reading_time AND reading_time < logout_time
GROUP BY ALL
"""


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent visits, measured at each login, and the time of the peak per gym and day."""
    return insights.peak_occupancy(
        silver.clean_visits(read_dataset(spark, data_dir, "gym_visits"))
    )


PEAK_OCCUPANCY_SQL = f"""
WITH {VISITS_CTE},
entries AS (
    SELECT a.mac_address, a.gym, a.login_time, count(*) AS n
    FROM visits a JOIN visits b ON a.gym = b.gym AND b.login_time <= a.login_time AND a.login_time < b.logout_time
    GROUP BY ALL)
SELECT gym, login_time::DATE AS date, count(*) AS visit_count, max(n) AS peak_visits,
       first(login_time ORDER BY n DESC, login_time) AS peak_time
FROM entries GROUP BY ALL
"""


def sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users connected by shared devices, whose health data could be misattributed as a result."""
    return insights.find_device_sharing_groups(
        read_dataset(spark, data_dir, "device_registrations")
    )


SHARING_GROUPS_SQL = """
WITH RECURSIVE claims AS (
    SELECT DISTINCT user_id, device_id FROM device_registrations WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM claims a JOIN claims b USING (device_id)),
reach AS (
    SELECT one AS user_id, other FROM links
    UNION SELECT user_id, links.other FROM reach JOIN links ON reach.other = links.one),
members AS (SELECT user_id, min(other) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT device_id) AS group_devices
    FROM members JOIN claims USING (user_id) GROUP BY ALL)
SELECT * FROM members JOIN sizes USING (group_id)
"""


def miscredited_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings from a device's previous owners that the summaries attribute to its current owner."""
    readings = silver.filter_valid_readings(
        read_dataset(spark, data_dir, "bpm_readings")
    )
    return insights.count_misattributed_readings(
        readings, read_dataset(spark, data_dir, "device_registrations")
    )


MISCREDITED_READINGS_SQL = f"""
WITH {READINGS_CTE}, {DEVICE_OWNERS_CTE},
worn AS (
    SELECT device_id, reading_time, first(user_id ORDER BY registration_timestamp DESC, user_id DESC) AS wearer_id
    FROM readings JOIN device_registrations USING (device_id)
    WHERE user_id IS NOT NULL AND registration_timestamp <= reading_time GROUP BY ALL)
SELECT device_id, wearer_id, user_id AS credited_user_id, count(*) AS reading_count, max(reading_time) AS last_reading
FROM worn JOIN device_owners USING (device_id) WHERE wearer_id <> user_id GROUP BY ALL
"""


def high_rate_episodes(
    spark: SparkSession,
    data_dir: str,
    min_rate: float = 150,
    max_pause: timedelta = timedelta(minutes=5),
    min_length: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find episodes of sustained high heart rate per device for health alerts."""
    raw_df = read_dataset(spark, data_dir, "bpm_readings")
    return insights.find_high_rate_episodes(
        silver.clean_readings(raw_df), min_rate, max_pause, min_length, like=raw_df
    )


HIGH_RATE_EPISODES_SQL = f"""
WITH {READINGS_CTE},
breaks AS (
    SELECT *, heart_rate < 150 OR reading_time > lag(reading_time) OVER w + INTERVAL 5 MINUTE AS is_break
    FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY reading_time)),
spells AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY device_id ORDER BY reading_time) AS spell FROM breaks)
SELECT device_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS record_count,
       min(heart_rate) AS min_bpm, avg(heart_rate) AS avg_bpm, max(heart_rate) AS max_bpm
FROM spells WHERE heart_rate >= 150 GROUP BY device_id, spell HAVING ended_at >= started_at + INTERVAL 10 MINUTE
"""


def daily_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of the cleaned heart rates."""
    readings = silver.clean_readings(read_dataset(spark, data_dir, "bpm_readings"))
    dated_readings = readings.withColumn("date", day_of("reading_time"))
    return sketches.approx_percentiles(
        dated_readings, ["date"], "heart_rate", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices per day and over a trailing 7-day window."""
    dated_readings = read_dataset(spark, data_dir, "bpm_readings").withColumn(
        "received_date", day_of("received_at")
    )
    estimates = sketches.rolling_approx_distinct(
        dated_readings, "received_date", "device_id", days=7
    )
    return estimates.toDF("received_date", "daily_devices", "weekly_devices")


def expected_rates(
    spark: SparkSession, data_dir: str, scoring_start_date: date = date(2024, 4, 15)
) -> DataFrame:
    """Fit a heart rate model on earlier workouts and return predicted and actual rates for later ones."""
    summaries = workout_summary(spark, data_dir)
    in_scoring_set = F.col("date") >= scoring_start_date
    predictions = ExpectedRateModel.fit(summaries.where(~in_scoring_set)).predict(
        summaries.where(in_scoring_set)
    )
    return predictions.select(
        "user_id", "date", "workout_id", "session_id", "avg_bpm", "expected_bpm"
    )
