"""Additional wearable analytics beyond the workout and gym summaries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import day_of
from tierline.operators.components import connected_components
from tierline.operators.intervals import Intervals, count_in_progress
from tierline.operators.joins import drill_across, join_dimension
from tierline.operators.windows import SlicedWindow, Total, join_as_of
from tierline.plans.wearables.gold import rate_statistics
from tierline.plans.wearables.silver import READING_KEY, owners
from tierline.session import materialize


def feed_quality(
    feed: DataFrame, event_time_col: str, late_after: timedelta
) -> DataFrame:
    """Count a feed's total, incomplete, duplicate and late rows per `received_at` date.

    The payload is every column except `received_at`. Its first delivery counts as the original, so a day's
    duplicate count is its row count minus the number of payloads first seen that day.
    """
    payload_cols = [name for name in feed.columns if name != "received_at"]
    row_metrics = feed.select(
        day_of("received_at").alias("received_date"),
        F.lit(1).alias("row_count"),
        F.greatest(F.lit(False), *map(F.isnull, payload_cols))
        .cast("int")
        .alias("incomplete_rows"),
        (F.col("received_at") - F.col(event_time_col) > late_after)
        .cast("int")
        .alias("late_rows"),
    )
    first_deliveries = feed.groupBy(*payload_cols).agg(
        F.min("received_at").alias("received_at")
    )
    originals = first_deliveries.select(
        day_of("received_at").alias("received_date"), F.lit(1).alias("originals")
    )
    return drill_across([row_metrics, originals], ["received_date"]).selectExpr(
        "received_date",
        "row_count",
        "incomplete_rows",
        "row_count - originals AS repeated_rows",
        "late_rows",
    )


def activity_counts(
    readings: DataFrame,
    visits: DataFrame,
    sessions: DataFrame,
    device_owners: DataFrame,
    address_owners: DataFrame,
) -> DataFrame:
    """Count readings, closed visits and closed sessions per user.

    Each feed is pre-aggregated by its own key before joining to the owners, which avoids join skew.
    """

    def count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(count_col))

    is_closed = "status = 'closed'"
    per_device = count_by_key(readings, "device_id", "reading_count").join(
        device_owners, "device_id"
    )
    per_address = count_by_key(
        visits.where(is_closed), "mac_address", "visit_count"
    ).join(address_owners, "mac_address")
    facts = [
        per_device.select("user_id", "reading_count"),
        per_address.select("user_id", "visit_count"),
        count_by_key(sessions.where(is_closed), "user_id", "session_count"),
    ]
    return drill_across(facts, ["user_id"])


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """Return the visit count, peak concurrent visits and earliest peak time per gym and day.

    Occupancy is measured at each login, so days without logins are omitted.
    """
    occupancy = count_in_progress(
        Intervals(visits, ["gym"], "login_time", "logout_time")
    )
    return occupancy.groupBy("gym", day_of("login_time").alias("date")).agg(
        F.sum("started").alias("visit_count"),
        F.max("in_progress").alias("peak_visits"),
        F.min_by("login_time", F.struct(-F.col("in_progress"), "login_time")).alias(
            "peak_time"
        ),
    )


def find_high_rate_episodes(
    readings: DataFrame,
    min_rate: float,
    max_gap: timedelta,
    min_duration: timedelta,
    like: DataFrame | None = None,
) -> DataFrame:
    """Find episodes of at least `min_duration` in which a device's cleaned readings stay at or above `min_rate`.

    An episode ends at a lower reading or at a gap longer than `max_gap`. `like` is a cheaper
    proxy for `readings`, sampled to detect skewed device keys.
    """
    window = SlicedWindow.sampled(like or readings, ["device_id"], ["reading_time"])
    time = F.col("reading_time")
    previous = F.col("previous")
    continues_episode = (previous["heart_rate"] >= min_rate) & (
        time - previous["reading_time"] <= max_gap
    )
    high_readings = window.neighbours(readings, ["reading_time", "heart_rate"]).where(
        F.col("heart_rate") >= min_rate
    )
    onset = F.when(continues_episode, None).otherwise(time).alias("onset")
    with_onset = materialize(
        high_readings.select("device_id", "reading_time", "heart_rate", onset)
    )
    episodes = (
        window.totals(with_onset, {"started_at": Total.max(F.col("onset"))})
        .groupBy("device_id", "started_at")
        .agg(F.max(time).alias("ended_at"), *rate_statistics())
    )
    return episodes.where(F.col("ended_at") - F.col("started_at") >= min_duration)


def count_misattributed_readings(
    readings: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Count distinct valid readings recorded under a previous owner, per device and previous owner (`wearer_id`).

    The summaries attribute all of a device's readings to its current owner, `credited_user_id`.
    """
    valid_registrations = registrations.dropna(subset=["device_id", "user_id"])
    shared_devices = (
        valid_registrations.groupBy("device_id")
        .agg(F.count_distinct("user_id").alias("users"))
        .where("users > 1")
    )
    current_owners = (
        owners(valid_registrations, "device_id")
        .join(shared_devices, "device_id", "left_semi")
        .toDF("device_id", "credited_user_id")
    )
    candidates = materialize(
        join_dimension(
            readings.select(*READING_KEY), current_owners, ["device_id"], "inner"
        ).distinct()
    )
    effective_time = F.col("registration_timestamp").alias("reading_time")
    owner_history = valid_registrations.groupBy("device_id", effective_time).agg(
        F.max("user_id").alias("wearer_id")
    )
    with_wearer = join_as_of(
        candidates, owner_history, ["device_id"], "reading_time", "handover"
    )
    return (
        with_wearer.where("handover.wearer_id <> credited_user_id")
        .groupBy("device_id", "handover.wearer_id", "credited_user_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.max("reading_time").alias("last_reading"),
        )
    )


def find_device_sharing_groups(registrations: DataFrame) -> DataFrame:
    """Return each user's connected component in the device-sharing graph, with its user and device counts.

    Each user of a device is linked to that device's lowest `user_id`, which avoids generating pairwise edges.
    """
    device_users = registrations.select("device_id", "user_id").dropna().distinct()
    anchors = device_users.groupBy("device_id").agg(F.min("user_id").alias("anchor"))
    edges = materialize(
        join_dimension(device_users, anchors, ["device_id"], "inner").drop("device_id")
    )

    users = edges.groupBy("user_id").agg(
        F.count_if(F.col("user_id") == F.col("anchor")).alias("anchored_devices")
    )
    components = connected_components(edges, "user_id", "anchor").withColumnRenamed(
        "node", "user_id"
    )
    members = users.join(components, "user_id", "left").withColumn(
        "component", F.coalesce("component", "user_id")
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_users"),
        F.sum("anchored_devices").alias("group_devices"),
    )
    return join_dimension(
        members.select("user_id", "component"), groups, ["component"], "inner"
    ).drop("component")
