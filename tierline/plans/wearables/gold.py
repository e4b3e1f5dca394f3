"""Gold-layer wearable summaries, built from silver readings, sessions, visits, owners and profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    minutes_between,
    seconds_between,
)
from tierline.operators.intervals import (
    Intervals,
    join_points,
    sum_overlaps,
    summarize_points,
)
from tierline.operators.joins import fits_broadcast, join_dimension, join_salted
from tierline.plans.wearables.silver import READING_KEY, SESSION_KEY, VISIT_KEY
from tierline.session import materialize_if_needed

DEMOGRAPHICS = ("age", "sex", "city", "state")
SUMMARY_KEY = ("user_id", "date", "workout_id", "session_id")
RATE_STATISTICS = ("record_count", "min_bpm", "avg_bpm", "max_bpm")

_MAX_INTERVAL_COPIES = 32


def rate_statistics() -> list[Column]:
    """Return aggregate expressions for the row count and the min, average and max `heart_rate`."""
    return [
        F.count("*").alias("record_count"),
        F.min("heart_rate").alias("min_bpm"),
        F.avg("heart_rate").alias("avg_bpm"),
        F.max("heart_rate").alias("max_bpm"),
    ]


def with_window_start(readings: DataFrame, minutes: int) -> DataFrame:
    """Add `window_start`, the start of each reading's hour-aligned tumbling window."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"Windows of {minutes} minutes do not divide an hour.")
    return readings.withColumn(
        "window_start", F.window("reading_time", f"{minutes} minutes")["start"]
    )


def _session_intervals(sessions: DataFrame) -> Intervals:
    bound_cols = ("start_time", "stop_time")
    return Intervals(
        materialize_if_needed(sessions.select(*SESSION_KEY, *bound_cols)),
        ["user_id"],
        *bound_cols,
    )


def _visit_intervals(visits: DataFrame, address_owners: DataFrame) -> Intervals:
    closed_visits = visits.where("logout_time > login_time").select(
        *VISIT_KEY, "logout_time"
    )
    user_visits = materialize_if_needed(
        join_dimension(closed_visits, address_owners, ["mac_address"])
    )
    return Intervals(user_visits, ["user_id"], "login_time", "logout_time")


def _align_join_keys(
    readings: DataFrame, intervals: Intervals, device_owners: DataFrame
) -> tuple[DataFrame, Intervals]:
    """Give readings (keyed by device) and intervals (keyed by user) a common join key.

    If the owner table is too large to broadcast, replicate each interval per device of its user to avoid
    shuffling the readings, by far the largest table. If any user has too many devices for that, fall back
    to a salted join of readings and owners.
    """
    owners = materialize_if_needed(device_owners.select("device_id", "user_id"))
    if fits_broadcast(owners):
        return readings.join(F.broadcast(owners), "device_id"), intervals
    if (
        owners.groupBy("user_id")
        .count()
        .where(F.col("count") > _MAX_INTERVAL_COPIES)
        .isEmpty()
    ):
        device_intervals = join_salted(intervals.covering, owners, ["user_id"], "inner")
        return readings, Intervals(
            device_intervals, ["device_id"], intervals.start, intervals.stop
        )
    return join_salted(readings, owners, ["device_id"], "inner"), intervals


def session_readings(
    readings: DataFrame, sessions: DataFrame, device_owners: DataFrame
) -> DataFrame:
    """Range-join readings to their device owner's sessions, returning one row per reading and matching session."""
    points, intervals = _align_join_keys(
        readings, _session_intervals(sessions), device_owners
    )
    elapsed = seconds_between(F.col("start_time"), F.col("reading_time")).alias(
        "seconds_into_session"
    )
    return join_points(points, "reading_time", intervals).select(
        *SESSION_KEY, *READING_KEY, "heart_rate", elapsed
    )


def session_rates(
    readings: DataFrame, sessions: DataFrame, device_owners: DataFrame
) -> DataFrame:
    """Compute `RATE_STATISTICS` per session and day."""
    points, intervals = _align_join_keys(
        readings, _session_intervals(sessions), device_owners
    )
    dated_points = points.withColumn("date", day_of("reading_time"))
    rates = summarize_points(
        dated_points,
        "reading_time",
        "heart_rate",
        intervals,
        by=["date"],
        per=SESSION_KEY,
    )
    return rates.selectExpr(*SUMMARY_KEY, "count", "min", "sum / count", "max").toDF(
        *SUMMARY_KEY, *RATE_STATISTICS
    )


def with_demographics(
    rates: DataFrame, profiles: DataFrame, like: DataFrame
) -> DataFrame:
    """Enrich `session_rates` output with user demographics, where available. `like` is used to detect skewed keys."""
    enriched = join_dimension(
        rates, profiles.select("user_id", *DEMOGRAPHICS), ["user_id"], like=like
    )
    return enriched.select(*SUMMARY_KEY, *DEMOGRAPHICS, *RATE_STATISTICS)


def workout_summary(
    readings: DataFrame,
    sessions: DataFrame,
    device_owners: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Compute heart-rate statistics per session and day, with the user's current demographics where available."""
    return with_demographics(
        session_rates(readings, sessions, device_owners), profiles, like=sessions
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two workout summary snapshots and return the changed rows with their `op` (insert, update or delete).

    Changes to `avg_bpm` alone are ignored. Non-key values come from `after` and are null for deletes.
    """
    compared_values = F.struct(
        *DEMOGRAPHICS, *(name for name in RATE_STATISTICS if name != "avg_bpm")
    )
    old = before.select(*SUMMARY_KEY, compared_values.alias("_old"))
    op = (
        F.when(F.isnull("_old"), "insert")
        .when(F.isnull("_new"), "delete")
        .otherwise("update")
    )
    changed = old.join(
        after.withColumn("_new", compared_values), list(SUMMARY_KEY), "full"
    ).where("NOT _old <=> _new")
    return changed.select(*SUMMARY_KEY, op.alias("op"), *DEMOGRAPHICS, *RATE_STATISTICS)


def gym_summary(
    visits: DataFrame, sessions: DataFrame, address_owners: DataFrame
) -> DataFrame:
    """Compute minutes in the gym and minutes exercising per visit and workout type.

    A visit without a workout produces one row with 0 minutes exercising. `minutes_in_gym` is repeated on
    every row of a visit, so it must not be summed across those rows.
    """
    visit_intervals = _visit_intervals(visits, address_owners)
    overlaps = sum_overlaps(
        visit_intervals, _session_intervals(sessions), by=["workout_id"]
    )
    return visit_intervals.rows.join(
        overlaps.drop("logout_time", "user_id"), list(VISIT_KEY), "left"
    ).select(
        "gym",
        "mac_address",
        day_of("login_time").alias("date"),
        F.col("workout_id").alias("workout"),
        minutes_between(F.col("login_time"), F.col("logout_time")).alias(
            "minutes_in_gym"
        ),
        F.coalesce(F.col("overlap_micros") / MICROS_PER_MINUTE, F.lit(0.0)).alias(
            "minutes_exercising"
        ),
    )


def visit_heart_rates(
    visits: DataFrame,
    readings: DataFrame,
    address_owners: DataFrame,
    device_owners: DataFrame,
) -> DataFrame:
    """Aggregate the readings recorded by the user's devices during each closed visit."""
    visit_intervals = _visit_intervals(visits, address_owners)
    points, intervals = _align_join_keys(readings, visit_intervals, device_owners)
    rates = summarize_points(
        points, "reading_time", "heart_rate", intervals, per=VISIT_KEY
    )
    return visit_intervals.rows.join(rates, list(VISIT_KEY), "left").selectExpr(
        *VISIT_KEY,
        "user_id",
        "coalesce(count, 0) AS record_count",
        "sum / count AS avg_bpm",
        "max AS max_bpm",
    )
