"""Streaming sessionization of start and stop events, with bounded state."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierline.functions.keys import hash_bucket
from tierline.functions.times import epoch_micros, from_epoch_micros

# Sentinel for a missing start or stop: later than any timestamp, but adding a duration will not overflow.
_INFINITE_TIME = 2**62
_MICROSECOND = timedelta(microseconds=1)


def sessionize_stream(
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    lateness: timedelta,
    max_length: timedelta,
    memory: timedelta,
    buckets: int,
) -> DataFrame:
    """Sessionize an event stream into rows of `keys`, `start_time`, `stop_time` and `status`.

    Events must have non-null integer `keys`, an `event_time`, an `is_start` flag and a `received_at`. The
    watermark is based on `received_at`, so producer clock skew cannot advance it. A session runs from its
    earliest start to its earliest stop, and is emitted once, when no on-time event can change it:

    - closed: emitted `lateness` after its stop;
    - expired: it did not stop within `max_length`;
    - no_start or invalid: its stop has no matching start, or is not after the start.

    An event whose time differs from its arrival by more than `lateness`, or is behind the watermark, is not
    paired and is emitted immediately as set_aside. The stop of an expired session is also emitted as set_aside
    while the session's state is retained: until `max_length` plus `memory` after its first event. Any later
    stop is reported as no_start.

    State is stored per hash bucket, so the Python code is vectorized instead of running once per session.
    `buckets` must stay the same for the life of a checkpoint; aim for thousands of open sessions per bucket.
    """
    keys = list(keys)
    event_time = epoch_micros(F.col("event_time"))
    arrival_time = epoch_micros(F.col("received_at"))
    watermarked_df = events_df.select(
        *(F.col(key).cast("long") for key in keys),
        "is_start",
        event_time.alias("time"),
        (F.abs(arrival_time - event_time) <= lateness // _MICROSECOND).alias("timely"),
        F.timestamp_micros(arrival_time).alias("clock"),
    ).withWatermark("clock", f"{lateness // timedelta(milliseconds=1)} milliseconds")

    # Spark drops rows whose watermarked column is behind the watermark. With that column set to null the
    # watermark still advances, and late rows are emitted as set_aside instead of being dropped.
    null_clock = (
        F.lit(None)
        .cast("timestamp")
        .alias("clock", metadata=watermarked_df.schema["clock"].metadata)
    )
    bucket = hash_bucket(
        [*keys, F.when(~F.col("timely"), F.col("time"))], buckets
    ).alias("bucket")
    sessions_df = (
        _drop_redundant_events(watermarked_df.drop("clock"), keys)
        .select("*", null_clock, bucket)
        .groupBy("bucket")
        .applyInPandasWithState(
            _make_pairing_function(
                keys, max_length // _MICROSECOND, memory // _MICROSECOND
            ),
            ", ".join(
                [
                    *(f"{key} long" for key in keys),
                    "start long, stop long, status string",
                ]
            ),
            "sessions binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    bounds = {
        f"{name}_time": from_epoch_micros(F.nullif(name, F.lit(_INFINITE_TIME)))
        for name in ("start", "stop")
    }
    return sessions_df.withColumns(bounds).select(*keys, *bounds, "status")


def _drop_redundant_events(events_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on-time events before the shuffle, keeping each session's earliest start and stop per chunk."""

    def deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            sorted_chunk = chunk.sort_values("time")
            yield sorted_chunk[
                ~(
                    sorted_chunk["timely"]
                    & sorted_chunk.duplicated([*keys, "is_start", "timely"])
                )
            ]

    return events_df.mapInPandas(deduplicate_chunks, events_df.schema)


def _make_pairing_function(keys: list[str], max_length: int, memory: int):
    # Nested functions are serialized by value, so executors do not need this package installed.
    state_columns = [*keys, "start", "stop", "pending"]
    infinity = _INFINITE_TIME
    # The output still pending for a session. Merging takes the minimum, so new events can never raise it.
    pending_none, pending_stop, pending_result = range(3)

    def merge_events(
        sessions: pd.DataFrame, events: list[pd.DataFrame]
    ) -> pd.DataFrame:
        return (
            pd.concat([sessions, *events])[state_columns]
            .groupby(keys, as_index=False)
            .min()
        )

    def classify_sessions(sessions: pd.DataFrame) -> pd.DataFrame:
        start, stop = sessions["start"], sessions["stop"]
        is_expired = stop > start + max_length
        status = np.select(
            [start == infinity, is_expired, stop <= start],
            ["no_start", "expired", "invalid"],
            "closed",
        )
        return sessions[keys].assign(
            start=start, stop=stop.mask(is_expired, infinity), status=status
        )

    def pair_events(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs() * 1000
        state_rows = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(state_columns))
        on_time_events = []
        for chunk in () if state.hasTimedOut else chunks:
            time, is_start = chunk["time"], chunk["is_start"]
            bounds = chunk[keys].assign(
                start=time.where(is_start, infinity), stop=time.mask(is_start, infinity)
            )
            is_on_time = chunk["timely"] & (time >= watermark)
            on_time_events.append(bounds[is_on_time].assign(pending=pending_result))
            yield bounds[~is_on_time].assign(status="set_aside")
        sessions = merge_events(
            pd.DataFrame(state_rows, columns=state_columns), on_time_events
        )

        start = sessions["start"]
        stop = sessions["stop"]
        pending = sessions["pending"]
        finalize_at = np.minimum(stop, start + max_length)
        evict_at = np.minimum(start, stop) + max_length + memory
        is_open = finalize_at >= watermark
        yield classify_sessions(sessions[(pending == pending_result) & ~is_open])

        is_overdue = (
            (pending != pending_none)
            & ~is_open
            & (stop != infinity)
            & (stop > start + max_length)
        )
        status = np.where(stop > evict_at, "no_start", "set_aside")
        yield sessions[keys].assign(start=infinity, stop=stop, status=status)[
            is_overdue
        ]

        sessions["pending"] = np.select(
            [is_open, stop == infinity], [pending_result, pending_stop], pending_none
        )
        is_retained = evict_at >= watermark
        if is_retained.any():
            state.update((sessions[is_retained].to_numpy(np.int64).tobytes(),))
            state.setTimeoutTimestamp(
                int(finalize_at.where(is_open, evict_at)[is_retained].min()) // 1000 + 1
            )
        else:
            state.remove()

    return pair_events
