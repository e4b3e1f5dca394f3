"""Check that incremental wearable loads read new rows once and match a full rebuild, even with nulls and duplicates."""

from unittest.mock import Mock

from pyspark import Accumulator
from pyspark.sql import DataFrame

from tests.support import FileStreamSource, assert_rows, at, create_local_df
from tierline.plans.wearables import gold, loads, monitoring, silver
from tierline.plans.wearables.feeds import FeedBatch, union_feeds, get_feed_names
from tierline.plans.wearables.refresh import WearableTables
from tierline.sources.datasets import SCHEMAS
from tierline.streaming.sinks import Sinks
from tierline.tables.table import BatchId

# Two batches of synthetic test data.
HISTORY = {
    "bpm_readings": [
        (1, at(5), 60.0, at(6)),
        (1, at(20), 70.0, at(21)),
        (2, at(5), 80.0, at(6)),
    ],
    "workout_events": [
        (user_id, 1, at(minute), action, 1, at(31))
        for user_id in (1, 2)
        for action, minute in (("start", 0), ("stop", 30))
    ],
    "gym_visits": [("m1", "gym", at(0), at(60), at(61))],
    "profile_changes": [(1, 1, "Al", 30, "F", "Oslo", "N", "new", at(0))],
    "device_registrations": [
        (1, 1, "m1", at(0)),
        (2, 2, "m2", at(0)),
        (None, None, None, None),
    ],
}
EDGE_CASE_INCREMENT = {
    "bpm_readings": [(1, at(7), 90.0, at(70))] * 2
    + [(1, at(5), 65.0, at(5)), (None, at(8), 90.0, at(70))],
    "workout_events": [(1, 1, at(10), "stop", 1, at(70))] * 2
    + [(None, 1, at(1), "stop", 1, at(70))],
    "gym_visits": [("m2", "gym", at(0), at(40), at(70))] * 2
    + [(None, "gym", at(0), None, at(70))],
    "profile_changes": [(2, 1, None, 31, "F", None, "N", "update", at(70))] * 2,
    "device_registrations": [(1, 2, None, at(70))] * 2 + [(None, None, None, None)],
}


def create_arrivals(spark, *batches: dict[str, list]) -> FeedBatch:
    rows = {
        name: [row for batch in batches for row in batch.get(name, [])]
        for name in FeedBatch._fields
    }
    return FeedBatch(
        *(
            create_local_df(spark, rows[name], SCHEMAS[name])
            for name in FeedBatch._fields
        )
    )


def create_df_with_read_counter(
    spark, rows: list[tuple], schema: str
) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame of `rows` and an accumulator that counts how many times it is read."""
    read_counter = spark.sparkContext.accumulator(0)

    def count_read(partition):
        read_counter.add(1)
        return partition

    return (
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1).mapPartitions(count_read), schema
        ),
        read_counter,
    )


def apply(tables: WearableTables, batch: FeedBatch, batch_number: int) -> None:
    loads.load_registrations(tables.warehouse, batch.device_registrations)
    tables.apply(batch, BatchId("test", batch_number))


def assert_gold_matches_full_rebuild(
    tables: WearableTables, full_input: FeedBatch
) -> None:
    readings, events, visits, changes, registrations = full_input
    sessions = silver.sessions(events)
    profiles = silver.current_profiles(changes)
    device_owners, mac_owners = (
        silver.owners(registrations, key) for key in ("device_id", "mac_address")
    )
    workouts = gold.workout_summary(
        silver.clean_readings(readings), sessions, device_owners, profiles
    )
    assert_rows(tables.workout_summary.read(), workouts.collect())
    assert_rows(
        tables.gym_summary.read(),
        gold.gym_summary(silver.clean_visits(visits), sessions, mac_owners).collect(),
    )


def test_incremental_load_reads_each_feed_once(spark, warehouse):
    tables = WearableTables(warehouse, create_arrivals(spark))
    apply(tables, create_arrivals(spark, HISTORY), 0)
    feeds, read_counters = zip(
        *(
            create_df_with_read_counter(spark, EDGE_CASE_INCREMENT[name], SCHEMAS[name])
            for name in FeedBatch._fields
        )
    )
    apply(tables, FeedBatch(*feeds), 1)

    # Registrations are read a second time for the bronze load.
    assert [counter.value for counter in read_counters] == [1, 1, 1, 1, 2]
    assert not any(feed.is_cached for feed in feeds)
    assert warehouse.table("registration_raw").read().count() == 5
    assert_gold_matches_full_rebuild(
        tables, create_arrivals(spark, HISTORY, EDGE_CASE_INCREMENT)
    )

    paths_before = warehouse.root.glob("tables/*/*")
    apply(
        tables,
        create_arrivals(spark, {"bpm_readings": [(None, None, None, at(80))]}),
        2,
    )
    assert warehouse.root.glob("tables/*/*") == paths_before


def test_stream_join_reads_inputs_and_owners_once_per_batch(spark, warehouse):
    feeds = {
        name: FileStreamSource(warehouse, name, SCHEMAS[name])
        for name in ("bpm_readings", "workout_events")
    }
    registrations, read_counter = create_df_with_read_counter(
        spark, HISTORY["device_registrations"], SCHEMAS["device_registrations"]
    )
    owners = silver.owners(registrations, "device_id")
    for batch_count, (batch, input_count, dropped_count) in enumerate(
        [(HISTORY, 7, 0), (EDGE_CASE_INCREMENT, 7, 2), ({}, 0, 0)], start=1
    ):
        for name, feed in feeds.items():
            feed.deliver(batch.get(name, []))
        readings, events = (feed.stream() for feed in feeds.values())
        run = monitoring.start_session_readings(
            Sinks(warehouse), readings, events, owners
        ).finish()
        assert (read_counter.value, run.input_rows, run.dropped_rows.total()) == (
            batch_count,
            input_count,
            dropped_count,
        )

    matches = (
        warehouse.table("session_readings")
        .read()
        .select("user_id", "reading_time", "heart_rate")
    )
    assert_rows(matches, [(1, at(5), 65.0), (1, at(7), 90.0), (2, at(5), 80.0)])


def test_incremental_load_with_monitoring_reuses_cached_readings_and_skips_unaffected_users(
    spark, warehouse, monkeypatch
):
    tables = WearableTables(warehouse, create_arrivals(spark), window_minutes=5)
    apply(tables, create_arrivals(spark, HISTORY), 0)
    captured_inputs = []

    def capture_inputs(join_fn):
        def wrapper(readings, sessions, owners):
            plan = readings.select("*")._jdf.queryExecution().optimizedPlan()
            captured_inputs.append(
                (
                    plan.collectLeaves().head().nodeName(),
                    [row.device_id for row in owners.collect()],
                )
            )
            return join_fn(readings, sessions, owners)

        return wrapper

    for name in ("session_rates", "session_readings"):
        monkeypatch.setattr(gold, name, capture_inputs(getattr(gold, name)))
    monkeypatch.setattr(gold, "gym_summary", Mock(wraps=gold.gym_summary))
    readings_batch = {"bpm_readings": EDGE_CASE_INCREMENT["bpm_readings"]}
    apply(tables, create_arrivals(spark, readings_batch), 1)

    assert captured_inputs == [("InMemoryRelation", [1])] * 2
    gold.gym_summary.assert_not_called()
    assert_gold_matches_full_rebuild(
        tables, create_arrivals(spark, HISTORY, readings_batch)
    )
    status = monitoring.live_status(warehouse).select(
        "device_id", "user_id", "record_count", "session_readings"
    )
    assert_rows(status, [(1, 1, 3, 3), (2, 2, 1, 1)])


def test_get_feed_names_returns_only_feeds_with_valid_rows(spark):
    # Synthetic broker records, some intentionally malformed.
    reading = b'{"device_id": 1, "timestamp": 0, "heart_rate": 60}'
    messages = [("bpm", reading)] * 2 + [
        ("gym", b'{"gym": null}'),
        ("workout", b"{"),
        ("profile", None),
        ("x", reading),
    ]
    rows = [(topic, 0, 0, at(0), None, value) for topic, value in messages]
    records = create_local_df(spark, rows, SCHEMAS["topic_records"])
    registrations = create_arrivals(spark, HISTORY).device_registrations
    assert get_feed_names(union_feeds(records, registrations)) == {
        "bpm_readings",
        "device_registrations",
    }
    assert (
        get_feed_names(union_feeds(records.limit(0), registrations.limit(0))) == set()
    )
