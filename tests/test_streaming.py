from datetime import timedelta

import pytest

from tests.support import (
    FileStreamSource,
    assert_rows,
    at,
    list_data_files,
    delete_last_commits,
)
from tierline.operators.quality import expect_or_drop
from tierline.plans.wearables import loads, monitoring
from tierline.session import settings
from tierline.sources.datasets import SCHEMAS
from tierline.streaming import triggers
from tierline.streaming.runs import read_audit
from tierline.streaming.sinks import CheckpointMismatch, Sinks
from tierline.tables.warehouse import Warehouse


@pytest.fixture
def numbers(warehouse):
    feed = FileStreamSource(warehouse, "numbers", "n int")
    for batch in ([1, 2, None], [-3], [4, 4]):
        feed.deliver((n,) for n in batch)
    return feed


@pytest.mark.parametrize(
    ("trigger", "wait", "batches"),
    [
        (triggers.once, "finish", 1),
        (triggers.available_now, "finish", 3),
        (triggers.every("200 milliseconds"), "catch_up", 3),
        (triggers.on_arrival, "catch_up", 3),
    ],
)
def test_all_triggers_write_and_audit_the_same_rows(
    warehouse, numbers, trigger, wait, batches
):
    stream = expect_or_drop(
        numbers.stream(), {"positive": "n > 0", "present": "n IS NOT NULL"}
    )
    table = warehouse.sink_table("numbers", stream.schema)
    run = getattr(Sinks(warehouse, trigger).append(stream, table), wait)()
    assert_rows(table.read(), [(1,), (2,), (4,), (4,)])
    assert (run.input_rows, run.dropped_rows) == (6, {"positive": 2, "present": 1})
    status = run.inspect()
    audit = read_audit(warehouse).collect()
    assert (status["name"], status["is_active"], len(audit)) == (
        table.name,
        False,
        batches,
    )
    assert all(
        row.stream_id == status["id"] and row.duration_ms > 0 and row.started_at
        for row in audit
    )


def test_every_batch_is_audited_despite_recent_progress_limit(
    spark, warehouse, tmp_path
):
    (input_dir := tmp_path / "lines").mkdir()
    for n in range(150):
        (input_dir / f"{n}.txt").write_text("line")
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(str(input_dir))
    run = (
        Sinks(warehouse, triggers.on_arrival)
        .each_batch(lines, "lines", lambda batch_df, _: batch_df.collect())
        .catch_up()
    )
    assert (run.input_rows, run.batches) == (150, range(150))
    assert_rows(read_audit(warehouse).select("batch_id"), zip(range(150)))


def test_stream_stops_when_condition_is_met(warehouse, numbers):
    assert read_audit(warehouse).isEmpty()
    table = warehouse.table("numbers")
    active_run = Sinks(warehouse, triggers.on_arrival).append_batches(
        numbers.stream(), table
    )
    active_run.finish(until=lambda run: run.input_rows == 6)
    assert table.read().count() == 6


def test_append_is_idempotent_on_batch_replay(warehouse, numbers):
    table = warehouse.table("numbers")
    Sinks(warehouse).append_batches(numbers.stream(), table).finish()
    delete_last_commits(warehouse)
    assert list(
        Sinks(warehouse).append_batches(numbers.stream(), table).finish().batches
    ) == [2]
    assert not Sinks(warehouse).append_batches(numbers.stream(), table).finish().batches
    assert table.read().count() == 6


def test_mismatched_table_and_checkpoint_are_rejected(
    spark, warehouse, numbers, tmp_path
):
    Sinks(warehouse).append_batches(
        numbers.stream(), warehouse.table("numbers")
    ).finish()
    new_checkpoints = Warehouse(
        spark, warehouse.schema, warehouse.root.uri, str(tmp_path / "new")
    )
    new_tables = Warehouse(
        spark,
        f"{warehouse.schema}_new",
        str(tmp_path / "new"),
        warehouse.checkpoints.uri,
    )
    for mismatched in (new_checkpoints, new_tables):
        with pytest.raises(CheckpointMismatch):
            Sinks(mismatched).append_batches(
                numbers.stream(), mismatched.table("numbers")
            )
    assert warehouse.table("numbers").read().count() == 6


def test_deduplication_state_is_preserved_when_replayed_batch_is_skipped(
    warehouse, numbers
):
    table = warehouse.table("numbers")
    Sinks(warehouse).append_batches(numbers.stream().distinct(), table).finish()
    delete_last_commits(warehouse)
    numbers.deliver([(4,), (5,)])
    Sinks(warehouse).append_batches(numbers.stream().distinct(), table).finish()
    assert_rows(table.read(), [(1,), (2,), (None,), (-3,), (4,), (5,)])


@pytest.mark.parametrize("start", [loads.start_readings, monitoring.start_rate_monitor])
def test_rows_are_counted_once_when_batch_is_reused(warehouse, start):
    feed = FileStreamSource(warehouse, "readings", SCHEMAS["bpm_readings"])
    for arrival_minute in (9, 8, 7):
        feed.deliver(
            [
                (1, at(0), 70.0, at(arrival_minute)),
                (1, at(1), 0.0, at(arrival_minute)),
                (None, at(0), 70.0, at(arrival_minute)),
            ]
        )
    run = start(Sinks(warehouse), feed.stream()).finish()
    assert (run.input_rows, run.dropped_rows) == (9, {"valid_reading": 6})


def test_update_mode_writes_only_changed_keys(warehouse, numbers):
    Sinks(warehouse).changed_rows(
        numbers.stream().groupBy("n").count(), "counts", ["n"]
    ).finish()
    table = warehouse.table("counts")
    unchanged_rows = table.read_partitions().where("NOT n <=> -3").collect()
    numbers.deliver([(-3,)])
    Sinks(warehouse).changed_rows(
        numbers.stream().groupBy("n").count(), "counts", ["n"]
    ).finish()
    assert_rows(table.read(), [(1, 1), (2, 1), (None, 1), (-3, 2), (4, 2)])
    assert_rows(table.read_partitions().where("NOT n <=> -3"), unchanged_rows)


def test_clustering_does_not_rewrite_existing_files(warehouse, numbers):
    def run_clustering() -> set[str]:
        Sinks(warehouse, triggers.once).clustered(
            numbers.stream(), "clustered", ["n"], 2
        ).finish()
        return list_data_files(warehouse.table("clustered"))

    files_before = run_clustering()
    numbers.deliver([(0,), (9,)])
    files_after = run_clustering()
    assert files_before < files_after == run_clustering()
    assert warehouse.table("clustered").read().count() == 8


class WorkoutStreamHarness:
    """Send events to the live session job, restarting it for each batch. Times are offsets in minutes."""

    def __init__(self, warehouse):
        self.warehouse = warehouse
        self.feed = FileStreamSource(warehouse, "events", SCHEMAS["workout_events"])
        self.seen = []

    def send(self, *events: tuple) -> list[tuple]:
        self.feed.deliver(
            (1, 1, at(event_minute), action, session_id, at(arrival_minute))
            for session_id, action, event_minute, arrival_minute in events
        )
        limits = {
            "lateness": timedelta(minutes=10),
            "max_length": timedelta(minutes=100),
            "memory": timedelta(hours=2),
        }
        self.run = monitoring.start_live_sessions(
            Sinks(self.warehouse), self.feed.stream(), **limits
        ).finish()
        sessions = monitoring.live_session_table(self.warehouse).read()
        emitted = list(
            map(
                tuple,
                sessions.select(
                    "session_id", "status", "start_time", "stop_time"
                ).collect(),
            )
        )
        for row in self.seen:
            emitted.remove(row)
        self.seen += emitted
        return sorted(emitted, key=lambda row: row[:2])


def test_live_sessions_are_emitted_once_soon_after_they_end(warehouse):
    harness = WorkoutStreamHarness(warehouse)
    assert (
        harness.send(
            (1, "start", 2, 2), (2, "start", 1, 1), (3, "stop", 5, 5), (4, "stop", 4, 4)
        )
        == []
    )
    assert (
        harness.send(
            (1, "start", 0, 6),
            (3, "start", 3, 7),
            (5, "start", 8, 8),
            (5, "stop", 8, 8),
        )
        == []
    )
    assert harness.send(
        (1, "stop", 30, 30), (1, "stop", 31, 31), (1, "pause", 9, 31)
    ) == [
        (3, "closed", at(3), at(5)),
        (4, "no_start", None, at(4)),
        (5, "invalid", at(8), at(8)),
    ]
    assert harness.send((6, "start", 41, 41)) == [(1, "closed", at(0), at(30))]
    assert harness.send((1, "stop", 45, 45)) == []
    assert harness.send((7, "start", 112, 112)) == [(2, "expired", at(1), None)]


def test_late_and_future_events_are_quarantined_and_state_is_evicted(warehouse):
    harness = WorkoutStreamHarness(warehouse)
    assert harness.send(
        (1, "start", 50, 50), (2, "stop", 0, 50), (3, "start", 9999, 50)
    ) == [
        (2, "set_aside", None, at(0)),
        (3, "set_aside", at(9999), None),
    ]
    assert harness.send((1, "start", 5, 5), (1, "stop", 55, 55)) == [
        (1, "set_aside", at(5), None)
    ]
    assert harness.send((4, "stop", 0, 500)) == [
        (1, "closed", at(50), at(55)),
        (4, "set_aside", None, at(0)),
    ]
    assert harness.run.query.lastProgress.stateOperators[0].numRowsTotal == 0


@pytest.mark.parametrize("batches", [1, 2])
def test_stop_event_for_expired_session_is_quarantined_regardless_of_batching(
    warehouse, batches
):
    harness = WorkoutStreamHarness(warehouse)
    initial_events = [(1, "start", 0, 0), (2, "start", 0, 0), (8, "start", 120, 120)]
    later_events = [
        (1, "stop", 140, 140),
        (1, "stop", 141, 141),
        (8, "stop", 150, 150),
        (2, "stop", 230, 230),
    ]
    later_events.append((9, "start", 250, 250))
    emitted = (
        harness.send(*initial_events, *later_events)
        if batches == 1
        else harness.send(*initial_events) + harness.send(*later_events)
    )
    assert sorted(emitted, key=lambda row: row[:2]) == [
        (1, "expired", at(0), None),
        (1, "set_aside", None, at(140)),
        (2, "expired", at(0), None),
        (2, "no_start", None, at(230)),
        (8, "closed", at(120), at(150)),
    ]


def test_open_sessions_are_restored_after_shuffle_partition_count_changes(
    spark, warehouse
):
    harness = WorkoutStreamHarness(warehouse)
    harness.send(*((n, "start", 0, 0) for n in range(9)))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        emitted = harness.send(
            *((n, "stop", 5, 5) for n in range(9)), (9, "start", 30, 30)
        )
    assert emitted == [(n, "closed", at(0), at(5)) for n in range(9)]
