"""Test that incremental loads read and rewrite only the affected data, regardless of history size."""

from datetime import date

from tests.support import (
    assert_rows,
    at,
    list_data_files,
    create_local_df,
    get_scanned_partitions,
    count_file_rows,
)
from tierline.operators.changes import ChangeFeed
from tierline.plans.retail.job import apply_increment
from tierline.plans.wearables import gold, loads, silver
from tierline.plans.wearables.feeds import FeedBatch
from tierline.plans.wearables.refresh import WearableTables
from tierline.sources.datasets import SCHEMAS
from tierline.tables.history import HistoryTable
from tierline.tables.table import BatchId
from tierline.tables.warehouse import Warehouse

MINUTES_PER_DAY = 24 * 60


def invoice_lines(ids_df, load_time_expr: str, quantity: int):
    """Generate ten invoice lines per day, counting back from 31 December 2022."""
    return ids_df.selectExpr(
        "id", "DATE '2022-12-31' - int(id div 10) AS day"
    ).selectExpr(
        *(
            "id AS line_id",
            "id AS invoiceno",
            "'A' AS stockcode",
            "'mug' AS description",
            f"{quantity} AS quantity",
        ),
        *(
            "date_format(day, 'd-M-y H.m') AS invoicedate",
            "1.5D AS unitprice",
            "1L AS customerid",
        ),
        *(
            "'France' AS country",
            f"cast({load_time_expr} AS timestamp_ntz) AS load_time",
        ),
    )


def test_nightly_load_rewrites_same_rows_regardless_of_history_size(spark):
    new_and_corrected_ids = spark.range(10).union(spark.range(15, 100, 40))
    nightly_batch = invoice_lines(new_and_corrected_ids, "DATE '2022-12-31'", 2)
    for history_days in (30, 300):
        warehouse = Warehouse.scratch(spark)
        apply_increment(
            warehouse, invoice_lines(spark.range(10, 10 * history_days), "day", 1)
        )
        assert apply_increment(warehouse, nightly_batch)[:3] == (10, 3, 16 * 10 - 3)
    assert apply_increment(warehouse, nightly_batch)[:3] == (0, 0, 0)


def test_scd2_update_does_not_rewrite_closed_versions(spark, warehouse):
    changes = spark.range(1_001).selectExpr(
        "id % 10 AS key", "id AS name", "id AS time"
    )
    history = HistoryTable.declared(
        warehouse, "names", changes, ChangeFeed(["key"], ["name"], "time")
    )
    history.apply(changes.where("time < 1000"), BatchId("test", 0))
    files_before = list_data_files(history.versions)
    history.apply(changes.where("time = 1000"), BatchId("test", 1))
    assert count_file_rows(list_data_files(history.versions) - files_before) == 11
    assert history.versions.read().count() == 1_001


def test_gold_refresh_scans_only_partitions_affected_by_late_data(
    spark, warehouse, monkeypatch
):
    def make_batch(rows: dict[str, list]) -> FeedBatch:
        return FeedBatch(
            *(
                create_local_df(spark, rows.get(name, []), SCHEMAS[name])
                for name in FeedBatch._fields
            )
        )

    def make_workout_events(user: int, day: int, minutes: int = 30) -> list[tuple]:
        return [
            (user, 1, at(day * MINUTES_PER_DAY + n), action, day, at(0))
            for action, n in (("start", 0), ("stop", minutes))
        ]

    history = {
        "bpm_readings": [
            (device, at(day * MINUTES_PER_DAY + 5), 60.0 + day, at(0))
            for device in (1, 2, 3)
            for day in range(9)
        ],
        "workout_events": [
            *make_workout_events(1, 0),
            *make_workout_events(1, 2, MINUTES_PER_DAY + 30),
            *make_workout_events(2, 5),
            *make_workout_events(3, 6),
        ],
        "gym_visits": [
            (
                f"m{user}",
                "gym",
                at(day * MINUTES_PER_DAY),
                at(day * MINUTES_PER_DAY + 60),
                at(0),
            )
            for user, day in ((1, 3), (2, 6))
        ],
        "profile_changes": [
            (user, user, "Al", 30, "F", "Oslo", "N", "new", at(0)) for user in (1, 2, 3)
        ],
        "device_registrations": [(user, user, f"m{user}", at(0)) for user in (1, 2, 3)],
    }
    new_day = {
        "bpm_readings": [(1, at(9 * MINUTES_PER_DAY + 5), 99.0, at(0))],
        "workout_events": make_workout_events(1, 9),
    }
    late_stop = {"workout_events": make_workout_events(1, 2, 10)[1:]}
    new_owner = {"device_registrations": [(3, 2, "m2", at(1))]}
    deleted_profile = {
        "profile_changes": [(9, 1, None, None, None, None, None, "delete", at(1))]
    }

    tables = WearableTables(warehouse, make_batch({}))
    scanned_dates = set()
    original_session_rates = gold.session_rates

    def session_rates_spy(readings, *args):
        scanned_dates.update(get_scanned_partitions(readings, "reading_date"))
        return original_session_rates(readings, *args)

    monkeypatch.setattr(gold, "session_rates", session_rates_spy)
    runs = [
        (history, range(9)),
        (new_day, [9]),
        (late_stop, [2, 3]),
        (new_owner, [5, 6]),
        (deleted_profile, []),
    ]
    cumulative_rows = dict.fromkeys(history, [])
    for batch_number, (rows, expected_days) in enumerate(runs):
        scanned_dates.clear()
        loads.load_registrations(warehouse, make_batch(rows).device_registrations)
        tables.apply(make_batch(rows), BatchId("test", batch_number))
        assert scanned_dates == {str(date(2024, 3, 1 + day)) for day in expected_days}

        cumulative_rows = {
            name: previous_rows + rows.get(name, [])
            for name, previous_rows in cumulative_rows.items()
        }
        readings, events, visits, changes, registrations = make_batch(cumulative_rows)
        sessions = silver.sessions(events)
        profiles = silver.current_profiles(changes)
        device_owners, mac_owners = (
            silver.owners(registrations, key) for key in ("device_id", "mac_address")
        )
        expected_summary = gold.workout_summary(
            readings, sessions, device_owners, profiles
        )
        assert_rows(tables.workout_summary.read(), expected_summary.collect())
        assert_rows(
            tables.gym_summary.read(),
            gold.gym_summary(visits, sessions, mac_owners).collect(),
        )

    paths_before = warehouse.root.glob("tables/*/*")
    tables.apply(make_batch({}), BatchId("test", len(runs)))
    assert warehouse.root.glob("tables/*/*") == paths_before
