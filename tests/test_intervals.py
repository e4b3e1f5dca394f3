"""Compare interval operators with brute-force results, for interval lengths from a microsecond to centuries."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows, at
from tierline.operators import intervals
from tierline.operators.intervals import Intervals

MICROSECOND = timedelta(microseconds=1)
_random_choice = random.Random(2).choice


def _random_time() -> datetime | None:
    typical_time = (
        at(_random_choice(range(0, 600, 20))) + _random_choice([0, 0, 1]) * MICROSECOND
    )
    edge_cases = [
        None,
        at(20_000),
        at(-9_000_000),
        datetime(1969, 12, 31, 23, 59),
        datetime(2240, 1, 1),
        datetime(9000, 1, 1),
    ]
    return _random_choice([*[typical_time] * 24, *edge_cases])


def _random_key() -> int | None:
    return _random_choice([1, 1, 1, 2, 3, None])


POINTS = [
    (
        _random_key(),
        _random_time(),
        _random_choice("ab"),
        _random_choice([None, *map(float, range(30))]),
    )
    for _ in range(400)
]
LEFT = [(_random_key(), n, _random_time(), _random_time()) for n in range(150)]
RIGHT = [
    (_random_key(), n, _random_choice([None, "a", "b"]), _random_time(), _random_time())
    for n in range(150)
]


def covering(rows: list[tuple]) -> list[tuple]:
    return [
        row for row in rows if None not in (row[0], *row[-2:]) and row[-2] < row[-1]
    ]


def points_in_interval(key: int, start: datetime, stop: datetime) -> list[tuple]:
    return [
        point
        for point in POINTS
        if point[0] == key and point[1] and start <= point[1] < stop
    ]


OVERLAPS = [
    (a[1], b[1], b[2], (min(a[-1], b[-1]) - max(a[-2], b[-2])) // MICROSECOND)
    for a in covering(LEFT)
    for b in covering(RIGHT)
    if a[0] == b[0] and a[-2] < b[-1] and b[-2] < a[-1]
]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(
        POINTS, "key int, time timestamp_ntz, tag string, value double"
    )


@pytest.fixture
def left(spark):
    df = spark.createDataFrame(
        LEFT, "key int, left_id int, begins timestamp_ntz, ends timestamp_ntz"
    )
    return Intervals(df, ["key"], "begins", "ends")


@pytest.fixture
def right(spark):
    df = spark.createDataFrame(
        RIGHT,
        "key int, right_id int, kind string, start timestamp_ntz, stop timestamp_ntz",
    )
    return Intervals(df, ["key"], "start", "stop")


def test_join_points_includes_start_and_excludes_stop(points, left):
    expected = [
        (n, *point)
        for key, n, start, stop in covering(LEFT)
        for point in points_in_interval(key, start, stop)
    ]
    assert_rows(
        intervals.join_points(points, "time", left).select("left_id", *points.columns),
        expected,
    )


def test_join_overlaps_returns_each_pair_once(left, right):
    assert_rows(
        intervals.join_overlaps(left, right).select(
            "left_id", "right_id", "kind", "overlap_micros"
        ),
        OVERLAPS,
    )


@pytest.mark.parametrize(
    "max_pile", [0, 12, 1000], ids=["all keys piled", "one key piled", "no key piled"]
)
def test_sum_overlaps_matches_brute_force(left, right, max_pile):
    totals = defaultdict(int)
    for left_id, _, kind, micros in OVERLAPS:
        totals[left_id, kind] += micros
    result = intervals.sum_overlaps(left, right, ["kind"], max_pile).select(
        "left_id", "kind", "overlap_micros"
    )
    assert_rows(result, [(*group, float(micros)) for group, micros in totals.items()])


@pytest.mark.parametrize(
    "max_pile", [0, 12, 1000], ids=["all keys piled", "one key piled", "no key piled"]
)
def test_summarize_points_matches_brute_force(points, left, max_pile):
    groups = defaultdict(list)
    for key, left_id, start, stop in covering(LEFT):
        for _, _, tag, value in points_in_interval(key, start, stop):
            groups[left_id, tag] += [] if value is None else [value]
    expected = [
        (
            *group,
            len(values),
            *(agg_func(values) if values else None for agg_func in (sum, min, max)),
        )
        for group, values in groups.items()
    ]
    result = intervals.summarize_points(
        points, "time", "value", left, ["tag"], max_pile
    )
    assert_rows(result.select("left_id", "tag", "count", "sum", "min", "max"), expected)


def test_summarize_points_avoids_join_explosion_for_heavily_overlapping_intervals(
    spark,
):
    num_rows = 100_000
    time_template = (
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, {})"
    )
    points_df = spark.range(num_rows).selectExpr(
        "1 AS key", f"{time_template.format('id')} AS time", "id AS value"
    )
    intervals_df = spark.range(num_rows).selectExpr(
        "1 AS key",
        "id",
        f"{time_template.format('id')} AS a",
        f"{time_template.format(num_rows)} AS b",
    )
    result = intervals.summarize_points(
        points_df, "time", "value", Intervals(intervals_df, ["key"], "a", "b")
    )
    assert (
        result.where(
            f"count = {num_rows} - id AND min = id AND max = {num_rows - 1}"
        ).count()
        == num_rows
    )


def test_count_in_progress_matches_brute_force(left):
    expected = set()
    for key, _, ts, _ in covering(LEFT):
        active_starts = [
            start
            for other_key, _, start, stop in covering(LEFT)
            if other_key == key and start <= ts < stop
        ]
        expected.add((key, ts, active_starts.count(ts), len(active_starts)))
    assert_rows(intervals.count_in_progress(left), expected)


def test_long_interval_replicates_and_salts_only_points_with_same_key(spark):
    time_expr = "TIMESTAMP_NTZ '2024-03-01' + INTERVAL 1 MINUTE * id AS time"
    points_df = spark.range(9_600).selectExpr("int(id % 2) AS key", time_expr)
    rows = [(0, at(0), at(30)), (1, datetime(1970, 1, 1), at(9_000))]
    input_intervals = Intervals(
        spark.createDataFrame(rows, "key int, a timestamp_ntz, b timestamp_ntz"),
        ["key"],
        "a",
        "b",
    )
    join_input = intervals._BinnedIntervals.of(input_intervals).placed(
        points_df, "time"
    )
    assert_rows(join_input.groupBy("key").count(), [(0, 4_800), (1, 9_600)])
    assert (
        join_input.groupBy("key", "_level", "_cell", "_part")
        .count()
        .groupBy()
        .max("count")
        .first()[0]
        == 4_800 / 8
    )
    assert_rows(
        intervals.join_points(points_df, "time", input_intervals)
        .groupBy("key")
        .count(),
        [(0, 15), (1, 4_500)],
    )
