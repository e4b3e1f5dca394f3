"""Compare sliced windows with native Spark windows on heavily skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, executed_plan
from tierline.operators.dedup import latest_per_key, top_per_key
from tierline.operators.ranges import RangeBoundaries
from tierline.operators.skew import partition_profile
from tierline.operators.windows import SlicedWindow, Total, join_as_of, with_nth_values
from tierline.session import settings


@pytest.fixture(scope="module")
def series(spark):
    choice = random.Random(1).choice
    rows = [
        (
            choice([*["hot"] * 5, None, None, f"cold {choice(range(200))}"]),
            choice([None, 7, 7, 7, choice(range(40))]),
            row_id,
            (
                choice([None, None, None, choice(range(-50, 50))])
                if row_id > 1200
                else None
            ),
        )
        for row_id in range(3000)
    ]
    return spark.createDataFrame(
        rows, "key string, mark int, id int, value int"
    ).cache()


@pytest.fixture(params=["by key", "whole table", "misleading sample", "no hot key"])
def window(request, series):
    keys = [] if request.param == "whole table" else ["key"]
    sample_filters = {"misleading sample": "id < 9", "no hot key": "key LIKE 'cold%'"}
    return SlicedWindow.sampled(
        series.where(sample_filters.get(request.param, "true")), keys, ["mark", "id"]
    )


def build_native_window(window: SlicedWindow, order_by=("mark", "id")):
    return Window.partitionBy(*window.keys).orderBy(*order_by)


def test_neighbours_match_native_lag_and_lead(series, window):
    values = F.struct("id", "value")
    expected_df = series.select(
        "*",
        F.lag(values).over(build_native_window(window)),
        F.lead(values).over(build_native_window(window)),
    )
    assert_rows(window.neighbours(series, ["id", "value"]), expected_df.collect())


def test_totals_match_native_window_aggregates(series, window):
    aggs = ("count", "sum", "min", "max")
    running, overall = (
        {f"{scope}_{agg}": getattr(Total, agg)(F.col("value")) for agg in aggs}
        for scope in "ro"
    )
    frames = [
        build_native_window(window).rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    ]
    expected_df = series.select(
        "*", *(getattr(F, agg)("value").over(frame) for frame in frames for agg in aggs)
    )
    assert_rows(window.totals(series, running, overall), expected_df.collect())


def test_ranks_match_native_ranks_when_ties_span_slices(series, window):
    mark_window = build_native_window(window, ["mark"])
    ranks = [
        F.row_number().over(build_native_window(window)),
        F.rank().over(mark_window),
        F.dense_rank().over(mark_window),
    ]
    expected_df = series.select("*", *ranks)
    assert_rows(window.ranks(series, ["mark"]), expected_df.collect())


def test_ranks_require_prefix_of_sort_columns(series, window):
    with pytest.raises(ValueError, match="does not lead"):
        window.ranks(series, ["id"])


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(60_000).selectExpr("if(id % 4 = 0, id, -1) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = SlicedWindow.sampled(df, ["key"], ["id"]).neighbours(df, ["id"])
        profile = partition_profile(result_df.where("previous IS NOT NULL")).first()
    assert profile.row_count == 44_999
    assert profile.largest_rows < 45_000 / 3


def test_ranges_are_ordered_and_balanced(spark):
    df = spark.range(50_000).selectExpr("string(id * id % 977) AS a", "id AS b")
    bucketed_df = RangeBoundaries.sampled(df, ["a", "b"], 10).numbered(df, "range")
    sort_key = F.struct("a", "b")
    ranges = (
        bucketed_df.groupBy("range")
        .agg(F.min(sort_key), F.max(sort_key), F.count("*"))
        .orderBy("range")
        .collect()
    )
    assert [row[0] for row in ranges] == list(range(10))
    assert all(lower[2] < upper[1] for lower, upper in zip(ranges, ranges[1:]))
    assert all(3500 < row[3] < 6500 for row in ranges)


@pytest.mark.parametrize(("size", "count"), [(0, 4), (1, 4), (5, 1)])
def test_range_ids_stay_in_bounds_for_empty_or_small_input(spark, size, count):
    bucketed_df = RangeBoundaries.sampled(spark.range(size), ["id"], count).numbered(
        spark.range(-2, 9), "number"
    )
    assert all(0 <= row.number < count for row in bucketed_df.collect())


def test_nth_values_use_entire_window_partition(spark):
    sales_df = spark.createDataFrame(
        [(1, 1, 100), (1, 2, 150), (1, 3, 120), (2, 1, 5)], "id int, day int, sales int"
    )
    result_df = with_nth_values(
        sales_df, ["id"], ["day"], "sales", {"first": 1, "second": 2, "last": -1}
    )
    assert_rows(
        result_df.drop("day", "sales"), [*[(1, 100, 150, 120)] * 3, (2, 5, None, 5)]
    )


def test_as_of_join_matches_brute_force(spark, series):
    versions = [
        (key, mark, f"{key}@{mark}")
        for key in ("hot", "cold 3", None)
        for mark in (None, 3, 7, 8, 30)
    ]
    labels_df = spark.createDataFrame(versions, "key string, mark int, label string")
    joined_df = join_as_of(series, labels_df, ["key"], "mark", "v")

    def get_label(key, mark):
        candidates = [
            m
            for k, m, _ in versions
            if None not in (k, m, mark) and k == key and m <= mark
        ]
        return f"{key}@{max(candidates)}" if candidates else None

    assert_rows(
        joined_df.select("id", "v.label"),
        [(row.id, get_label(row.key, row.mark)) for row in series.collect()],
    )


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: latest_per_key(df, ["key"], ["id"]),
        lambda df: top_per_key(df, ["key"], "id", 3, "rank"),
    ],
)
def test_per_key_selection_applies_window_group_limit_before_shuffle(series, choose):
    plan = executed_plan(choose(series))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
