"""Check the invariants and error bounds of queries whose exact output is unspecified."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    fetch,
    mean_shards_scanned,
    max_frequency,
    sort_rows,
)
from tierline.operators import sketches, skew
from tierline.plans.retail import layers, reports
from tierline.plans.wearables.expected_rate import ExpectedRateModel
from tierline.queries import insights, layout, retail, wearables, writes
from tierline.queries.common import READINGS_CTE, SESSIONS_CTE
from tierline.sources.datasets import read_dataset

LOAD_NO = "1 + (year(load_time) > 2021)::INT"


def test_even_shards_are_balanced(spark, data_dir):
    rows = layout.even_shards(spark, data_dir).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        fetch(data_dir, "SELECT line_id, country FROM invoice_feed")
    )
    shard_sizes = Counter(row.shard_no for row in rows)
    expected_size = len(rows) / 24
    assert set(shard_sizes) <= set(range(24))
    assert all(
        abs(shard_sizes[shard] - expected_size) <= expected_size / 10 + 50
        for shard in range(24)
    )


def test_customer_shards_match_hash_partitioning(spark, data_dir):
    shards_df = layout.customer_shards(spark, data_dir)
    assert_rows(
        shards_df.drop("shard_no"),
        fetch(data_dir, "SELECT customerid, count(*) FROM invoice_feed GROUP BY 1"),
    )
    repartitioned_df = read_dataset(spark, data_dir, "invoice_feed").repartition(
        3, "customerid"
    )
    assert_rows(
        shards_df.drop("row_count"),
        set(repartitioned_df.select("customerid", F.spark_partition_id()).collect()),
    )


def test_date_shards_are_range_partitioned_and_sorted(spark, data_dir):
    shards_df = layout.date_shards(spark, data_dir)
    rows = shards_df.withColumn("file", F.input_file_name()).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        fetch(data_dir, "SELECT o_orderkey, o_orderdate FROM orders")
    )
    date_shard_pairs = sorted(
        {(str(row.o_orderdate or ""), row.shard_no) for row in rows}
    )
    assert all(
        a[0] < b[0] and 0 <= a[1] <= b[1] < 100
        for a, b in zip(date_shard_pairs, date_shard_pairs[1:])
    )
    assert max_frequency(row.shard_no for row in rows) <= 0.02 * len(
        rows
    ) + 2 * max_frequency(row.o_orderdate for row in rows)
    assert all(
        str(a.o_orderdate or "") <= str(b.o_orderdate or "")
        for a, b in zip(rows, rows[1:])
        if a.file == b.file
    )


def assert_zordered(rows: list) -> None:
    assert {row.shard_no for row in rows} <= set(range(64))
    assert max_frequency(row.shard_no for row in rows) <= 0.05 * len(
        rows
    ) + max_frequency(row[1:3] for row in rows)
    for column in ("customerid", "load_time"):
        values = [row[column] for row in rows if row[column] is not None]
        assert (
            max_frequency(values) > len(values) / 5
            or mean_shards_scanned(rows, [column]) <= 24
        )


def test_zorder_shards_preserve_and_cluster_rows(spark, data_dir):
    rows = layout.zorder_shards(spark, data_dir).collect()
    expected = fetch(
        data_dir, "SELECT line_id, customerid, load_time FROM invoice_feed"
    )
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    assert_zordered(rows)


def test_optimized_table_zorders_rows_loaded_before_cutoff(spark, data_dir):
    optimized_df = layout.optimized_table(spark, data_dir)
    columns = (
        "line_id, customerid, load_time, quantity, unitprice, quantity * unitprice"
    )
    assert_rows(
        optimized_df.drop("shard_no"),
        fetch(data_dir, f"SELECT {columns} FROM invoice_feed WHERE quantity > 0"),
    )
    assert optimized_df.where(
        "isnull(shard_no) = (load_time < DATE '2022-10-01')"
    ).isEmpty()
    assert_zordered(optimized_df.where("shard_no IS NOT NULL").collect())


def test_random_salting_distributes_rows_evenly_across_salted_keys(spark, data_dir):
    rows = layout.randomly_salted_lines(spark, data_dir).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        fetch(data_dir, "SELECT line_id, country FROM invoice_feed")
    )
    key_counts = Counter(row.new_key for row in rows)
    salt_counts = Counter(row[1:3] for row in rows)
    for _, country, salt, salted_key, key_count in rows:
        assert (
            salted_key == (f"{salt}" if country is None else f"{country}_{salt}")
            and key_count == key_counts[salted_key]
        )
    for country, row_count in Counter(row.country for row in rows).items():
        assert all(
            abs(salt_counts[country, salt] - row_count / 5) <= 3 * math.sqrt(row_count)
            for salt in range(5)
        )


def test_nightly_increment_reports_row_counts(spark, data_dir):
    runs_df = retail.nightly_increment(spark, data_dir)
    assert_matches_sql(
        runs_df.drop("rewritten_rows"), retail.INCREMENT_COUNTS_SQL, data_dir
    )
    assert runs_df.where(
        "rewritten_rows NOT BETWEEN 0 AND fact_rows - added_rows - replaced_rows"
    ).isEmpty()


def test_layered_inventory_lists_catalog_objects(spark, odd_dir):
    inventory_df = writes.layered_inventory(spark, odd_dir)
    valid_sql = "FROM invoice_feed WHERE invoiceno NOTNULL AND quantity > 0"
    source_queries = (
        "FROM customer_feed",
        "FROM invoice_feed",
        valid_sql,
        f"SELECT DISTINCT country {valid_sql}",
    )
    num_customers, num_lines, num_valid_lines, num_countries = (
        len(fetch(odd_dir, sql)) for sql in source_queries
    )
    expected = [
        ("catalog", "catalog", None, 3, None),
        ("bronze", "schema", "raw data", 2, None),
        ("silver", "schema", "filtered, cleaned data", 1, None),
        ("gold", "schema", "business level aggregation", 1, None),
        ("bronze.customer_raw", "table", None, 5, num_customers),
        ("bronze.invoice_raw", "table", None, 11, num_lines),
        ("silver.invoice_cleaned", "table", None, 11, num_valid_lines),
        ("gold.country_units", "view", None, 2, num_countries),
    ]
    assert_rows(inventory_df.drop("stored_name", "location"), expected)
    assert inventory_df.where(
        "isnull(stored_name) OR isnull(location) = (object_kind IN ('schema', 'table'))"
    ).isEmpty()


def test_salting_reduces_partition_skew(spark, medium_dir):
    unsalted, salted = (
        layout.salting_effect(spark, medium_dir).orderBy("shuffle_key").collect()
    )
    assert (
        unsalted.row_count
        == salted.row_count
        == fetch(medium_dir, "SELECT count(*) FROM invoice_feed")[0][0]
    )
    assert salted.largest_rows < unsalted.largest_rows / 2
    repartitioned_df = read_dataset(spark, medium_dir, "invoice_feed").repartition(
        16, "country"
    )
    sizes = Counter(repartitioned_df.select(F.spark_partition_id()).collect()).values()
    assert unsalted[1:] == (
        len(sizes),
        sum(sizes),
        max(sizes),
        max(sizes) / statistics.median(sizes),
    )


def test_customer_surrogate_keys_are_unique_and_increase_across_loads(spark, data_dir):
    customers_df = writes.customer_keys(spark, data_dir)
    sql = f"SELECT customerid, min({LOAD_NO}) FROM customer_feed WHERE customerid NOTNULL GROUP BY 1"
    assert_rows(customers_df.drop("customer_key"), fetch(data_dir, sql))
    rows = customers_df.orderBy("customer_key").collect()
    assert all(
        0 < a.customer_key < b.customer_key and a.load_no <= b.load_no
        for a, b in zip(rows, rows[1:])
    )


def test_load_progress_reports_query_metrics(spark, data_dir):
    ((row_count, address_count),) = fetch(
        data_dir, "SELECT count(*), count(mac_address) FROM gym_visits"
    )
    assert_rows(
        insights.load_progress(spark, data_dir),
        [("gym_visits_load", row_count, address_count, False, min(row_count, 1))],
    )


def test_hot_device_estimates_are_within_error_bounds(spark, data_dir):
    counts = dict(
        fetch(
            data_dir,
            "SELECT device_id, count(*) FROM bpm_readings WHERE device_id NOTNULL GROUP BY 1",
        )
    )
    estimates = dict(layout.hot_devices(spark, data_dir).collect())
    total = sum(counts.values())
    assert {device for device, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    assert all(
        counts[device] >= 0.005 * total >= abs(estimate - counts[device])
        for device, estimate in estimates.items()
    )


@pytest.mark.parametrize("partitions", [3, 300])
def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, partitions):
    value_expr = F.expr(
        "CASE WHEN id % 100 < 30 THEN -1 - id % 100 WHEN id % 1000 BETWEEN 50 AND 53 THEN -99 ELSE id END"
    )
    heavy_hitters = skew.frequent_values(
        spark.range(0, 500_000, 1, partitions), value_expr, 0.01
    ).collect()
    assert {row.value for row in heavy_hitters} == set(range(-30, 0))
    assert all(abs(row.estimated_rows - 5000) < 1250 for row in heavy_hitters)


def test_rate_percentiles_are_within_rank_error_bounds(spark, data_dir):
    sql = f"WITH {READINGS_CTE} SELECT reading_time::DATE, list_sort(list(heart_rate)) FROM readings GROUP BY 1"
    rates_by_day = dict(fetch(data_dir, sql))
    rows = insights.daily_rate_percentiles(spark, data_dir).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (day, len(rates)) for day, rates in rates_by_day.items()
    )
    for day, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, rate in enumerate(rates_by_day[day], start=1)
                if rate == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_active_device_estimates_are_within_error_bounds(spark, data_dir):
    sql = "SELECT received_at::DATE, list(DISTINCT device_id) FROM bpm_readings WHERE device_id NOTNULL GROUP BY 1"
    devices_by_day = dict(fetch(data_dir, sql))
    rows = insights.active_devices(spark, data_dir).collect()
    assert sorted(row.received_date for row in rows) == sorted(devices_by_day)
    for day, *estimates in rows:
        for window_days, estimate in zip((1, 7), estimates):
            exact_count = len(
                {
                    device
                    for lag in range(window_days)
                    for device in devices_by_day.get(day - timedelta(lag), [])
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_rolling_approx_distinct_is_accurate_at_high_cardinality(spark):
    df = spark.range(900_000).selectExpr(
        "date_add(DATE '2024-03-01', int(id % 3)) AS day", "id div 2 AS device"
    )
    estimates = (
        sketches.rolling_approx_distinct(df, "day", "device", 7)
        .orderBy("day")
        .collect()
    )
    assert [row.daily for row in estimates] == pytest.approx([300_000] * 3, rel=0.03)
    assert [row.trailing for row in estimates] == pytest.approx(
        [300_000, 450_000, 450_000], rel=0.03
    )


def test_streaming_sessions_match_batch_result_for_on_time_events(spark, medium_dir):
    on_time_filter = "abs(epoch_us(received_at) - epoch_us(event_time)) <= 3600e6"
    valid_filter = "user_id + workout_id + session_id NOTNULL AND event_time NOTNULL AND action IN ('start', 'stop')"
    closed_sessions_sql = f"""
        WITH all_events AS (FROM workout_events WHERE {valid_filter})
        FROM (WITH workout_events AS (FROM all_events WHERE {on_time_filter}), {SESSIONS_CTE} FROM sessions)
        WHERE stop_time <= start_time + INTERVAL 12 HOUR
          AND stop_time < (SELECT max(received_at) - INTERVAL 1 HOUR FROM all_events)"""
    sessions_df = wearables.live_sessions(spark, medium_dir)
    assert_rows(
        sessions_df.where("status = 'closed'").drop("status", "minutes"),
        fetch(medium_dir, closed_sessions_sql),
    )
    early_or_late_events = fetch(
        medium_dir,
        f"SELECT user_id, event_time FROM workout_events WHERE {valid_filter} AND NOT {on_time_filter}",
    )
    stops_after_timeout_sql = f"""
        WITH all_events AS (FROM workout_events WHERE {valid_filter})
        SELECT user_id, stop_time
        FROM (WITH workout_events AS (FROM all_events WHERE {on_time_filter}), {SESSIONS_CTE} FROM sessions)
        WHERE stop_time > start_time + INTERVAL 12 HOUR AND stop_time <= start_time + INTERVAL 36 HOUR"""
    quarantined_df = sessions_df.where("status = 'set_aside'").selectExpr(
        "user_id", "coalesce(start_time, stop_time)"
    )
    assert_rows(
        quarantined_df,
        early_or_late_events + fetch(medium_dir, stops_after_timeout_sql),
    )


def test_expected_rates_outperform_workout_mean_baseline_on_holdout(spark, large_dir):
    sql = f"SELECT workout_id, avg(avg_bpm) FROM ({wearables.WORKOUT_SUMMARY_SQL}) WHERE date < '2024-04-15' GROUP BY 1"
    workout_means = dict(fetch(large_dir, sql))
    rows = insights.expected_rates(spark, large_dir).collect()
    actual = [row.avg_bpm for row in rows]
    assert min(row.date for row in rows) == date(2024, 4, 15)
    baseline_error = math.dist(actual, [workout_means[row.workout_id] for row in rows])
    assert math.dist(actual, [row.expected_bpm for row in rows]) < baseline_error


def test_expected_rate_model_learns_feature_effects_and_handles_edge_cases(spark):
    schema = "workout_id long, age int, sex string, avg_bpm double"
    choice = random.Random(6).choice
    features = [
        (choice([1, 2]), choice([25, 45, 65]), choice("FM")) for _ in range(6000)
    ]
    training_rows = [
        (workout_id, age, sex, 100.0 + 30 * workout_id - age / 2 + 6 * (sex == "F"))
        for workout_id, age, sex in features
    ]
    edge_cases = [
        (None, None, None, 0.0),
        (99, 19780101, "?", 0.0),
        (1, -4, "", 0.0),
        (1, -4, "", 999.0),
    ]
    model = ExpectedRateModel.fit(
        spark.createDataFrame([*training_rows, (1, 19780101, None, 120.0)], schema)
    )
    scored_rows = model.predict(
        spark.createDataFrame(sorted(set(training_rows)), schema)
    ).collect()
    assert [row.expected_bpm for row in scored_rows] == pytest.approx(
        [row.avg_bpm for row in scored_rows], abs=1.5
    )
    predictions = [
        row.expected_bpm
        for row in model.predict(spark.createDataFrame(edge_cases, schema)).collect()
    ]
    assert (
        all(90 < prediction < 160 for prediction in predictions)
        and predictions[2] == predictions[3]
    )
    untrained_model = ExpectedRateModel.fit(spark.createDataFrame([], schema))
    assert {
        row.expected_bpm
        for row in untrained_model.predict(
            spark.createDataFrame(edge_cases, schema)
        ).collect()
    } == {None}


@pytest.mark.parametrize(
    "level",
    [StorageLevel.MEMORY_ONLY, StorageLevel.DISK_ONLY, StorageLevel.MEMORY_AND_DISK],
)
def test_shared_fact_is_computed_once_and_unpersisted(
    spark, warehouse, small_dir, level
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    fact_df = layers.build_invoice_fact(read_dataset(spark, small_dir, "invoice_feed"))
    persisted_ids_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    reports.write_sales_reports(
        fact_df.mapInArrow(count_rows, fact_df.schema),
        warehouse.table("reports"),
        level,
    )
    assert row_counter.value == fact_df.count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_ids_before
