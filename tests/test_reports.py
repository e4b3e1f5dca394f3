"""Check reports on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta

from tests.support import assert_rows, at
from tierline.plans.retail import layers, reports
from tierline.plans.wearables import insights
from tierline.sources.datasets import SCHEMAS
from tierline.sources.topics import audit_offsets

MINUTES_PER_DAY = 24 * 60


def invoice_feed(spark, lines: list[tuple]):
    """Build an invoice feed from (invoice number, product, quantity, date, country, load day) tuples."""
    rows = [
        (
            n,
            invoice_no,
            product,
            None,
            quantity,
            invoice_date,
            1.0,
            1,
            country,
            "file",
            at(load_day * MINUTES_PER_DAY),
        )
        for n, (
            invoice_no,
            product,
            quantity,
            invoice_date,
            country,
            load_day,
        ) in enumerate(lines)
    ]
    return spark.createDataFrame(rows, SCHEMAS["invoice_feed"])


def test_reconciliation_accounts_for_every_bronze_row(spark):
    june = "1-6-2022 9.00"
    first_load = [
        (1, "A", 1, june),
        (1, "A", 2, june),
        (1, "B", 1, june),
        (None, "A", 1, june),
        (2, "A", 0, june),
    ]
    second_load = [(1, "A", 3, june), (3, "A", 1, "31-2-2022 9.00")]
    feed = invoice_feed(
        spark,
        [
            (*line, "Peru", load_day)
            for load_day, lines in enumerate([first_load, second_load])
            for line in lines
        ],
    )
    expected = [(at(0), 5, 2, 2, 1, 0), (at(MINUTES_PER_DAY), 2, 0, 0, 2, 1)]
    assert_rows(
        reports.reconcile_layers(feed, layers.build_invoice_fact(feed)), expected
    )


def test_top_products_reflects_corrections_and_keeps_ties(spark):
    june = "1-6-2022 9.00"
    lines = [
        (1, "A", 4, june),
        (2, "A", 1, june),
        (1, "B", 3, june),
        (1, "C", 3, june),
        (1, "D", 9, june),
    ]
    lines += [
        (1, "E", 2, june),
        (3, "E", 7, "1-6-2021 9.00"),
        (4, "E", 8, "undated"),
        (5, None, 8, june),
    ]
    feed = invoice_feed(
        spark, [*((*line, "Peru", 0) for line in lines), (1, "D", 6, june, "Chile", 1)]
    )
    expected = [
        ("Peru", 2022, "A", 5, 1),
        ("Peru", 2022, "B", 3, 2),
        ("Peru", 2022, "C", 3, 2),
    ]
    expected += [("Peru", 2021, "E", 7, 1), ("Chile", 2022, "D", 6, 1)]
    assert_rows(reports.top_products(layers.build_invoice_fact(feed), 2), expected)


def test_feed_quality_counts_duplicates_by_arrival_date(spark):
    rows = [
        (1, at(0), 70.0, at(60)),
        (1, at(0), 70.0, at(61)),
        (1, at(0), 70.0, at(MINUTES_PER_DAY)),
    ]
    rows += [(None, at(0), 70.0, at(1)), (2, None, 70.0, at(MINUTES_PER_DAY))]
    feed = spark.createDataFrame(rows, SCHEMAS["bpm_readings"])
    report = insights.feed_quality(feed, "reading_time", timedelta(hours=1))
    assert_rows(
        report, [(date(2024, 3, 1), 3, 1, 1, 1), (date(2024, 3, 2), 2, 1, 1, 1)]
    )


def test_offset_audit_finds_gaps_within_and_between_bitmaps(spark):
    rows = [("bpm", 0, offset) for offset in (60, 61, 61, 63, 64, 200, 200, 200)] + [
        ("bpm", 1, 5)
    ]
    audit = audit_offsets(
        spark.createDataFrame(rows, "topic string, partition_no int, offset_no bigint")
    )
    assert_rows(
        audit, [("bpm", 0, 60, 200, 5, 3, 136, 2, 135), ("bpm", 1, 5, 5, 1, 0, 0, 0, 0)]
    )


def test_high_rate_episode_ends_at_low_reading_or_long_gap(spark):
    rates = {
        0: 150,
        5: 170,
        10: 160,
        11: 149,
        12: 180,
        17: 180,
        23: 180,
        28: 190,
        31: 200,
        34: 190,
    }
    rows = [(1, at(minute), float(rate), at(0)) for minute, rate in rates.items()] + [
        (2, at(20), 180.0, at(0))
    ]
    readings = spark.createDataFrame(rows, SCHEMAS["bpm_readings"])
    episodes = insights.find_high_rate_episodes(
        readings, 150, timedelta(minutes=5), timedelta(minutes=10)
    )
    assert_rows(
        episodes,
        [
            (1, at(0), at(10), 3, 150.0, 160.0, 170.0),
            (1, at(23), at(34), 4, 180.0, 190.0, 200.0),
        ],
    )


def test_readings_are_misattributed_only_when_owner_at_reading_time_differs_from_current_owner(
    spark,
):
    registrations = [
        (7, 1, "m", at(10)),
        (8, 1, "m", at(20)),
        (7, 1, "m", at(30)),
        (9, 2, "n", at(10)),
    ]
    rows = [
        (device_id, at(minute), 70.0, at(0))
        for device_id in (1, 2)
        for minute in (5, 15, 20, 25, 25, 30)
    ]
    readings = spark.createDataFrame(rows, SCHEMAS["bpm_readings"])
    result = insights.count_misattributed_readings(
        readings, spark.createDataFrame(registrations, SCHEMAS["device_registrations"])
    )
    assert_rows(result, [(1, 8, 7, 2, at(25))])
