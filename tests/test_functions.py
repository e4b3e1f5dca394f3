import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tierline.functions import keys, numbers, times
from tierline.functions.names import column, text_literal
from tierline.functions.text_types import parse_as
from tierline.functions.udfs import register_sql_function, register_squares


def assert_maps(spark, function, input_type: str, cases: dict) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
    assert_rows(df.select("value", function(F.col("value"))), cases.items())


def test_parse_day_first_parses_valid_dates_and_returns_null_otherwise(spark):
    good = {"07-03-2022 9.05": date(2022, 3, 7), "7-3-2022 23.5": date(2022, 3, 7)}
    good["29-02-2020 00.00"] = date(2020, 2, 29)
    bad = [
        None,
        "",
        "29-02-2021 1.00",
        "29-02-1500 1.00",
        "1-13-2022 1.00",
        "1-1-2022 24.00",
        "1-1-2022 1.60",
    ]
    bad += [
        "1-1-2022",
        "2022-01-01",
        "1-1-2022 1.00 pm",
        " 1-1-2022 1.00",
        "1-1-2022 1.00\n",
        "1/1/2022 1:00",
    ]
    assert_maps(spark, times.parse_day_first, "string", good | dict.fromkeys(bad))


def test_durations_ignore_dst_in_session_time_zone(spark):
    rows = [
        (
            datetime(2024, 3, 10, 1, 30, 0, 900_000),
            datetime(2024, 3, 10, 3, 30, 1, 100_000),
        )
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    durations = [
        duration_fn(df.a, df.b)
        for duration_fn in (times.seconds_between, times.minutes_between)
    ]
    assert_rows(df.select(*durations), [(7200.2, 7200.2 / 60)])


def test_from_epoch_millis_returns_utc_timestamp_or_null(spark):
    cases = {
        0: datetime(1970, 1, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        2**62: None,
        None: None,
    }
    cases[1_710_037_800_001] = datetime(2024, 3, 10, 2, 30, 0, 1000)
    assert_maps(spark, times.from_epoch_millis, "bigint", cases)


@pytest.mark.parametrize(
    ("type_name", "good", "bad"),
    [
        (
            "int",
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", " 1", "1\n", "1e3", "٣"],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "-", ""],
        ),
        (
            "double",
            {"1": 1.0, "-2.50": -2.5},
            ["1.", ".5", "1e3", "NaN", "Infinity", "1d"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "t"]),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2021-2-3", "2021", "2021-02-03 x"],
        ),
        (
            "timestamp_ntz",
            {"2020-02-29T01:02:03.5": datetime(2020, 2, 29, 1, 2, 3, 500_000)},
            ["2020-02-29", "now"],
        ),
    ],
)
def test_parse_as_accepts_only_standard_formats(spark, type_name, good, bad):
    assert_maps(
        spark,
        lambda text: parse_as(text, type_name),
        "string",
        good | dict.fromkeys(bad),
    )


def test_parse_as_rejects_unknown_type(spark):
    with pytest.raises(ValueError, match="cannot be read as"):
        parse_as(F.col("value"), "money")


def test_descending_sort_key_orders_nan_first_and_null_last(spark):
    values = [math.nan, math.inf, 3.0, 0.0, -1.0, -math.inf, None]
    df = spark.createDataFrame(list(enumerate(values))[::-1], "place int, value double")
    assert [
        row.place for row in df.orderBy(numbers.descending_sort_key(df.value)).collect()
    ] == list(range(7))
    assert df.agg(F.sum(numbers.finite_or_null(df.value))).first()[0] == 2.0


@pytest.mark.parametrize(
    "bucket",
    [lambda: keys.hash_bucket(["id"], 5), lambda: keys.random_bucket(5, seed=1)],
)
def test_buckets_are_balanced_and_deterministic(spark, bucket):
    first_counts, second_counts = (
        dict(spark.range(-2500, 2500).groupBy(bucket()).count().collect())
        for _ in range(2)
    )
    assert first_counts == second_counts and set(first_counts) == set(range(5))
    assert all(900 < row_count < 1100 for row_count in first_counts.values())


def test_suffixed_key_propagates_null(spark):
    assert_maps(
        spark,
        lambda key: keys.suffixed_key(key, F.lit(3)),
        "string",
        {"France": "France_3", None: None},
    )


def test_quoting_preserves_special_characters_in_identifiers_and_literals(spark):
    text = "it's a \\ `b`.c"
    assert spark.sql(f"SELECT {text_literal(text)}, {text_literal(None)}").first() == (
        text,
        None,
    )
    assert spark.range(1).toDF(text).select(column(text)).columns == [text]


@pytest.mark.parametrize("name", ["square_sql", "square_python"])
def test_square_udfs_return_null_on_overflow(spark, name):
    register_squares(spark)
    register_squares(spark)
    cases = {
        0: 0,
        -3: 9,
        46_340: 46_340**2,
        -46_340: 46_340**2,
        46_341: None,
        -(2**31): None,
        None: None,
    }
    assert_maps(spark, lambda value: F.call_function(name, value), "int", cases)


def test_register_sql_function_replaces_existing_function(spark):
    for factor in (2, 3):
        register_sql_function(spark, "scaled", "x INT", "INT", f"x * {factor}")
        assert spark.sql("SELECT scaled(5)").first()[0] == 5 * factor
