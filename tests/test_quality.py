import pytest
from pyspark.sql import Observation
from pyspark.sql.types import StructType

from tests.support import assert_rows
from tierline.operators import quality

RULES = quality.not_null_rules("name") | {"adult": "age >= 18"}


@pytest.fixture
def people(spark):
    rows = [(1, "Ann", 18), (1, None, 40), (1, "Bo", 17), (2, None, None), (2, "", 99)]
    return spark.createDataFrame(rows, "batch int, name string, age int")


def test_rows_are_dropped_and_counted_when_rule_is_false_or_null(people):
    observation = Observation()
    assert_rows(
        quality.expect_or_drop(people, RULES, observation),
        [(1, "Ann", 18), (2, "", 99)],
    )
    assert observation.get == {"name_not_null": 2, "adult": 2}


def test_metrics_cover_every_rule_and_group(people):
    expected = [
        (rule, *counts)
        for rule in RULES
        for counts in [(1, 2, 1, 1 / 3), (2, 1, 1, 0.5)]
    ]
    assert_rows(quality.rule_metrics(people, RULES, ["batch"]), expected)


def test_check_constraints_reports_only_violated_constraints(people):
    quality.check_constraints(people.limit(0), RULES)
    with pytest.raises(quality.ConstraintViolationError) as exc_info:
        quality.check_constraints(people.where("name IS NOT NULL"), RULES)
    assert exc_info.value.violations == {"adult": 1}


def test_enforce_schema_resolves_columns_by_name(people):
    assert (
        quality.enforce_schema(
            people.select("age", "name", "batch"), people.schema
        ).columns
        == people.columns
    )


@pytest.mark.parametrize(
    "columns",
    [
        ["batch", "name"],
        ["*", "1 AS extra"],
        ["batch", "name", "bigint(age) AS age"],
        ["*", "age"],
    ],
)
def test_enforce_schema_rejects_missing_extra_mistyped_and_duplicate_columns(
    people, columns
):
    with pytest.raises(quality.SchemaMismatchError):
        quality.enforce_schema(people.selectExpr(*columns), people.schema)


def test_standardize_renames_casts_and_adds_missing_columns(spark):
    raw_df = spark.createDataFrame(
        [("7", "x"), ("seven", "y")], "`Cust.ID` string, junk string"
    )
    standardized_df = quality.standardize(
        raw_df, StructType.fromDDL("id int, city string"), {"id": "Cust.ID"}
    )
    assert standardized_df.dtypes == [("id", "int"), ("city", "string")]
    assert_rows(standardized_df, [(7, None), (None, None)])
