"""Data quality rules and schema validation.

Rules map a name to a SQL condition. A row passes only if the condition is true:
a condition that evaluates to null counts as a failure.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.names import column

Rules = Mapping[str, str]

DROPPED_ROWS = "dropped_rows"


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the expected schema."""


class ConstraintViolationError(ValueError):
    """Raised when rows violate constraints. `violations` maps each violated constraint to its failing row count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{count} row(s) violate {name}" for name, count in violations.items()
            )
        )
        self.violations = dict(violations)


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build a NOT NULL rule for each column."""
    return {f"{name}_not_null": f"{name} IS NOT NULL" for name in columns}


def violates_rule(condition: str) -> Column:
    """Return a non-null boolean column that is true when a row fails `condition`."""
    return ~F.expr(condition).eqNullSafe(True)


def failure_counts(rules: Rules) -> list[Column]:
    """Build one aggregate per rule that counts failing rows, aliased to the rule name."""
    return [
        F.count_if(violates_rule(condition)).alias(name)
        for name, condition in rules.items()
    ]


def expect_or_drop(
    df: DataFrame, rules: Rules, observation: Observation | None = None
) -> DataFrame:
    """Keep the rows that pass every rule.

    Streaming queries count failures per rule in the same pass and report them in their progress metrics.
    Batch queries count them only if given an `observation`; without one, the filter can be pushed down to the scan.
    """
    if df.isStreaming:
        df = df.observe(f"{DROPPED_ROWS}:{','.join(rules)}", *failure_counts(rules))
    elif observation is not None:
        df = df.observe(observation, *failure_counts(rules))
    return df.where(reduce(and_, map(F.expr, rules.values())))


def rule_metrics(df: DataFrame, rules: Rules, group_by: Sequence[str]) -> DataFrame:
    """Compute `passed_rows`, `dropped_rows` and `dropped_share` per rule and group in a single pass."""
    counts = df.groupBy(*group_by).agg(
        F.count("*").alias("_rows"), *failure_counts(rules)
    )
    per_rule = counts.unpivot(
        [*group_by, "_rows"],
        [column(name) for name in rules],
        "rule_name",
        DROPPED_ROWS,
    )
    return per_rule.select(
        "rule_name",
        *group_by,
        (F.col("_rows") - F.col(DROPPED_ROWS)).alias("passed_rows"),
        DROPPED_ROWS,
        (F.col(DROPPED_ROWS) / F.col("_rows")).alias("dropped_share"),
    )


def check_constraints(df: DataFrame, rules: Rules) -> None:
    """Raise `ConstraintViolationError` if any row fails a rule."""
    counts = df.agg(*failure_counts(rules)).first().asDict()
    if any(counts.values()):
        raise ConstraintViolationError(
            {name: count for name, count in counts.items() if count}
        )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns of `df` to match `schema`. Raises `SchemaMismatchError` if a name or type differs."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected):
        missing = [" ".join(pair) for pair in expected if pair not in df.dtypes]
        unexpected = [" ".join(pair) for pair in df.dtypes if pair not in expected]
        raise SchemaMismatchError(
            f"Columns differ. Missing: {missing}. Unexpected: {unexpected}."
        )
    return df.select(*map(column, schema.names))


def standardize(
    df: DataFrame,
    schema: StructType,
    source_names: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Conform raw data to `schema`. `source_names` maps each renamed column to its name in the source.

    Values that cannot be cast and columns missing from the source become null.
    """
    source_cols = set(df.columns)

    def resolve_column(name: str) -> Column:
        source_name = (source_names or {}).get(name, name)
        return column(source_name) if source_name in source_cols else F.lit(None)

    return df.select(
        *(
            resolve_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
