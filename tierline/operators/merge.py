"""MERGE (upsert) as a DataFrame operator, for table formats without native support."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row, making the result undefined."""


def source_assignments(*columns: str) -> dict[str, str]:
    """Build assignments that copy `columns` from the source row."""
    return {name: f"source.{name}" for name in columns}


@dataclass(frozen=True)
class Merge:
    """The clauses of a MERGE on `keys`. Expressions are SQL and can reference `target` and `source`.

    A matched row is deleted if `delete_when` is true; otherwise the `update` assignments are applied
    if `update_when` is true. A source-only row is inserted if there are `insert` assignments and
    `insert_when` is true; unassigned columns are null. A target-only row is deleted if
    `delete_missing_when` is true.
    """

    keys: Sequence[str]
    update: Mapping[str, str] = field(default_factory=dict)
    insert: Mapping[str, str] = field(default_factory=dict)
    update_when: str = "true"
    insert_when: str = "true"
    delete_when: str = "false"
    delete_missing_when: str = "false"

    def apply(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the result of merging `source` into `target`.

        Raises `AmbiguousMergeError` before any changes are made if multiple source rows match a target row.
        """
        unknown_cols = {*self.update, *self.insert} - set(target.columns)
        if unknown_cols:
            raise ValueError(
                f"The target has no writable column {sorted(unknown_cols)}."
            )
        self._refuse_ambiguity(target, source)
        source_only = F.col("target").isNull()
        target_only = F.col("source").isNull()
        should_keep = (
            F.when(
                source_only,
                _null_safe_condition(self.insert_when) & F.lit(bool(self.insert)),
            )
            .when(target_only, ~_null_safe_condition(self.delete_missing_when))
            .otherwise(~_null_safe_condition(self.delete_when))
        )

        def merge_column(column: StructField) -> Column:
            existing = F.col("target")[column.name]
            inserted = F.expr(self.insert.get(column.name, "NULL")).cast(
                column.dataType
            )
            updated = (
                F.expr(self.update[column.name]).cast(column.dataType)
                if column.name in self.update
                else existing
            )
            value = F.when(source_only, inserted).when(
                ~target_only & _null_safe_condition(self.update_when), updated
            )
            return value.otherwise(existing).alias(column.name)

        return (
            self._pairs(target, source)
            .where(should_keep)
            .select(*map(merge_column, target.schema))
        )

    def _pairs(self, target: DataFrame, source: DataFrame) -> DataFrame:
        # Null keys never match. Salt them with a row hash so they do not all land in one partition.
        has_key = reduce(and_, (F.col(key).isNotNull() for key in self.keys))

        def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
            salt = F.when(has_key, 0).otherwise(
                F.xxhash64(F.struct("*").cast("string"))
            )
            return df.select(
                *self.keys, salt.alias("_scatter"), F.struct("*").alias(alias)
            )

        joined = prepare_join_side(target, "target").join(
            prepare_join_side(source, "source"), [*self.keys, "_scatter"], "full"
        )
        return joined.select("target", "source")

    def _refuse_ambiguity(self, target: DataFrame, source: DataFrame) -> None:
        duplicate_keys = (
            source.groupBy(*self.keys)
            .agg(F.count("*").alias("_rows"))
            .where("_rows > 1")
        )
        conflict = duplicate_keys.join(
            target.select(*self.keys).distinct(), list(self.keys), "left_semi"
        ).first()
        if conflict is not None:
            key = {name: conflict[name] for name in self.keys}
            raise AmbiguousMergeError(
                f"{conflict['_rows']} source rows match the target's key {key}."
            )


def _null_safe_condition(condition: str) -> Column:
    return F.expr(condition).eqNullSafe(True)
