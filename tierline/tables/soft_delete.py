"""Merge-on-read deletes and updates that avoid rewriting the base table's data files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.dedup import latest_per_key
from tierline.operators.joins import join_null_safe
from tierline.tables.table import LOAD_ID, Table
from tierline.tables.upsert import lookup, reconcile

_DELETED = "_deleted"
# The highest base table write number that an amendment applies to.
_BASE_WRITE = "_base_write"
# Base table property: the last write number before the first pending amendment.
_AMENDED_SINCE = "amended_since"


def require_no_pending_amendments(table: Table) -> None:
    """Raise if `table` has pending amendments, which rely on its load IDs staying unchanged."""
    if table.definition.properties.get(_AMENDED_SINCE):
        raise ValueError(f"Fold the amendments of {table.name} in first.")


@dataclass(frozen=True)
class AmendedTable:
    """A large `base` table with unique `keys`, plus an `amendments` table that is applied at read time.

    Each delete or update is a single atomic append to the amendments table. It affects only the base
    rows that existed at that time. A row written later with the same key supersedes the amendment.
    """

    base: Table
    amendments: Table
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows with all deletes and updates applied."""
        if not self._is_amended():
            return self.base.read()
        return (
            self._joined(self.base.read_partitions(), "left_anti")
            .drop(LOAD_ID)
            .unionByName(self._updated())
        )

    def delete(self, condition: str) -> None:
        """Soft-delete the rows matching a SQL condition. Only their keys are stored."""
        self._amend(self._matching(condition).select(*self.keys), deleted=True)

    def update(self, condition: str, assignments: Mapping[str, str]) -> None:
        """Update the rows matching a SQL condition. `assignments` maps column names to SQL expressions."""
        if set(assignments) & set(self.keys):
            raise ValueError("An update cannot change a key.")
        schema = self.base.schema
        df = self._matching(condition)
        for exprs in (assignments, self.base.definition.generated):
            df = df.withColumns(
                {
                    name: F.expr(sql).cast(schema[name].dataType)
                    for name, sql in exprs.items()
                }
            )
        self._amend(df, deleted=False)

    def fold(self) -> None:
        """Merge pending amendments into the affected base partitions, then truncate the amendments table.

        Applying amendments is idempotent, so a failure between the two steps is safe.
        """
        if self._is_amended():
            superseded_df = self._joined(
                lookup(self.base, self.amendments.read(), self.keys), "left_semi"
            )
            reconcile(self.base, superseded_df, self.base.writable(self._updated()))
            self.amendments.overwrite(self.amendments.read().limit(0))
        if self.base.definition.properties.get(_AMENDED_SINCE):
            self.base.set_properties({_AMENDED_SINCE: None})

    def _is_amended(self) -> bool:
        return self.amendments.exists() and not self.amendments.is_empty()

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        """Semi-join or anti-join base rows against the amendments that supersede them."""
        keys_df = self.amendments.read().select(
            F.struct(*self.keys).alias("_key"), _BASE_WRITE
        )
        return df.join(
            keys_df,
            (F.struct(*self.keys) == F.col("_key"))
            & (F.col(LOAD_ID) <= F.col(_BASE_WRITE)),
            how,
        )

    def _updated(self) -> DataFrame:
        """Return rows whose latest amendment is an update, excluding keys with a newer row in the base table."""
        updates_df = latest_per_key(
            self.amendments.read_partitions(), self.keys, [LOAD_ID]
        ).where(~F.col(_DELETED))
        amended_since = self.base.definition.properties.get(_AMENDED_SINCE) or 0
        recent_df = self.base.read_partitions().where(F.col(LOAD_ID) > amended_since)
        max_load_df = recent_df.groupBy(*self.keys).agg(F.max(LOAD_ID).alias("_newest"))
        active_df = join_null_safe(updates_df, max_load_df, self.keys, "left").where(
            f"coalesce(_newest, 0) <= {_BASE_WRITE}"
        )
        return active_df.drop(_DELETED, _BASE_WRITE, LOAD_ID, "_newest")

    def _amend(self, df: DataFrame, deleted: bool) -> None:
        rules = {
            name: f"{_DELETED} OR ({rule})"
            for name, rule in self.base.definition.constraints.items()
        }
        schema = self.base.schema.add(_DELETED, "boolean").add(_BASE_WRITE, "integer")
        self.amendments.declare(schema, constraints=rules)
        metadata_columns = {
            _DELETED: F.lit(deleted),
            _BASE_WRITE: F.lit(self.base.definition.write_no),
        }
        self.amendments.append(df.withColumns(metadata_columns), merge_schema=True)

    def _matching(self, condition: str) -> DataFrame:
        """Return the rows to amend, first flagging the base table so that its load IDs are preserved."""
        definition = self.base.definition
        if not definition.properties.get(_AMENDED_SINCE):
            self.base.set_properties({_AMENDED_SINCE: definition.write_no})
        return self.read().where(condition)
