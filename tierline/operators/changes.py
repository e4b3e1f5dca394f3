"""Build SCD type 1 (current state) and type 2 (history) tables from a change data capture (CDC) feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.dedup import latest_per_key
from tierline.operators.windows import SlicedWindow
from tierline.session import materialize


@dataclass(frozen=True)
class ChangeFeed:
    """Specification of a CDC feed in which each row contains the full new state of its key.

    Changes are applied in `sequence` order. Ties are resolved by the greatest `tie_breakers`, then
    by the greatest `values`, so results never depend on arrival order. A row that satisfies the
    SQL condition `delete_when` deletes its key.
    """

    keys: Sequence[str]
    values: Sequence[str]
    sequence: str
    tie_breakers: Sequence[str] = ()
    delete_when: str = "false"

    @property
    def is_delete(self) -> Column:
        return F.expr(self.delete_when).eqNullSafe(True)

    @property
    def order(self) -> list[str]:
        """The columns used to order changes within a key."""
        return list(dict.fromkeys([self.sequence, *self.tie_breakers, *self.values]))

    def last_changes(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, keeping tombstones so a late update cannot restore a deleted key."""
        return latest_per_key(changes, self.keys, self.order)

    def survivors(self, latest_changes: DataFrame) -> DataFrame:
        """Drop tombstones from the latest changes and return the key, value and sequence columns."""
        return latest_changes.where(~self.is_delete).select(
            *self.keys, *self.values, self.sequence
        )

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the current rows after applying all changes (SCD type 1)."""
        return self.survivors(self.last_changes(changes))

    def history(self, changes: DataFrame) -> DataFrame:
        """Return one row per version of each key, valid over [`valid_from`, `valid_to`) (SCD type 2).

        A change that leaves the values the same creates no new version. A delete closes the current version.
        """
        window = SlicedWindow.sampled(changes, self.keys, [self.sequence])
        states = latest_per_key(
            changes, [*self.keys, self.sequence], self.order
        ).select(
            *self.keys,
            self.sequence,
            F.when(~self.is_delete, F.struct(*self.values)).alias("_state")
        )
        changed = (
            window.neighbours(states, ["_state"])
            .where("NOT (_state <=> previous._state)")
            .select(*states.columns)
        )
        # Materialize when there are hot keys, because the window then reads its input twice.
        versions = window.neighbours(
            materialize(changed) if window.hot_hashes else changed, [self.sequence]
        )
        return versions.where("_state IS NOT NULL").select(
            *self.keys, "_state.*", *self._validity(F.col("next")[self.sequence])
        )

    def empty_history(self, changes: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the schema of `history`. Reads no data and supports streaming input."""
        return changes.where("false").select(
            *self.keys, *self.values, *self._validity(F.col(self.sequence))
        )

    def _validity(self, valid_to: Column) -> list[Column]:
        return [
            F.col(self.sequence).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        ]
