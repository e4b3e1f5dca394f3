"""Time travel over a change log: an ordinary table with one row per key and version."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.dedup import latest_per_key
from tierline.operators.windows import SlicedWindow, Total

VERSION = "version_no"
CHANGED_AT = "changed_at"
OP = "op"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeLog:
    """A log whose rows hold `keys`, `version_no`, `changed_at`, `op` and the full record after the change."""

    rows: DataFrame
    keys: Sequence[str]

    @property
    def values(self) -> list[str]:
        """The value columns, excluding keys and change metadata."""
        return [
            name
            for name in self.rows.columns
            if name not in (*self.keys, VERSION, CHANGED_AT, OP)
        ]

    def state(
        self, version: int | None = None, time: datetime | None = None
    ) -> DataFrame:
        """Return the snapshot as of a version or UTC time, both inclusive. Defaults to the latest snapshot."""
        changes_df = self.rows
        if version is not None:
            changes_df = changes_df.where(F.col(VERSION) <= version)
        if time is not None:
            changes_df = changes_df.where(_changed_at_or_before(time))
        return self._live(changes_df).select(*self.keys, *self.values, VERSION)

    def history(self) -> DataFrame:
        """Return each version's commit time, row counts per operation and resulting table row count."""
        flagged_df = self.rows.select(
            *self.keys,
            VERSION,
            CHANGED_AT,
            OP,
            _is_not_deleted().cast("long").alias("live"),
        )
        changes_df = SlicedWindow.sampled(flagged_df, self.keys, [VERSION]).neighbours(
            flagged_df, ["live"]
        )
        versions_df = changes_df.groupBy(VERSION).agg(
            F.max(CHANGED_AT).alias("committed_at"),
            *(
                F.count_if(F.col(OP) == op).alias(f"{op}s")
                for op in (INSERT, UPDATE, DELETE)
            ),
            F.expr("sum(live - coalesce(previous.live, 0))").alias("growth"),
        )
        version_window = SlicedWindow.sampled(flagged_df, [], [VERSION])
        return version_window.totals(
            versions_df, {"live_rows": Total.sum(F.col("growth"))}
        ).drop("growth")

    def changes_back_to(self, version: int) -> DataFrame:
        """Return the changes (keys, `op` and values) needed to roll back the latest snapshot to `version`."""
        state = F.when(_is_not_deleted(), F.struct(*self.values))
        comparison_df = self.rows.groupBy(*self.keys).agg(
            F.max_by(state, F.when(F.col(VERSION) <= version, F.col(VERSION))).alias(
                "_wanted"
            ),
            F.max_by(state, VERSION).alias("_latest"),
        )
        op = (
            F.when(F.isnull("_latest"), INSERT)
            .when(F.isnull("_wanted"), DELETE)
            .otherwise(UPDATE)
        )
        return comparison_df.where("NOT (_wanted <=> _latest)").select(
            *self.keys, op.alias(OP), "_wanted.*"
        )

    def pruned(self, cutoff: datetime) -> DataFrame:
        """Compact the log to the rows needed to reconstruct every snapshot from `cutoff` onwards."""
        is_compactable = _changed_at_or_before(cutoff)
        return self._live(self.rows.where(is_compactable)).unionByName(
            self.rows.where(~is_compactable)
        )

    def last_version(self, time: datetime | None = None) -> int | None:
        """Return the latest version, optionally limited to changes at or before `time`."""
        changes_df = (
            self.rows if time is None else self.rows.where(_changed_at_or_before(time))
        )
        return changes_df.agg(F.max(VERSION)).first()[0]

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self.keys, [VERSION]).where(_is_not_deleted())


def _is_not_deleted() -> Column:
    return ~F.col(OP).eqNullSafe(DELETE)


def _changed_at_or_before(time: datetime) -> Column:
    return F.col(CHANGED_AT) <= F.lit(time.isoformat()).cast("timestamp_ntz")
