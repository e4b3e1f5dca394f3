"""An incrementally maintained SCD Type 2 table that stores all versions of each key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierline.operators.changes import ChangeFeed
from tierline.session import cached
from tierline.tables.table import BatchId, Table
from tierline.tables.upsert import backfill, split_by_key, lookup, replace_by_keys
from tierline.tables.warehouse import Warehouse


@dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 `versions` table and the change `log` it is derived from.

    The log is needed because a late-arriving change can turn a previously redundant change into a version. Closed
    and current versions are stored in separate partitions, and only late-arriving changes rewrite closed versions.
    """

    versions: Table
    log: Table
    feed: ChangeFeed

    @classmethod
    def declared(
        cls, warehouse: Warehouse, name: str, changes_df: DataFrame, feed: ChangeFeed
    ) -> HistoryTable:
        """Get or create the tables `name` and `<name>_changes`, deriving their schemas from `changes_df`."""
        schema = feed.empty_history(changes_df).schema
        versions = warehouse.table(name).declare(
            schema, partition_by=["is_current"], sort_by=feed.keys
        )
        return cls(
            versions,
            warehouse.table(f"{name}_changes").declare(
                changes_df.schema, sort_by=feed.keys
            ),
            feed,
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch to the change log and recompute the versions of its keys. Idempotent on replay."""
        keys = self.feed.keys
        if self.versions.is_empty():
            self.log.append(batch_df, batch=batch_id)
            backfill(
                self.versions, self.feed.history(self.log.read()), split_by_key(keys)
            )
            return
        with cached(batch_df):
            self.log.append(batch_df, batch=batch_id)
            with cached(lookup(self.log, batch_df, keys)) as changes_df:
                replace_by_keys(
                    self.versions, self.feed.history(changes_df), batch_df, keys
                )
