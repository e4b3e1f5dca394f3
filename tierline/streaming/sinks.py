"""Streaming table sinks. Each has its own checkpoint and is idempotent when a batch is replayed."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tierline.operators.changes import ChangeFeed
from tierline.operators.sharding import SHARD_COLUMN, shard_by_range
from tierline.session import cached, releasing_intermediates
from tierline.streaming.runs import StreamRun
from tierline.streaming.triggers import Trigger, available_now
from tierline.tables.history import HistoryTable
from tierline.tables.partition_text import publish_decoded_view
from tierline.tables.sink_table import SinkTable
from tierline.tables.table import BatchId, Table
from tierline.tables.upsert import (
    Reducer,
    SplitStrategy,
    backfill,
    split_by_key,
    lookup,
    replace_by_keys,
    upsert,
)
from tierline.tables.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, BatchId], None]

# How long the first batch waits for the query ID, which is only available once the query has started.
_START_TIMEOUT_SECONDS = 120


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint does not match its tables, so running it would duplicate or skip rows."""


@dataclass(frozen=True)
class Sinks:
    """Starts streaming queries that write to `warehouse` and run on `trigger`."""

    warehouse: Warehouse
    trigger: Trigger = available_now

    def append(
        self, stream_df: DataFrame, table: SinkTable, stream_name: str | None = None
    ) -> StreamRun:
        """Append each row exactly once."""
        writer = table.writer(stream_df).queryName(stream_name or table.name)
        return StreamRun(self._start(writer, table.folder.name, table), self.warehouse)

    def each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        handler: BatchHandler,
        mode: str = "append",
    ) -> StreamRun:
        """Call `handler` for each micro-batch. It must be idempotent, and cache the batch if it reads it twice."""
        stream_id, errors = Future(), []

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            try:
                with releasing_intermediates():
                    handler(
                        batch_df,
                        BatchId(stream_id.result(_START_TIMEOUT_SECONDS), batch_number),
                    )
            except Exception as error:
                errors.append(error)
                raise

        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .queryName(self.warehouse.qualified(name))
        )
        query = self._start(writer, name)
        stream_id.set_result(query.id)
        return StreamRun(query, self.warehouse, errors)

    def append_batches(self, stream_df: DataFrame, table: Table) -> StreamRun:
        """Append each row exactly once to a `Table`, which checks its constraints on every batch."""

        def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            if table.has_taken(batch_id):
                # A replayed batch must still be computed, or upstream stateful operators would miss its rows.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(batch_df, batch=batch_id)

        return self.each_batch(
            stream_df, table.declare(stream_df.schema).folder.name, append_batch
        )

    def upsert(
        self,
        stream_df: DataFrame,
        table: Table,
        keys: Sequence[str],
        reducer: Reducer,
        split: SplitStrategy | None = None,
    ) -> StreamRun:
        """Upsert one row per key, chosen by `reducer`. The table holds the state, so late rows are still merged."""
        return self.each_batch(
            stream_df,
            table.folder.name,
            lambda df, _: upsert(table, df, keys, reducer, split),
        )

    def derived(
        self,
        stream_df: DataFrame,
        table: Table,
        *,
        store: BatchHandler,
        build: Callable[[], DataFrame],
        update: Callable[[DataFrame], None],
        split: SplitStrategy | None = None,
    ) -> StreamRun:
        """Incrementally maintain `table` from upstream tables, to which `store` first writes each batch.

        If `table` is empty, it is backfilled from `build`. Otherwise, `update` recomputes the rows affected by
        the batch. Both read the stored data, so a replay recovers from a failure between the two steps.
        """

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            if table.is_empty():
                store(batch_df, batch_id)
                backfill(table, build(), split)
            else:
                with cached(batch_df):
                    store(batch_df, batch_id)
                    update(batch_df)

        return self.each_batch(stream_df, table.folder.name, process_batch)

    def current(self, stream_df: DataFrame, name: str, feed: ChangeFeed) -> StreamRun:
        """Apply inserts, updates and deletes to the current-state (SCD Type 1) table `name`.

        `<name>_last_changes` also retains tombstones, so an out-of-order update cannot restore a deleted key.
        """
        table = self.warehouse.table(name).declare(
            feed.survivors(stream_df).schema, sort_by=feed.keys
        )
        last_changes = self.warehouse.table(f"{name}_last_changes").declare(
            stream_df.schema, sort_by=feed.keys
        )

        def update_current_rows(batch_df: DataFrame) -> None:
            replace_by_keys(
                table,
                feed.survivors(lookup(last_changes, batch_df, feed.keys)),
                batch_df,
                feed.keys,
            )

        return self.derived(
            stream_df,
            table,
            store=lambda df, _: upsert(
                last_changes, df, feed.keys, feed.last_changes, split_by_key(feed.keys)
            ),
            build=lambda: feed.survivors(last_changes.read()),
            update=update_current_rows,
            split=split_by_key(feed.keys),
        )

    def history(self, stream_df: DataFrame, name: str, feed: ChangeFeed) -> StreamRun:
        """Maintain all versions of each key (SCD Type 2) in the `HistoryTable` `name`."""
        return self.each_batch(
            stream_df,
            name,
            HistoryTable.declared(self.warehouse, name, stream_df, feed).apply,
        )

    def changed_rows(
        self, aggregated_df: DataFrame, name: str, keys: Sequence[str]
    ) -> StreamRun:
        """Run a streaming aggregation in update mode: each batch emits and upserts only the keys it changed."""
        table = self.warehouse.table(name).declare(aggregated_df.schema, sort_by=keys)

        def upsert_batch(batch_df: DataFrame, _: BatchId) -> None:
            with cached(batch_df):
                replace_by_keys(table, batch_df, batch_df, keys, split_by_key(keys))

        return self.each_batch(aggregated_df, name, upsert_batch, "update")

    def whole_result(self, aggregated_df: DataFrame, name: str) -> StreamRun:
        """Run a streaming aggregation in complete mode: each batch overwrites the whole table."""
        table = self.warehouse.table(name).declare(aggregated_df.schema)
        return self.each_batch(
            aggregated_df, name, lambda df, _: table.overwrite(df), "complete"
        )

    def clustered(
        self, stream_df: DataFrame, name: str, columns: Sequence[str], num_shards: int
    ) -> StreamRun:
        """Append each batch as new range shards, sorted by `columns`. Existing files are never rewritten.

        Shard boundaries are derived from each batch's values, which enables data skipping without static
        partitions that could become skewed or too small.
        """
        schema = StructType(
            [*stream_df.schema, StructField(SHARD_COLUMN, IntegerType())]
        )
        table = self.warehouse.table(name).declare(
            schema, partition_by=[SHARD_COLUMN], sort_by=columns
        )

        def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            with cached(batch_df):
                table.append(
                    shard_by_range(batch_df, columns, num_shards), batch=batch_id
                )

        return self.each_batch(stream_df, name, append_batch)

    def _start(
        self, writer: DataStreamWriter, name: str, sink_table: SinkTable | None = None
    ) -> StreamingQuery:
        """Start the query after validating that its tables were written with the same checkpoint."""
        checkpoint = self.warehouse.checkpoints / name
        stream_id_file = self.warehouse.root / "stream_ids" / name
        if stream_id_file.exists():
            metadata_file = checkpoint / "metadata"
            if (
                not metadata_file.exists()
                or stream_id_file.read_text() not in metadata_file.read_text()
            ):
                raise CheckpointMismatch(
                    f"{name} was written with another checkpoint than {checkpoint.uri}."
                )
        elif checkpoint.last("commits/[0-9]*"):
            raise CheckpointMismatch(
                f"The checkpoint {checkpoint.uri} belongs to other tables."
            )
        writer = self.trigger(writer.option("checkpointLocation", checkpoint.uri))
        query = writer.toTable(sink_table.name) if sink_table else writer.start()
        try:
            if not stream_id_file.exists():
                with stream_id_file.staged() as staging_file:
                    staging_file.write_text(query.id)
            if sink_table:
                publish_decoded_view(
                    self.warehouse.spark,
                    sink_table.name,
                    sink_table.schema,
                    sink_table.partition_by,
                )
        except Exception:
            query.stop()
            raise
        return query
