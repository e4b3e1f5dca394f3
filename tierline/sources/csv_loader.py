"""Incrementally ingest CSV files into a bronze table, processing each file exactly once."""

import hashlib
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tierline.functions.times import to_utc_ntz
from tierline.session import batched_listing, materialize
from tierline.sources.csv_files import read_lines
from tierline.sources.csv_schema import CsvSchema, SchemaStore
from tierline.sources.csv_types import RESCUED_DATA, infer_types, cast_records
from tierline.sources.listing import SOURCE_FILE, list_files, stream_files
from tierline.streaming.runs import StreamRun
from tierline.streaming.sinks import Sinks
from tierline.streaming.triggers import Trigger, available_now
from tierline.tables.table import BatchId, Table
from tierline.tables.warehouse import Warehouse

# Exceeding this many new columns at once indicates that the files have no header row.
MAX_NEW_COLUMNS = 10_000

# Builds the audit columns added to every record, as expressions over `source_file` and `modified_at`.
AuditColumnsFactory = Callable[[], Mapping[str, Column]]


def stamp_modified_time() -> dict[str, Column]:
    """Use the file modification time as `load_time`, so newer files take precedence regardless of batching."""
    return {"load_time": to_utc_ntz(F.col("modified_at"))}


def stamp_clock() -> dict[str, Column]:
    """Use the batch processing time as `load_time`."""
    return {"load_time": to_utc_ntz(F.current_timestamp())}


def schema_store(warehouse: Warehouse, name: str) -> SchemaStore:
    """Return the schema store used by the loader of table `name`."""
    is_safe = re.fullmatch(r"[a-z][a-z0-9_]{0,127}", name)
    return SchemaStore(
        warehouse.root
        / "schemas"
        / (name if is_safe else hashlib.sha256(name.encode()).hexdigest())
    )


def store_folder_schemas(
    warehouse: Warehouse, lines: DataFrame, hints: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Infer a schema for each `folder` in `lines`, apply that folder's schema hints and persist the result.

    A loader whose table is named after the folder uses this as its initial schema. Returns each column's
    `value_count`, `inferred_type` and `final_type`.
    """
    final_type = F.col("inferred_type")
    for folder, folder_hints in hints.items():
        for header, type_name in folder_hints.items():
            is_hinted = (F.col("folder") == folder) & (F.col("column_name") == header)
            final_type = F.when(is_hinted, type_name).otherwise(final_type)
    column_types = materialize(
        infer_types(lines, by=["folder"]).withColumn("final_type", final_type)
    )
    ordered_columns = F.sort_array(
        F.collect_list(F.struct("position", "column_name", "final_type"))
    )
    for folder, columns in (
        column_types.groupBy("folder").agg(ordered_columns).collect()
    ):
        schema_store(warehouse, folder).widen(
            {name: type_name for _, name, type_name in columns}, "inferred"
        )
    return column_types.drop("position")


class NewColumnsError(RuntimeError):
    """Raised when files contain new columns. The stored schema is already updated, so a rerun will load them."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(
            f"The load stopped at the new columns {list(columns)}. Run it again to add them."
        )
        self.columns = list(columns)


@dataclass(frozen=True)
class CsvLoader:
    """Streams the CSV files under `folder` into the bronze table `table`.

    The schema is inferred from all pending files and persisted; later values with a type mismatch are
    rescued. `columns` declares columns up front, even if no file has them yet, and `hints` overrides the inferred
    type of a column when it appears. New columns in later files evolve the schema, with inferred types or as
    strings if `type_new_columns` is False. With `stop_on_new_columns`, they fail the load once instead.
    `log_files` records each file's header in the table `<table>_files`.

    Batches are sized by `files_per_batch` if set, otherwise `bytes_per_batch`. Neither affects the schema or the rows.
    """

    folder: str
    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    hints: Mapping[str, str] = field(default_factory=dict)
    type_new_columns: bool = True
    stop_on_new_columns: bool = False
    log_files: bool = False
    stamps: AuditColumnsFactory = stamp_modified_time
    bytes_per_batch: int = 64 * 2**30
    files_per_batch: int | None = None
    _streams: dict[SparkSession, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def load(self, warehouse: Warehouse, trigger: Trigger = available_now) -> Table:
        """Load all pending files, stop the stream and return the table."""
        with batched_listing(warehouse.spark):
            self.start(Sinks(warehouse, trigger)).finish()
        return warehouse.table(self.table)

    def start(self, sinks: Sinks) -> StreamRun:
        """Start the stream. The run's `input_rows` counts files, not records."""
        warehouse = sinks.warehouse
        files = self._stream(warehouse.spark)
        metadata_schema = files.select(*self._file_columns()).schema
        names = CsvSchema(self.columns).column_names(taken=metadata_schema.names)
        data_fields = [
            StructField(names[header], DataType.fromDDL(self.columns[header]))
            for header in names
        ]
        warehouse.table(self.table).declare(
            StructType([*data_fields, *metadata_schema]).add(RESCUED_DATA, "string")
        )
        if self.log_files:
            warehouse.table(f"{self.table}_files").declare(
                f"{metadata_schema.toDDL()}, header array<string>"
            )
        return sinks.each_batch(files, self.table, partial(self._load, warehouse))

    def column_names(self, warehouse: Warehouse) -> dict[str, str]:
        """Map each CSV header to its column name in the bronze table."""
        schema = schema_store(warehouse, self.table).latest() or CsvSchema(self.columns)
        return schema.column_names(taken=[SOURCE_FILE, *self.stamps()])

    def _stream(self, spark: SparkSession) -> DataFrame:
        """Return the file stream, reused across restarts because defining one makes Spark list the whole folder."""
        if spark not in self._streams:
            file_limit = {"maxFilesPerTrigger": self.files_per_batch}
            rate_limit = (
                file_limit
                if self.files_per_batch
                else {"maxBytesPerTrigger": self.bytes_per_batch}
            )
            self._streams[spark] = stream_files(spark, self.folder, **rate_limit)
        return self._streams[spark]

    def _file_columns(self) -> list[Column]:
        return [
            F.col(SOURCE_FILE),
            *(expr.alias(name) for name, expr in self.stamps().items()),
        ]

    def _load(self, warehouse: Warehouse, batch: DataFrame, batch_id: BatchId) -> None:
        if not (files := _collect_file_listing(batch)):
            return
        lines = read_lines(warehouse.spark, files, self._file_columns())
        schema = self._schema(schema_store(warehouse, self.table), files, lines)
        if self.log_files:
            headers = lines.where("NOT is_record").drop("is_record", "fields")
            warehouse.table(f"{self.table}_files").append(headers, batch=batch_id)
        warehouse.table(self.table).append(
            cast_records(lines, schema, SOURCE_FILE), batch=batch_id, merge_schema=True
        )

    def _schema(
        self, store: SchemaStore, files: Sequence[Row], lines: DataFrame
    ) -> CsvSchema:
        stored_schema = store.latest()
        known_columns = self.columns if stored_schema is None else stored_schema.types
        new_columns = (
            None if stored_schema is None else self._new_columns(lines, known_columns)
        )
        if stored_schema is not None and not new_columns:
            return stored_schema

        # Files are processed oldest first, so pending files are no older than any file in this batch.
        since = F.timestamp_micros(F.lit(min(file.modified_at for file in files)))
        backlog = _collect_file_listing(
            list_files(lines.sparkSession, self.folder).where(
                F.col("modified_at") >= since
            )
        )
        if set(backlog) != set(files):
            new_columns = self._new_columns(
                read_lines(lines.sparkSession, backlog), known_columns
            )
        elif new_columns is None:
            new_columns = self._new_columns(lines, known_columns)
        resolved_types = {
            header: self.hints.get(header, inferred)
            for header, inferred in new_columns.items()
        }
        if stored_schema is None:
            return store.widen({**self.columns, **resolved_types}, "first load")
        added_columns = (
            resolved_types
            if self.type_new_columns
            else dict.fromkeys(new_columns, "string")
        )
        if self.stop_on_new_columns:
            store.widen(added_columns, "new columns stopped the load")
            raise NewColumnsError(list(new_columns))
        return store.widen(added_columns, "new columns")

    def _new_columns(self, lines: DataFrame, known: Collection[str]) -> dict[str, str]:
        """Infer the type of each header not in `known`. Only files with a new header are split into fields."""
        has_new_header = F.size(F.array_except("header", F.lit(["", *known]))) > 0
        column_types = infer_types(lines.where(has_new_header), known=known).orderBy(
            "position", "column_name"
        )
        new_columns = {
            row.column_name: row.inferred_type
            for row in column_types.take(MAX_NEW_COLUMNS + 1)
        }
        if len(new_columns) > MAX_NEW_COLUMNS:
            raise ValueError(
                f"{self.folder} has over {MAX_NEW_COLUMNS} new columns. Do its files have headers?"
            )
        return new_columns


def _collect_file_listing(listing: DataFrame) -> list[Row]:
    """Collect a file listing with `modified_at` in epoch microseconds to avoid time zone conversion."""
    # Spark plans enough tasks to read the file contents, but only metadata is needed here.
    listing = listing.coalesce(listing.sparkSession.sparkContext.defaultParallelism)
    return listing.withColumn("modified_at", F.unix_micros("modified_at")).collect()
