"""A Parquet table updated with the write-audit-publish pattern.

Overwriting Parquet in place deletes the old data before the new data is committed, and cannot read from
the table being written. Instead, each change is written to a new folder, validated, and then published by
pointing the catalog at it. A failed job leaves the table unchanged, and running queries keep their files.

Each write folder also stores a copy of the catalog entry, used to re-register the table in a session with
an empty catalog or after a failed catalog update. An append-only table uses all of its folders, so its
copy omits the folder list. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import threading
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack, suppress
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tierline.files import STAGING_PREFIX, Location
from tierline.functions.names import column
from tierline.operators.quality import (
    Rules,
    SchemaMismatchError,
    check_constraints,
    enforce_schema,
)
from tierline.tables.definition import (
    TableDefinition,
    Partition,
    register,
    get_registered_write_no,
)
from tierline.tables.partition_text import (
    NULL_FOLDER,
    decode_partition_values,
    get_storage_schema,
    encode_partition_values,
)

# The last partition column of an appendable table. Holds the write number that added the row or, for a bulk
# load, the split number counting down from 0. An update rewrites only the loads it affects.
LOAD_ID = "_load_id"

_WRITE = "_write"
_DEFINITION_FILE = "_table.json"
# Streaming reads ignore folders with this name.
_REWRITTEN_PATH_MARKER = "/_rearranged"
# This character never appears in a partition value.
_SEPARATOR = "\0"


class BatchId(NamedTuple):
    """Identifier of a streaming micro-batch, stable across replays after a failure."""

    stream: str
    number: int


class Table:
    """The catalog table `name`, stored under `folder`. The table may not exist yet."""

    def __init__(self, name: str, folder: Location):
        self.spark = folder.spark
        self.name = name
        self.folder = folder.absolute()
        self._known: TableDefinition | None = None
        self._catalog_lock = threading.Lock()

    def exists(self) -> bool:
        return self._refresh() is not None

    @property
    def definition(self) -> TableDefinition:
        definition = self._refresh()
        if definition is None:
            raise LookupError(f"The table {self.name} has not been written yet.")
        return definition

    @property
    def schema(self) -> StructType:
        """The schema exposed to readers, without the load ID."""
        return _without_load_id(self.definition.schema)

    def is_empty(self) -> bool:
        """Return whether a declared table is empty, using only metadata."""
        return not self.definition.folders

    def has_taken(self, batch: BatchId) -> bool:
        """Return whether `batch` has already been committed."""
        return (
            self.exists()
            and self.definition.properties.get(_get_batch_property_key(batch), -1)
            >= batch.number
        )

    def read(self) -> DataFrame:
        """Return the current rows. Spark resolves partitions at query planning time, not at this call."""
        return self.read_partitions().drop(LOAD_ID)

    def read_partitions(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), including the load ID column."""
        definition = self.definition
        df = self.spark.table(self.name)
        if partitions is not None:
            partition_paths = [
                _SEPARATOR.join(value or NULL_FOLDER for value in part)
                for part in partitions
            ]
            df = df.where(_build_partition_path(definition).isin(partition_paths))
        return decode_partition_values(df, definition.partition_by).select(
            *map(column, definition.schema.names)
        )

    def partitions_of(self, rows: DataFrame) -> dict[Partition, int]:
        """Count `rows` per table partition. The input must include the load ID column."""
        definition = self.definition
        encoded_df = encode_partition_values(
            _with_generated_columns(rows, definition), definition.partition_by
        )
        counts_df = encoded_df.groupBy(_build_partition_path(definition)).count()
        return {
            _parse_partition_values(path.split(_SEPARATOR)): count
            for path, count in counts_df.collect()
        }

    def stream(self) -> DataFrame:
        """Return the appended rows as a streaming DataFrame."""
        definition = self.definition
        if not definition.append_only:
            raise ValueError(
                f"Rows of {self.name} have been rewritten; a stream would deliver them twice."
            )
        schema = StructType([*definition.schema, StructField(_WRITE, IntegerType())])
        reader = self.spark.readStream.schema(
            get_storage_schema(schema, [_WRITE, *definition.partition_by])
        )
        df = decode_partition_values(
            reader.parquet(self.folder.uri), definition.partition_by
        )
        return df.select(*map(column, self.schema.names))

    def declare(
        self,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        generated: Mapping[str, str] | None = None,
        constraints: Rules | None = None,
    ) -> Table:
        """Create an empty, appendable table if it does not exist.

        `generated` maps column names to SQL expressions evaluated on every write. If any row violates
        one of the `constraints`, the entire write is rejected.
        """
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            definition = TableDefinition(
                _to_nullable_schema(schema), list(partition_by), list(sort_by)
            )
            rules = {
                "generated": dict(generated or {}),
                "constraints": dict(constraints or {}),
            }
            self._publish(
                _with_load_partitioning(dataclasses.replace(definition, **rules))
            )
        return self

    def append(
        self,
        rows: DataFrame,
        *,
        batch: BatchId | None = None,
        merge_schema: bool = False,
    ) -> None:
        """Append rows atomically, skipping a `batch` that has already been committed.

        With `merge_schema`, new columns are added to the table and missing columns are filled with nulls.
        """
        if batch is not None and self.has_taken(batch):
            return
        rows = rows.drop(LOAD_ID)
        definition = _with_load_partitioning(self.declare(rows.schema).definition)
        if merge_schema:
            definition, rows = _evolve_schema(definition, rows)
        batch_properties = (
            {_get_batch_property_key(batch): batch.number} if batch else {}
        )
        self._publish(
            dataclasses.replace(
                definition, properties={**definition.properties, **batch_properties}
            ),
            rows,
        )

    def overwrite(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Replace all rows and set `properties` in one commit. The input must match the table schema."""
        definition = self.definition
        properties = {**definition.properties, **(properties or {})}
        empty_definition = dataclasses.replace(
            definition, folders={}, properties=properties, append_only=False
        )
        self._publish(empty_definition, rows.drop(LOAD_ID))

    def rewrite_partitions(
        self, partitions: Collection[Partition], rows: DataFrame
    ) -> None:
        """Replace `partitions` with `rows`, preserving load IDs. Rows with a null load ID form a new load."""
        definition = self.definition
        retained = {
            part: folder
            for part, folder in definition.folders.items()
            if part not in partitions
        }
        append_only = definition.append_only and not partitions
        self._publish(
            dataclasses.replace(definition, folders=retained, append_only=append_only),
            rows,
        )

    def rearrange(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Rewrite `partitions` with the same `rows` in a new file layout. Streams still read the original files."""
        definition = self.definition
        retained = {
            part: folder
            for part, folder in definition.folders.items()
            if part not in partitions
        }
        sort_by = list(sort_by or definition.sort_by)
        self._publish(
            _with_load_partitioning(
                dataclasses.replace(definition, folders=retained, sort_by=sort_by)
            ),
            rows,
            _REWRITTEN_PATH_MARKER,
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> Table:
        """Create the table from a query, or replace its data and schema. The query may read from the table."""
        write_no = self.definition.write_no if self.exists() else 0
        rows = rows.drop(LOAD_ID)
        definition = TableDefinition(
            _to_nullable_schema(rows.schema),
            list(partition_by),
            list(sort_by),
            properties=properties or {},
        )
        self._publish(
            dataclasses.replace(definition, append_only=False, write_no=write_no), rows
        )
        return self

    def open_for_loads(self) -> None:
        """Add the load ID partition column to a table created from a query, without rewriting any files."""
        if LOAD_ID not in self.definition.partition_by:
            self._publish(_with_load_partitioning(self.definition))

    def set_properties(self, properties: Mapping[str, Any]) -> None:
        """Set table properties without changing the data."""
        definition = _with_load_partitioning(self.definition)
        self._publish(
            dataclasses.replace(
                definition, properties={**definition.properties, **properties}
            )
        )

    def clone_to(self, target: Table, *, deep: bool) -> Table:
        """Clone this table to the new table `target`. Later changes to either do not affect the other.

        A shallow clone shares the current data files, which is safe because they are immutable. A deep
        clone copies the data.
        """
        definition = dataclasses.replace(self.definition, append_only=False)
        if target.exists():
            raise ValueError(f"The table {target.name} exists already.")
        if deep:
            target._publish(
                dataclasses.replace(definition, folders={}), self.writable(self.read())
            )
        else:
            target._publish(definition)
        return target

    def writable(self, rows: DataFrame) -> DataFrame:
        """Drop the generated columns, which writers must not supply."""
        return rows.drop(*self.definition.generated)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders, including staging folders. Clones, jobs or streams may still need them."""
        definition = self.definition
        partition_glob = "/*=*" * len(definition.partition_by)
        folders = self.folder.glob(f"{_WRITE}=*{partition_glob}") + self.folder.glob(
            f"{_WRITE}=*{_REWRITTEN_PATH_MARKER}{partition_glob}"
        )
        in_use = {
            *definition.folders.values(),
            self._write_folder(definition.write_no).uri,
        }
        return [
            folder.uri
            for folder in folders + self.folder.glob(f"{STAGING_PREFIX}*")
            if folder.uri not in in_use
        ]

    def _write_folder(self, write_no: int) -> Location:
        return self.folder / f"{_WRITE}={write_no:09d}"

    def _refresh(self) -> TableDefinition | None:
        """Sync the catalog with the latest published definition and return that definition."""
        with self._catalog_lock:
            if not self._is_current() and (
                latest_folder := self.folder.last(f"{_WRITE}=*")
            ):
                definition = self._read_definition(latest_folder)
                if (
                    get_registered_write_no(self.spark, self.name, self.folder.uri)
                    == definition.write_no
                ):
                    self.spark.catalog.refreshTable(self.name)
                    self._known = definition
                else:
                    self._register(None, definition)
            return self._known

    def _read_definition(self, write_folder: Location) -> TableDefinition:
        definition = TableDefinition.from_json(
            (write_folder / _DEFINITION_FILE).read_text()
        )
        if not _uses_all_folders(definition):
            return definition
        depth = len(definition.partition_by)
        next_write_uri = self._write_folder(definition.write_no + 1).uri
        leaf_uris = [
            leaf.uri
            for leaf in self.folder.glob(f"{_WRITE}=*" + "/*=*" * depth)
            if leaf.uri < next_write_uri
        ]
        return dataclasses.replace(
            definition,
            folders={_parse_partition_uri(uri, depth): uri for uri in leaf_uris},
        )

    def _is_current(self) -> bool:
        # Two existence checks have a constant cost, whereas a directory listing grows with the number of writes.
        if self._known is None:
            return False
        write_no = self._known.write_no
        return (
            self._write_folder(write_no).exists()
            and not self._write_folder(write_no + 1).exists()
        )

    def _register(
        self, old_definition: TableDefinition | None, new_definition: TableDefinition
    ) -> None:
        # Invalidate the cached definition first so that a retry after a partial failure does not use stale state.
        self._known = None
        register(self.spark, self.name, self.folder.uri, old_definition, new_definition)
        self._known = new_definition

    def _publish(
        self,
        definition: TableDefinition,
        rows: DataFrame | None = None,
        subfolder: str = "",
    ) -> None:
        if self._known is None:
            get_registered_write_no(self.spark, self.name, self.folder.uri)
        definition = dataclasses.replace(definition, write_no=definition.write_no + 1)
        old_definition = self._known
        target = self._write_folder(definition.write_no)
        with ExitStack() as stack:
            with target.staged() as staging:
                if rows is not None:
                    written_paths = _write_partitions(
                        rows, definition, Location(self.spark, staging.uri + subfolder)
                    )
                    if written_paths.keys() & definition.folders.keys():
                        raise ValueError(
                            f"The rows would displace partitions of {self.name} that are to be kept."
                        )
                    folders = {
                        part: target.uri + subfolder + path
                        for part, path in written_paths.items()
                    }
                    definition = dataclasses.replace(
                        definition, folders={**definition.folders, **folders}
                    )
                manifest = {} if _uses_all_folders(definition) else definition.folders
                (staging / _DEFINITION_FILE).write_text(
                    dataclasses.replace(definition, folders=manifest).to_json()
                )
                # Lock first: a reader that saw the new folder before registration would try to repair the catalog.
                stack.enter_context(self._catalog_lock)
            try:
                self._register(old_definition, definition)
            except Exception:
                # Keep an append, since a stream may already have read it. Roll back any other write.
                if old_definition is not None and (
                    subfolder or not definition.append_only
                ):
                    with suppress(Exception):
                        self._register(None, old_definition)
                    target.discard()
                raise


def _with_load_partitioning(definition: TableDefinition) -> TableDefinition:
    """Return `definition` partitioned by load ID. Existing files of a table created from a query become load 0."""
    if LOAD_ID in definition.partition_by:
        return definition
    return dataclasses.replace(
        definition,
        schema=_to_nullable_schema(
            [*definition.schema, StructField(LOAD_ID, IntegerType())]
        ),
        partition_by=[*definition.partition_by, LOAD_ID],
        folders={(*part, "0"): folder for part, folder in definition.folders.items()},
    )


def _prepare_rows(rows: DataFrame, definition: TableDefinition) -> DataFrame:
    """Populate the load ID and generated columns, then enforce the table schema."""
    supplied_generated = set(rows.columns) & set(definition.generated)
    if supplied_generated:
        raise SchemaMismatchError(
            f"The generated columns {sorted(supplied_generated)} cannot be written to."
        )
    if LOAD_ID in definition.partition_by:
        existing_load_id = F.col(LOAD_ID) if LOAD_ID in rows.columns else F.lit(None)
        rows = rows.withColumn(
            LOAD_ID, F.coalesce(existing_load_id, F.lit(definition.write_no))
        )
    return enforce_schema(_with_generated_columns(rows, definition), definition.schema)


def _with_generated_columns(rows: DataFrame, definition: TableDefinition) -> DataFrame:
    """Add any generated columns missing from `rows`."""
    for name, sql in definition.generated.items():
        if name not in rows.columns:
            rows = rows.withColumn(
                name, F.expr(sql).cast(definition.schema[name].dataType)
            )
    return rows


def _write_partitions(
    rows: DataFrame, definition: TableDefinition, folder: Location
) -> dict[Partition, str]:
    """Write `rows`, check constraints, and return each partition's path relative to `folder`."""
    output_df = encode_partition_values(
        _prepare_rows(rows, definition), definition.partition_by
    )
    rebalance_columns = [
        name
        for name in definition.partition_by
        if name != LOAD_ID or name in rows.columns
    ]
    if rebalance_columns:
        # Rebalance so that small partitions produce one file each and skewed ones are split across tasks.
        output_df = output_df.hint("rebalance", *rebalance_columns)
    if definition.sort_by:
        output_df = output_df.sortWithinPartitions(
            *definition.partition_by, *definition.sort_by
        )
    output_df.write.partitionBy(*definition.partition_by).parquet(folder.uri)
    if definition.constraints:
        written_df = folder.spark.read.schema(output_df.schema).parquet(folder.uri)
        check_constraints(
            decode_partition_values(written_df, definition.partition_by),
            definition.constraints,
        )
    if not definition.partition_by:
        return {(): ""}
    depth = len(definition.partition_by)
    leaf_uris = [leaf.uri for leaf in folder.glob("/".join(["*=*"] * depth))]
    return {
        _parse_partition_uri(uri, depth): uri.removeprefix(folder.uri)
        for uri in leaf_uris
    }


def _uses_all_folders(definition: TableDefinition) -> bool:
    return definition.append_only and not any(
        _REWRITTEN_PATH_MARKER in folder for folder in definition.folders.values()
    )


def _parse_partition_uri(uri: str, depth: int) -> Partition:
    return _parse_partition_values(
        [unquote(segment.partition("=")[2]) for segment in uri.split("/")[-depth:]]
    )


def _evolve_schema(
    definition: TableDefinition, rows: DataFrame
) -> tuple[TableDefinition, DataFrame]:
    current_schema = _without_load_id(definition.schema)
    new_fields = [
        field for field in rows.schema if field.name not in current_schema.names
    ]
    provided = {*rows.columns, *definition.generated}
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in current_schema
        if field.name not in provided
    }
    schema = _to_nullable_schema(
        [*current_schema, *new_fields, definition.schema[LOAD_ID]]
    )
    return dataclasses.replace(definition, schema=schema), (
        rows.withColumns(missing) if missing else rows
    )


def _to_nullable_schema(fields: Sequence[StructField]) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()


def _without_load_id(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != LOAD_ID])


def _build_partition_path(definition: TableDefinition) -> Column:
    values = [
        F.coalesce(column(name).cast("string"), F.lit(NULL_FOLDER))
        for name in definition.partition_by
    ]
    return F.concat_ws(_SEPARATOR, *values)


def _parse_partition_values(values: Sequence[str]) -> Partition:
    return tuple(None if value == NULL_FOLDER else value for value in values)


def _get_batch_property_key(batch: BatchId) -> str:
    return f"last_batch.{batch.stream}"
