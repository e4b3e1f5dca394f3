"""Table definitions and the DDL that syncs them to the Spark catalog."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tierline.functions.names import identifier, text_literal
from tierline.session import run_concurrently
from tierline.tables.partition_text import publish_decoded_view, get_storage_schema

Partition = tuple[str | None, ...]

_LAST_WRITE_PROPERTY = "tierline.last_write"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, layout, constraints and partition locations.

    An unpartitioned table has the single partition `()`.
    """

    schema: StructType
    partition_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    generated: Mapping[str, str] = field(default_factory=dict)
    constraints: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    folders: Mapping[Partition, str] = field(default_factory=dict)
    append_only: bool = True
    write_no: int = 0

    def to_json(self) -> str:
        return json.dumps(
            vars(self)
            | {"schema": self.schema.jsonValue(), "folders": list(self.folders.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        values = json.loads(text)
        folders = {tuple(partition): folder for partition, folder in values["folders"]}
        return cls(
            **values
            | {"schema": StructType.fromJson(values["schema"]), "folders": folders}
        )

    def extends(self, previous: TableDefinition) -> bool:
        """Return whether this definition preserves the partitioning and all the columns of `previous`."""
        shared_columns = [
            column for column in self.schema if column.name in previous.schema.names
        ]
        return (
            self.partition_by == previous.partition_by
            and shared_columns == previous.schema.fields
        )


def _build_write_marker(table_folder: str, write_no: int) -> str:
    # Hash the folder path because Spark redacts property values that contain words like "url".
    return f"{hashlib.sha256(table_folder.encode()).hexdigest()[:16]}:{write_no}"


def get_registered_write_no(
    spark: SparkSession, name: str, table_folder: str
) -> int | None:
    """Return the write number registered in the catalog, or None if the table `name` does not exist.

    Raises ValueError if the name belongs to a table stored elsewhere, to avoid replacing it by accident.
    """
    if not spark.catalog.tableExists(name):
        return None
    marker = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _LAST_WRITE_PROPERTY, ":0"
    )
    write_no = int(marker.partition(":")[2])
    if marker != _build_write_marker(table_folder, write_no):
        raise ValueError(
            f"The catalog already has a table {name} that is not stored in {table_folder}."
        )
    return write_no


def register(
    spark: SparkSession,
    name: str,
    table_folder: str,
    current: TableDefinition | None,
    target: TableDefinition,
) -> None:
    """Point the catalog table at the folders of `target`; `current` is its registered definition, if known.

    The table is external, so dropping it or its partitions does not delete any files.
    """
    if current is not None and target.extends(current):
        _alter_table(spark, name, table_folder, current, target)
    elif spark.catalog.tableExists(name):
        _swap_table(spark, name, table_folder, target)
    else:
        _create_table(spark, name, table_folder, target)
    if (
        current is None
        or current.schema != target.schema
        or current.partition_by != target.partition_by
    ):
        publish_decoded_view(spark, name, target.schema, target.partition_by)


def _alter_table(
    spark: SparkSession,
    name: str,
    table_folder: str,
    current: TableDefinition,
    target: TableDefinition,
) -> None:
    added_columns = StructType(
        [column for column in target.schema if column.name not in current.schema.names]
    )
    if added_columns:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added_columns.toDDL()})")

    def format_spec(partition: Partition) -> str:
        pairs = (
            f"{identifier(key)} = {text_literal(value)}"
            for key, value in zip(target.partition_by, partition)
        )
        return f"PARTITION ({', '.join(pairs)})" if partition else ""

    old, new = current.folders, target.folders
    if added_specs := [
        f"{format_spec(part)} LOCATION {text_literal(new[part])}"
        for part in new
        if part not in old
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added_specs)}")
    relocated = [part for part in old.keys() & new.keys() if old[part] != new[part]]
    statements = (
        f"ALTER TABLE {name} {format_spec(part)} SET LOCATION {text_literal(new[part])}"
        for part in relocated
    )
    run_concurrently(spark, [partial(spark.sql, statement) for statement in statements])
    if dropped_specs := [format_spec(part) for part in old if part not in new]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(dropped_specs)}")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_LAST_WRITE_PROPERTY}' = '{_build_write_marker(table_folder, target.write_no)}')"
    )


def _create_table(
    spark: SparkSession, name: str, table_folder: str, definition: TableDefinition
) -> None:
    columns_ddl = get_storage_schema(definition.schema, definition.partition_by).toDDL()
    partition_by = ", ".join(map(identifier, definition.partition_by))
    is_complete = not (partition_by and definition.folders)
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet"
        + (f" PARTITIONED BY ({partition_by})" if partition_by else "")
        + f" LOCATION {text_literal(definition.folders.get((), table_folder))}"
        + f" TBLPROPERTIES ('{_LAST_WRITE_PROPERTY}' = '{_build_write_marker(table_folder, definition.write_no if is_complete else 0)}')"
    )
    if not is_complete:
        _alter_table(
            spark, name, table_folder, replace(definition, folders={}), definition
        )


def _swap_table(
    spark: SparkSession, name: str, table_folder: str, definition: TableDefinition
) -> None:
    """Create the new table under a staging name and swap it in. On failure, roll back to the original table."""
    staging_name, backup_name = (f"{name}_{uuid.uuid4().hex[:8]}" for _ in range(2))
    try:
        _create_table(spark, staging_name, table_folder, definition)
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
    except Exception:
        if not spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {backup_name} RENAME TO {name}")
        spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
        raise
    spark.sql(f"DROP TABLE {backup_name}")
