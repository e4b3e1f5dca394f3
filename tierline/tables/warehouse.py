"""Storage locations for a job's tables and streaming checkpoints."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tierline.files import Location
from tierline.functions.names import text_literal
from tierline.session import get_checkpoint_dir
from tierline.tables.sink_table import SinkTable
from tierline.tables.table import Table

ENVIRONMENTS = ("development", "test", "production")


class Warehouse:
    """The catalog schema `schema`, stored under `root`. Reopening a warehouse resumes from its existing state."""

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        root: str,
        checkpoints: str | None = None,
    ):
        self.spark = spark
        self.schema = _validate_name(schema)
        self.root = Location(spark, root).absolute()
        self.checkpoints = (
            Location(spark, checkpoints).absolute()
            if checkpoints
            else self.root / "checkpoints"
        )
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {text_literal((self.root / 'managed').uri)}"
        )

    @classmethod
    def for_environment(
        cls, spark: SparkSession, product: str, environment: str, root: str
    ) -> Warehouse:
        """Return the warehouse for `environment`. Tables, files and checkpoints are isolated per environment."""
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"The environment must be one of {ENVIRONMENTS}, not {environment!r}."
            )
        return cls(
            spark,
            f"{product}_{environment}",
            (Location(spark, root) / environment / product).uri,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint directory for a one-off run."""
        schema = f"scratch_{uuid.uuid4().hex[:16]}"
        return cls(
            spark, schema, (Location(spark, get_checkpoint_dir(spark)) / schema).uri
        )

    def qualified(self, name: str) -> str:
        """Return the schema-qualified name of a table or view in this warehouse."""
        return f"{self.schema}.{_validate_name(name)}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables.setdefault(
                name, Table(self.qualified(name), self.root / "tables" / name)
            )
        return self._tables[name]

    def sink_table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        gather: bool = False,
    ) -> SinkTable:
        """Return a sink table that a single streaming query appends to."""
        return SinkTable(
            self.qualified(name),
            self.root / "tables" / name,
            schema,
            partition_by,
            gather,
        )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use lower-case letters, digits and underscores."
        )
    return name
