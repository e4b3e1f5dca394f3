"""Repair a bronze table after column type drift, without re-reading the source files."""

from pyspark.sql import functions as F

from tierline.functions.names import column
from tierline.functions.text_types import parse_as
from tierline.sources.csv_loader import CsvLoader, schema_store
from tierline.sources.csv_types import RESCUED_DATA, rescued_text, drop_rescued_value
from tierline.tables.warehouse import Warehouse

# Lists the headers whose values were restored from a row's rescued data; null if there are none.
RECOVERED_COLUMN = "_recovered"

_WIDER_TYPES = {"int": ("bigint", "double"), "bigint": ("double",)}


def widen_column(
    warehouse: Warehouse, loader: CsvLoader, header: str, target_type: str
) -> None:
    """Widen a numeric column in the loader's table and restore rescued values that are valid for the new type.

    Subsequent loads use the new type. The operation is idempotent, and a rerun completes an interrupted repair.
    Existing rows are rewritten, so streams reading the table cannot resume and downstream tables must be rebuilt.
    """
    table = warehouse.table(loader.table)
    store = schema_store(warehouse, loader.table)
    name = loader.column_names(warehouse).get(header)
    stored_type = (
        table.schema[name].dataType.simpleString()
        if name in table.schema.names
        else target_type
    )
    if stored_type != target_type:
        if target_type not in _WIDER_TYPES.get(stored_type, ()):
            raise ValueError(
                f"{header} is stored as {stored_type}, which cannot be widened to {target_type}."
            )
        df = table.read().withColumn(
            "_value", parse_as(rescued_text(header), target_type)
        )
        prior = (
            F.col(RECOVERED_COLUMN)
            if RECOVERED_COLUMN in df.columns
            else F.lit(None).cast("array<string>")
        )
        is_valid = F.isnotnull("_value")
        updates = {
            name: F.coalesce(column(name).cast(target_type), "_value"),
            RESCUED_DATA: F.when(is_valid, drop_rescued_value(header)).otherwise(
                F.col(RESCUED_DATA)
            ),
            RECOVERED_COLUMN: F.when(
                is_valid, F.array_append(F.coalesce(prior, F.array()), header)
            ).otherwise(prior),
        }
        table.replace(
            df.withColumns(updates).drop("_value"),
            properties=table.definition.properties,
        )
    if (schema := store.latest()) is None or schema.types.get(header) != target_type:
        store.retype(header, target_type)
