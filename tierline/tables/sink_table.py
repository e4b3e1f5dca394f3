"""An append-only table written by Spark's built-in streaming file sink."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tierline.files import Location
from tierline.operators.quality import enforce_schema
from tierline.tables.partition_text import (
    decode_partition_values,
    get_storage_schema,
    encode_partition_values,
)


@dataclass(frozen=True)
class SinkTable:
    """A fixed-schema target table for a single stream.

    The sink records each committed batch in a metadata log alongside the data. Readers use that log, which
    gives exactly-once appends with no extra work. For any other kind of write, use `Table`.

    Each task writes a file to every partition it has rows for. With many partitions, set `gather` to avoid
    small files at the cost of a shuffle; a skewed partition is still split across tasks.
    """

    name: str
    folder: Location
    schema: StructType
    partition_by: Sequence[str] = ()
    gather: bool = False

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer from `stream_df` to this table, with no trigger or checkpoint configured."""
        self.folder.make_folder()
        encoded_df = encode_partition_values(
            enforce_schema(stream_df, self.schema), self.partition_by
        )
        if self.gather:
            encoded_df = encoded_df.hint("rebalance", *self.partition_by)
        writer = (
            encoded_df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.folder.uri)
        )
        return writer.partitionBy(*self.partition_by)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._load(self.folder.spark.read)

    def stream(self) -> DataFrame:
        """Read the appended rows as a stream."""
        return self._load(self.folder.spark.readStream)

    def _load(self, reader) -> DataFrame:
        encoded_df = reader.schema(
            get_storage_schema(self.schema, self.partition_by)
        ).parquet(self.folder.uri)
        return decode_partition_values(encoded_df, self.partition_by).select(
            *self.schema.names
        )
