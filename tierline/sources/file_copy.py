"""Incrementally copy self-describing files from a folder into a table, processing each file once."""

from pyspark.sql import DataFrame

from tierline.sources.listing import get_escaped_paths, stream_files
from tierline.streaming.runs import StreamRun
from tierline.streaming.sinks import Sinks
from tierline.tables.table import BatchId, Table


def start_file_copy(
    sinks: Sinks,
    folder: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int = 10_000,
) -> StreamRun:
    """Start a stream that appends new Parquet, ORC or JSON files from `folder` to the table, with schema evolution.

    Only file paths are streamed, so the checkpoint is the durable record of which files have been copied,
    and each batch merges only the schemas of its own files. The run's `input_rows` counts files.
    """
    spark = table.spark
    listing = stream_files(spark, folder, maxFilesPerTrigger=files_per_batch)

    def copy_batch(batch: DataFrame, batch_id: BatchId) -> None:
        if paths := get_escaped_paths(batch.collect()):
            df = spark.read.format(file_format).load(
                paths, mergeSchema=True, basePath=folder
            )
            table.append(df, batch=batch_id, merge_schema=True)

    return sinks.each_batch(
        listing.select("path"), f"copy_into_{table.folder.name}", copy_batch
    )
