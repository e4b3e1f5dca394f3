"""Extract files from an archive table (`file_id`, `arrived_at`, `csv_text`) into a landing folder."""

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierline.files import Location
from tierline.functions.times import epoch_micros, from_epoch_micros
from tierline.session import get_shuffle_parallelism
from tierline.sources.listing import SOURCE_FILE

_FILE_LABEL_PATTERN = r"/file=(-?\d+)_(-?\d+)(?:\.csv|/[^/]*)$"


def split_by_arrival(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into those with the earliest arrival time and those that arrived later."""
    arrival = F.col("arrived_at")
    earliest = F.lit(files.agg(F.min(arrival).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    return files.where(arrival == earliest), files.where(arrival > earliest)


def land_files(files: DataFrame, folder: Location) -> None:
    """Write each row to a separate file and publish the files atomically as one delivery.

    Files are written on the executors. Each path encodes the file ID and arrival time, and the modification time is
    set to the arrival time so streams process files in arrival order. The files share one folder: with a folder per
    file, every stream poll would launch a Spark job that sends all file statuses to the driver.
    """
    label = F.concat_ws("_", "file_id", epoch_micros(F.col("arrived_at"))).alias("file")
    contents = files.select(label, "csv_text").repartition(
        get_shuffle_parallelism(folder.spark), "file"
    )
    with (folder / f"delivery-{uuid.uuid4().hex}").staged() as staging_dir:
        if mount_path := staging_dir.mounted_path():
            staging_dir.make_folder()
            _write_to_mount(contents, mount_path)
        else:
            _write_through_hadoop(contents, staging_dir)


def _write_to_mount(df: DataFrame, folder: str) -> None:
    """Write, rename and timestamp files in each task. Spark's writer leaves the last two to the driver, serially."""

    def write_partition(rows: Iterator[Row]) -> None:
        # Rename each file only after it is fully written, so a task retry cannot corrupt it.
        # Use a temp directory per task, because creating files in a shared directory causes contention.
        temp_dir = os.path.join(folder, f".{uuid.uuid4().hex}")
        os.mkdir(temp_dir)
        temp_path = os.path.join(temp_dir, ".draft")
        for label, parts in groupby(rows, lambda row: row.file):
            with open(temp_path, "wb") as file:
                file.writelines((part.content or b"") + b"\n" for part in parts)
            _, arrival_micros = label.split("_")
            mtime_ns = max(int(arrival_micros) // 1000, 0) * 10**6
            os.utime(temp_path, ns=(mtime_ns, mtime_ns))
            os.replace(temp_path, os.path.join(folder, f"file={label}.csv"))
        os.rmdir(temp_dir)

    df.selectExpr("file", "binary(csv_text) AS content").sortWithinPartitions(
        "file"
    ).foreachPartition(write_partition)


def _write_through_hadoop(df: DataFrame, staging_dir: Location) -> None:
    def get_name_and_mtime(uri: str) -> tuple[str, int]:
        file_id, arrival_micros = re.search(_FILE_LABEL_PATTERN, uri).groups()
        return f"file={file_id}_{arrival_micros}.csv", max(
            int(arrival_micros) // 1000, 0
        )

    parts_dir = staging_dir / "_parts"
    df.write.partitionBy("file").text(parts_dir.uri)
    staging_dir.gather(f"{parts_dir.name}/file=*/part-*", get_name_and_mtime)
    parts_dir.discard()


def stamp_archived() -> dict[str, Column]:
    """Parse audit columns from a landed file's path: the archive's `file_id`, and its arrival time as `load_time`."""
    file_id, arrival = (
        F.regexp_extract(SOURCE_FILE, _FILE_LABEL_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    return {"file_id": file_id, "load_time": from_epoch_micros(arrival)}
