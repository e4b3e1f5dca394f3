"""Read CSV files as lines paired with their file's header, without caching or shuffling the text."""

import math
import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.files import Location
from tierline.operators.joins import join_dimension
from tierline.sources.csv_text import (
    LINE_COLUMNS,
    explode_lines,
    split_fields,
    with_fields,
    strip_trailing_cr,
)
from tierline.sources.listing import SOURCE_FILE, read_listed_files

_FILE_METADATA_COLUMNS = (SOURCE_FILE, "modified_at")
_WHOLE_FILE_BYTES = 16 * 2**20
_UNCOMPRESSED_EXTENSIONS = (".csv", ".txt")
# Estimated cost of opening a file, in bytes read. Spark's 4 MB default would produce one task,
# and one output file, for every few dozen small files.
_OPEN_COST_BYTES = 32 * 2**10
# Estimated cost of starting a Python task, measured in file opens by Spark's reader.
_OPENS_PER_PYTHON_TASK = 100


def read_lines(
    spark: SparkSession,
    files: Sequence[Row],
    metadata_cols: Sequence[Column | str] = _FILE_METADATA_COLUMNS,
) -> DataFrame:
    """Read the lines of `files` along with `metadata_cols`, expressions over `source_file` and `modified_at`.

    Each small file is read as a single value, including its header, so `metadata_cols` are evaluated once per file.
    Large files are split across tasks, with their headers read separately and joined to the lines.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    threshold = min(_WHOLE_FILE_BYTES, max_partition_bytes)
    small_files = [file for file in files if file.length <= threshold]
    large_files = [file for file in files if file.length > threshold]
    cost_bytes = sum(file.length + _OPEN_COST_BYTES for file in small_files)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(cost_bytes / max_partition_bytes),
    )
    lines = explode_lines(
        _read_whole_files(spark, small_files, num_partitions).select(
            *metadata_cols, F.col("value").alias("_text")
        ),
        "_text",
    )
    return (
        lines.unionByName(
            _split_lines(spark, large_files).select(*metadata_cols, *LINE_COLUMNS)
        )
        if large_files
        else lines
    )


def _read_whole_files(
    spark: SparkSession, files: Sequence[Row], num_partitions: int
) -> DataFrame:
    """Read one row per file. The text reader opens files slowly, so it is only used for possibly compressed ones."""
    uncompressed = [
        file for file in files if file.path.endswith(_UNCOMPRESSED_EXTENSIONS)
    ]
    maybe_compressed = [
        file for file in files if not file.path.endswith(_UNCOMPRESSED_EXTENSIONS)
    ]
    if _has_many_small_files(uncompressed, num_partitions) and all(
        file.path.startswith("file:") for file in uncompressed
    ):
        df = _read_from_mount(spark, uncompressed, num_partitions)
    else:
        df = _with_file_metadata(
            read_listed_files(spark, uncompressed, "binaryFile"),
            "string(content) AS value",
        )
    return (
        df.unionByName(_read_text(spark, maybe_compressed, wholetext=True))
        if maybe_compressed
        else df
    ).coalesce(num_partitions)


def _has_many_small_files(files: Sequence[Row], num_partitions: int) -> bool:
    """Return whether the cost of opening `files` exceeds both the read cost and the Python task startup cost."""
    return (
        len(files) > _OPENS_PER_PYTHON_TASK * num_partitions
        and fmean(file.length for file in files) < _OPEN_COST_BYTES
    )


def _read_from_mount(
    spark: SparkSession, files: Sequence[Row], num_partitions: int
) -> DataFrame:
    """Read mounted files directly on the executors. Spark's reader would first re-list each one on the driver."""

    def read_files(
        file_group: Sequence[tuple[str, str]],
    ) -> Iterator[tuple[str, int, bytes]]:
        for url, path in file_group:
            try:
                with open(
                    path.removeprefix("file:").encode(), "rb", buffering=0
                ) as file:
                    yield url, os.fstat(file.fileno()).st_mtime_ns // 10**6, file.read()
            except FileNotFoundError:
                raise FileNotFoundError(
                    f"[PATH_NOT_FOUND] Path does not exist: {path}."
                ) from None

    # Sort largest first to balance partitions and keep row batches sized for small files from filling with large ones.
    paths = [
        (file[SOURCE_FILE], file.path)
        for file in sorted(files, key=lambda file: -file.length)
    ]
    file_groups = spark.sparkContext.parallelize(
        [paths[i::num_partitions] for i in range(num_partitions)], num_partitions
    )
    df = spark.createDataFrame(
        file_groups.flatMap(read_files),
        f"{SOURCE_FILE} string, millis long, content binary",
    )
    return df.selectExpr(
        SOURCE_FILE,
        "timestamp_millis(millis) AS modified_at",
        "string(content) AS value",
    )


def _split_lines(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    with ThreadPoolExecutor() as pool:
        first_lines = list(
            pool.map(lambda file: Location(spark, file.path).first_line(), files)
        )
    header_table = pa.table(
        {SOURCE_FILE: [file[SOURCE_FILE] for file in files], "first": first_lines}
    )
    headers = spark.createDataFrame(header_table).withColumn(
        "header", split_fields(F.col("first"))
    )
    df = _read_text(spark, files, lineSep="\n").withColumn(
        "value", strip_trailing_cr(F.col("value"))
    )
    df = join_dimension(df.where("value <> ''"), headers, [SOURCE_FILE], "inner")
    # A task cannot distinguish the header from an identical record, so treat all but one match per file as records.
    header_matches = df.where("value = first").groupBy(*df.columns).count()
    header_matches = header_matches.select(
        *df.columns,
        F.expr("explode(transform(sequence(1, count), n -> n > 1)) AS is_record"),
    )
    lines = (
        df.where("value <> first")
        .withColumn("is_record", F.lit(True))
        .unionByName(header_matches)
    )
    return with_fields(lines, F.col("value"), F.col("is_record")).drop("value", "first")


def _read_text(
    spark: SparkSession, files: Sequence[Row], **options: object
) -> DataFrame:
    return _with_file_metadata(
        read_listed_files(spark, files, "text", **options), "value"
    )


def _with_file_metadata(df: DataFrame, value_expr: str) -> DataFrame:
    return df.selectExpr(
        f"_metadata.file_path AS {SOURCE_FILE}",
        "_metadata.file_modification_time AS modified_at",
        value_expr,
    )
