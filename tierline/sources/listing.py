"""Recursively list files as rows of `path`, `source_file` (the path as a URL), `modified_at` and `length`.

Listing does not open any files. Collecting a batch of these rows uses no more driver memory than Spark's
file source already needs for its own listing.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.sources.datasets import RETAIN_OLD_FILES_OPTIONS

SOURCE_FILE = "source_file"

_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_COLUMNS = (
    "path",
    f"_metadata.file_path AS {SOURCE_FILE}",
    "modificationTime AS modified_at",
    "length",
)

# Load parent folders if they average more than this many requested files and contain few other files in total.
_FILES_PER_FOLDER = 32
_MAX_UNLISTED_FILES = 1000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files currently under `folder`."""
    return spark.read.load(
        folder, "binaryFile", _SCHEMA, recursiveFileLookup=True
    ).selectExpr(*_COLUMNS)


def stream_files(spark: SparkSession, folder: str, **options: int) -> DataFrame:
    """Stream one row per file, oldest first. `options` are file source options such as `maxFilesPerTrigger`."""
    reader = spark.readStream.options(**options, **RETAIN_OLD_FILES_OPTIONS)
    return reader.load(
        folder, "binaryFile", _SCHEMA, recursiveFileLookup=True
    ).selectExpr(*_COLUMNS)


def get_escaped_paths(files: Iterable[Row]) -> list[str]:
    """Return the file paths, escaped so that readers do not interpret them as glob patterns."""
    return [_escape_glob(file.path) for file in files]


def read_listed_files(
    spark: SparkSession, files: Sequence[Row], file_format: str, **options: object
) -> DataFrame:
    """Read exactly the given files.

    Spark looks up each input path individually, and tasks send every result to the driver. To avoid that
    overhead, load the parent folders when the requested files make up nearly all of their contents.
    """
    reader = spark.read.format(file_format).options(**options, recursiveFileLookup=True)
    folders = {file.path.rpartition("/")[0] for file in files}
    if len(files) > _FILES_PER_FOLDER * len(folders):
        df = reader.load([_escape_glob(f"{folder}/") for folder in sorted(folders)])
        # A DataFrame's file index is fixed at creation, so files that arrive later are not included.
        input_files = _get_input_files(df)
        requested_files = {file[SOURCE_FILE] for file in files}
        if (
            requested_files <= input_files
            and len(extra_files := input_files - requested_files) <= _MAX_UNLISTED_FILES
        ):
            return df.where(~F.col("_metadata.file_path").isin(sorted(extra_files)))
    return reader.load(get_escaped_paths(files))


def _get_input_files(df: DataFrame) -> set[str]:
    """Return `df.inputFiles()` in `source_file` format, fetched in bulk to avoid a Py4J call per file."""
    urls = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils").join(
        " ", df._jdf.inputFiles()
    )
    return set(urls.replace(":///", ":/").split(" "))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
