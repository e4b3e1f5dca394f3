"""Helpers for comparing results."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.files import Location
from tierline.tables.table import Table
from tierline.tables.warehouse import Warehouse

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# These columns get a one-cent tolerance because a total ending in half a cent may round either way.
_ROUNDED_TO_CENTS = {"total_sales"}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight on 1 March 2024."""
    return datetime(2024, 3, 1) + timedelta(minutes=minutes)


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame that can be evaluated repeatedly without starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so that rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr(
            [0.0 if isinstance(value, float) else value for value in row]
        )
        floats = [value for value in row if isinstance(value, float)]
        return non_float_key, [
            (1, 0) if math.isnan(value) else (0, value) for value in floats
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order."""
    actual = sort_rows(df.collect())
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:9]} / {expected[:9]}"
    tolerances = [
        0.01000001 if name in _ROUNDED_TO_CENTS else 1e-9 for name in df.columns
    ]
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted, tolerances)
        ), f"{got} instead of {wanted}"


def _values_match(got: object, wanted: object, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=tolerance) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as `sql` run in DuckDB on the same data."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows(df, expected.fetchall())


def fetch(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def max_frequency(values: Iterable) -> int:
    """Return the count of the most frequent value."""
    return max(Counter(values).values(), default=0)


def mean_shards_scanned(rows: list, columns: list[str]) -> float:
    """Return the mean number of shards left after min/max pruning for a point lookup on each row's values."""
    shard_values = defaultdict(lambda: defaultdict(list))
    for row in rows:
        for column in columns:
            shard_values[row.shard_no][column] += (
                [] if row[column] is None else [row[column]]
            )
    shard_bounds = [
        [(min(v), max(v)) for v in shard.values()]
        for shard in shard_values.values()
        if all(shard.values())
    ]
    point_counts = Counter(
        point
        for row in rows
        if None not in (point := tuple(row[column] for column in columns))
    )
    total_scans = sum(
        n
        for point, n in point_counts.items()
        for bounds in shard_bounds
        if all(low <= v <= high for v, (low, high) in zip(point, bounds))
    )
    return total_scans / max(point_counts.total(), 1)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def list_data_files(table: Table) -> set[str]:
    """Return the table's current data files."""
    return set(table.spark.table(table.name).inputFiles())


def count_file_rows(files: set[str]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
    )


def count_scanned_files(df: DataFrame) -> int:
    """Return the number of files scanned after partition pruning."""
    return sum(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in _get_parquet_scans(df)
    )


def get_scanned_partitions(df: DataFrame, column: str) -> set[str]:
    """Return the partition values of `column` that are scanned after partition pruning."""
    partition_iterators = (
        scan.selectedPartitions().filePartitionIterator()
        for scan in _get_parquet_scans(df)
    )
    return {
        value
        for partitions in partition_iterators
        for value in re.findall(f"/{column}=([^/]*)/", _file_names(partitions))
    }


def _file_names(partitions) -> str:
    names = []
    while partitions.hasNext():
        names.append(partitions.next().files().mkString(" "))
    return " ".join(names)


def _get_parquet_scans(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]


class FileStreamSource:
    """A file-based streaming source for tests, where each `deliver` call produces one micro-batch."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType | str):
        self.spark = warehouse.spark
        self.folder = (warehouse.root / "feeds" / name).uri
        self.schema = schema
        Location(self.spark, self.folder).make_folder()

    def deliver(self, rows: Iterable) -> None:
        self.spark.createDataFrame(list(rows), self.schema).repartition(1).write.mode(
            "append"
        ).parquet(self.folder)

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.folder)
        )


def delete_last_commits(warehouse: Warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash before commit, so the last batch is replayed."""
    for commits_dir in Path(warehouse.checkpoints.uri.removeprefix("file:")).glob(
        "*/commits"
    ):
        last_batch_id = max(
            (int(file.name) for file in commits_dir.glob("[0-9]*")), default=0
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
