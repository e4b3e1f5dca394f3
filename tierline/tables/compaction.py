"""Compaction jobs that rewrite files without changing data. Writes never trigger them; schedule them between loads."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.files import Location
from tierline.operators.sharding import SHARD_COLUMN, shard_by_zorder
from tierline.session import settings
from tierline.tables.soft_delete import require_no_pending_amendments
from tierline.tables.table import LOAD_ID, Table

TARGET_FILE_BYTES = 128 * 2**20


class FileCounts(NamedTuple):
    """Data file counts before and after compaction."""

    before: int
    after: int


def compact_folder(
    source: Location,
    target: Location,
    file_bytes: int = TARGET_FILE_BYTES,
    schema: StructType | None = None,
) -> FileCounts:
    """Compact a Parquet folder into `target` as files of about `file_bytes`, without a shuffle.

    The source is not modified, and `target` becomes visible only once it is complete. Partition columns
    become regular data columns. If `schema` is omitted, the schemas of all files are merged.
    """
    reader = source.spark.read
    df = (
        reader.option("mergeSchema", True) if schema is None else reader.schema(schema)
    ).parquet(source.uri)
    num_files = max(math.ceil(source.size() / file_bytes), 1)
    # Coalesce can only merge partitions, so the scan needs more partitions than the target file count.
    with settings(
        source.spark, {"spark.sql.files.minPartitionNum": str(4 * num_files)}
    ), target.staged() as staging:
        df.coalesce(num_files).write.parquet(staging.uri)
    return FileCounts(len(df.inputFiles()), len(target.glob("part-*")))


def compact_loads(table: Table, min_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact loads smaller than `min_bytes` within each partition, and return the number of loads compacted."""
    require_no_pending_amendments(table)
    definition = table.definition
    if LOAD_ID not in definition.partition_by:
        return 0
    loads_by_partition = defaultdict(list)
    for load in definition.folders:
        loads_by_partition[load[:-1]].append(load)
    loads_to_compact = set()
    for loads in (loads for loads in loads_by_partition.values() if len(loads) > 1):
        small_loads = {
            load
            for load in loads
            if Location(table.spark, definition.folders[load]).size() < min_bytes
        }
        if len(small_loads) > 1:
            loads_to_compact |= small_loads
    if loads_to_compact:
        df = table.writable(table.read_partitions(loads_to_compact)).drop(LOAD_ID)
        table.rearrange(loads_to_compact, df.hint("rebalance"))
    return len(loads_to_compact)


def optimize(table: Table, columns: Sequence[str], num_shards: int) -> None:
    """Rewrite the whole table as at most `num_shards` loads per partition, Z-ordered on `columns`.

    The table keeps its name, constraints and generated columns, and still accepts appends.
    """
    require_no_pending_amendments(table)
    sharded_df = shard_by_zorder(table.read(), columns, num_shards)
    df = (
        table.writable(sharded_df)
        .withColumn(LOAD_ID, -1 - F.col(SHARD_COLUMN))
        .drop(SHARD_COLUMN)
    )
    table.rearrange(table.definition.folders, df, sort_by=columns)


def read_with_shards(table: Table) -> DataFrame:
    """Read an optimized table with a `shard_no` column, which is null for rows appended after optimization."""
    shard = F.when(F.col(LOAD_ID) < 0, -1 - F.col(LOAD_ID))
    return table.read_partitions().withColumn(SHARD_COLUMN, shard).drop(LOAD_ID)
