"""SparkSession setup and helpers for materialization, caching and concurrent jobs."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tierline.files import Location

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SHUFFLE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Join|Window) ", re.MULTILINE
)

_intermediate_locations: ContextVar[list[Location]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tierline").config(
        map={**_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data shared by all executors: `spark.checkpoint.dir`.

    If unset, fall back to a directory under `spark.sql.warehouse.dir` that is deleted when the application exits.
    On a cluster, the fallback raises RuntimeError if the warehouse is on local disk, which nodes do not share.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    location = (
        Location(spark, spark.conf.get("spark.sql.warehouse.dir")).absolute()
        / f"tierline-{sc.applicationId}"
    )
    if location.uri.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    if not location.exists():
        location.make_folder()
        location.discard(at_exit=True)
    return location.uri


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to the checkpoint directory and read it back, to truncate lineage and survive executor loss.

    Parquet is much smaller than a native checkpoint and allows column pruning downstream.
    """
    spark = frame.sparkSession
    location = (
        Location(spark, get_checkpoint_dir(spark)) / f"intermediate-{uuid.uuid4().hex}"
    )
    _intermediate_locations.get([]).append(location)
    frame.write.parquet(location.uri)
    return spark.read.schema(frame.schema).parquet(location.uri)


def materialize_if_needed(frame: DataFrame) -> DataFrame:
    """Materialize `frame` for reuse if its plan has an aggregate, join or window; otherwise return it unchanged."""
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    return materialize(frame) if _SHUFFLE_OPERATOR_PATTERN.search(plan) else frame


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate data that `materialize` wrote within the block."""
    locations = []
    token = _intermediate_locations.set(locations)
    try:
        yield
    finally:
        _intermediate_locations.reset(token)
        for location in locations:
            location.discard()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of `spark.sql.shuffle.partitions` and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism to avoid one task per file, unless it is already configured."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return settings(
        spark,
        {} if spark.conf.get(key, None) else {key: str(get_shuffle_parallelism(spark))},
    )


@contextmanager
def cached(
    frame: DataFrame,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    eager: bool = False,
) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the block. Partitions lost with an executor are recomputed.

    Set `eager` if several jobs read it concurrently; otherwise their tasks hold cores while blocking on each other.
    """
    if frame.is_cached:
        yield frame
        return
    # Let AQE coalesce partitions, or a small batch would be cached and read with the full shuffle partition count.
    with settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist(level)
    try:
        if eager:
            frame.count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        for future in futures:
            future.result()
