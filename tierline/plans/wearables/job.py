"""The wearable pipeline, split into two jobs that can be scheduled and scaled independently.

    ingest:  registration files -> registration_raw        broker topics -> topic_raw
    process: registration_raw -> device_owners, address_owners
             topic_raw -> heart_rates, sessions, visits, user_profile_history
             silver -> workout_bpm_summary, gym_activity_summary
             silver -> heart_rate_windows, session_readings (if monitoring is enabled)

Each job has its own trigger and either drains its backlog or runs continuously.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.wearables import feeds, loads
from tierline.plans.wearables.refresh import WearableTables
from tierline.session import cached
from tierline.streaming.jobs import Job
from tierline.streaming.runs import StreamRun
from tierline.streaming.sinks import Sinks
from tierline.tables.table import BatchId
from tierline.tables.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, environment: str, root: str, product: str = "wearables"
) -> Warehouse:
    """Open the wearable warehouse for the development, test or production environment."""
    return Warehouse.for_environment(spark, product, environment, root)


def ingestion_job(
    warehouse: Warehouse, registrations: DataFrame, records: DataFrame
) -> Job:
    """Build the job that ingests a batch of registrations and a stream of broker records into bronze, unchanged."""

    def start_streams(sinks: Sinks) -> Iterator[StreamRun]:
        loads.load_registrations(warehouse, registrations)
        yield loads.start_raw_records(sinks, records)

    return Job(warehouse, [start_streams])


def processing_job(warehouse: Warehouse, window_minutes: int | None = None) -> Job:
    """Build the job that incrementally updates silver and gold from bronze.

    Passing `window_minutes` also enables the monitoring tables.
    """

    def start_streams(sinks: Sinks) -> Iterator[StreamRun]:
        if not warehouse.table("registration_raw").exists():
            raise LookupError(
                f"Nothing has been ingested into {warehouse.root.uri} yet."
            )
        stream = feeds.union_feeds(
            loads.raw_record_table(warehouse).stream(),
            warehouse.table("registration_raw").stream(),
        )
        tables = WearableTables(
            warehouse, feeds.FeedBatch.split_from(stream), window_minutes
        )

        def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
            # The scan that collects the batch's feed names also populates the cache.
            with cached(batch):
                tables.apply(
                    feeds.FeedBatch.split_from(batch),
                    batch_id,
                    filled=feeds.get_feed_names(batch),
                )

        yield sinks.each_batch(stream, "processing", process_batch)

    return Job(warehouse, [start_streams])
