"""Command-line interface for the retail and wearables jobs. See `python -m tierline --help`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierline.plans.retail.job import retail_job
from tierline.plans.retail.layers import INVOICE_PARTITIONS
from tierline.plans.wearables import job as wearables
from tierline.plans.wearables.feeds import TOPICS
from tierline.session import build_session
from tierline.sources.datasets import RETAIN_OLD_FILES_OPTIONS, SCHEMAS, read_files
from tierline.sources.topics import read_kafka
from tierline.streaming.jobs import Job
from tierline.streaming.triggers import every
from tierline.tables.compaction import compact_loads, optimize
from tierline.tables.warehouse import ENVIRONMENTS, Warehouse


def _run_job(job: Job, args: argparse.Namespace) -> None:
    if args.every is None:
        job.run_backlog()
    else:
        with job.running(every(args.every)) as running_job:
            running_job.wait()


def _run_retail(spark: SparkSession, args: argparse.Namespace) -> None:
    partition_cols = (
        [*INVOICE_PARTITIONS, args.split_fact_by]
        if args.split_fact_by
        else INVOICE_PARTITIONS
    )
    warehouse = Warehouse(spark, args.schema, args.root, args.checkpoints)
    _run_job(retail_job(warehouse, args.landing, fact_partitions=partition_cols), args)


def _run_ingestion(spark: SparkSession, args: argparse.Namespace) -> None:
    registrations_df = read_files(
        spark, args.registrations, SCHEMAS["device_registrations"], args.format
    )
    if args.kafka:
        records_df = read_kafka(spark, args.kafka, list(TOPICS))
    else:
        records_df = (
            spark.readStream.schema(SCHEMAS["topic_records"])
            .options(**RETAIN_OLD_FILES_OPTIONS)
            .parquet(args.records)
        )
    warehouse = wearables.open_warehouse(spark, args.environment, args.root)
    _run_job(wearables.ingestion_job(warehouse, registrations_df, records_df), args)


def _run_processing(spark: SparkSession, args: argparse.Namespace) -> None:
    _run_job(
        wearables.processing_job(
            wearables.open_warehouse(spark, args.environment, args.root), args.monitor
        ),
        args,
    )


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.schema, args.root)
    for table in map(warehouse.table, args.tables):
        if args.zorder:
            optimize(table, args.zorder.split(","), args.shards)
        else:
            compact_loads(table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierline", description="By default, a job takes its backlog and stops."
    )
    commands = parser.add_subparsers(required=True)
    retail = commands.add_parser(
        "retail",
        help="landed CSV files to customer history, invoice fact and daily sales",
    )
    ingest = commands.add_parser(
        "wearables-ingest", help="registrations and broker records to bronze"
    )
    process = commands.add_parser(
        "wearables-process", help="wearable bronze tables to silver and gold"
    )
    compact = commands.add_parser(
        "compact", help="merge the small files of tables that no job is writing to"
    )
    for command, handler in (
        (retail, _run_retail),
        (ingest, _run_ingestion),
        (process, _run_processing),
        (compact, _run_compaction),
    ):
        command.set_defaults(run=handler)
        command.add_argument("--root", required=True, help="folder for the tables")
    for command in (retail, ingest, process):
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '10 seconds', say",
        )
    for command in (ingest, process):
        command.add_argument("--environment", required=True, choices=ENVIRONMENTS)

    retail.add_argument(
        "--landing", required=True, help="folder that holds customers/ and invoices/"
    )
    retail.add_argument(
        "--schema", default="retail", help="catalog schema for the tables"
    )
    retail.add_argument(
        "--checkpoints", help="folder for stream checkpoints (default: below the root)"
    )
    retail.add_argument(
        "--split-fact-by",
        choices=["invoice_month", "invoice_date"],
        help="on the first run, partition the fact more finely, so that corrections to a large backfill rewrite less",
    )

    ingest.add_argument(
        "--registrations", required=True, help="file or folder of device registrations"
    )
    ingest.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these brokers"
    )
    source.add_argument(
        "--records", help="read the topics from this folder of Parquet files"
    )

    process.add_argument(
        "--monitor",
        type=int,
        metavar="MINUTES",
        help="also monitor heart rates, in such windows",
    )

    compact.add_argument("--schema", required=True, help="catalog schema of the tables")
    compact.add_argument(
        "--zorder",
        metavar="COLUMNS",
        help="instead rewrite them whole, clustered on 'a,b'",
    )
    compact.add_argument(
        "--shards", type=int, default=64, help="the number of shards for --zorder"
    )
    compact.add_argument("tables", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    args.run(build_session(), args)
