"""End-to-end tests of the retail and wearables jobs, run through the CLI."""

import os
import uuid
from datetime import date, datetime

import pytest

from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    assert_rows,
    count_scanned_files,
    delete_last_commits,
)
from tierline.cli import main
from tierline.plans.retail import layers
from tierline.plans.wearables import job, monitoring
from tierline.plans.wearables.refresh import GYM_SUMMARY, WORKOUT_SUMMARY
from tierline.queries.wearables import (
    GYM_SUMMARY_FROM_TOPICS_SQL,
    LIVE_STATUS_SQL,
    WORKOUT_SUMMARY_FROM_TOPICS_SQL,
)
from tierline.sources.datasets import SCHEMAS, read_dataset
from tierline.streaming.runs import read_audit
from tierline.tables.warehouse import Warehouse

HEADER = ",".join(layers.INVOICE_COLUMNS)

# Two nightly batches of synthetic test data.
NIGHTLY_BATCHES = [
    {
        "customers": "CustomerID,CustomerName\n1,Ann\n2,Bo\n,Nobody\n",
        "invoices": f"""{HEADER}
10,A,mug,2,01-06-2022 9.05,1.50,1,United Kingdom
10,B,"cup, blue",1,01-06-2022 9.05,4.00,1,United Kingdom
11,A,mug,3,2-6-2022 10.00,1.50,2,United Kingdom
12,A,returned,-1,02-06-2022 10.00,1.50,2,United Kingdom
,A,no number,1,02-06-2022 10.00,1.50,2,United Kingdom
13,A,last year,1,02-06-2021 10.00,1.50,2,United Kingdom
""",
    },
    {
        "customers": "CustomerName,CustomerID\nAnna,1\nBo,2\n",
        "invoices": f"""{HEADER},Channel
10,A,more mugs,4,01-06-2022 17.30,1.50,1,United Kingdom,web
11,A,sent abroad,3,02-06-2022 10.00,1.50,2,France,web
14,C,unreadable price,1,03-06-2022 8.00,free,1,United Kingdom,shop
""",
    },
]


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr("tierline.cli.build_session", lambda: spark)


def test_retail_job_loads_nightly_batches_despite_crash_and_catalog_loss(
    spark, tmp_path
):
    schema = f"retail_{uuid.uuid4().hex}"
    landing_dir = tmp_path / "landing"
    paths = str(tmp_path / "tables"), str(tmp_path / "checkpoints")

    def run_job() -> Warehouse:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
        main(
            [
                "retail",
                "--landing",
                str(landing_dir),
                "--schema",
                schema,
                "--root",
                paths[0],
                "--checkpoints",
                paths[1],
            ]
        )
        return Warehouse(spark, schema, *paths)

    def land_batch(batch_index: int) -> None:
        for folder, csv_text in NIGHTLY_BATCHES[batch_index].items():
            file = landing_dir / folder / f"night {batch_index}.csv"
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(csv_text)
            os.utime(file, (0, (batch_index + 1) * 86_400))

    def read_daily_sales():
        return spark.sql(
            f"SELECT invoice_date, total_sales FROM {schema}.daily_sales_uk_2022"
        )

    land_batch(0)
    delete_last_commits(run_job())
    assert_rows(read_daily_sales(), [(date(2022, 6, 1), 7.0), (date(2022, 6, 2), 4.5)])

    land_batch(1)
    run_job()
    main(
        [
            "compact",
            "--root",
            paths[0],
            "--schema",
            schema,
            "invoice_raw",
            "invoices",
            "customers",
        ]
    )
    warehouse = run_job()
    assert_rows(
        read_daily_sales(), [(date(2022, 6, 1), 10.0), (date(2022, 6, 3), None)]
    )
    first_ts = datetime(1970, 1, 2)
    second_ts = datetime(1970, 1, 3)
    expected_history = [
        (1, "Ann", first_ts, second_ts, False),
        (1, "Anna", second_ts, None, True),
        (2, "Bo", first_ts, None, True),
    ]
    assert_rows(warehouse.table("customers").read(), expected_history)
    expected_counts = {
        "customer_raw": 5,
        "customer_cleaned": 4,
        "invoice_raw": 9,
        "invoice_cleaned": 7,
        "invoices": 5,
    }
    assert {
        name: spark.table(f"{schema}.{name}").count() for name in expected_counts
    } == expected_counts
    dropped_counts_df = (
        read_audit(warehouse).selectExpr("explode(dropped_rows)").groupBy("key").sum()
    )
    assert_rows(
        dropped_counts_df, [("valid_customer", 1), ("valid_invoice_and_qty", 2)]
    )
    fact_df = warehouse.table("invoices").read()
    assert (
        count_scanned_files(layers.daily_sales(fact_df, "France", 2022))
        == 1
        < count_scanned_files(fact_df)
    )


def test_wearables_job_processes_ingestion_backlog(spark, warehouse, odd_dir):
    records = read_dataset(spark, odd_dir, "topic_records").collect()
    root = warehouse.root.uri
    source = FileStreamSource(warehouse, "records", SCHEMAS["topic_records"])
    registrations_path = f"{odd_dir}/device_registrations.parquet"

    def ingest(environment: str) -> None:
        source_args = [
            "--registrations",
            registrations_path,
            "--records",
            source.folder,
        ]
        main(
            [
                "wearables-ingest",
                "--environment",
                environment,
                "--root",
                root,
                *source_args,
            ]
        )

    def process(environment: str, *options: str) -> Warehouse:
        spark.sql(f"DROP SCHEMA wearables_{environment} CASCADE")
        main(
            [
                "wearables-process",
                "--environment",
                environment,
                "--root",
                root,
                *options,
            ]
        )
        return job.open_warehouse(spark, environment, root)

    ingest("development")
    source.deliver(records[0::3])
    ingest("test")
    delete_last_commits(process("test", "--monitor", "5"))
    for offset in (1, 2):
        source.deliver(records[offset::3])
        ingest("test")
    test_warehouse = process("test")

    assert_matches_sql(
        test_warehouse.table(WORKOUT_SUMMARY).read(),
        WORKOUT_SUMMARY_FROM_TOPICS_SQL,
        odd_dir,
    )
    assert_matches_sql(
        test_warehouse.table(GYM_SUMMARY).read(), GYM_SUMMARY_FROM_TOPICS_SQL, odd_dir
    )
    assert_matches_sql(monitoring.live_status(test_warehouse), LIVE_STATUS_SQL, odd_dir)
    assert not test_warehouse.table(WORKOUT_SUMMARY).read().isEmpty()
    assert (
        test_warehouse.table("registration_raw").read().count()
        == spark.read.parquet(registrations_path).count()
    )
    assert process("development").table(WORKOUT_SUMMARY).read().isEmpty()


def test_open_warehouse_rejects_unknown_environment(spark, tmp_path):
    with pytest.raises(ValueError, match="environment"):
        job.open_warehouse(spark, "staging", str(tmp_path))
