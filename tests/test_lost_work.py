"""Results stay correct after task failures or cache loss, such as those caused by losing an executor."""

from contextlib import nullcontext

from pyspark import TaskContext

from tests.support import assert_rows
from tierline.session import settings
from tierline.sources.csv_files import read_lines
from tierline.sources.csv_loader import CsvLoader
from tierline.tables.upsert import upsert


def fail_first_attempt(df):
    """Wrap `df` so that each task's first attempt fails after emitting all of its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The task was lost.")

    return df.mapInArrow(inject_failure, df.schema)


def test_retried_tasks_write_each_row_once(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(fail_first_attempt(spark.range(0, 90_000, 1, 3)))
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        90_000,
        90_000,
    )


def test_upsert_does_not_depend_on_cached_data(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tierline.tables.upsert.cached", nullcontext)
    table = warehouse.table("greatest").declare("key bigint, id bigint")
    for num_rows in (15, 30):
        updates_df = fail_first_attempt(
            spark.range(num_rows).selectExpr("id % 20 AS key", "id")
        )
        upsert(
            table,
            updates_df,
            ["key"],
            lambda df: df.groupBy("key").max("id").toDF("key", "id"),
        )
    assert_rows(table.read(), [(n % 20, n) for n in range(10, 30)])


def test_csv_lines_are_matched_to_headers_after_task_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tierline.sources.csv_loader.read_lines",
        lambda *args: fail_first_attempt(read_lines(*args)),
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, num_rows in (("a", 300), ("b", 300), ("c", 900)):
        (landing_dir / f"{name}.csv").write_text(
            "name,n\n" + "".join(f"{name},{n}\n" for n in range(num_rows))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        bronze_df = CsvLoader(str(landing_dir), "lines").load(warehouse).read()
    assert_rows(bronze_df.groupBy("name").count(), [("a", 300), ("b", 300), ("c", 900)])
