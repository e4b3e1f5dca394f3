"""Test the overhead of landing and loading many small files. All CSV data, including invalid bytes, is synthetic."""

import gzip
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    at,
    executed_plan,
    list_data_files,
    create_local_df,
)
from tierline.files import Location
from tierline.queries import ingestion
from tierline.session import batched_listing, get_shuffle_parallelism
from tierline.sources.csv_files import read_lines
from tierline.sources.csv_loader import CsvLoader
from tierline.sources.csv_schema import CsvSchema
from tierline.sources.csv_types import cast_records
from tierline.sources.landing import land_files
from tierline.sources.listing import list_files, stream_files
from tierline.streaming.sinks import Sinks


def create_archive_df(spark: SparkSession, num_files: int) -> DataFrame:
    rows = [(n, at(n), f"id\n{n}\n") for n in range(num_files)]
    return create_local_df(
        spark, rows, "file_id long, arrived_at timestamp_ntz, csv_text string"
    )


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def tasks_per_stage(spark: SparkSession, group_id: str) -> list[int]:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return [info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info]


@pytest.mark.parametrize("scheme", ["file://", "viewfs://mounted/all"])
def test_listing_landed_files_runs_no_spark_job(spark, tmp_path, scheme):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./all", "file:///"
    )
    folder = Location(spark, f"{scheme}{tmp_path}")
    land_files(create_archive_df(spark, 40), folder)
    with job_group(spark) as group_id:
        files_df = list_files(spark, folder.uri)
    assert tasks_per_stage(spark, group_id) == []
    assert files_df.count() == 40


def write_files(folder: Path, num_files: int) -> None:
    folder.mkdir()
    for n in range(num_files):
        (folder / f"é {n}%20.csv").write_text(f"id\n{n}\n")


def test_read_lines_reuses_listing_and_ignores_files_added_later(spark, tmp_path):
    folder = tmp_path / "drop [1]"
    write_files(folder, 70)
    write_files(folder / "value=2", 3)
    files = list_files(spark, str(tmp_path)).collect()
    (folder / "later é%20.csv").write_text("id\n-1\n")
    with job_group(spark) as group_id:
        lines_df = read_lines(spark, files)
    assert tasks_per_stage(spark, group_id) == []
    assert_rows(
        lines_df.where("is_record").select("fields"),
        [([str(n)],) for n in (*range(70), *range(3))],
    )


def test_read_lines_raises_when_listed_file_is_missing(spark, tmp_path):
    write_files(tmp_path / "drop", 40)
    files = list_files(spark, str(tmp_path)).collect()
    next((tmp_path / "drop").iterdir()).unlink()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_lines(spark, files).count()


def test_small_input_files_are_coalesced_into_few_output_files(
    spark, warehouse, tmp_path
):
    write_files(tmp_path / "drop", 400)
    table = CsvLoader(str(tmp_path / "drop"), "numbers").load(warehouse)
    assert len(list_data_files(table)) <= spark.sparkContext.defaultParallelism
    assert_rows(table.read().select("id"), [(n,) for n in range(400)])


def count_jvm_calls(spark: SparkSession, action: Callable[[], object]) -> int:
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        action()
    return sum(
        call.args[0].startswith("c\n") for call in send_command_spy.call_args_list
    )


def test_land_files_sets_names_and_mtimes_on_executors(spark, tmp_path):
    archive_df = create_archive_df(spark, 600)
    assert (
        count_jvm_calls(
            spark, lambda: land_files(archive_df, Location(spark, str(tmp_path)))
        )
        < 600
    )
    mtime_by_content = {
        file.read_text(): file.stat().st_mtime for file in tmp_path.glob("*/*")
    }
    assert mtime_by_content == {
        f"id\n{n}\n\n": at(n).replace(tzinfo=UTC).timestamp() for n in range(600)
    }


@pytest.mark.parametrize("scheme", ["file://", "viewfs://mounted/all"])
def test_land_files_preserves_duplicate_archive_rows_on_any_file_system(
    spark, tmp_path, scheme
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./all", "file:///"
    )
    land_files(
        create_archive_df(spark, 2).union(create_archive_df(spark, 1)),
        Location(spark, f"{scheme}{tmp_path}"),
    )
    assert {file.name: file.read_text() for file in tmp_path.glob("*/*.csv")} == {
        "file=0_1709251200000000.csv": "id\n0\n\n" * 2,
        "file=1_1709251260000000.csv": "id\n1\n\n",
    }


def test_text_reader_is_used_only_for_possibly_compressed_files(spark, tmp_path):
    content = "﻿name\r\nZoë\r\n".encode() + b"\xff\n"
    (tmp_path / "plain.csv").write_bytes(content)
    assert "FileScan text" not in executed_plan(
        read_lines(spark, list_files(spark, str(tmp_path)).collect())
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    records_df = read_lines(spark, list_files(spark, str(tmp_path)).collect()).where(
        "is_record"
    )
    assert_rows(
        records_df.select("header", "fields"),
        [(["name"], ["Zoë"]), (["name"], ["�"])] * 2,
    )


def test_small_file_load_limits_tasks_per_stage_to_shuffle_parallelism(
    spark, warehouse, tmp_path
):
    write_files(tmp_path / "drop", 600)
    with batched_listing(spark):
        run = (
            CsvLoader(str(tmp_path / "drop"), "numbers")
            .start(Sinks(warehouse))
            .finish()
        )
    assert run.input_rows == 600
    assert max(tasks_per_stage(spark, run.query.runId)) <= get_shuffle_parallelism(
        spark
    )


def test_incremental_members_avoids_per_file_jvm_calls(spark, tmp_path):
    def count_calls_during_load(num_files: int) -> int:
        data_dir = str(tmp_path / str(num_files))
        create_archive_df(spark, num_files).selectExpr(
            "*", "'members' AS folder"
        ).write.parquet(f"{data_dir}/landing_files.parquet")

        def load_members() -> None:
            members_df = ingestion.incremental_members(spark, data_dir)
            assert_rows(
                members_df.select("file_id", "id"), [(n, n) for n in range(num_files)]
            )

        return count_jvm_calls(spark, load_members)

    small_load_calls = count_calls_during_load(50)
    large_load_calls = count_calls_during_load(650)
    assert large_load_calls - small_load_calls < 300


def test_direct_read_of_many_small_files_matches_file_scan(spark, tmp_path):
    folder = tmp_path / "drop [1]"
    write_files(folder, 400)
    (folder / "odd.csv").write_bytes("\ufeffname\r\nZoë\r\n".encode() + b"\xff\n")
    (folder / "empty.csv").touch()
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"id\n-1\n"))
    files = list_files(spark, str(tmp_path)).collect()
    (folder / "later.csv").write_text("id\n-2\n")
    direct_read_df = read_lines(spark, files)
    file_scan_df = read_lines(spark, files[::2]).union(read_lines(spark, files[1::2]))
    assert "FileScan binaryFile" not in executed_plan(direct_read_df)
    assert "ExistingRDD" not in executed_plan(file_scan_df)
    assert_rows(direct_read_df, file_scan_df.collect())


def test_direct_read_raises_when_listed_file_is_missing(spark, tmp_path):
    write_files(tmp_path / "drop", 400)
    files = list_files(spark, str(tmp_path)).collect()
    next((tmp_path / "drop").iterdir()).unlink()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_lines(spark, files).count()


def test_restart_discovers_new_files_without_redefining_stream(warehouse, tmp_path):
    write_files(tmp_path / "drop", 2)
    loader = CsvLoader(str(tmp_path / "drop"), "numbers")
    with patch(
        "tierline.sources.csv_loader.stream_files", wraps=stream_files
    ) as stream_files_spy:
        loader.load(warehouse)
        write_files(tmp_path / "drop" / "later", 1)
        loader.load(warehouse)
        table = loader.load(warehouse)
    assert stream_files_spy.call_count == 1
    assert_rows(table.read().select("id"), [(0,), (0,), (1,)])


def test_metadata_columns_are_computed_once_per_small_file(spark, warehouse, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text("id\n" + "1\n" * 50)
    call_counter = spark.sparkContext.accumulator(0)

    @F.udf(returnType="string", useArrow=False)
    def get_file_name(url: str) -> str:
        call_counter.add(1)
        return url.rpartition("/")[2]

    loader = CsvLoader(
        str(tmp_path / "drop"),
        "numbers",
        stamps=lambda: {"name": get_file_name("source_file")},
    )
    assert_rows(loader.load(warehouse).read().select("id", "name"), [(1, "a.csv")] * 50)
    assert call_counter.value == 1


def test_casting_many_columns_splits_lines_once_and_stays_within_jit_limit(
    spark, tmp_path, capsys
):
    headers = [f"c{n}" for n in range(30)]
    (tmp_path / "wide.csv").write_text(
        ",".join(headers) + "\n" + ",".join(map(str, range(30)))
    )
    lines_df = read_lines(spark, list_files(spark, str(tmp_path)).collect())
    records_df = cast_records(
        lines_df, CsvSchema(dict.fromkeys(headers, "bigint")), "source_file"
    )
    records_df.explain("codegen")
    max_jit_method_bytes = 8000
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= max_jit_method_bytes
    )
    lookup_nodes = [
        node
        for node in executed_plan(records_df).splitlines()
        if "array_position(" in node
    ]
    assert lookup_nodes and not any("split(" in node for node in lookup_nodes)
    assert_rows(records_df.select(*headers, "_rescued_data"), [(*range(30), None)])
