"""Test loaders on hand-written files. All CSV and JSON data is synthetic, including the malformed records."""

import gzip
import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, list_data_files
from tierline.files import Location
from tierline.queries import ingestion
from tierline.session import settings
from tierline.sources.csv_loader import (
    CsvLoader,
    NewColumnsError,
    schema_store,
    stamp_clock,
    store_folder_schemas,
)
from tierline.sources.csv_repair import widen_column
from tierline.sources.csv_text import explode_lines
from tierline.sources.csv_types import rescued_values
from tierline.sources.datasets import read_files
from tierline.sources.file_copy import start_file_copy
from tierline.sources.landing import land_files, stamp_archived
from tierline.sources.topics import decode, from_kafka_rows
from tierline.streaming.sinks import Sinks


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


def write_landing_file(
    landing_dir: Path, name: str, text: str, modified: int = 1_700_000_000
) -> None:
    (landing_dir / name).write_bytes(text.encode())
    os.utime(landing_dir / name, (modified, modified))


@pytest.mark.parametrize("split_bytes", ["128m", "8"])
def test_columns_are_resolved_by_per_file_header(
    spark, warehouse, landing, split_bytes
):
    write_landing_file(
        landing,
        "a.csv",
        '\ufeffid,name\r\n1,"Lee, ""Al"" "\r\n\r\n2\r\n3,Cy,surplus\r\nid,name',
    )
    write_landing_file(landing, "b é%20.csv", '\nname,id\n Di ,4\n"",5\n')
    write_landing_file(landing, "header only.csv", "id,name\n")
    write_landing_file(landing, "empty.csv", "")
    (landing / "packed [1].csv.gz").write_bytes(gzip.compress(b"name,id\nEd,6\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        bronze = (
            CsvLoader(str(landing), "people", hints={"id": "int"})
            .load(warehouse)
            .read()
        )
    expected = [
        (1, 'Lee, "Al" '),
        (2, None),
        (3, "Cy"),
        (None, "name"),
        (4, " Di "),
        (5, None),
        (6, "Ed"),
    ]
    assert_rows(bronze.select("id", "name"), expected)


def test_header_applies_to_all_splits_of_large_file(spark, warehouse, landing):
    write_landing_file(
        landing,
        "large.csv",
        "\n" * 3000 + "b,a\n" + "".join(f"{n},x{n}\n" for n in range(3000)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        bronze = CsvLoader(str(landing), "large").load(warehouse).read()
    assert len(bronze.inputFiles()) > 10
    assert_rows(bronze.select("a", "b"), [(f"x{n}", n) for n in range(3000)])


def test_inferred_schema_is_persisted_and_type_mismatches_are_rescued(
    warehouse, landing
):
    loader = CsvLoader(str(landing), "members", hints={"age": "int"})
    write_landing_file(
        landing,
        "first.csv",
        "id,age,score,active,since,note\n1,30,1.5,TRUE,2020-01-31,\n",
    )
    types = dict(loader.load(warehouse).read().dtypes)
    assert [
        types[name] for name in ("id", "age", "score", "active", "since", "note")
    ] == [*("bigint", "int", "double", "boolean", "date", "string")]
    write_landing_file(landing, "second.csv", "id,age,score\n2,old,2\n")
    bronze = loader.load(warehouse).read()
    assert dict(bronze.dtypes) == types
    valid_row, rescued_row = bronze.orderBy("id").collect()
    assert (valid_row["_rescued_data"], rescued_row.age, rescued_row.score) == (
        None,
        None,
        2.0,
    )
    rescued_value = {
        "column": "age",
        "value": "old",
        "type": "int",
        "reason": "not a valid int",
    }
    assert json.loads(rescued_row["_rescued_data"]) == {
        "file": rescued_row.source_file,
        "values": [rescued_value],
    }
    assert rescued_row.source_file.endswith("/second.csv")


def test_each_file_loads_once_regardless_of_modification_time(warehouse, landing):
    loader = CsvLoader(str(landing), "numbers", files_per_batch=1)
    assert loader.load(warehouse).read().count() == 0
    write_landing_file(landing, "a.csv", "n\n1\n1\n")
    loader.load(warehouse)
    write_landing_file(landing, "same content.csv", "n\n1\n1\n", modified=86_400)
    write_landing_file(landing, "c.csv", "n\n2\n")
    loader.load(warehouse)
    assert not loader.start(Sinks(warehouse)).finish().batches
    bronze = warehouse.table("numbers").read().select("n", F.year("load_time"))
    assert_rows(bronze, [(1, 2023), (1, 2023), (1, 1970), (1, 1970), (2, 2023)])


@pytest.mark.parametrize(
    "pace",
    [{"files_per_batch": 1}, {"files_per_batch": 20_000}, {"bytes_per_batch": 1}],
)
def test_batch_size_does_not_affect_types_or_rows(warehouse, landing, pace):
    loader = CsvLoader(str(landing), "numbers", **pace)
    for day, texts in enumerate(
        [["n\n1\n", "n\n1.5\n"], ["n\n2\n", "m,n\n3,4\n", "m\n3.5\n"]]
    ):
        for file_index, text in enumerate(texts):
            write_landing_file(
                landing,
                f"{day}-{file_index}.csv",
                text,
                modified=86_400 * day + file_index,
            )
        loader.load(warehouse)
    bronze = warehouse.table("numbers").read().select("n", "m")
    assert bronze.dtypes == [("n", "double"), ("m", "double")]
    assert_rows(
        bronze, [(1.0, None), (1.5, None), (2.0, None), (4.0, 3.0), (None, 3.5)]
    )


def test_member_headers_are_case_sensitive(spark, tmp_path):
    files = [
        (1, at(0), "ID,Name,age\n7,Ann,30\n"),
        (2, at(1), "id,name,age\n8,Bob,31\n"),
    ]
    archive = spark.createDataFrame(
        files, "file_id long, arrived_at timestamp_ntz, csv_text string"
    )
    archive.withColumn("folder", F.lit("members")).write.parquet(
        str(tmp_path / "landing_files.parquet")
    )
    members = ingestion.incremental_members(spark, str(tmp_path)).select(
        "file_id", "id", "name", "age"
    )
    assert_rows(members, [(1, None, None, 30), (2, 8, "Bob", 31)])


def test_widen_column_recovers_rescued_values_idempotently_and_applies_to_later_loads(
    warehouse, landing
):
    loader = CsvLoader(
        str(landing), "members", hints={"age": "int", "points": "bigint"}
    )
    write_landing_file(landing, "a.csv", "age,points\n1,7\n2,2.5\nold,3.5\n4,many\n")
    table = loader.load(warehouse)
    with pytest.raises(ValueError, match="cannot be widened"):
        widen_column(warehouse, loader, "points", "int")
    widen_column(warehouse, loader, "points", "double")
    repaired_files = list_data_files(table)
    widen_column(warehouse, loader, "points", "double")
    write_landing_file(landing, "b.csv", "age,points\n5,0.5\n")
    bronze = (
        loader.load(warehouse)
        .read()
        .select("points", "_recovered", rescued_values()["value"])
    )
    expected = [
        (7.0, None, None),
        (2.5, ["points"], None),
        (3.5, ["points"], ["old"]),
        (None, None, ["many"]),
    ]
    assert_rows(bronze, [*expected, (0.5, None, None)])
    assert repaired_files < list_data_files(table)


def test_load_time_can_use_current_timestamp(warehouse, landing):
    write_landing_file(landing, "a.csv", "n\n1\n2\n")
    start_time = datetime.now(UTC).replace(tzinfo=None)
    bronze = (
        CsvLoader(str(landing), "numbers", stamps=stamp_clock).load(warehouse).read()
    )
    (row,) = bronze.select("load_time").distinct().collect()
    assert start_time <= row.load_time <= datetime.now(UTC).replace(tzinfo=None)


@pytest.mark.parametrize(("typed", "value"), [(True, 7), (False, "7")])
def test_schema_evolution_adds_new_columns(warehouse, landing, typed, value):
    loader = CsvLoader(str(landing), "members", type_new_columns=typed)
    write_landing_file(landing, "a.csv", "id\n1\n")
    loader.load(warehouse)
    write_landing_file(landing, "b.csv", "visits,id\n7,2\n")
    assert_rows(
        loader.load(warehouse).read().select("id", "visits"), [(1, None), (2, value)]
    )


def test_strict_mode_fails_on_new_column_and_succeeds_on_retry(warehouse, landing):
    loader = CsvLoader(str(landing), "members", stop_on_new_columns=True)
    write_landing_file(landing, "a.csv", "id\n1\n")
    table = loader.load(warehouse)
    write_landing_file(landing, "b.csv", "id\n2\n")
    write_landing_file(landing, "c.csv", "id,city\n3,Oslo\n")
    with pytest.raises(NewColumnsError, match="city"):
        loader.load(warehouse)
    assert table.read().count() == 1 and "city" not in table.schema.names
    latest_version = schema_store(warehouse, "members").versions()[-1]
    assert (latest_version["added"], latest_version["reason"]) == (
        ["city"],
        "new columns stopped the load",
    )
    assert_rows(
        loader.load(warehouse).read().select("id", "city"),
        [(1, None), (2, None), (3, "Oslo")],
    )


def test_colliding_headers_get_unique_column_names(warehouse, landing):
    write_landing_file(
        landing,
        "a.csv",
        "id,ID,Unit Price,load_time,_load_id,header,fields\n1,2,3,4,5,6,7\n",
    )
    bronze = CsvLoader(str(landing), "clashing").load(warehouse).read()
    assert_rows(
        bronze.select(
            "id", "id_", "unit_price", "load_time_", "load_id", "header", "fields"
        ),
        [range(1, 8)],
    )


def test_loader_uses_previously_inferred_schema(spark, warehouse, landing):
    files = [("members", "id,code\n1,7\n"), ("members", "code\nx\n")]
    archive = spark.createDataFrame(files, "folder string, text string")
    store_folder_schemas(
        warehouse, explode_lines(archive, "text"), {"members": {"id": "int"}}
    )
    write_landing_file(landing, "a.csv", "id,code\n1,007\n")
    bronze = (
        CsvLoader(str(landing), "members").load(warehouse).read().select("id", "code")
    )
    assert (bronze.dtypes, bronze.first()) == (
        [("id", "int"), ("code", "string")],
        (1, "007"),
    )


@pytest.mark.parametrize("scheme", ["file://", "viewfs://mounted/all"])
def test_archived_files_land_on_any_file_system(spark, warehouse, landing, scheme):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./all", "file:///"
    )
    rows = [
        (-7, datetime(1969, 12, 31, 1, 2, 3, 4), "n\r\n1\r\n2"),
        (8, datetime(2024, 3, 10, 2, 30), "n\n3\n"),
    ]
    rows.append((9, datetime(2024, 3, 10), ""))
    archive = spark.createDataFrame(
        rows, "file_id long, arrived_at timestamp_ntz, csv_text string"
    )
    landing_dir = Location(spark, f"{scheme}{landing}")
    land_files(archive, landing_dir)
    bronze = (
        CsvLoader(landing_dir.uri, "landed", stamps=stamp_archived)
        .load(warehouse)
        .read()
    )
    assert_rows(
        bronze.select("file_id", "load_time", "n"),
        [(*rows[0][:2], 1), (*rows[0][:2], 2), (*rows[1][:2], 3)],
    )


def test_landed_files_are_streamed_in_arrival_order(spark, warehouse, landing):
    rows = [
        (file_id, at(minute), f"minute\n{minute}\n")
        for file_id, minute in enumerate([3, 1, 4, 2])
    ]
    archive = spark.createDataFrame(
        rows, "file_id long, arrived_at timestamp_ntz, csv_text string"
    )
    land_files(archive, Location(spark, str(landing)))
    bronze = (
        CsvLoader(str(landing), "landed", files_per_batch=1)
        .load(warehouse)
        .read_partitions()
    )
    assert [row.minute for row in bronze.orderBy("_load_id").collect()] == [1, 2, 3, 4]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_file_copy_merges_schemas_and_loads_each_file_once(
    spark, warehouse, landing, file_format
):
    table = warehouse.table("copied").declare("id bigint")
    row_counts = []
    for batch_df in (
        spark.range(0, 2, 1, 2),
        spark.range(2, 3, 1, 1).selectExpr("'x' AS tag", "id"),
        None,
    ):
        if batch_df:
            batch_df.write.format(file_format).save(
                str(landing / f"drop [{len(row_counts)}]")
            )
        row_counts.append(
            start_file_copy(Sinks(warehouse), str(landing), table, file_format)
            .finish()
            .input_rows
        )
    assert row_counts == [2, 1, 0]
    assert_rows(table.read(), [(0, None), (1, None), (2, "x")])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_batch_files_round_trip(spark, tmp_path, file_format):
    schema = "id bigint, seen timestamp_ntz"
    rows = [(2**40, datetime(2024, 3, 10, 2, 30)), (1, None)]
    spark.createDataFrame(rows, schema).write.format(file_format).save(
        str(tmp_path / "batch"), header=True
    )
    assert_rows(read_files(spark, str(tmp_path / "batch"), schema, file_format), rows)


def test_csv_batch_read_fails_on_swapped_columns(spark, landing):
    write_landing_file(landing, "swapped.csv", "device_id,user_id\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(
            spark, str(landing), "user_id bigint, device_id bigint", "csv"
        ).collect()


def test_decode_keeps_valid_fields_of_partially_invalid_records(spark):
    cases = {
        '{"rate": 1.5e2, "at": 86400000, "id": 7, "extra": {"id": 8}}': (
            "ok",
            7,
            150.0,
            datetime(1970, 1, 2),
            None,
        ),
        '{"id": "n/a", "rate": "NaN", "at": 99999999999999999, "name": "of another topic"}': (
            "ok",
            *[None] * 4,
        ),
        '{"id": 3000000000, "rate": 2}': ("ok", None, 2.0, None, None),
        '{"id": 7} trailing': ("malformed", *[None] * 4),
        '{"id": 7, "rate": NaN}': ("malformed", *[None] * 4),
        '{"id": 7, "name": "cut': ("malformed", *[None] * 4),
    }
    sent_at = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    rows = [
        (None, payload.encode(), "pulse", 0, offset, sent_at)
        for offset, payload in enumerate(cases)
    ]
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(rows, kafka_schema)
    topic_schemas = {
        "pulse": {"id": "int", "rate": "double", "at": "timestamp_ntz"},
        "person": {"name": "string"},
    }
    decoded_df = decode(from_kafka_rows(kafka_df), topic_schemas)
    expected = [(offset, *row) for offset, row in enumerate(cases.values())]
    assert_rows(
        decoded_df.select("offset_no", "status", "id", "rate", "at", "name"), expected
    )
    assert decoded_df.first().record_time == datetime(2024, 3, 10, 2, 30)
