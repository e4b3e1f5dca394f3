import itertools
from datetime import datetime, timedelta
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.odd_data import COUNTRIES
from tests.support import (
    assert_rows,
    list_data_files,
    count_scanned_files,
    count_file_rows,
)
from tierline.operators.dedup import latest_per_key
from tierline.operators.merge import AmbiguousMergeError, Merge, source_assignments
from tierline.operators.quality import (
    ConstraintViolationError,
    SchemaMismatchError,
    not_null_rules,
)
from tierline.queries.common import read_payroll_log
from tierline.session import settings
from tierline.streaming.sinks import Sinks
from tierline.streaming.triggers import every
from tierline.tables import catalog
from tierline.tables.compaction import compact_folder, compact_loads, optimize
from tierline.tables.guarded import append_valid_writes, append_with_identity
from tierline.tables.soft_delete import AmendedTable
from tierline.tables.table import BatchId
from tierline.tables.upsert import (
    ROWS_PER_LOAD_KEY,
    split_by_key,
    lookup,
    merge_into,
    upsert,
)
from tierline.tables.versioned import HistoryPruned, VersionedTable
from tierline.tables.warehouse import Warehouse

SCHEMA = "id int, year int, country string, version int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def sales(warehouse):
    return warehouse.table("sales").declare(SCHEMA, partition_by=["year", "country"])


def upsert_latest(table, updates_df) -> None:
    upsert(
        table,
        updates_df,
        ["id", "year"],
        lambda df: latest_per_key(df, ["id", "year"], ["version"]),
    )


def test_partition_values_round_trip(sales, rows):
    values = [
        (n, None if n % 2 else 2022, country, 1) for n, country in enumerate(COUNTRIES)
    ]
    upsert_latest(sales, rows(*values))
    assert_rows(sales.read(), values)
    for country in set(COUNTRIES) - {None}:
        assert sales.read().where(
            F.col("country") == country
        ).count() == COUNTRIES.count(country)
    updated_values = [(n, year, COUNTRIES[n - 1], 2) for n, year, _, _ in values]
    upsert_latest(sales, rows(*updated_values))
    assert_rows(sales.read(), updated_values)


def test_sql_table_returns_path_safe_partition_values_and_exact_view_returns_all(
    spark, sales, rows
):
    sales.append(rows(*((1, 2022, country, 1) for country in COUNTRIES)))
    path_unsafe = {"", "__HIVE_DEFAULT_PARTITION__", "é" * 300, "nul\x00", "/" * 100}
    assert_rows(
        spark.sql(f"SELECT DISTINCT country FROM {sales.name}"),
        zip(set(COUNTRIES) - path_unsafe),
    )
    assert_rows(spark.sql(f"SELECT country FROM {sales.name}_exact"), zip(COUNTRIES))


def test_filters_and_lookups_prune_partitions(sales, rows):
    sales.append(
        rows(
            (1, 2021, "France", 1),
            (2, 2022, "France", 1),
            (3, 2022, "Spain", 1),
            (4, None, "Spain", 1),
        )
    )
    assert (
        count_scanned_files(sales.read().where("year = 2022 AND country = 'France'"))
        == 1
    )
    assert (
        count_scanned_files(
            lookup(
                sales, rows((1, 2021, "Spain", 2), (9, None, None, 2)), ["id", "year"]
            )
        )
        == 2
    )


def test_upsert_rewrites_only_affected_load_and_partition(sales, rows):
    upsert_latest(sales, rows((1, 2022, "France", 1), (2, 2022, "Spain", 1)))
    first_load_files = list_data_files(sales)
    upsert_latest(sales, rows((3, 2022, "France", 1), (4, 2022, "France", 1)))
    upsert_latest(sales, rows((3, 2022, "Spain", 2), (1, 2022, "Stale", 0)))
    assert first_load_files < list_data_files(sales)
    assert_rows(
        sales.read().select("id", "country"),
        [(1, "France"), (2, "Spain"), (3, "Spain"), (4, "France")],
    )
    assert len(sales.superseded_folders()) == 1


@pytest.mark.parametrize("size", [200, 2_000])
def test_sparse_updates_rewrite_one_bucket_each_regardless_of_table_size(
    spark, warehouse, size
):
    table = warehouse.table("counters").declare("id bigint, version int")

    def upsert_version(ids_df, version: int) -> int:
        batch_df = ids_df.withColumn("version", F.lit(version))
        return upsert(
            table,
            batch_df,
            ["id"],
            lambda df: latest_per_key(df, ["id"], ["version"]),
            split_by_key(["id"]),
        )

    with settings(spark, {ROWS_PER_LOAD_KEY: "50"}):
        upsert_version(spark.range(size), 1)
    files_before = list_data_files(table)
    assert upsert_version(spark.range(0, size, size // 2), 2) == 2
    assert count_file_rows(list_data_files(table) - files_before) < 2 * 70
    assert table.read().selectExpr("count(*)", "sum(version)").first() == (
        size,
        size + 2,
    )


def test_noop_upsert_skips_write(sales, rows):
    batch_df = rows((1, 2022, "France", 1), (None, None, None, None))
    upsert_latest(sales, batch_df)
    write_no_before = sales.definition.write_no
    upsert_latest(sales, batch_df)
    upsert_latest(sales, batch_df.limit(0))
    assert sales.definition.write_no == write_no_before


def test_empty_partition_is_dropped_from_catalog(spark, sales, rows):
    upsert_latest(sales, rows((1, 2022, "France", 1)))
    upsert_latest(sales, rows((1, 2022, "Spain", 2)))
    assert [row.country for row in spark.table(sales.name).collect()] == ["Spain"]
    assert spark.sql(f"SHOW PARTITIONS {sales.name}").count() == 1


def test_files_are_sorted_after_appends_and_rewrites(spark, warehouse):
    table = warehouse.table("sorted").declare(
        SCHEMA, partition_by=["year", "country"], sort_by=["version"]
    )
    for size in (2000, 3000):
        exprs = [
            "int(id)",
            "int(id % 2) AS year",
            "'France' AS country",
            f"hash(id, {size}) AS version",
        ]
        upsert_latest(table, spark.range(size).selectExpr(*exprs))
        for file in list_data_files(table):
            versions = [
                row.version for row in spark.read.parquet(unquote(file)).collect()
            ]
            assert len(versions) > 100 and versions == sorted(versions)


def test_writes_are_visible_across_table_handles(spark, warehouse, sales, rows):
    other = Warehouse(spark, warehouse.schema, warehouse.root.uri).table("sales")
    for row_id, handle in enumerate([sales, other, other, sales, other], start=1):
        handle.append(rows((row_id, 2022, "France", 1)))
    assert sales.read().count() == other.read().count() == 5


def test_rows_with_load_id_do_not_overwrite_existing_load(spark, sales, rows):
    sales.append(rows((1, 2022, "France", 1), (2, 2022, "France", 1)))
    sales.append(
        spark.sql(f"SELECT * EXCEPT (country_verbatim) FROM {sales.name} WHERE id = 1")
    )
    with pytest.raises(ValueError, match="displace"):
        sales.rewrite_partitions(set(), sales.read_partitions().where("id = 2"))
    assert_rows(sales.read().select("id"), [(1,), (1,), (2,)])


def test_batch_append_is_idempotent_per_stream(sales, rows):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b", 0),
    ):
        sales.append(rows((1, 2022, "France", 1)), batch=batch_id)
    assert sales.read().count() == 3


@pytest.mark.parametrize("write", ["append", "overwrite", "replace"])
def test_failed_write_leaves_no_partial_output(spark, sales, rows, write):
    sales.append(rows((1, 2022, "France", 1)))
    entries_before = sales.folder.glob("*")
    failing_df = spark.range(100).selectExpr(
        "int(id)", "1 AS year", "'x' AS country", "int(1 / (id - 99)) AS version"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        getattr(sales, write)(failing_df)
    assert_rows(sales.read(), [(1, 2022, "France", 1)])
    assert sales.folder.glob("_write*") == entries_before


def test_table_is_recovered_when_catalog_is_empty(spark, warehouse, sales, rows):
    upsert_latest(sales, rows((1, 2022, "France", 1), (2, None, "", 1)))
    upsert_latest(sales, rows((1, 2022, "Spain", 2)))
    spark.sql(f"DROP SCHEMA {warehouse.schema} CASCADE")
    reopened = Warehouse(spark, warehouse.schema, warehouse.root.uri).table("sales")
    assert_rows(reopened.read(), [(1, 2022, "Spain", 2), (2, None, "", 1)])


def test_metadata_file_size_is_constant_across_appends(spark, warehouse, sales, rows):
    values = [
        (n, 2022, country, 1) for n, country in enumerate(["France", "a/b", None])
    ]
    for value in values:
        sales.append(rows(value))
    assert len({file.size() for file in sales.folder.glob("*/_table.json")}) == 1
    spark.sql(f"DROP SCHEMA {warehouse.schema} CASCADE")
    assert_rows(
        Warehouse(spark, warehouse.schema, warehouse.root.uri).table("sales").read(),
        values,
    )


def test_write_recovers_from_crash_before_catalog_update(sales, rows, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tierline.tables.table.register", lambda *_: 1 / 0)
        sales.append(rows((1, 2022, "France", 1)), batch=BatchId("a", 0))
    sales.append(rows((1, 2022, "France", 1)), batch=BatchId("a", 0))
    assert sales.read().count() == 1


@pytest.mark.parametrize(
    "columns", [["id + 1 AS id"], ["id + 1 AS id", "7 AS wider"], ["'x' AS other"]]
)
@pytest.mark.parametrize("keeps_failing", [False, True])
def test_replace_preserves_existing_rows_when_any_statement_fails(
    spark, warehouse, monkeypatch, columns, keeps_failing
):
    table = warehouse.table("staff").replace(spark.range(1))
    original_sql = spark.sql
    for fail_at in itertools.count():
        commands = []

        def failing_sql(statement: str):
            tokens = statement.split()
            commands.append(
                (tokens[0], *tokens[3:5]) if tokens[0] == "ALTER" else tokens[0]
            )
            if (
                len(commands) == fail_at + 1
                or keeps_failing
                and commands[fail_at : fail_at + 1] == commands[-1:]
            ):
                raise ConnectionError(statement)
            return original_sql(statement)

        replacement_df = table.read().selectExpr(*columns)
        try:
            with monkeypatch.context() as patch:
                patch.setattr(spark, "sql", failing_sql)
                table.replace(replacement_df)
            break
        except ConnectionError:
            assert_rows(spark.sql(f"SELECT * FROM {table.name}"), [(0,)])
            assert_rows(table.read(), [(0,)])
    assert fail_at >= 2
    assert_rows(spark.table(table.name), spark.range(1).selectExpr(*columns).collect())


@pytest.mark.parametrize("partition_by", [(), ("country",)])
def test_ctas_table_supports_appends_and_upserts(spark, warehouse, rows, partition_by):
    table = warehouse.table("sales").replace(
        rows((1, 2022, "France", 1)), partition_by=partition_by
    )
    files_before = list_data_files(table)
    table.append(rows((2, 2022, "France", 1)))
    assert files_before < list_data_files(table)
    upsert_latest(table, rows((1, 2022, "Spain", 2)))
    assert_rows(
        spark.sql(f"SELECT id, country FROM {table.name}"),
        [(1, "Spain"), (2, "France")],
    )


@pytest.mark.parametrize("partition_by", [(), ("country",)])
def test_ctas_table_supports_upsert_as_first_write(warehouse, rows, partition_by):
    initial_df = rows((1, 2022, "Peru", 1), (2, 2022, "Peru", 1))
    table = warehouse.table("sales").replace(initial_df, partition_by=partition_by)
    upsert_latest(table, rows((1, 2022, "Spain", 2), (3, 2022, "Peru", 1)))
    assert_rows(
        table.read().select("id", "country"), [(1, "Spain"), (2, "Peru"), (3, "Peru")]
    )


def test_upsert_moves_rows_between_generated_partitions(warehouse, rows):
    layout = {"partition_by": ["initial"], "generated": {"initial": "left(country, 1)"}}
    table = warehouse.table("sales").declare(f"{SCHEMA}, initial string", **layout)
    upsert_latest(table, rows((1, 2022, "France", 1), (2, 2022, "Fiji", 1)))
    upsert_latest(table, rows((1, 2022, "Spain", 2), (3, 2022, None, 1)))
    assert_rows(table.read().select("id", "initial"), [(1, "S"), (2, "F"), (3, None)])


def test_replace_rejects_externally_created_table(spark, warehouse):
    catalog.create_table_as(spark.range(3), warehouse.qualified("theirs"))
    with pytest.raises(ValueError, match="already has a table"):
        warehouse.table("theirs").replace(spark.range(1))
    assert spark.table(warehouse.qualified("theirs")).count() == 3


def test_schema_is_enforced_unless_merge_schema_is_enabled(spark, sales, rows):
    sales.append(rows((1, 2022, "France", 1)))
    extra_column_df = spark.createDataFrame([("web", 2)], "channel string, id int")
    for write in (sales.append, sales.overwrite):
        with pytest.raises(SchemaMismatchError):
            write(extra_column_df)
    with pytest.raises(SchemaMismatchError):
        sales.append(extra_column_df.withColumn("id", F.lit("two")), merge_schema=True)
    sales.append(extra_column_df, merge_schema=True)
    assert_rows(
        sales.read(), [(1, 2022, "France", 1, None), (2, None, None, None, "web")]
    )


@pytest.fixture
def staff(spark, warehouse):
    rules = not_null_rules("id") | {"paid": "salary > 0"}
    table = warehouse.table("staff")
    table.declare(
        "id int, salary double, tax double",
        generated={"tax": "salary * 0.2"},
        constraints=rules,
    )
    table.append(
        spark.createDataFrame([(1, 100.0), (2, 50.0)], "id int, salary double")
    )
    return Warehouse(spark, warehouse.schema, warehouse.root.uri).table("staff")


UPSERT_SALARY = Merge(
    ["id"], source_assignments("salary"), source_assignments("id", "salary")
)


def test_generated_column_definition_is_persisted(spark, staff):
    updates_df = spark.createDataFrame([(2, 60.0), (3, 10.0)], "id int, salary double")
    for _ in range(2):
        merge_into(staff, updates_df, UPSERT_SALARY)
        assert_rows(staff.read(), [(1, 100.0, 20.0), (2, 60.0, 12.0), (3, 10.0, 2.0)])
    with pytest.raises(SchemaMismatchError, match="generated"):
        staff.append(staff.read())


def test_rejected_appends_and_merges_leave_table_unchanged(spark, staff):
    rows_before = staff.read().collect()
    invalid_df = spark.createDataFrame([(1, 5.0), (3, None)], "id int, salary double")
    with pytest.raises(ConstraintViolationError, match="paid"):
        staff.append(invalid_df)
    with pytest.raises(ConstraintViolationError):
        merge_into(staff, invalid_df, UPSERT_SALARY)
    with pytest.raises(AmbiguousMergeError):
        merge_into(staff, invalid_df.union(invalid_df), UPSERT_SALARY)
    assert_rows(staff.read(), rows_before)


def test_rejected_writes_report_violated_constraints(spark, warehouse, staff):
    writes_df = spark.createDataFrame(
        [(7, 1.0), (7, -1.0), (8, 1.0), (8, 2.0), (None, None)], "id int, salary double"
    )
    validation_df = append_valid_writes(
        staff, writes_df, ["id"], warehouse.table("verdicts")
    )
    assert_rows(
        validation_df.select("id", "violated"),
        [(7, ["paid"]), (8, []), (None, ["id_not_null", "paid"])],
    )
    assert_rows(staff.read().select("id"), [(1,), (2,), (8,), (8,)])


def test_identity_values_are_unique_increasing_and_stable(spark, warehouse):
    table = warehouse.table("keys").declare("id bigint, key bigint")
    snapshots = []
    for df in (
        spark.range(500).union(spark.range(9)),
        *[spark.range(900).selectExpr("nullif(id, 600) AS id")] * 2,
    ):
        append_with_identity(table, df, ["id"], "key")
        snapshots.append(dict(table.read().collect()))
    first, second, replayed = snapshots
    assert table.read().count() == len(set(second.values())) == 899
    assert first.items() <= second.items() and replayed == second
    assert 0 < min(first.values()) and max(first.values()) < min(
        second[key] for key in second.keys() - first.keys()
    )


def test_soft_deletes_do_not_rewrite_files_until_merged_into_base_table(
    warehouse, sales, rows
):
    sales.append(
        rows(
            (1, 2021, "France", 1),
            (2, 2022, "Spain", 1),
            (3, 2022, "Spain", None),
            (4, 2022, None, 1),
        )
    )
    files_before = list_data_files(sales)
    amended = AmendedTable(sales, warehouse.table("amendments"), ["id"])
    amended.update("id > 1", {"version": "version + 1"})
    amended.delete("version = 2 AND country = 'Spain'")
    amended.update("version = 2", {"version": "version + 1", "country": "'Italy'"})
    expected = [(1, 2021, "France", 1), (3, 2022, "Spain", None), (4, 2022, "Italy", 3)]
    assert_rows(amended.read(), expected)
    assert list_data_files(sales) == files_before and sales.read().count() == 4

    amended.fold()
    assert_rows(sales.read(), expected)
    assert_rows(amended.read(), expected)
    assert (
        amended.amendments.is_empty()
        and len(list_data_files(sales) & files_before) == 1
    )


def test_soft_deletes_and_updates_do_not_affect_later_appends(warehouse, sales, rows):
    sales.append(
        rows((1, 2022, "France", 1), (2, 2022, "France", 1), (None, 2022, "France", 1))
    )
    amended = AmendedTable(sales, warehouse.table("amendments"), ["id"])
    amended.delete("id = 1 OR id IS NULL")
    amended.update("id = 2", {"version": "5"})
    sales.append(
        rows((1, 2022, "France", 1), (2, 2022, "France", 9), (3, 2022, "France", 1))
    )
    amended.delete("id = 3")
    expected = [(1, 2022, "France", 1), (2, 2022, "France", 9)]
    assert_rows(amended.read(), expected)
    with pytest.raises(ValueError, match="Fold"):
        compact_loads(sales)
    amended.fold()
    compact_loads(sales)
    assert_rows(sales.read(), expected)


def test_clones_share_or_copy_files_and_are_isolated_from_later_writes(
    warehouse, sales, rows
):
    upsert_latest(sales, rows((1, 2022, "France", 1), (2, 2022, "", 1)))
    shallow, deep = (
        sales.clone_to(warehouse.table(name), deep=name == "deep")
        for name in ("shallow", "deep")
    )
    assert list_data_files(shallow) == list_data_files(sales) and not list_data_files(
        deep
    ) & list_data_files(sales)
    assert (deep.schema, deep.definition.partition_by) == (
        sales.schema,
        sales.definition.partition_by,
    )
    for version, table in enumerate((sales, shallow, deep), start=5):
        upsert_latest(table, rows((1, 2022, "France", version)))
        table.append(rows((3, 2022, "", version)))
    for version, table in enumerate((sales, shallow, deep), start=5):
        assert_rows(
            table.read(),
            [(1, 2022, "France", version), (2, 2022, "", 1), (3, 2022, "", version)],
        )


def test_small_loads_are_compacted_within_partitions(sales, rows):
    values = [(n, 2022, "France" if n else "Spain", 1) for n in range(4)]
    for value in values:
        sales.append(rows(value))
    assert (
        compact_loads(sales),
        compact_loads(sales),
        len(list_data_files(sales)),
    ) == (3, 0, 2)
    assert_rows(sales.read(), values)
    upsert_latest(sales, rows((0, 2022, "Spain", 2)))
    with pytest.raises(ValueError, match="twice"):
        sales.stream()


def test_stream_reads_rows_exactly_once_across_upserts_and_compaction(spark, warehouse):
    source, target = (
        warehouse.table(name).declare("id bigint") for name in ("source", "copy")
    )
    with Sinks(warehouse, every("3 seconds")).append_batches(
        source.stream(), target
    ) as query:
        for n in range(45):
            upsert(
                source, spark.range(n, n + 1, numPartitions=1), ["id"], lambda df: df
            )
        assert compact_loads(source) == 45
        query.wait_until_idle()
    optimize(source, ["id"], 4)
    source.append(spark.range(45, 46))
    Sinks(warehouse).append_batches(source.stream(), target).finish()
    assert_rows(target.read(), zip(range(46)))
    assert_rows(source.read(), zip(range(46)))


def test_optimized_table_preserves_constraints_and_files_after_appends(spark, staff):
    optimize(staff, ["id", "salary"], 2)
    optimized_files = list_data_files(staff)
    staff.append(spark.createDataFrame([(3, 10.0)], "id int, salary double"))
    with pytest.raises(ConstraintViolationError):
        staff.append(spark.createDataFrame([(4, 0.0)], "id int, salary double"))
    assert len(optimized_files) == 2 and optimized_files < list_data_files(staff)
    assert_rows(staff.read(), [(1, 100.0, 20.0), (2, 50.0, 10.0), (3, 10.0, 2.0)])


def test_folder_compaction_derives_file_count_from_data_size(spark, warehouse):
    input_dir = warehouse.root / "small"
    spark.range(0, 40_000, 1, 40).write.parquet(input_dir.uri)
    assert compact_folder(input_dir, warehouse.root / "one") == (40, 1)
    assert compact_folder(
        input_dir, warehouse.root / "four", file_bytes=input_dir.size() // 4 + 1
    ) == (40, 4)
    assert_rows(
        spark.read.parquet((warehouse.root / "four").uri),
        spark.read.parquet(input_dir.uri).collect(),
    )


@pytest.fixture
def payroll(spark, warehouse, small_dir):
    table = warehouse.table("payroll")
    table.append(read_payroll_log(spark, small_dir).rows)
    return VersionedTable(table, ["emp_id"])


def state(table: VersionedTable, **as_of) -> list:
    return sorted(table.read(**as_of).drop("version_no").collect())


def test_restore_reverts_to_version_and_preserves_history(payroll):
    expected = state(payroll, version=20)
    latest = state(payroll)
    new_version = payroll.restore(20)
    assert (
        state(payroll) == expected != latest == state(payroll, version=new_version - 1)
    )


def test_prune_retains_recent_versions_and_rejects_access_to_expired_versions(payroll):
    cutoff = payroll.log.rows.agg(F.max("changed_at")).first()[0] - timedelta(days=7)
    oldest_version = payroll.log.last_version(cutoff)
    as_of_options = [
        {"time": cutoff},
        {"version": oldest_version},
        {"version": oldest_version + 3},
        {},
    ]
    snapshots_before = [state(payroll, **as_of) for as_of in as_of_options]
    log_count_before = payroll.log.rows.count()
    payroll.prune()
    files_after_prune = list_data_files(payroll.table)
    payroll.prune()
    payroll.prune(timedelta(days=30))
    assert [state(payroll, **as_of) for as_of in as_of_options] == snapshots_before
    assert (
        payroll.log.rows.count() < log_count_before
        and list_data_files(payroll.table) == files_after_prune
    )
    for expired_as_of in (
        {"version": oldest_version - 1},
        {"time": datetime(2024, 12, 6)},
    ):
        with pytest.raises(HistoryPruned):
            payroll.read(**expired_as_of)
    with pytest.raises(HistoryPruned):
        payroll.restore(0)


def test_view_visibility_matches_scope(spark, warehouse, sales, rows):
    query = f"SELECT id FROM {sales.name}"
    other_session = spark.newSession()
    permanent_view = catalog.create_view(
        spark, warehouse.qualified("ids"), query, "permanent"
    )
    global_view = catalog.create_view(spark, "shared_ids", query, "global")
    session_view = catalog.create_view(spark, "private_ids", query, "session")
    sales.append(rows((1, 2022, "France", 1)))
    assert (
        other_session.table(permanent_view).count()
        == other_session.table(global_view).count()
        == spark.table(session_view).count()
        == 1
    )
    assert catalog.describe_table(spark, permanent_view) == catalog.Description(
        "view", None, [("id", "int")]
    )
    with pytest.raises(AnalysisException):
        other_session.table(session_view)


def test_describe_returns_schema_catalog_and_table_metadata(spark, warehouse, sales):
    assert (
        catalog.describe_schema(spark, warehouse.schema)["Namespace Name"]
        == warehouse.schema
    )
    assert catalog.describe_catalog(spark)[warehouse.schema] == ["sales", "sales_exact"]
    assert catalog.describe_table(spark, sales.name).kind == "external"


@pytest.mark.parametrize("name", ["../escape", "a.b", "Upper", ""])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.table(name)
