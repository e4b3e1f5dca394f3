"""Test change feeds and merges against row-by-row reference results."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows
from tierline.operators.changes import ChangeFeed
from tierline.operators.merge import AmbiguousMergeError, Merge, source_assignments

FEED = ChangeFeed(["key"], ["value"], "time", ["id"], "op = 'delete'")
CHANGE = st.tuples(
    st.sampled_from([1, 1, 2, None]),
    st.integers(0, 6),
    st.sampled_from([None, "a", "b"]),
    st.sampled_from(["put", None, "delete"]),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(CHANGE, max_size=40))
def test_history_and_current_rows_match_sequential_replay(spark, changes):
    rows = [
        (key, time, change_id, value, op)
        for change_id, (key, time, value, op) in enumerate(changes)
    ]
    expected_history, expected_current = [], []
    for key in {row[0] for row in rows}:
        key_changes = sorted(row[1:] for row in rows if row[0] == key)
        deduplicated_changes = [
            list(group)[-1]
            for _, group in itertools.groupby(key_changes, lambda change: change[0])
        ]
        open_version = None
        for time, _, value, op in deduplicated_changes:
            if open_version and (op == "delete" or value != open_version[0]):
                expected_history.append((key, *open_version, time, False))
                open_version = None
            if op != "delete" and not open_version:
                open_version = (value, time)
        if open_version:
            expected_history.append((key, *open_version, None, True))
            expected_current.append((key, open_version[0], deduplicated_changes[-1][0]))

    df = spark.createDataFrame(
        rows + rows[::3], "key int, time int, id int, value string, op string"
    )
    assert_rows(FEED.history(df), expected_history)
    assert_rows(FEED.current(df), expected_current)


@pytest.fixture
def target(spark):
    rows = [
        (1, "Ann", 30),
        (2, "Bo", 40),
        (2, "Bo twice", 41),
        (3, "Cy", 50),
        (None, "No id", 60),
    ]
    return spark.createDataFrame(rows, "id int, name string, age int")


@pytest.fixture
def source(spark):
    rows = [
        (1, None, 31),
        (2, "Bob", 17),
        (4, "Di", 20),
        (4, "Di twice", 10),
        (None, "No id", 60),
    ]
    return spark.createDataFrame(rows, "id int, name string, age bigint")


def test_merge_updates_inserts_and_deletes(target, source):
    merge = Merge(
        ["id"],
        source_assignments("name"),
        source_assignments("id", "name"),
        delete_missing_when="true",
    )
    expected = [
        (1, None, 30),
        (2, "Bob", 40),
        (2, "Bob", 41),
        (4, "Di", None),
        (4, "Di twice", None),
    ]
    assert_rows(merge.apply(target, source), [*expected, (None, "No id", None)])


def test_merge_supports_conditional_clauses(target, source):
    merge = Merge(
        ["id"],
        update={"age": "target.age + source.age"},
        insert=source_assignments("id", "name", "age"),
        update_when="source.name <> ''",
        insert_when="source.age BETWEEN 18 AND 59",
        delete_when="target.age = 41",
        delete_missing_when="target.id > 2",
    )
    merged = merge.apply(target, source)
    assert merged.dtypes == target.dtypes
    assert_rows(
        merged, [(1, "Ann", 30), (2, "Bo", 57), (4, "Di", 20), (None, "No id", 60)]
    )


def test_merge_without_clauses_is_noop(target, source):
    assert_rows(Merge(["id"]).apply(target, source), target.collect())


def test_merge_rejects_multiple_source_rows_matching_one_target_row(target, source):
    with pytest.raises(AmbiguousMergeError, match="'id': 1"):
        Merge(["id"], source_assignments("name")).apply(
            target, source.union(source.where("id = 1"))
        )


def test_merge_rejects_unknown_columns(target, source):
    with pytest.raises(ValueError, match="nmae"):
        Merge(["id"], {"nmae": "source.name"}).apply(target, source)
