import random
from itertools import combinations

import pytest

from tests.llm.brute_force import simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    generate_text,
    read_dataset_columns,
)
from tests.support import assert_rows, executed_plan
from tierline.llm import queries
from tierline.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    near_duplicate_groups,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    expected = simhash_groups(
        read_dataset_columns(medium_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.simhash_groups(spark, medium_dir),
        [(a, f"{value:016x}", b) for a, value, b in expected],
    )


def test_edge_case_groups_match_brute_force(spark):
    groups = near_duplicate_groups(create_edge_case_documents(spark)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        groups,
        [(a, signed(value), b) for a, value, b in simhash_groups(EDGE_CASE_ROWS)],
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    bits = [0, 1, 2, 3, 31, 32, 62, 63, *rng.sample(range(4, 31), 4)]
    flip_masks = {
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3))) for _ in range(60)
    }
    values = {centre ^ mask for centre in centres for mask in flip_masks}
    df = spark.createDataFrame(
        [(signed(value),) for value in values] * 2, "fingerprint long"
    )
    expected = [
        sorted(map(signed, (a, b)))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert sorted(map(sorted, find_similar_pairs(df, distance).collect())) == sorted(
        expected
    )


def test_fingerprints_are_shuffle_joined_and_not_broadcast(spark):
    plan = executed_plan(
        find_similar_pairs(spark.range(100).selectExpr("xxhash64(id) AS fingerprint"))
    )
    assert (
        "ShuffledHashJoin" in plan
        and plan.count("BroadcastHashJoin") == 1
        and "NestedLoop" not in plan
    )


def test_join_partitions_scale_with_fingerprint_count(spark):
    fingerprints = spark.range(256).toDF("fingerprint")
    pairs = find_similar_pairs(fingerprints, max_distance=1, residents_per_task=16)
    assert pairs.rdd.getNumPartitions() == 16
    assert pairs.count() == 256 * 8 // 2


def test_breaks_ties_deterministically_when_id_and_text_are_equal(spark):
    rows = [(1, "one text", "en", source) for source in "cab"]
    assert_rows(
        drop_near_duplicates(create_documents(spark, rows, partitions=1)),
        [(1, "one text", "en", "a")],
    )


def test_keeps_one_row_per_group(spark):
    base = generate_text(1, 4_000)
    rows = [(n, base + " tail" * (n % 2)) for n in range(10, 310)] + [
        (5, generate_text(2, 50))
    ] * 3
    rows += [
        (None, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (None, base),
        (1, None),
        (2, ""),
    ]
    deduplicated = drop_near_duplicates(create_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows(
        deduplicated,
        [
            (10, base),
            (5, generate_text(2, 50)),
            (None, generate_text(3, 50)),
            (None, generate_text(4, 50)),
            (1, None),
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents(spark, [])).isEmpty()
