import random

import pytest

from tests.llm.brute_force import overlaps
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    generate_text,
    uses_python_workers,
)
from tests.support import assert_matches_sql, assert_rows
from tierline.llm import queries
from tierline.llm.decontamination import measure_contamination, drop_contaminated
from tierline.operators import joins
from tierline.operators.joins import MAX_BROADCAST_BYTES
from tierline.session import settings

BENCHMARK_SCHEMA = "item_id long, text string"


def test_sample_corpus_overlap_matches_sql(spark, small_dir):
    overlap = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql(overlap, queries.BENCHMARK_OVERLAP_SQL, small_dir)
    assert not overlap.where("contaminated").isEmpty() and not uses_python_workers(
        overlap
    )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(10, 2**26), (10, 0), (7, 2**26)]
)
def test_finds_all_matches_with_many_duplicate_hashes(spark, window, broadcast_bytes):
    rng = random.Random(window)

    def random_text(num_words: int, vocabulary: str = "ab") -> str:
        return " ".join(rng.choices(vocabulary, k=num_words))

    items = [(n, random_text(n)) for n in range(6, 30)] + [
        (n, random_text(n, "cdefg")) for n in range(1, 6)
    ]
    rows = [
        (n, random_text(rng.randint(0, 60), "ab" if n % 2 else "abcdefg"))
        for n in range(200)
    ]
    rows += [(1_000 + n, item) for n, item in items]
    with settings(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        overlap = measure_contamination(
            create_documents(spark, rows),
            spark.createDataFrame(items, BENCHMARK_SCHEMA),
            window,
        )
        assert_rows(overlap.drop("spans"), overlaps(rows, items, window))


def test_edge_case_rows_and_items_match_brute_force(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "two, words"),
        (3, "two, words"),
        (None, "ONE"),
        (4, "école İSTANBUL"),
    ]
    items += [
        (5, "école école"),
        (6, "la " * 12),
        (7, generate_text(7, 25)),
        (8, generate_text(11, 30_000)[-200:]),
    ]
    overlap = measure_contamination(
        create_edge_case_documents(spark),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert_rows(overlap.drop("spans"), overlaps(EDGE_CASE_ROWS, items))


def test_extends_matches_to_spans_and_ignores_nine_word_overlap(spark):
    item = [f"w{n}" for n in range(30)]
    rows = [
        (1, " ".join(["x", *item[:14], "y", "z", *item[20:]])),
        (2, " ".join(item[5:14])),
        (3, None),
    ]
    docs = create_documents(spark, rows)
    benchmark = spark.createDataFrame([(1, " ".join(item))], BENCHMARK_SCHEMA)
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in measure_contamination(docs, benchmark).collect()
    }
    assert spans == {1: [(1, 15), (17, 27)], 2: [], 3: []}
    assert_rows(drop_contaminated(docs, benchmark).select("doc_id"), [(2,), (3,)])


def test_benchmark_above_broadcast_limit_shuffles_few_fingerprints(spark, monkeypatch):
    rng = random.Random(0)
    shuffled_counts = []
    original_join_salted = joins.join_salted

    def random_text(num_words: int) -> str:
        return " ".join(f"w{rng.randrange(1_000)}" for _ in range(num_words))

    def join_salted_spy(facts, *args, **kwargs):
        shuffled_counts.append(facts.count())
        return original_join_salted(facts, *args, **kwargs)

    monkeypatch.setattr(joins, "join_salted", join_salted_spy)
    items = [(n, random_text(30)) for n in range(100)]
    rows = [(n, random_text(300)) for n in range(200)] + [
        (200, f"{random_text(40)} {items[7][1]} {random_text(40)}")
    ]
    with settings(spark, {MAX_BROADCAST_BYTES: "20000"}):
        decontaminated = drop_contaminated(
            create_documents(spark, rows),
            spark.createDataFrame(items, BENCHMARK_SCHEMA),
        )
    assert_rows(decontaminated.select("doc_id"), [(n,) for n in range(200)])
    # The documents have about 20,000 fingerprints.
    assert shuffled_counts and max(shuffled_counts) < 200


def test_empty_tables(spark):
    no_items, one_item = (
        spark.createDataFrame(items, BENCHMARK_SCHEMA) for items in ([], [(1, "a b")])
    )
    assert_rows(
        measure_contamination(create_documents(spark, [(1, "a b")]), no_items),
        [(1, 2, 0, [], [])],
    )
    assert measure_contamination(create_documents(spark, []), one_item).isEmpty()
