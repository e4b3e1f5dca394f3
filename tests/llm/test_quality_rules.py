import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    generate_text,
    read_dataset_columns,
)
from tests.support import assert_rows
from tierline.llm import queries
from tierline.llm.quality_rules import jensen_shannon_distance, evaluate_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_counts(doc_id: int | None, text: str | None, *_: str) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        repeated,
        len(words) < 20 or 100 * repeated > 30 * len(words),
    )


def assert_base_counts(results, rows: list[tuple]) -> None:
    assert_rows(
        results.drop("kept", "class_distance", "word_distance"),
        [expected_base_counts(*row) for row in rows],
    )
    assert results.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_sample_corpus_counts_match_reference_and_filter_agrees_with_labels(
    spark, medium_dir
):
    results = queries.quality_verdicts(spark, medium_dir)
    assert_base_counts(
        results, read_dataset_columns(medium_dir, "documents", "doc_id", "text")
    )
    labels = dict(read_dataset_columns(medium_dir, "labels", "doc_id", "quality"))
    passed_base_rules = results.where("NOT base_failed").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in passed_base_rules
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.95
        )


def test_edge_case_and_repetitive_text_counts_match_reference(spark):
    assert_base_counts(
        evaluate_quality(create_edge_case_documents(spark)), EDGE_CASE_ROWS
    )
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "a ", "é\n", " \n", "<\r\n"], k=n)))
        for n in range(150)
    ]
    assert_base_counts(evaluate_quality(create_documents(spark, rows)), rows)
    assert evaluate_quality(create_documents(spark, [])).isEmpty()


def test_histogram_filters_reject_outliers_and_skip_short_texts_and_rare_languages(
    spark,
):
    # The low-quality documents are derived from synthetic text.
    keywords = " ".join(
        word for word in generate_text(100, 400).split() if len(word) > 6
    )
    rows = [(n, generate_text(n, 20 + 5 * n)) for n in range(80)]
    rows += [
        (100, keywords),
        (
            101,
            generate_text(101, 300)
            .replace("a", "4")
            .replace("o", "0")
            .replace("e", "3"),
        ),
    ]
    rows += [
        (102, " ".join(keywords.split()[:30])),
        (103, generate_text(103, 100).upper(), "rare"),
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(create_documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {100, 101}
    assert results[100].class_distance < 0.1 and results[101].class_distance > 0.2
    assert results[102].word_distance is None and results[103].class_distance is None


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0, 0.0], [0.5, 0.5, 0.0]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )
