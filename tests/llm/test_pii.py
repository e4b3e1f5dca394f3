"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    read_dataset_columns,
)
from tests.support import assert_rows, executed_plan
from tierline.llm import queries
from tierline.llm.boosting import BoostedTrees, Examples, threshold_for_precision
from tierline.llm.pii import PiiDetector
from tierline.llm.pii_candidates import KINDS
from tierline.llm.pii_examples import generate_synthetic_examples


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_strict_spans(text: str) -> list[tuple]:
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_sample_corpus_detections_match_strict_rules(spark, medium_dir):
    detections = queries.personal_data(spark, medium_dir)
    texts = dict(read_dataset_columns(medium_dir, "documents", "doc_id", "text"))
    rows = detections.collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, detected_spans in rows:
        spans = find_strict_spans(texts[doc_id])
        expected = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        assert counts == [sum(span[1] == kind for span in spans) for kind in KINDS]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(detected_spans.split(","))
        # The strict rules miss back-to-back numbers. Numbers that fail the Luhn check are not card numbers.
        has_card = any(map(is_card, re.findall(r"\b[0-9]{16}\b", texts[doc_id])))
        assert bool(detected_spans) == bool(
            spans or has_card or "+1 (" in texts[doc_id]
        )
    assert not re.search("Exchange|Python", executed_plan(detections))


def test_certain_spans_match_strict_rules_on_edge_cases(spark, detector):
    rng = random.Random(3)
    fragments = [
        *"@.-+_ ()a1😀\n",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
        "0" * 6,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "mail a@b.cd, " * 5_000,
    ]
    for row in detector.find(create_documents(spark, enumerate(texts))).collect():
        assert [span[:3] for span in row.spans if span.is_certain] == find_strict_spans(
            row.text
        ), row.text[:80]


def test_model_redacts_pii_missed_by_rules_without_false_positives(spark, detector):
    redacted = {
        "Please call (555) 010-0199 today": "Please call <PHONE> today",
        "Phone: 5550100199": "Phone: <PHONE>",
        "Write to jo [at] example [dot] org.": "Write to <EMAIL>.",
        "😀 josé.ruiz@example.com": "😀 <EMAIL>",
        "Host 2001:db8::8a2e:370:7334 is down": "Host <IP> is down",
        "Cards 4111111111111111 5500005555555559": "Cards <CARD> <CARD>",
        "10.0.0.1@example.com and 10.0.0.2": "<EMAIL> and <IP>",
    }
    unchanged = [
        "Order 5550100199 has shipped",
        "On 2024-03-01 at 10:15:30",
        "About 1 250 000 people",
        "",
        None,
    ]
    redacted |= {text: text for text in unchanged}
    docs = create_documents(spark, enumerate(redacted))
    assert_rows(
        detector.redact(docs).select("doc_id", "text"), enumerate(redacted.values())
    )


def test_recall_and_precision_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 3_000, seed=1).selectExpr(
        "text", "size(spans) > 0 AS is_personal"
    )
    counts = (
        detector.find(examples)
        .selectExpr("is_personal", "size(spans) > 0 AS is_found")
        .groupBy(1, 2)
        .count()
    )
    counts = {
        (is_personal, is_found): count
        for is_personal, is_found, count in counts.collect()
    }
    assert counts[True, True] > 0.9 * (
        counts[True, True] + counts.get((True, False), 0)
    )
    assert counts[True, True] > 0.96 * (
        counts[True, True] + counts.get((False, True), 0)
    )


def test_edge_case_rows_pass_through_unchanged(spark, detector):
    docs = create_edge_case_documents(spark)
    assert_rows(detector.redact(docs), docs.collect())
    assert_rows(detector.find(docs).select("spans"), [([],)] * len(EDGE_CASE_ROWS))
    assert detector.find(create_documents(spark, [])).isEmpty()


def test_untrained_detector_redacts_only_strict_matches(spark):
    untrained_detector = PiiDetector.fit(generate_synthetic_examples(spark, 0))
    docs = create_documents(spark, [(1, "a@example.com, 555-010-0199")])
    assert_rows(
        untrained_detector.redact(docs).select("text"), [("<EMAIL>, 555-010-0199",)]
    )


def test_boosted_trees_are_calibrated_and_match_generated_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (8_000, 2))
    true_probabilities = np.where((features[:, 0] > 0) & (features[:, 1] > 1), 0.9, 0.2)
    examples = Examples(
        features, (rng.random(8_000) < true_probabilities).astype(int), np.ones(8_000)
    )
    is_held_out = np.arange(8_000) % 4 == 0
    trees = BoostedTrees.fit(examples.where(~is_held_out), n_trees=3).calibrated(
        examples.where(is_held_out)
    )
    assert np.abs(trees.probabilities(features) - true_probabilities).mean() < 0.03
    assert (
        0.2
        < threshold_for_precision(trees.probabilities(features), examples, 0.87, 0.0)
        < 0.9
    )
    grid = np.array(
        spark.range(16)
        .selectExpr("id div 4 AS a", "id % 4 AS b", trees.sql(["a", "b"]))
        .collect()
    )
    assert grid[:, 2] == pytest.approx(trees.probabilities(grid[:, :2]))
