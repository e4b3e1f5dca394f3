"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, executed_plan
from tierline.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_round_trip_digests,
)
from tierline.sources.datasets import read_dataset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()

EDGE_CASE_FRAGMENTS = [
    *TEMPLATE.controls,
    TEMPLATE.escape,
    *"<[/|>\n\\$ 😀",
    "s>",
    "<|tu",
    "rn|>",
    "ok",
]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Return each conversation's id, turn count, transcript digest, and assistant text length and digest."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        results.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return results


def test_consecutive_same_role_turns_merge_and_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "Hi 😀"),
        (1, 1, "user", None),
        (1, 2, "assistant", "a"),
    ]
    (row,) = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), TEMPLATE
    ).collect()
    assert (
        row.formatted
        == "<|turn|>user<|text|>Hi 😀<|more|></s><|turn|>assistant<|text|>a<|more|>b<␛/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a",
        "b<␛/s>",
    ]


@pytest.mark.parametrize("turns_per_part", [1_024, 7])
def test_edge_case_conversations_round_trip(spark, turns_per_part):
    rng = random.Random(1)

    def random_text() -> str | None:
        return rng.choice(
            [
                None,
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 6))),
                "same",
            ]
        )

    ids = [None, *range(40), *[40] * 20]
    roles = ["user", "assistant", "assistant", None, "a<|text|>b"]
    rows = [
        (
            rng.choice(ids),
            rng.choice([None, *range(-1, 30)]),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(400)
    ]
    rows += rows[:20] + [(41, 0, "assistant", "[INST]" * 50_000)]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS formatted"
    )
    parts = format_conversations(turns, TEMPLATE, turns_per_part)
    assert_rows(
        compute_round_trip_digests(parts, TEMPLATE).drop("formatted_chars"),
        expected_digests(rows),
    )
    for formatted, size in parts.select(
        "formatted", F.size(TEMPLATE.parsed(F.col("formatted")))
    ).collect():
        assert size <= turns_per_part and not any(
            reserved in formatted for reserved in TEMPLATE.reserved
        )


def test_formats_full_part_of_long_turns(spark):
    turns = spark.range(1_024).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "if(id % 4 < 2, 'user', 'assistant') AS role",
        "repeat('x', 20000) AS text",
    )
    sizes = format_conversations(turns, TEMPLATE).selectExpr(
        "regexp_count(formatted, '</s>')", "size(loss_spans)"
    )
    assert sizes.collect() == [(512, 512)]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir):
    parts = format_conversations(
        read_dataset(spark, small_dir, "conversations"), TEMPLATE
    )
    plan = executed_plan(compute_round_trip_digests(parts, TEMPLATE))
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "change",
    [{"escape": "s"}, {"joiner": "\n"}, {"joiner": "<s>x"}, {"turn_end": "[<]"}],
)
def test_rejects_template_that_allows_control_token_injection(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_empty_input_returns_no_conversations(spark):
    assert compute_round_trip_digests(
        format_conversations(spark.createDataFrame([], TURNS_SCHEMA), TEMPLATE),
        TEMPLATE,
    ).isEmpty()
