"""Detect and redact PII using candidate generators and boosted trees.

Generators produce possibly overlapping spans for emails, IP addresses, card numbers and phone numbers. Candidates
that pass a strict rule are marked certain. Boosted trees score the rest on format and context features, and a
calibrated threshold per kind filters them. Inference is one Spark expression per row, with no shuffle or Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import column, text_literal
from tierline.llm.arrays import running
from tierline.llm.boosting import BoostedTrees, Examples, threshold_for_precision
from tierline.llm.documents import (
    evaluate_once,
    text_or_empty,
    pack_columns,
    unpack_columns,
)
from tierline.llm.pii_candidates import FEATURES, KINDS, with_candidates

_HOLDOUT_MODULUS = 4
_KIND_NAMES = f"array({', '.join(map(text_literal, KINDS))})"

# A candidate is a true positive if it covers more than 80% of an annotated span of the same kind.
_IS_TRUE_POSITIVE = f"""
    exists(spans, span -> span.kind = {_KIND_NAMES}[candidate.kind]
        AND least(span.end, candidate.end) - greatest(span.start, candidate.start) > 0.8 * (span.end - span.start))"""


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree model with a probability threshold for each of `KINDS` that uncertain candidates must exceed."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        precision: float = 0.98,
        min_probability: float = 0.5,
        max_patterns: int = 100_000,
    ) -> PiiDetector:
        """Train on `text` and ground-truth `spans` (`kind`, `start`, `end`), e.g. from `generate_synthetic_examples`.

        A quarter of the texts are held out to calibrate the probabilities and to raise each kind's threshold
        from `min_probability` until it achieves `precision`. Candidates are counted per feature pattern in Spark,
        and the trees are fitted to the `max_patterns` most frequent patterns.
        """
        is_held_out = (
            (F.xxhash64("text") % _HOLDOUT_MODULUS == 0)
            .cast("int")
            .alias("is_held_out")
        )
        pattern_counts = (
            with_candidates(
                labeled_docs.select(text_or_empty().alias("text"), "spans", is_held_out)
            )
            .withColumn(
                "candidate",
                F.explode(
                    F.expr("filter(candidates, candidate -> NOT candidate.is_certain)")
                ),
            )
            .withColumn("label", F.expr(f"if({_IS_TRUE_POSITIVE}, 1, 0)"))
            .groupBy(
                "is_held_out",
                "label",
                *(f"candidate.{name}" for name in ("kind", *FEATURES)),
            )
            .count()
        )
        rows = (
            pattern_counts.orderBy(F.desc("count"), *pattern_counts.columns)
            .limit(max_patterns)
            .collect()
        )
        matrix = np.array(rows, np.int64).reshape(
            len(rows), len(pattern_counts.columns)
        )
        examples = Examples(matrix[:, 3:-1], matrix[:, 1], matrix[:, -1])
        holdout_mask = matrix[:, 0] == 1
        kinds = matrix[:, 2]

        trees = BoostedTrees.fit(examples.where(~holdout_mask)).calibrated(
            examples.where(holdout_mask)
        )
        thresholds = [
            threshold_for_precision(
                trees.probabilities(kind_examples.features),
                kind_examples,
                precision,
                min_probability,
            )
            for kind_examples in (
                examples.where(holdout_mask & (kinds == kind))
                for kind in range(len(KINDS))
            )
        ]
        return cls(trees, tuple(thresholds))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a `spans` column with the `start`, `kind`, `end`, `is_certain` and `probability` of each detection.

        Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then in `KINDS` order.
        Certain spans are always kept; any other span is dropped if a selected span contains it. Null or empty
        text has no spans.
        """
        return unpack_columns(self._found(docs), "spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span in `text` with a placeholder for its kind, such as `<EMAIL>`.

        Overlapping spans are merged and take the kind of the first. Null text stays null.
        """
        # A span starts a new placeholder unless it overlaps an earlier span.
        segments_sql = """transform(spans, (span, n) -> if(span.start < reach[n], '', concat(
            array_join(slice(characters, reach[n] + 1, span.start - reach[n]), ''), '<', upper(span.kind), '>')))"""
        redacted_text_sql = f"concat(array_join({segments_sql}, ''), substr(original, element_at(reach, -1) + 1))"
        helper_cols = evaluate_once(
            reach=F.expr(
                f"array_prepend({running('spans.end', 'greatest({}, {})')}, 0)"
            ),
            # Slice a character array, because every substring call would rescan the string from the start.
            characters=F.expr("if(size(spans) > 0, split(original, ''), NULL)"),
        )
        redacted = (
            self._found(docs)
            .select("*", helper_cols)
            .withColumn("text", F.expr(redacted_text_sql))
        )
        return unpack_columns(redacted, "text").select(*map(column, docs.columns))

    def _found(self, docs: DataFrame) -> DataFrame:
        probability_sql = self.trees.sql([f"candidate.{name}" for name in FEATURES])
        thresholds_sql = (
            f"array({', '.join(f'{threshold!r}D' for threshold in self.thresholds)})"
        )
        # Sort so that each span follows every span that contains it.
        selected_sql = f"""
            sort_array(filter(
                transform(candidates, candidate -> struct(
                    candidate.start AS start,
                    -candidate.end AS longest_first,
                    NOT candidate.is_certain AS is_judged,
                    candidate.kind AS kind,
                    candidate.end AS end,
                    if(candidate.is_certain, 1D, {probability_sql}) AS probability)),
                span -> NOT span.is_judged OR span.probability > {thresholds_sql}[span.kind]))"""
        outermost_sql = f"""
            array_compact(zip_with(selected, array_prepend({running("selected.end", "greatest({}, {})")}, 0),
                (span, reach) -> if(NOT span.is_judged OR span.end > reach, span, NULL)))"""
        spans_sql = f"""
            transform(
                sort_array(transform({outermost_sql}, span -> struct(span.start AS start, span.kind AS kind, span))),
                ordered -> struct(
                    ordered.start AS start,
                    {_KIND_NAMES}[ordered.kind] AS kind,
                    ordered.span.end AS end,
                    NOT ordered.span.is_judged AS is_certain,
                    ordered.span.probability AS probability))"""
        texts = docs.select(
            pack_columns(docs),
            F.col("text").alias("original"),
            text_or_empty().alias("text"),
        )
        return (
            with_candidates(texts)
            .withColumn("selected", F.expr(selected_sql))
            .select("*", evaluate_once(spans=F.expr(spans_sql)))
        )
