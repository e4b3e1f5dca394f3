"""Quality rules that compare each document's histograms with reference distributions for its language.

Each document has two histograms: one of character classes, and one of its language's most common words plus a bin
for all other words. The references are aggregated over the whole corpus. Symbol-heavy text, all-caps text, menus and
keyword lists are far from them in Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

import math
import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierline.llm.documents import evaluate_once, text_or_empty
from tierline.operators.joins import join_dimension
from tierline.session import materialize

CHARACTER_CLASSES = (
    "space",
    "markup",
    "stop",
    "small",
    "capital",
    "letter",
    "digit",
    "punctuation",
    "other",
)

# The first classes list their characters explicitly. The rest are defined by Unicode category or its first letter.
_EXPLICIT_CLASS_CHARACTERS = {
    "space": " \t\n\v\f\r",
    "markup": "#*$%&|<>",
    "stop": ".,;:",
}
_UNICODE_CATEGORY_CLASSES = {
    "Ll": "small",
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}

_PLAIN_WORD = r"(?<!\S)[\p{L}\p{M}]++(?!\S)"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_TYPE = pa.struct(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | dict.fromkeys(("classes", "words"), pa.list_(pa.int64()))
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rule-based quality filtering.

    A document fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent`
    percent of them are repeated.

    The distance thresholds apply to long texts. Short texts have more sampling noise, so they are allowed an extra
    `noise_allowance` times the divergence expected for their word count. A histogram check is skipped if the
    text is below its minimum length or the reference has fewer than `min_reference_words` words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    common_words: int = 32
    max_class_distance: float = 0.16
    max_word_distance: float = 0.25
    noise_allowance: float = 1.0
    min_class_characters: int = 60
    min_histogram_words: int = 50
    min_reference_words: int = 1000


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, five counts, `base_failed`, `kept` and the distances per document. Requires a `lang` column.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (markup characters), `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in repeated n-grams).
    `class_distance` and `word_distance` are null when their check is skipped. Null or empty text has counts of 0
    and fails the base rules. Documents with a null language are compared with each other.
    """
    # Wrap the language in a struct to get a null-safe join key.
    texts = docs.select(
        "doc_id", F.struct("lang").alias("language"), text_or_empty().alias("text")
    )
    texts_with_vocab = join_dimension(
        texts, materialize(_common_words(texts, rules.common_words)), ["language"]
    )
    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    profiles = materialize(
        texts_with_vocab.select(
            "doc_id", "language", _profile_text(rules).alias("profile")
        )
        .select("doc_id", "language", "profile.*")
        .withColumn("base_failed", F.expr(base_failed_sql))
    )
    # Low-quality documents bias the references, so recompute them without the documents the first pass rejects.
    first_pass = _evaluate_profiles(profiles, profiles.where("NOT base_failed"), rules)
    second_pass = _evaluate_profiles(profiles, first_pass.where("kept"), rules)
    return second_pass.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def jensen_shannon_distance(left_probs: Column, right_probs: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to one."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        left_probs, right_probs, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _common_words(texts: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` most frequent alphabetic words per `language`, as the space-separated string `common`."""
    words = texts.select(
        "language",
        F.explode(F.regexp_extract_all("text", F.lit(_PLAIN_WORD), 0)).alias("word"),
    )
    # Spark applies the top-k limit within each task before shuffling by language.
    frequency_rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    return (
        words.groupBy("language.lang", "word")
        .count()
        .withColumn("language", F.struct("lang"))
        .withColumn("place", frequency_rank)
        .where(F.col("place") <= top_k)
        .groupBy("language")
        .agg(F.array_join(F.sort_array(F.collect_list("word")), " ").alias("common"))
    )


def _profile_text(rules: QualityRules) -> Column:
    """Compute the counts and both histograms for a row's `text`, given the `common` words of its language."""
    class_lookup = _character_class_table()
    ngram_size = rules.repeat_window
    vocab_size = rules.common_words

    def compute_profile(content: bytes, vocab: bytes) -> tuple:
        code_points = np.frombuffer(
            content.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        space_count, markup_count, *_ = class_counts = np.bincount(
            class_lookup[code_points], minlength=len(CHARACTER_CLASSES)
        ).tolist()
        words = content.split()
        lines = [line for line in content.split(b"\n") if line.strip()]
        frequencies = Counter(words)
        histogram = [frequencies.get(word, 0) for word in vocab.split()]
        histogram += [0] * (vocab_size - len(histogram)) + [len(words) - sum(histogram)]
        repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(
            words, ngram_size
        )
        return (
            len(words),
            len(code_points) - space_count,
            markup_count,
            *repeat_counts,
            class_counts,
            histogram,
        )

    @F.arrow_udf(from_arrow_type(_PROFILE_TYPE))
    def profile_udf(texts: pa.Array, vocabs: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_profile(text.as_py(), vocab.as_py())
                for text, vocab in zip(texts, vocabs)
            ],
            _PROFILE_TYPE,
        )

    return profile_udf(
        F.col("text").cast("binary"), text_or_empty("common").cast("binary")
    )


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact comparison."""
    hashes = np.fromiter(
        map(hash, zip(*(words[i:] for i in range(ngram_size)))), np.int64
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_start_by_ngram, repeat_starts = {}, set()
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_start_by_ngram.setdefault(
            b" ".join(words[start : start + ngram_size]), start
        )
        if first_start != start:
            repeat_starts.update((first_start, start))
    return int(
        np.minimum(np.diff(sorted(repeat_starts), append=len(words)), ngram_size).sum()
    )


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from every code point to its index in `CHARACTER_CLASSES`."""

    @cache
    def get_class_index(category: str) -> int:
        return CHARACTER_CLASSES.index(
            _UNICODE_CATEGORY_CLASSES.get(category)
            or _UNICODE_CATEGORY_CLASSES.get(category[0], "other")
        )

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    for name, characters in _EXPLICIT_CLASS_CHARACTERS.items():
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return table


def _evaluate_profiles(
    profiles: DataFrame, reference_profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add each profile's distances from the distributions aggregated from `reference_profiles`, and a `kept` flag."""
    num_bins = {"classes": len(CHARACTER_CLASSES), "words": rules.common_words + 1}
    sum_exprs = [
        f"array({', '.join(f'sum({name}[{i}])' for i in range(size))}) AS {name}"
        for name, size in num_bins.items()
    ]
    references = materialize(
        reference_profiles.groupBy("language")
        .agg(*map(F.expr, sum_exprs))
        .where(_array_sum(F.col("words")) >= max(rules.min_reference_words, 1))
        .select(
            "language",
            *(
                _normalize_counts(F.col(name)).alias(f"usual_{name}")
                for name in num_bins
            ),
        )
    )

    def compute_distance(histogram_col: str, min_length: int) -> Column:
        has_enough_data = (
            _array_sum(F.col(histogram_col)) >= max(min_length, 1)
        ) & F.col(f"usual_{histogram_col}").isNotNull()
        return F.when(
            has_enough_data,
            jensen_shannon_distance(
                _normalize_counts(F.col(histogram_col)), F.col(f"usual_{histogram_col}")
            ),
        )

    def is_within_threshold(
        distance_col: str, histogram_col: str, threshold: float
    ) -> Column:
        expected_divergence = (
            (num_bins[histogram_col] - 1)
            / (8 * math.log(2))
            / F.greatest("n_words", F.lit(1))
        )
        return F.coalesce(
            F.pow(distance_col, 2)
            <= threshold**2 + rules.noise_allowance * expected_divergence,
            F.lit(True),
        )

    distances = evaluate_once(
        class_distance=compute_distance("classes", rules.min_class_characters),
        word_distance=compute_distance("words", rules.min_histogram_words),
    )
    passes_rules = (
        ~F.col("base_failed")
        & is_within_threshold("class_distance", "classes", rules.max_class_distance)
        & is_within_threshold("word_distance", "words", rules.max_word_distance)
    )
    return (
        join_dimension(profiles, references, ["language"])
        .select("*", distances)
        .withColumn("kept", passes_rules)
    )


def _normalize_counts(counts: Column) -> Column:
    return F.aggregate(
        counts,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
