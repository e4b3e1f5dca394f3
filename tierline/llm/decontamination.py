"""Detect benchmark contamination in a corpus by winnowing, using only native Spark expressions.

Winnowing keeps the minimum-hash k-gram in each sliding window of word k-grams as a fingerprint. Two texts that
share a long enough passage select the same k-gram at the same offset in it (Schleimer, Wilkerson and Aiken,
SIGMOD 2003). After joining on fingerprints, each candidate is extended to the enclosing benchmark window and
verified word for word, so there are no false negatives and hash collisions cannot cause false positives. The corpus
is fingerprinted once. If the benchmark is too large to broadcast, a Bloom filter prunes fingerprints before the shuffle.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A benchmark has the columns
`item_id` and `text`. Its windows are all sequences of `window_words` consecutive words; a shorter item is a single
window, and an item with no words has none.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.documents import (
    KEY,
    ascii_lower,
    key_columns,
    text_or_empty,
    anti_join_keys,
)
from tierline.operators.joins import join_dimension, join_null_safe, join_selective
from tierline.session import materialize

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Each k-gram is packed into a long (hash in the high bits, position in the low bits), so hash ties resolve leftmost.
_POSITION_BITS = 30
_HASH = f"shiftright(gram, {_POSITION_BITS})"
_POSITION = f"int(gram & {2**_POSITION_BITS - 1})"


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinting scheme in which any two texts with `guarantee` consecutive words in common share a fingerprint."""

    guarantee: int

    @property
    def gram_words(self) -> int:
        return self.guarantee // 2 + 1

    @property
    def grams_per_choice(self) -> int:
        return self.guarantee - self.gram_words + 1

    def grams(self, word_hashes: Column) -> Column:
        """Build a text's packed k-grams from its word hashes."""

        def pack_gram(_: Column, position: Column) -> Column:
            gram_hash = F.xxhash64(F.slice(word_hashes, position + 1, self.gram_words))
            return F.shiftleft(gram_hash, _POSITION_BITS).bitwiseOR(position)

        return F.transform(_ngram_starts(word_hashes, self.gram_words), pack_gram)

    def chosen(self, grams: Column) -> Column:
        """Select the minimum k-gram in each sliding window of `grams_per_choice`, and deduplicate the result."""

        def window_min(_: Column, position: Column) -> Column:
            return F.array_min(F.slice(grams, position + 1, self.grams_per_choice))

        return F.array_distinct(
            F.transform(_ngram_starts(grams, self.grams_per_choice), window_min)
        )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` for each row of `docs`.

    `spans` holds the maximal word ranges covered by benchmark windows, as zero-based word offsets `start`
    (inclusive) and `end` (exclusive). `n_hit` is their total word count. `item_ids` is the sorted list of items with a
    matching window; items with a null id count toward hits but are not listed. A null text has no words.
    """
    windows = _extract_benchmark_windows(benchmark, window_words)
    matches = _find_window_matches(docs, windows, window_words)
    coverage = matches.groupBy(*KEY).agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(sequence(start, start + length - 1))))) AS covered"
        )
    )
    matched_items = join_dimension(
        matches.select(*KEY, "passage").distinct(),
        windows,
        ["passage"],
        "inner",
        like=matches,
    )
    matched_items = matched_items.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contamination = join_null_safe(coverage, matched_items, KEY, "inner")

    word_counts = docs.select(
        *key_columns(),
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    starts = "filter(covered, (word, n) -> NOT get(covered, n - 1) <=> word - 1)"
    inclusive_ends = (
        "filter(covered, (word, n) -> NOT get(covered, n + 1) <=> word + 1)"
    )
    spans = f"zip_with({starts}, {inclusive_ends}, (start, last) -> named_struct('start', start, 'end', last + 1))"
    return join_null_safe(word_counts, contamination, KEY, "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(coalesce(array_size(covered), 0)) AS n_hit",
        f"coalesce({spans}, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows of `docs` that contain a benchmark window. Rows with null or empty text are kept."""
    matches = _find_window_matches(
        docs, _extract_benchmark_windows(benchmark, window_words), window_words
    )
    return anti_join_keys(docs, materialize(matches.select(*KEY).distinct()))


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (`item_id`, `passage`) pairs, where `passage` is a window's words joined by spaces."""
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")
    items = benchmark.select("item_id", _extract_words().alias("words"))
    passages = f"""transform(sequence(1, greatest(size(words) - {window_words} + 1, 1)),
                             start -> array_join(slice(words, start, {window_words}), ' '))"""
    windows = items.select(
        "item_id", F.explode_outer(F.expr(passages)).alias("passage")
    )
    return materialize(windows.where("passage <> ''").distinct())


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return `KEY`, `start`, `length` and `passage` for each occurrence of a window in a document."""
    passages = (
        windows.select("passage")
        .distinct()
        .withColumn("length", F.size(F.split("passage", " ")))
    )
    # Short items need a lower guarantee threshold. Halving limits the number of thresholds; only those in use are computed.
    guarantees = [window_words >> shift for shift in range(window_words.bit_length())]
    guarantee = F.greatest(
        F.lit(0),
        *(F.when(F.col("length") >= n_words, n_words) for n_words in guarantees),
    )
    word_hashes = F.expr(
        "transform(slice(split(passage, ' '), 1, guarantee), word -> xxhash64(word))"
    )
    min_grams = [
        F.when(
            F.col("guarantee") == n, F.array_min(Winnowing(n).grams(F.col("hashes")))
        )
        for n in guarantees
    ]
    passages = passages.withColumn("guarantee", guarantee).withColumn(
        "hashes", word_hashes
    )
    passages = materialize(
        passages.select(
            "passage", "length", "guarantee", F.coalesce(*min_grams).alias("gram")
        )
    )
    used_guarantees = passages.agg(F.collect_set("guarantee")).first()[0] or [
        window_words
    ]

    # Join fan-out is bounded: a fingerprint has few distinct (offset, length) pairs, however many windows share it.
    extents = passages.selectExpr(
        f"{_HASH} AS fingerprint", f"{_POSITION} AS offset", "length"
    ).distinct()
    fingerprints = _compute_fingerprints(
        docs, [Winnowing(n_words) for n_words in sorted(used_guarantees)], window_words
    )
    candidates = (
        join_selective(fingerprints, extents, ["fingerprint"])
        .withColumn("start", F.expr("greatest(position - offset, 0)"))
        .selectExpr(
            *KEY,
            "start",
            "array_join(slice(nearby, start - nearby_start + 1, length), ' ') AS passage",
        )
    )
    return materialize(
        join_selective(
            candidates, passages.select("passage", "length"), ["passage"]
        ).distinct()
    )


def _compute_fingerprints(
    docs: DataFrame, schemes: list[Winnowing], window_words: int
) -> DataFrame:
    """Return each document `fingerprint` with its `position` and context words (`nearby`, starting at `nearby_start`)."""
    schemes_by_column = {f"grams_{scheme.guarantee}": scheme for scheme in schemes}
    selected_grams = F.concat(
        *(scheme.chosen(F.col(name)) for name, scheme in schemes_by_column.items())
    )
    return (
        docs.select(*key_columns(), _extract_words().alias("words"))
        .withColumn("hashes", F.expr("transform(words, word -> xxhash64(word))"))
        .withColumns(
            {
                name: scheme.grams(F.col("hashes"))
                for name, scheme in schemes_by_column.items()
            }
        )
        .withColumn("chosen", selected_grams)
        # A plain explode would make Spark evaluate the array again to filter out empty arrays.
        .select(*KEY, "words", F.explode_outer("chosen").alias("gram"))
        .selectExpr(
            *KEY, "words", f"{_HASH} AS fingerprint", f"{_POSITION} AS position"
        )
        .withColumn(
            "nearby_start", F.greatest(F.col("position") - window_words // 2, F.lit(0))
        )
        .withColumn(
            "nearby",
            F.slice(
                "words", F.col("nearby_start") + 1, window_words // 2 + window_words
            ),
        )
        .drop("words")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _ngram_starts(values: Column, length: int) -> Column:
    """Return the array elements that start a complete n-gram of size `length`."""
    return F.slice(values, 1, F.greatest(F.size(values) - length + 1, F.lit(0)))
