"""Pure Python reference implementations of the pipeline's operators."""

import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tierline.llm.encoding import tokenizer_file

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(BYTE_BPE)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, its fingerprint and the smallest id in its connected component."""
    fingerprints = [simhash(row[1]) for row in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            value,
            min(
                (doc_id for doc_id, other in rows_with_id if other in groups[value]),
                default=None,
            ),
        )
        for row, value in zip(rows, fingerprints)
    ]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def overlaps(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each row's id, word count, matched word count and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    results = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_targets(sizes: Counter) -> dict:
    """Compute exact target sizes using cyclic weights 5, 2 and 1, capped at three times each source's size."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}, {}
    while weights:
        scale = Fraction(sizes.total() - sum(capped.values()), sum(weights.values()))
        over_cap = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }
    return capped


def assert_near_targets(rows: list[tuple], tied_rows: int = 1) -> None:
    """Assert each source is near its target, given rows of (source, size, source size, target, sampled words)."""
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = defaultdict(int)
    for source, size, _, _, words in rows:
        sizes[source] += size
        sampled_words[source] += words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_targets(sizes)
    for source, size, source_size, target, words in rows:
        full_copies = targets[source] // max(source_size, 1)
        assert source_size == sizes[source] and target == pytest.approx(
            float(targets[source])
        )
        assert (
            words in (full_copies * size, (full_copies + 1) * size)
            and words <= 3 * size
        )
        assert (
            abs(sampled_words[source] - target) <= tied_rows * max_doc_sizes[source] / 2
        )


def token_ids(rows: list[tuple], tokenizer: Tokenizer = TOKENIZER) -> list[tuple]:
    """Return each row's id, start offset, token count and token ids."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    ids = [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0]
        for row in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(tokens), tokens)
        for row, offset, tokens in zip(rows, offsets, ids)
    ]


def with_checksums(expected: list[tuple]) -> list[tuple]:
    return [
        (*row, zlib.crc32(np.array(ids, "<u4").tobytes())) for *row, ids in expected
    ]
