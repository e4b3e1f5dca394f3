"""Token counting under a unigram vocabulary, using Viterbi segmentation memoized in a trie.

A unigram tokenizer splits a pre-token into its most probable pieces. A prefix's forward score (the score of its
best segmentation) is independent of what follows. Each task therefore inserts its distinct pre-tokens into a trie,
computes that score once per node, and reads a pre-token's count from its terminal node. No token ids are produced
and no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tierline.llm.batches import slice_by_bytes
from tierline.llm.documents import text_or_empty

# SentencePiece's word-start marker, and its penalty for an unknown character relative to the lowest piece score.
WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log probabilities by piece. An unknown character counts as one token, or one per byte with `byte_fallback`."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model.

        A BPE model stores ranks instead of probabilities, so these are estimated with Zipf's law. Token counts then
        come from unigram segmentation and differ slightly from those the BPE merges would produce.
        """
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = model.get_score(ids)
        if all(score.is_integer() for score in scores):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
        return cls(
            dict(zip(model.id_to_piece(ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )


class PrefixTrie:
    """Character trie of pre-tokens. Each node stores the token count of its prefix's best segmentation.

    A node is a tuple of its children, that count, and its partial pieces: suffixes that could still extend to a piece,
    each with the forward score and count of the preceding text. The trie is cleared every `max_nodes` new nodes.
    Sorted pre-tokens never revisit a branch, so only one path is recomputed, and a small trie fits in the CPU cache.
    """

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int = 250):
        prefixes = (
            piece[:end] for piece in vocabulary.scores for end in range(1, len(piece))
        )
        self._scores = dict.fromkeys(prefixes, -math.inf) | dict(vocabulary.scores)
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._max_nodes = max_nodes
        self._root = ({}, 0, (("", 0.0, 0),))
        self.nodes_made = 0

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its token count."""
        node = self._root
        for character in pre_token:
            node = node[0].get(character) or self._grow(node, character)
        return node[1]

    def _grow(self, parent: tuple, character: str) -> tuple:
        children, _, partial_pieces = parent
        best_score = -math.inf
        best_count = 0
        next_partial_pieces = []
        for prefix, score, count in partial_pieces:
            piece = prefix + character
            piece_score = self._scores.get(piece)
            if piece_score is not None:
                next_partial_pieces.append((piece, score, count))
                if score + piece_score > best_score:
                    best_score = score + piece_score
                    best_count = count + 1
        _, score, count = partial_pieces[-1]
        if score + self._unknown_score > best_score:
            n_unknown_tokens = len(character.encode()) if self._byte_fallback else 1
            best_score = score + self._unknown_score
            best_count = count + n_unknown_tokens

        children[character] = node = (
            {},
            best_count,
            (*next_partial_pieces, ("", best_score, best_count)),
        )
        self.nodes_made += 1
        if self.nodes_made % self._max_nodes == 0:
            self._root[0].clear()
        return node


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add an `n_tokens` column to `docs`, with 0 for null or empty text.

    A pre-token begins at the start of a text and at each space, with the word boundary marker. Text is not normalized.
    """

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(vocabulary)
        for texts in batches:
            yield from (
                _count_batch_tokens(chunk, trie)
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            )

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


def _count_batch_tokens(texts: pa.Array, trie: PrefixTrie) -> pa.Array:
    words = pc.split_pattern(texts, " ")
    encoded = words.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    counts = np.empty(len(order), np.int64)
    counts[order.to_numpy()] = [
        trie.insert(WORD_BOUNDARY_MARKER + word)
        for word in encoded.dictionary.take(order).to_pylist()
    ]
    totals = np.add.reduceat(
        counts[encoded.indices.to_numpy()], words.offsets.to_numpy()[:-1]
    )
    return pc.if_else(pc.equal(texts, ""), 0, totals)
