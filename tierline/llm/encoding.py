"""Encode texts as serialized token ids with the `tokenizers` library."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tierline.llm.batches import slice_by_bytes

_PUNCTUATION = ".,;:!?"
_PIECES_PER_CALL = 256
_SLICE_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 8 * 2**20


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def token_id_dtype(tokenizer: Tokenizer, eos_id: int) -> str:
    """Return the narrowest little-endian NumPy dtype (uint16 or uint32) that fits every token id."""
    return "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"


def token_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            t.lstrip
            or t.rstrip
            or t.single_word
            or set(t.content) & {" ", *_PUNCTUATION}
            for t in added_tokens.values()
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


class Encoder:
    """Caching encoder that produces the ids of `tokenizer.encode(text, add_special_tokens=False)` several times faster.

    A byte-level BPE never merges across word boundaries. If `token_lengths` is provided, texts are split at those
    boundaries and only pieces missing from the cache are tokenized. Otherwise, each text is tokenized whole.
    """

    def __init__(
        self, tokenizer: Tokenizer, id_type: str, token_lengths: np.ndarray | None
    ):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._token_lengths = token_lengths
        self._known = pa.record_batch(
            [[], []], pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the serialized token ids of each text. `texts` must not contain nulls."""
        if self._token_lengths is None:
            for text in texts:
                yield self._ids([text.as_py()]).tobytes()
            return
        for chunk in slice_by_bytes(texts, _SLICE_BYTES):
            pieces, text_boundaries = _split_at_word_ends(chunk)
            cache_indices = self._learn(pieces)
            offsets, content = _offsets_and_content(
                self._known["ids"].take(cache_indices)
            )
            yield from (
                content[start:stop].tobytes()
                for start, stop in pairwise(offsets[text_boundaries].tolist())
            )
            pa.default_memory_pool().release_unused()

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Tokenize and cache any uncached `pieces`, and return the cache index of every piece."""
        if self._known["piece"].nbytes > _REMEMBERED_BYTES:
            self._known = self._known[:0]
        # Dictionary encoding assigns indices in order of first occurrence, so cached pieces keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._known["piece"], pieces]
        ).dictionary_encode()
        misses = dict_encoded.dictionary[len(self._known) :]
        cache_indices = dict_encoded.indices[len(self._known) :]
        # Words can be concatenated into one input for speed, since the tokenizer splits them again at their spaces.
        is_word = pc.and_(
            pc.starts_with(misses, " "),
            pc.utf8_is_alnum(pc.utf8_slice_codeunits(misses, -1)),
        )
        ids_by_kind = [
            self._ids_of(misses.filter(pc.invert(is_word)), False),
            self._ids_of(misses.filter(is_word), True),
        ]
        ids = pa.concat_arrays(ids_by_kind).take(
            pc.sort_indices(pc.sort_indices(is_word))
        )
        self._known = pa.concat_batches(
            [self._known, pa.record_batch({"piece": misses, "ids": ids})]
        )
        return cache_indices

    def _ids_of(self, pieces: pa.Array, concatenate: bool) -> pa.Array:
        """Return the serialized token ids of each piece, using token byte lengths to recover piece boundaries."""
        batches = (
            pieces.slice(n, _PIECES_PER_CALL).to_pylist()
            for n in range(0, len(pieces) + 1, _PIECES_PER_CALL)
        )
        ids = np.concatenate(
            [
                self._ids(["".join(batch)] if concatenate or not batch else batch)
                for batch in batches
            ]
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_lengths[ids]),
            _offsets_and_content(pieces)[0],
            "right",
        )
        buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers)

    def _ids(self, pieces: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the pieces of all texts, and each text's start index in it plus a final end index.

    Splits occur between an ASCII letter and `_PUNCTUATION`, and before a space known to follow non-whitespace.
    """
    offsets, content = _offsets_and_content(texts.cast(pa.large_string()))
    ends_non_whitespace = (content > 0x20) & (content < 0x7F)
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    ends_non_whitespace[1:] |= (content[:-1] > 0xC2) & (content[:-1] < 0xE0)
    ends_non_whitespace[2:] |= (content[:-2] == 0xE0) | (content[:-2] > 0xE3) & (
        content[:-2] < 0xF0
    )
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    is_punctuation = np.logical_or.reduce(
        [content == ord(char) for char in _PUNCTUATION]
    )

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        ends_non_whitespace[:-1] & (content[1:] == ord(" "))
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _offsets_and_content(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets (including the end offset) and data bytes of a large string or binary array."""
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
