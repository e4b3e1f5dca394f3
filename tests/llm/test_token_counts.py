from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    read_dataset_columns,
)
from tests.support import assert_rows, executed_plan
from tierline.llm import queries
from tierline.llm.encoding import tokenizer_file
from tierline.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
)

MODEL = tokenizer_file("piece_bpe_32k.model")
VOCABULARY = UnigramVocabulary.from_sentencepiece(MODEL)


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    """Count tokens with the `tokenizers` library's unigram model, using the same vocabulary."""
    min_score = min(VOCABULARY.scores.values())
    fallbacks = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = models.Unigram([*fallbacks, *VOCABULARY.scores.items()], 0, True)
    return [
        (
            doc_id,
            (
                sum(
                    len(model.tokenize(WORD_BOUNDARY_MARKER + word))
                    for word in text.split(" ")
                )
                if text
                else 0
            ),
        )
        for doc_id, text, *_ in rows
    ]


def enumerate_segmentations(
    word: str, scores: dict[str, float]
) -> list[tuple[float, int]]:
    """Return the score and token count of every possible segmentation of `word`."""
    if not word:
        return [(0, 0)]
    prefixes = [word[:end] for end in range(1, len(word) + 1) if word[:end] in scores]
    return [
        (scores[prefix] + score, 1 + n)
        for prefix in prefixes
        for score, n in enumerate_segmentations(word[len(prefix) :], scores)
    ]


def test_sample_corpus_counts_match_reference_and_approximate_bpe(spark, small_dir):
    rows = read_dataset_columns(small_dir, "documents", "doc_id", "text")
    counts = queries.token_counts(spark, small_dir)
    expected = reference_token_counts(rows)
    assert_rows(counts, expected)
    assert "Exchange" not in executed_plan(counts)
    bpe_token_count = sum(
        map(
            len,
            SentencePieceProcessor(model_file=MODEL).encode([text for _, text in rows]),
        )
    )
    assert 0.9 < sum(count for _, count in expected) / bpe_token_count < 1.1


def test_edge_case_counts_match_reference(spark):
    assert_rows(
        count_tokens(create_edge_case_documents(spark), VOCABULARY).select(
            "doc_id", "n_tokens"
        ),
        reference_token_counts(EDGE_CASE_ROWS),
    )
    assert count_tokens(create_documents(spark, []), VOCABULARY).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=9)),
    st.integers(1, 30),
)
def test_trie_returns_optimal_segmentation_length_across_resets(
    pieces, words, max_nodes
):
    scores = {"a": -3, "b": -4} | pieces
    trie = PrefixTrie(UnigramVocabulary(scores), max_nodes)
    for word in words:
        segmentations = enumerate_segmentations(word, scores)
        assert (max(segmentations)[0], trie.insert(word)) in segmentations


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(UnigramVocabulary({"inter": -1.0, "n": -1.0}))
    assert [trie.insert(word) for word in ("intern", "inter", "interné", "intern")] == [
        2,
        1,
        3,
        2,
    ]
    assert trie.nodes_made == len("interné")
