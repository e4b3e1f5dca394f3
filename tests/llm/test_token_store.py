import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.brute_force import BYTE_BPE, TOKENIZER, token_ids, with_checksums
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    generate_text,
    read_dataset_columns,
)
from tests.support import assert_rows
from tierline.llm import queries
from tierline.llm.batches import rows_to_batches, batches_to_rows
from tierline.llm.documents import sample_short_texts
from tierline.llm.encoding import Encoder, token_lengths, tokenizer_file
from tierline.llm.frames import FormatError, write_frames
from tierline.llm.token_store import TokenStore

ENCODER = Encoder(TOKENIZER, "<u2", token_lengths(TOKENIZER))

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!?'aZ9é東😀\u0085  　﻿\x00",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "...",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    encoded = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in ENCODER.encode(pa.array(["skipped", *texts])[1:])
    ]
    assert encoded == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tierline.llm.encoding._SLICE_BYTES", 2_000)
    monkeypatch.setattr("tierline.llm.encoding._REMEMBERED_BYTES", 8_000)
    texts = [generate_text(n, 40 * n) for n in range(20)]
    encoded = Encoder(TOKENIZER, "<u4", token_lengths(TOKENIZER)).encode(
        pa.array(texts)
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        TOKENIZER.encode(text).ids for text in texts
    ]


def test_sample_corpus_round_trips(spark, small_dir):
    expected = token_ids(read_dataset_columns(small_dir, "documents", "doc_id", "text"))
    assert_rows(queries.stored_token_ids(spark, small_dir), with_checksums(expected))


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, many_tasks):
    store = TokenStore.write(
        create_edge_case_documents(spark),
        str(tmp_path / "odd 100% store"),
        BYTE_BPE,
        file_bytes=100,
    )
    assert_rows(store.read(), token_ids(EDGE_CASE_ROWS))
    assert store.index().select("file").distinct().count() > 3
    null_id_rows = [row for row in token_ids(EDGE_CASE_ROWS) if row[0] is None]
    assert null_id_rows
    assert_rows(
        store.read(spark.createDataFrame([(None,), (None,)], "doc_id long")),
        null_id_rows,
    )


def test_normalising_tokenizer_encodes_full_texts(spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    rows = EDGE_CASE_ROWS[:9]
    store = TokenStore.write(create_documents(spark, rows), str(tmp_path), path)
    assert_rows(store.read(), token_ids(rows, Tokenizer.from_file(path)))


def test_short_documents_compress_well_and_support_random_access(spark, tmp_path):
    rows = [(n, generate_text(n, 30)) for n in range(1_500)]
    store = TokenStore.write(
        create_documents(spark, rows), str(tmp_path), BYTE_BPE, dictionary_bytes=8_192
    )
    expected = token_ids(rows)
    assert_rows(store.read(spark.range(3, 1_500, 500).toDF("doc_id")), expected[3::500])
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for *_, ids in expected
    )
    assert (
        store.index().groupBy().sum("length").first()[0] < 0.8 * size_without_dictionary
    )


def test_store_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    docs = create_documents(spark, [(1, generate_text(1, 50))])
    store = TokenStore.write(docs, str(tmp_path), BYTE_BPE)
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, str(tmp_path), BYTE_BPE)
    (file,) = tmp_path.glob("part-*")
    content = file.read_bytes()
    # The files are corrupted on purpose.
    for offset, message in ((10, "another dictionary"), (len(content) - 1, "checksum")):
        file.write_bytes(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        with pytest.raises(PythonException, match=message):
            store.read().collect()
    (tmp_path / "dictionary").write_bytes(b"another")
    with pytest.raises(FormatError):
        store.read()


def test_task_retry_writes_each_frame_exactly_once(spark, tmp_path):
    output_uri = tmp_path.as_uri()
    schema = pa.schema(
        {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    )

    def generate_frames(batches):
        for (row_id,) in batches_to_rows(batches):
            if row_id % 10 == 7 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("This attempt is lost.")
            yield (bytes([row_id]),)

    def write_partition(batches):
        return rows_to_batches(
            write_frames(generate_frames(batches), output_uri, ".bin", b"", 3), schema
        )

    index = spark.range(20, numPartitions=2).mapInArrow(
        write_partition, "file string, offset long, length long"
    )
    assert len(index.collect()) == 20
    assert b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("part-*"))
    ) == bytes(range(20))


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        TokenStore.write(create_documents(spark, []), str(tmp_path), BYTE_BPE)
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize(
    "text_of",
    [lambda n: f"text {n}", lambda n: "the same text"],
    ids=["different", "equal"],
)
def test_skewed_doc_id_is_distributed_across_tasks(
    spark, tmp_path, many_tasks, text_of
):
    rows = [(7, text_of(n)) for n in range(800)]
    store = TokenStore.write(
        create_documents(spark, rows, partitions=8), str(tmp_path), BYTE_BPE
    )
    assert_rows(store.read(), token_ids(rows))
    assert (
        max(count for _, count in store.index().groupBy("file").count().collect())
        <= len(rows) / 4
    )


def test_duplicate_texts_do_not_skew_dictionary_sample(spark):
    def collect_sample(texts: list[str], partitions: int) -> list[str]:
        docs = create_documents(spark, enumerate(texts), partitions)
        return sorted(
            row.text for row in sample_short_texts(docs, "text", 100, 100).collect()
        )

    texts = [f"text {n}" for n in range(200)]
    expected = collect_sample(texts + [""] * 200, 1)
    assert len(expected) > 20
    assert collect_sample([expected[0]] * 200 + texts, 5) == expected
