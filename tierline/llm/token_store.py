"""Compressed on-disk storage for token ids, with random access by document.

Each document is one Zstandard frame. Short documents compress poorly on their own, so all frames share a
dictionary trained on serialized ids. Folder layout:

    part-*.zst          a skippable frame with the dictionary's SHA-256, then the documents by ascending id
    dictionary          the shared dictionary
    index/, shards/     Parquet: each document's location and each shard's starting token offset
    store.json          the token id dtype, end-of-document id and dictionary hash; written last
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tierline.files import Location
from tierline.llm import frames
from tierline.llm.batches import (
    rows_to_batches,
    batches_to_rows,
    limit_arrow_batch_size,
)
from tierline.llm.documents import text_or_empty, sample_short_texts
from tierline.llm.encoding import Encoder, token_id_dtype, token_lengths
from tierline.llm.frames import (
    FormatError,
    create_compressor,
    create_decompressor,
    open_seekable,
    write_frames,
)
from tierline.operators.joins import join_dimension, join_null_safe
from tierline.session import get_shuffle_parallelism

_SHORT_TEXT_BYTES = 8192
_PREFIX_CHARACTERS = 32
_READ_BYTES = 4 * 2**20
_BYTES_PER_TASK = 128 * 2**20

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PACKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_UNPACKED_SCHEMA = _PACKED_SCHEMA.set(3, pa.field("ids", pa.list_(pa.int32())))


@dataclass(frozen=True)
class TokenStore:
    """Token ids stored in a folder accessible to every executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        *,
        end_id: int = 0,
        dictionary_bytes: int = 112_640,
        dictionary_documents: int = 2048,
        file_bytes: int = 256 * 2**20,
    ) -> TokenStore:
        """Tokenize each text, append `end_id`, and write the ids to a new folder in ascending integer `doc_id` order.

        A null or empty text encodes to just `end_id`. All rows are stored, including duplicates; null ids sort last,
        and ties are broken by text prefix, then text hash. The dictionary is trained on at most
        `dictionary_documents` distinct short texts, which affects only the file sizes.
        """
        spark = docs.sparkSession
        root = frames.create_output_folder(spark, folder)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = token_id_dtype(tokenizer, end_id)
        lengths = token_lengths(tokenizer)
        end_id_bytes = np.array([end_id], dtype).tobytes()

        sample = sample_short_texts(
            docs.select("text"), "text", dictionary_documents, _SHORT_TEXT_BYTES
        )
        sample_texts = pa.array(
            sorted(row.text for row in sample.collect()), pa.string()
        )
        sample_ids = [
            ids + end_id_bytes
            for ids in Encoder(tokenizer, dtype, lengths).encode(sample_texts)
        ]
        dictionary = frames.train_dictionary(sample_ids, dictionary_bytes)
        with frames.publishing((root / "dictionary").uri) as stream:
            stream.write(dictionary)
        broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
        uri = root.uri
        header = _file_header(dictionary)

        def encode_and_compress(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            encoder = Encoder(broadcast_tokenizer.value, dtype, lengths)
            compress = create_compressor(dictionary).compress
            shard, start = TaskContext.get().partitionId(), 0
            for batch in batches:
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(),
                    encoder.encode(batch["text"]),
                    strict=True,
                ):
                    n_tokens = len(ids) // len(end_id_bytes) + 1
                    yield doc_id, shard, start, n_tokens, compress(ids + end_id_bytes)
                    start += n_tokens

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return rows_to_batches(
                write_frames(
                    encode_and_compress(batches), uri, ".zst", header, file_bytes
                ),
                _INDEX_SCHEMA,
            )

        with limit_arrow_batch_size(spark):
            _sort_by_doc_id(docs).mapInArrow(
                write_partition, from_arrow_schema(_INDEX_SCHEMA)
            ).write.parquet((root / "index").uri)

        # One row per write task. The constant partition key suppresses Spark's unpartitioned window warning.
        shards = (
            spark.read.parquet((root / "index").uri)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
        )
        running_total = F.sum("size").over(
            Window.partitionBy(F.col("shard") >= 0).orderBy("shard")
        )
        shards.select(
            "shard", (running_total - F.col("size")).alias("shard_start")
        ).write.parquet((root / "shards").uri)
        metadata = {
            "id_type": dtype,
            "end_id": end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        }
        (root / "store.json").write_text(json.dumps(metadata))
        return cls(spark, root.uri)

    def index(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens`, `file`, `offset` and `length`."""
        entries, shards = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("index", "shards")
        )
        return join_dimension(entries, shards, ["shard"], "inner").selectExpr(
            "doc_id",
            "shard_start + start_in_shard AS start",
            "n_tokens",
            "file",
            "offset",
            "length",
        )

    def read(
        self, doc_ids: DataFrame | None = None, *, packed: bool = False
    ) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or those whose `doc_id` is in `doc_ids`.

        Only the requested frames are read. `ids` is an array or, if `packed`, contiguous little-endian 32-bit integers.
        The read fails if a file was written with a different dictionary or a frame fails its checksum.
        """
        root = Location(self.spark, self.folder).absolute()
        metadata = json.loads((root / "store.json").read_text())
        with open_seekable((root / "dictionary").uri) as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
            raise FormatError(
                f"The dictionary in {root.uri} is not the one that the store was written with."
            )
        uri, header = root.uri, _file_header(dictionary)

        def read_documents(entries: Iterable[tuple]) -> Iterator[tuple]:
            decompress = create_decompressor(dictionary).decompress
            for doc_id, start, frame in _read_indexed_frames(entries, uri, header):
                ids = np.frombuffer(decompress(frame), metadata["id_type"])
                yield doc_id, start, len(ids), ids.astype("<u4").tobytes()

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed_batches = rows_to_batches(
                read_documents(batches_to_rows(batches)), _PACKED_SCHEMA
            )
            return packed_batches if packed else map(_unpack_token_ids, packed_batches)

        entries = self.index()
        if doc_ids is not None:
            entries = join_null_safe(
                entries, doc_ids.select("doc_id"), ["doc_id"], "left_semi"
            )
        # Size partitions by the frame bytes to be read, since Spark only sees the small index entries.
        num_partitions = math.ceil(
            (entries.agg(F.sum("length")).first()[0] or 0) / _BYTES_PER_TASK
        )
        return (
            entries.select("file", "offset", "length", "doc_id", "start")
            .repartitionByRange(
                max(num_partitions, get_shuffle_parallelism(self.spark)),
                "file",
                "offset",
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                read_partition,
                from_arrow_schema(_PACKED_SCHEMA if packed else _UNPACKED_SCHEMA),
            )
        )


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, globally sorted across partitions.

    To avoid skew from a hot id, range partitioning also splits rows with the same id, and splits identical rows
    by source partition. The full text is not a partition key, because Spark collects a sample of the keys.
    """
    text = text_or_empty()
    tiebreakers = {
        "opening": F.substring(text, 1, _PREFIX_CHARACTERS),
        "hash": F.xxhash64(text),
    }
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        *sort_keys, "origin"
    )
    return partitioned.sortWithinPartitions(*sort_keys, "text").select("doc_id", "text")


def _file_header(dictionary: bytes) -> bytes:
    return frames.skippable_frame(
        frames.SKIPPABLE_MAGICS[0], hashlib.sha256(dictionary).digest()
    )


def _read_indexed_frames(
    entries: Iterable[tuple], folder: str, header: bytes
) -> Iterator[tuple]:
    """Read the frame for each `(file, offset, length, *values)` index entry and yield `(*values, frame)`."""
    for file_name, file_entries in groupby(entries, lambda entry: entry[0]):
        with open_seekable(f"{folder}/{file_name}") as file:
            if file.read_at(len(header), 0) != header:
                raise FormatError(f"{file_name} was written with another dictionary.")
            for start, end, range_entries in _coalesce_read_ranges(file_entries):
                content = file.read_at(end - start, start)
                for _, offset, length, *values in range_entries:
                    yield *values, content[offset - start : offset - start + length]


def _coalesce_read_ranges(
    entries: Iterable[tuple],
) -> Iterator[tuple[int, int, list[tuple]]]:
    """Merge adjacent frames into byte ranges that each take one read, yielding `(start, end, entries)`."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        _, offset, length, *_ = entry
        if range_entries and (offset != end or end - start >= _READ_BYTES):
            yield start, end, range_entries
            range_entries = []
        start = start if range_entries else offset
        end = offset + length
        range_entries.append(entry)
    yield start, end, range_entries


def _unpack_token_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
    offsets = np.cumsum([0, *batch["n_tokens"].to_pylist()], dtype=np.int32)
    ids = np.frombuffer(batch["ids"].buffers()[2], "<i4", offsets[-1])
    return pa.record_batch(
        [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, ids)],
        schema=_UNPACKED_SCHEMA,
    )
