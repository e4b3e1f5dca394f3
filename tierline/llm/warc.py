"""Read and write Zstandard-compressed web archives (`.warc.zst`): a dictionary frame, then one frame per record."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierline.llm import frames
from tierline.llm.batches import rows_to_batches, batches_to_rows
from tierline.llm.documents import evaluate_once, text_or_empty, sample_short_texts
from tierline.llm.frames import (
    FormatError,
    create_compressor,
    open_stream,
    write_frames,
)
from tierline.llm.warc_records import DICTIONARY_MAGIC, MAX_RECORD_BYTES, read_records
from tierline.operators.joins import join_dimension, join_selective
from tierline.session import materialize

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SHORT_PAGE_BYTES = 32_768

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 112_640,
    dictionary_pages: int = 1024,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Archive `pages` (`page_id`, `url`, `html`) in a new folder and return each page's `file`, `offset` and `length`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is a response record and
    the rest are revisit records. If rows share that id, or all ids are null, each is a response. A null html becomes an
    empty payload and a null url becomes `about:blank`. Ids are written to WARC-Page-ID and WARC-Refers-To-Page-ID.
    The dictionary is trained on at most `dictionary_pages` pages, which affects only the file sizes.
    """
    uri = frames.create_output_folder(pages.sparkSession, folder).uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = _with_digest(pages)
    # Shuffle only digests to find the originals, and join back only those of duplicate payloads.
    originals = materialize(
        hashed_pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = join_dimension(hashed_pages, originals, ["digest"]).select(
        "page_id", _record(date)
    )

    sample = _with_digest(
        sample_short_texts(pages, "html", dictionary_pages, _SHORT_PAGE_BYTES)
    )
    responses = sample.withColumn("original_id", F.col("page_id")).select(_record(date))
    dictionary = frames.train_dictionary(
        sorted(bytes(row.record) for row in responses.collect()), dictionary_bytes
    )
    header = (
        frames.skippable_frame(
            DICTIONARY_MAGIC, create_compressor(b"").compress(dictionary)
        )
        if dictionary
        else b""
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = create_compressor(dictionary).compress
        compressed = (
            (page_id, compress(record)) for page_id, record in batches_to_rows(batches)
        )
        return rows_to_batches(
            write_frames(compressed, uri, _SUFFIX, header, file_bytes), _INDEX_SCHEMA
        )

    return materialize(
        records.sortWithinPartitions("page_id", "record").mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
    )


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    streamed: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the WARC records under `path` as `file`, `offset`, `headers`, `http_headers`, `payload` and `error`.

    Validates checksums, header fields, lengths and digests. An invalid record fails the job if `strict`; otherwise it
    yields a row with only its location and `error`. Tasks stream files one record at a time. For storage that only
    Spark can access, set `streamed=False` to load each file whole. A record that decompresses to more than
    `max_record_bytes` is also invalid, so a decompression bomb cannot exhaust executor memory.
    """

    def read_files(files: Iterable[tuple]) -> Iterator[tuple]:
        for uri, *content in files:
            with open_stream(uri) if streamed else pa.BufferReader(*content) as stream:
                for offset, *parts, error in read_records(stream, max_record_bytes):
                    if error and strict:
                        raise FormatError(f"{uri} at byte {offset}: {error}")
                    yield uri, offset, *parts, error

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(read_files(batches_to_rows(batches)), _RECORD_SCHEMA)

    archive_files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    return archive_files.select(
        ["path"] if streamed else ["path", "content"]
    ).mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from the response and revisit records in `records`.

    The columns are `page_id`, `url`, `html`, `payload_bytes`, `payload_digest` (SHA-256), `record_type` and
    `refers_to`. A revisit has null html; its size and digest are those its headers declare for the full payload.
    """
    is_response = F.col("headers")["warc-type"] == "response"
    declared_bytes = F.regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = F.regexp_substr(
        F.col("headers")["warc-payload-digest"], F.lit("(?<=^sha256:)[0-9a-f]{64}$")
    )
    return records.where(
        F.col("headers")["warc-type"].isin("response", "revisit")
    ).select(
        F.col("headers")["warc-page-id"].try_cast("long").alias("page_id"),
        F.col("headers")["warc-target-uri"].alias("url"),
        F.when(is_response, F.make_valid_utf8(F.col("payload").cast("string"))).alias(
            "html"
        ),
        F.when(is_response, F.octet_length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        F.col("headers")["warc-refers-to-page-id"].try_cast("long").alias("refers_to"),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Run `extract_pages` and fill each revisit's html from a response with the same digest, or null if none exists.

    Only revisited payloads are joined, deduplicated by digest, and revisits of a hot digest are spread across tasks.
    """
    pages = materialize(extract_pages(records))
    join_keys = ["payload_digest"]
    responses, revisits = (
        pages.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    revisited_payloads = join_selective(
        responses.select(*join_keys, "html"),
        revisits.select(join_keys).distinct(),
        join_keys,
    )
    return responses.unionByName(
        join_dimension(
            revisits.drop("html"),
            revisited_payloads.dropDuplicates(join_keys),
            join_keys,
        )
    )


def _with_digest(pages: DataFrame) -> DataFrame:
    html = text_or_empty("html")
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        html.alias("html"),
        evaluate_once(digest=F.sha2(html, 256)),
    )


def _record(date: str) -> Column:
    """Serialize a page as a WARC record. A revisit keeps the HTTP headers and omits the payload."""
    is_revisit = F.expr("original_id IS NOT NULL AND NOT page_id <=> original_id")
    http_headers = F.format_string(_HTTP_HEADERS, F.octet_length("html"))
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    escaped_url = F.replace(
        F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original_id")),
        "WARC-Refers-To-Page-ID": F.when(is_revisit, F.col("original_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_headers) + F.octet_length(payload),
    }
    # Fields with null values are omitted.
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    ]
    record = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        *lines,
        F.lit("\r\n"),
        http_headers,
        payload,
        F.lit("\r\n\r\n"),
    )
    return record.cast("binary").alias("record")


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID from the page id and digest, so a revisit can reference its original without a lookup."""
    name_hash = F.md5(F.concat_ws(":", F.col(id_col).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
