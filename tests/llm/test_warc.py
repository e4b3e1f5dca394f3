import base64
import hashlib
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import generate_text
from tests.support import assert_matches_sql, assert_rows
from tierline.llm import queries
from tierline.llm.warc import (
    extract_pages,
    read_archives,
    restore_pages,
    write_archives,
)
from tierline.llm.warc_records import read_records
from tierline.operators.joins import MAX_BROADCAST_BYTES
from tierline.session import settings

PAGES_SCHEMA = "page_id long, url string, html string"

# A synthetic WARC record, deliberately corrupted below to test error handling.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:example:1>\r\nWARC-Date: 2024-03-01T10:00:00Z\r\n"
    b"WARC-Block-Digest: sha1:"
    + base64.b32encode(hashlib.sha1(b"hello").digest())
    + b"\r\n"
    b"X-Note: folded\r\n  line\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)
MALFORMED_RECORDS = {
    "version": RECORD.replace(b"WARC/1.0", b"WARC/9"),
    "lacks warc-type": RECORD.replace(b"WARC-Type", b"Type"),
    "not a header field": RECORD.replace(b"X-Note:", b"X Note"),
    "not a date": RECORD.replace(b"2024-03-01T", b"today "),
    "Content-Length is 6": RECORD.replace(b"Length: 5", b"Length: 6"),
    "Content-Length is 5": RECORD + RECORD,
    "two line breaks": RECORD[:-2],
    "no end": RECORD[:40],
    "warc-block-digest": RECORD.replace(b"hello", b"jello"),
}


def compress_record(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def read_archive_errors(archive: bytes) -> list[str | None]:
    return [record[-1] for record in read_records(pa.BufferReader(archive))]


def test_archived_sample_pages_match_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archived_records(spark, medium_dir),
        queries.ARCHIVED_RECORDS_SQL,
        medium_dir,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path, broadcast_bytes):
    large = "é" * 50
    small = "x" * 99
    nested = RECORD.decode() * 2
    responses = [
        (3, "a", large),
        (3, "a", large),
        (4, None, None),
        (5, "", ""),
        (6, "b", small),
        (7, "b", small),
    ]
    responses += [
        (8, "c\r\nWARC-Type: forged", nested),
        (9, "d", generate_text(1, 100_000)),
        (None, "e", "y" * 300_000),
    ]
    revisits = [(None, "f", large), *((n, "g", large) for n in range(10, 200))]
    pages = spark.createDataFrame(responses + revisits, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS record"
    )
    with settings(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        write_archives(pages, str(tmp_path), file_bytes=5_000)

    def get_size_and_digest(html: str | None) -> tuple:
        return (
            len((html or "").encode()),
            hashlib.sha256((html or "").encode()).hexdigest(),
        )

    expected = [
        (page_id, html or "", *get_size_and_digest(html), "response", None)
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, None, *get_size_and_digest(html), "revisit", 3)
        for page_id, _, html in revisits
    ]
    records = read_archives(spark, str(tmp_path), streamed=bool(broadcast_bytes))
    assert_rows(extract_pages(records).drop("url"), expected)


def test_archive_starts_with_dictionary_and_supports_random_access(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, f"https://example.org/{n}", generate_text(n, 80)) for n in range(300)],
        PAGES_SCHEMA,
    )
    entry = (
        write_archives(pages, str(tmp_path), dictionary_bytes=4_096)
        .where("page_id = 150")
        .first()
    )
    content = (tmp_path / entry.file).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        content[entry.offset : entry.offset + entry.length]
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()
    assert (
        b"WARC-Target-URI: https://example.org/150\r\n" in record
        and generate_text(150, 80).encode() in record
    )


def test_reads_uncompressed_dictionary_skippable_frames_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(
        1_024, [RECORD + generate_text(n, 9).encode() for n in range(200)]
    )
    compressed = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    archive = (
        dictionary_frame
        + compressed
        + struct.pack("<II", 0x184D2A50, 2)
        + b"??"
        + compressed
    )
    records = list(read_records(pa.BufferReader(archive)))
    assert [(headers["x-note"], payload) for _, headers, _, payload, _ in records] == [
        ("folded line", b"hello")
    ] * 2


@pytest.mark.parametrize("message", MALFORMED_RECORDS)
def test_malformed_record_is_reported_and_reading_continues(message):
    previous_error, error, next_error = read_archive_errors(
        compress_record(RECORD)
        + compress_record(MALFORMED_RECORDS[message])
        + compress_record(RECORD)
    )
    assert previous_error is None and message in error and next_error is None


def test_corrupt_frames_are_reported():
    valid_frame = compress_record(RECORD)
    assert read_archive_errors(valid_frame + valid_frame[:-9]) == [
        None,
        "The file ends inside a frame.",
    ]
    assert read_archive_errors(valid_frame + b"junk" + valid_frame) == [
        None,
        "No Zstandard frame begins here.",
    ]
    error, next_error = read_archive_errors(
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame
    )
    assert "checksum" in error and next_error is None


def test_malformed_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a b.warc.zst").write_bytes(
        compress_record(MALFORMED_RECORDS["version"]) + compress_record(RECORD)
    )
    with pytest.raises(PythonException, match="at byte 0"):
        read_archives(spark, str(tmp_path)).collect()
    assert_rows(
        read_archives(spark, str(tmp_path), strict=False).selectExpr("isnull(error)"),
        [(False,), (True,)],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_restores_html_for_revisit_records(spark, tmp_path, broadcast_bytes):
    rows = [
        (n, f"https://example.org/{n}", "é" * 80 if n % 3 else f"<p>{n // 6}</p>" * 30)
        for n in range(60)
    ]
    rows += [(None, "about:blank", "é" * 80), (70, "about:blank", ""), rows[1], rows[2]]
    write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))
    records = read_archives(spark, str(tmp_path))
    with settings(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        assert_rows(restore_pages(records).select("page_id", "url", "html"), rows)
        orphaned_revisits = restore_pages(
            records.where("headers['warc-type'] = 'revisit'")
        )
        assert_rows(orphaned_revisits.select("html").distinct(), [(None,)])


def test_oversized_frame_is_reported_and_reading_continues(spark, tmp_path):
    # A synthetic decompression bomb: a few kilobytes that expand to 64 MB, with no declared content size.
    oversized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        bytes(2**26)
    )
    headers = b"WARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: 2024\r\nContent-Length: 300000"
    record = b"WARC/1.1\r\n" + headers + b"\r\n\r\n" + b"x" * 300_000 + b"\r\n\r\n"
    (tmp_path / "a.warc.zst").write_bytes(oversized_frame + zstandard.compress(record))
    records = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=1_000_000
    )
    expected = [("The frame holds more than 1000000 bytes.", None), (None, 300_000)]
    assert_rows(records.selectExpr("error", "length(payload)"), expected)
