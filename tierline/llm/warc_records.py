"""Decode and validate the records of a single Zstandard WARC file, frame by frame."""

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard

from tierline.llm.frames import (
    FRAME_MAGIC,
    FormatError,
    create_decompressor,
    read_frames,
)

# Magic number of the leading skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
# Half of Spark's maximum row size.
MAX_RECORD_BYTES = 2**30

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_HEADER_BYTES = 8
_MAX_DICTIONARY_BYTES = 2**27


def read_records(
    stream: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple]:
    """Yield `(offset, fields, http_headers, payload, None)` per record, or `(offset, None, None, None, error)` if invalid.

    Reading continues after an invalid record, but stops if an error makes the next frame impossible to locate.
    """
    decompressor, offset = create_decompressor(b""), 0
    try:
        for magic, frame in read_frames(stream):
            if magic == DICTIONARY_MAGIC:
                decompressor = create_decompressor(
                    _load_dictionary(frame[_SKIPPABLE_HEADER_BYTES:])
                )
            elif magic == FRAME_MAGIC:
                try:
                    yield offset, *parse_record(
                        _decompress_frame(frame, decompressor, max_record_bytes)
                    ), None
                except (FormatError, zstandard.ZstdError) as error:
                    yield offset, None, None, None, str(error)
            offset += len(frame)
    except (FormatError, zstandard.ZstdError) as error:
        yield offset, None, None, None, str(error)


def parse_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse exactly one record into its header fields (with lowercase names), HTTP headers (if any) and payload."""
    header, blank_line, rest = record.partition(_BLANK_LINE)
    if not blank_line:
        raise FormatError("The header has no end.")
    fields = _fields(header.decode(errors="replace"))
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest):
        raise FormatError("The record does not end with two line breaks.")
    if not fields["content-length"].isdecimal() or int(
        fields["content-length"][:20]
    ) != len(block):
        raise FormatError(
            f"Content-Length is {fields['content-length']}, but the block has {len(block)} bytes."
        )
    _verify_digest(fields, "warc-block-digest", block)

    http_headers, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    # Skip partial and transfer-encoded payloads, whose digest covers different bytes than the record stores.
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_partial and "\ntransfer-encoding:" not in (http_headers or "").lower():
        _verify_digest(fields, "warc-payload-digest", payload)
    return fields, http_headers, payload


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress block by block to enforce `max_bytes`, since a frame can misreport its size and expand 30,000-fold."""
    blocks, size = [], 0
    for block in decompressor.read_to_iter(frame):
        blocks.append(block)
        size += len(block)
        if size > max_bytes:
            raise FormatError(f"The frame holds more than {max_bytes} bytes.")
    return b"".join(blocks)


def _load_dictionary(content: bytes) -> bytes:
    """Return the dictionary from the leading frame, decompressing it if needed."""
    is_compressed = int.from_bytes(content[:4], "little") == FRAME_MAGIC
    return (
        _decompress_frame(content, create_decompressor(b""), _MAX_DICTIONARY_BYTES)
        if is_compressed
        else content
    )


def _fields(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _VERSIONS:
        raise FormatError(f"{version[:20]!r} is not a known WARC version.")
    fields = {}
    for line in lines:
        if not (field_match := _FIELD.fullmatch(line)):
            raise FormatError(f"{line[:40]!r} is not a header field.")
        name, value = field_match[1].lower(), field_match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise FormatError(f"The header lacks {', '.join(missing)}.")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise FormatError(f"{fields['warc-date'][:40]!r} is not a date.")
    return fields


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = (
        fields.get(field_name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise FormatError(f"The content does not match its {field_name}.")
