"""Read and write files of Zstandard frames with a shared dictionary from Spark tasks.

Tasks access storage through PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tierline.files import STAGING_PREFIX, Location

FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

_BUFFER_BYTES = 2**20
_LEVEL = 3
_RLE_BLOCK_TYPE = 1


class FormatError(ValueError):
    """Raised when a file is malformed."""


def train_dictionary(samples: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a compression dictionary of at most `max_bytes`. Return empty bytes if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            max_bytes, list(samples), k=200, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    return zstandard.ZstdCompressor(
        _LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def skippable_frame(magic: int, content: bytes) -> bytes:
    """Build a skippable frame, which other Zstandard readers ignore."""
    return struct.pack("<II", magic, len(content)) + content


def read_frames(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield each frame's magic number and raw bytes, finding its end from block headers without decompressing."""

    def read_exact(size: int) -> bytes:
        content = stream.read(size)
        if len(content) < size:
            raise FormatError("The file ends inside a frame.")
        frame.extend(content)
        return content

    def read_uint(size: int) -> int:
        return int.from_bytes(read_exact(size), "little")

    while frame := bytearray(stream.read(4)):
        magic = int.from_bytes(frame, "little")
        if magic in SKIPPABLE_MAGICS:
            read_exact(read_uint(4))
        elif magic == FRAME_MAGIC:
            has_checksum = read_uint(1) & 4
            read_exact(zstandard.frame_header_size(frame) - len(frame))
            is_last = False
            while not is_last:
                block_header = read_uint(3)
                is_last = block_header & 1
                block_type = block_header >> 1 & 3
                block_size = block_header >> 3
                read_exact(1 if block_type == _RLE_BLOCK_TYPE else block_size)
            read_exact(4 if has_checksum else 0)
        else:
            raise FormatError("No Zstandard frame begins here.")
        yield magic, bytes(frame)


def create_output_folder(spark: SparkSession, folder: str) -> Location:
    """Create an output folder for tasks to write to. Raise `FileExistsError` if it is not empty."""
    location = Location(spark, folder).absolute()
    if location.glob("*"):
        raise FileExistsError(f"{location.uri} is not empty.")
    location.make_folder()
    return location


def write_frames(
    rows: Iterable[tuple],
    folder: str,
    suffix: str,
    header: bytes,
    target_file_bytes: int,
) -> Iterator[tuple]:
    """Write the frame in each row's last field, and yield the row with the frame replaced by file name, offset and length.

    Each file starts with `header` and rolls over once it reaches `target_file_bytes`. File names derive from the
    partition id, so task retries are idempotent as long as the row order is deterministic.
    """
    rows = iter(rows)
    for file_index, first_row in enumerate(rows):
        filename = (
            f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"
        )
        with publishing(f"{folder}/{filename}") as stream:
            offset = stream.write(header)
            for *values, frame in chain([first_row], rows):
                yield *values, filename, offset, len(frame)
                offset += stream.write(frame)
                if offset >= target_file_bytes:
                    break


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden staging file, and rename the file to `uri` on success."""
    file_system, path = _resolve_filesystem(uri)
    staging_path = f"{path.rpartition('/')[0]}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(
            staging_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        file_system.move(staging_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(staging_path)
        raise


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop URIs are not percent-encoded, and use the s3a scheme where PyArrow expects s3.
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
