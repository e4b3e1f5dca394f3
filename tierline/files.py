"""Hadoop FileSystem wrapper for any storage that Spark can access. Intended for metadata only."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Spark ignores files and directories whose names begin with an underscore.
STAGING_PREFIX = "_draft-"

_FIRST_LINE = re.compile(rb"(?:\xEF\xBB\xBF)?+(?:\r?\n)*+([^\n]*+)(\n?)")


@dataclass(frozen=True)
class Location:
    """A path or URI accessed with the cluster's Hadoop configuration and credentials."""

    spark: SparkSession
    uri: str

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.absolute()._path.getParent().toString())

    def absolute(self) -> Location:
        """Return the fully qualified location, including its scheme and absolute path."""
        return Location(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not `file`."""
        uri = self.absolute()._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[Location]:
        """Return the entries under this directory that match `pattern`, sorted by name."""
        return [self._located(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> Location | None:
        """Return the last `glob` match, or None if nothing matches."""
        matches = self._matches(pattern)
        return self._located(matches[-1]) if matches else None

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Return the first non-empty line without a byte-order mark, decompressing the file if needed."""
        codec_factory_cls = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_cls(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._path
        )
        stream = self._file_system.open(self._path)
        buffer = b""
        try:
            stream = codec.createInputStream(stream) if codec else stream
            while not _FIRST_LINE.match(buffer)[2] and (
                chunk := stream.readNBytes(2**14)
            ):
                buffer += chunk
        finally:
            stream.close()
        return _FIRST_LINE.match(buffer)[1].removesuffix(b"\r").decode(errors="replace")

    def gather(
        self, pattern: str, get_name_and_mtime: Callable[[str], tuple[str, int]]
    ) -> None:
        """Move files matching `pattern` into this directory.

        `get_name_and_mtime` maps each file's URI to its new name and modification time in epoch milliseconds.
        """
        path_cls = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        for status in self._matches(pattern):
            path = status.getPath()
            name, epoch_millis = get_name_and_mtime(path.toString())
            self._file_system.setTimes(path, epoch_millis, -1)
            if not self._file_system.rename(path, path_cls(self._path, name)):
                raise OSError(f"Could not move {path.toString()} to {self.uri}.")

    def discard(self, at_exit: bool = False) -> None:
        """Delete this path recursively, now or on application exit. Use only for paths created by the current run."""
        if at_exit:
            self._file_system.deleteOnExit(self._path)
        else:
            self._file_system.delete(self._path, True)

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to this location when the block succeeds.

        Readers never see a partial write. If the block fails, the staging path is deleted.
        """
        staging = self.parent / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            yield staging
            if self.exists():
                raise FileExistsError(f"{self.uri} has been written by someone else.")
            if not self._file_system.rename(staging._path, self._path):
                raise OSError(f"Could not rename {staging.uri} to {self.uri}.")
        except Exception:
            staging.discard()
            raise

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or []

    def _located(self, status) -> Location:
        return Location(self.spark, status.getPath().toString())
