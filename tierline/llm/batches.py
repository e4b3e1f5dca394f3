"""Helpers for processing Arrow batches in size-bounded chunks within a task."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tierline.session import settings

_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches sent to Python at a few megabytes, since each is buffered several times."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split `texts` into consecutive slices that exceed `max_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (texts[start:stop] for start, stop in pairwise([*starts, len(texts)]))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of `batches` as tuples, converting in chunks to limit memory use."""
    for batch in batches:
        chunk_rows = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), chunk_rows):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_rows).columns
                )
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group `rows` into record batches, flushing by estimated byte size to account for large binary values."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*buffer), schema.types)), schema=schema
        )

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield build_batch()
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch()
