"""Streaming query lifecycle: await, inspect and stop a query, and record its batches in an audit log."""

from __future__ import annotations

import json
import logging
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tierline.files import Location
from tierline.operators.quality import DROPPED_ROWS
from tierline.tables.warehouse import Warehouse

AUDIT_SCHEMA = """
    stream_name string, stream_id string, run_id string, batch_id bigint, started_at timestamp,
    input_rows bigint, duration_ms bigint, dropped_rows map<string, bigint>
"""

_POLL_SECONDS = 2
_FAST_POLL_SECONDS = 0.1

log = logging.getLogger(__name__)


class StreamRun:
    """A single run of a streaming query. When used as a context manager, it stops the query on exit.

    Each batch is written to the audit log as it completes. `batches` holds the completed batch IDs, `input_rows`
    the total number of rows read, and `dropped_rows` the number of rows that failed each quality rule.
    """

    def __init__(
        self,
        query: StreamingQuery,
        warehouse: Warehouse,
        errors: list[Exception] | None = None,
    ):
        self.query = query
        self.batches = range(0)
        self.input_rows = 0
        self.dropped_rows: Counter[str] = Counter()
        self._warehouse = warehouse
        self._errors = [] if errors is None else errors
        self._audit_lock = threading.Lock()
        _AuditListener.watch(warehouse.spark, query.runId, self._record)

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.query.stop()
        _AuditListener.forget(self._warehouse.spark, self.query.runId)
        self._record(self.query.lastProgress)

    def inspect(self) -> dict[str, Any]:
        """Return the query's identifiers, status and latest progress report."""
        query = self.query
        return {
            "id": query.id,
            "run_id": query.runId,
            "name": query.name,
            "is_active": query.isActive,
            "status": query.status,
            "last_progress": query.lastProgress,
        }

    def finish(self, until: Callable[[StreamRun], bool] | None = None) -> StreamRun:
        """Block until the query terminates or `until` returns true, then stop it.

        If a batch failed in Python, the original exception is raised instead of Spark's wrapper.
        """
        with self, self._own_errors():
            while not self.query.awaitTermination(
                _FAST_POLL_SECONDS if until else _POLL_SECONDS
            ):
                if until and until(self):
                    break
        return self

    def wait_until_idle(self) -> None:
        """Block until a trigger finds no new data to process. The query keeps running."""
        with self._own_errors():
            self.query.processAllAvailable()

    def catch_up(self) -> StreamRun:
        """Stop a long-running query once it has processed all available data."""
        with self:
            self.wait_until_idle()
        return self

    @contextmanager
    def _own_errors(self) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException:
            if self._errors:
                raise self._errors[-1] from None
            raise

    def _record(self, progress: StreamingQueryProgress | None) -> None:
        """Audit all batches up to `progress`, reading any that the listener missed from `recentProgress`."""
        if progress is None:
            return
        with self._audit_lock:
            reports = (
                [progress]
                if progress.batchId <= self.batches.stop
                else self.query.recentProgress
            )
            completed = (
                report for report in reports if "addBatch" in report.durationMs
            )
            audit_rows = [
                _build_audit_row(report)
                for report in completed
                if report.batchId >= self.batches.stop
            ]
            if not audit_rows:
                return
            first_id = audit_rows[0]["batch_id"]
            last_id = audit_rows[-1]["batch_id"]
            json_lines = "".join(json.dumps(row) + "\n" for row in audit_rows)
            with (
                _get_audit_folder(self._warehouse)
                / f"{self.query.runId}-{first_id}.json"
            ).staged() as staging_file:
                staging_file.write_text(json_lines)
            self.batches = range(
                self.batches.start if self.batches else first_id, last_id + 1
            )
            for row in audit_rows:
                self.input_rows += row["input_rows"]
                self.dropped_rows.update(row[DROPPED_ROWS])
            log.info(
                "%s has read %d rows and dropped %s",
                self.query.name,
                self.input_rows,
                dict(self.dropped_rows),
            )


class _AuditListener(StreamingQueryListener):
    """Dispatches progress reports by run ID. Each session has one listener while any of its runs are registered."""

    _of_session: ClassVar[dict[SparkSession, _AuditListener]] = {}
    _lock: ClassVar[threading.Lock] = threading.Lock()

    def __init__(self) -> None:
        self._recorders: dict[str, Callable[[StreamingQueryProgress], None]] = {}

    @classmethod
    def watch(
        cls,
        spark: SparkSession,
        run_id: str,
        callback: Callable[[StreamingQueryProgress], None],
    ) -> None:
        with cls._lock:
            if spark not in cls._of_session:
                spark.streams.addListener(cls._of_session.setdefault(spark, cls()))
            cls._of_session[spark]._recorders[run_id] = callback

    @classmethod
    def forget(cls, spark: SparkSession, run_id: str) -> None:
        with cls._lock:
            if listener := cls._of_session.get(spark):
                listener._recorders.pop(run_id, None)
                if not listener._recorders:
                    spark.streams.removeListener(cls._of_session.pop(spark))

    def onQueryProgress(self, event) -> None:
        if callback := self._recorders.get(str(event.progress.runId)):
            callback(event.progress)

    def onQueryStarted(self, event) -> None:
        """No-op: only batches are audited."""

    def onQueryTerminated(self, event) -> None:
        """No-op: only batches are audited."""


def read_audit(warehouse: Warehouse) -> DataFrame:
    """Return the audit log, with one row per completed batch across all of the warehouse's streams."""
    folder = _get_audit_folder(warehouse)
    return warehouse.spark.read.schema(AUDIT_SCHEMA).json(
        [folder.uri] if folder.exists() else []
    )


def _get_audit_folder(warehouse: Warehouse) -> Location:
    return warehouse.root / "audit"


def _build_audit_row(progress: StreamingQueryProgress) -> dict[str, Any]:
    dropped_counts = (
        counts
        for name, counts in progress.observedMetrics.items()
        if name.startswith(DROPPED_ROWS)
    )
    return {
        "stream_name": progress.name,
        "stream_id": str(progress.id),
        "run_id": str(progress.runId),
        "batch_id": progress.batchId,
        "started_at": progress.timestamp,
        "input_rows": progress.numInputRows,
        "duration_ms": progress.batchDuration,
        DROPPED_ROWS: {
            rule: row_count
            for counts in dropped_counts
            for rule, row_count in counts.asDict().items()
        },
    }
