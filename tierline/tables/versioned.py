"""Time travel, rollback and history retention for a persisted change log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import to_utc_ntz
from tierline.operators.versions import CHANGED_AT, VERSION, ChangeLog
from tierline.tables.table import Table

DEFAULT_RETENTION = timedelta(days=7)

_OLDEST_TIME = "history.oldest_time"
_OLDEST_VERSION = "history.oldest_version"


class HistoryPruned(LookupError):
    """Raised when the requested snapshot is older than the table's retained history."""


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores a `ChangeLog` keyed by `keys`."""

    table: Table
    keys: Sequence[str]

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(self.table.read(), self.keys)

    def read(
        self, version: int | None = None, time: datetime | None = None
    ) -> DataFrame:
        """Return the snapshot as of a version or UTC timestamp, defaulting to the latest."""
        self._require_kept(version, time)
        return self.log.state(version, time)

    def restore(self, version: int) -> int:
        """Restore the table to `version` in a new commit and return the new version number."""
        self._require_kept(version, None)
        last_version, last_changed_at = (
            self.table.read()
            .agg(F.max(VERSION), F.max(CHANGED_AT).cast("string"))
            .first()
        )
        new_version = max({last_version, self._oldest()[1]} - {None}, default=0) + 1
        commit_time = F.greatest(
            to_utc_ntz(F.current_timestamp()),
            F.lit(last_changed_at).cast("timestamp_ntz"),
        )
        commit_columns = {
            VERSION: F.lit(new_version).cast("long"),
            CHANGED_AT: commit_time,
        }
        self.table.append(self.log.changes_back_to(version).withColumns(commit_columns))
        return new_version

    def prune(self, retention: timedelta = DEFAULT_RETENTION) -> None:
        """Remove history that is not needed to read snapshots within `retention` of the last change."""
        last_changed_at = self.table.read().agg(F.max(CHANGED_AT)).first()[0]
        if last_changed_at is None:
            return
        cutoff = last_changed_at - retention
        oldest_time, oldest_version = self._oldest()
        if oldest_time is None or cutoff > oldest_time:
            versions = {self.log.last_version(cutoff), oldest_version} - {None}
            properties = {
                _OLDEST_TIME: cutoff.isoformat(),
                _OLDEST_VERSION: max(versions, default=None),
            }
            self.table.overwrite(self.log.pruned(cutoff), properties)

    def _oldest(self) -> tuple[datetime | None, int | None]:
        properties = self.table.definition.properties
        time = properties.get(_OLDEST_TIME)
        return datetime.fromisoformat(time) if time else None, properties.get(
            _OLDEST_VERSION
        )

    def _require_kept(self, version: int | None, time: datetime | None) -> None:
        for requested, oldest in zip((time, version), self._oldest()):
            if requested is not None and oldest is not None and requested < oldest:
                raise HistoryPruned(
                    f"The history of {self.table.name} begins at {oldest}, after {requested}."
                )
