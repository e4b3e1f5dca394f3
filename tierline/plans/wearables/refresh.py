"""Incremental refresh of all wearable tables. Cost scales with the new rows rather than the full history.

New rows are written to silver first. The affected gold rows are then derived from the new rows and the current
silver state, so the refresh is idempotent: replaying a batch repairs a partially failed run and is otherwise a no-op.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import day_of
from tierline.operators.joins import join_dimension
from tierline.plans.wearables import gold, loads, silver
from tierline.plans.wearables.feeds import FeedBatch
from tierline.plans.wearables.monitoring import RateWindows, SessionReadings
from tierline.plans.wearables.scope import UserDayScope
from tierline.session import cached, materialize, run_concurrently
from tierline.tables.table import BatchId
from tierline.tables.upsert import lookup, reconcile, replace_by_keys
from tierline.tables.warehouse import Warehouse

WORKOUT_SUMMARY = "workout_bpm_summary"
GYM_SUMMARY = "gym_activity_summary"

_WORKOUT_SCHEMA = """
    user_id bigint, date date, workout_id bigint, session_id bigint, age int, sex string, city string, state string,
    record_count bigint, min_bpm double, avg_bpm double, max_bpm double"""
_GYM_SCHEMA = """
    gym string, mac_address string, date date, workout bigint, minutes_in_gym double, minutes_exercising double"""

_GYM_FEEDS = {"gym_visits", "workout_events", "device_registrations"}


@contextmanager
def _cache_feeds(feeds: FeedBatch) -> Iterator[set[str]]:
    """Cache `feeds` for the duration of the context and yield the names of the non-empty ones, in a single scan."""
    with ExitStack() as stack:
        name_dfs = [
            stack.enter_context(cached(df)).select(F.lit(name))
            for name, df in feeds._asdict().items()
        ]
        yield {row[0] for row in reduce(DataFrame.union, name_dfs).distinct().collect()}


class WearableTables:
    """Maintains the silver and gold tables, plus the monitoring tables if `window_minutes` is set.

    `like` supplies the feed schemas. Once enabled for a warehouse, monitoring stays enabled, since
    the monitoring tables would otherwise miss rows.
    """

    def __init__(
        self, warehouse: Warehouse, like: FeedBatch, window_minutes: int | None = None
    ):
        self.warehouse = warehouse
        self.readings = loads.reading_table(warehouse)
        self.sessions = loads.session_table(warehouse)
        self.visits = loads.visit_table(warehouse)
        self.device_owners = loads.device_owner_table(warehouse)
        self.address_owners = loads.address_owner_table(warehouse)
        self.profiles = loads.profile_history_table(warehouse, like.profile_changes)
        self.workout_summary = warehouse.table(WORKOUT_SUMMARY).declare(
            _WORKOUT_SCHEMA, partition_by=["date"]
        )
        self.gym_summary = warehouse.table(GYM_SUMMARY).declare(
            _GYM_SCHEMA, partition_by=["date"]
        )
        self.windows = RateWindows.declared(warehouse, window_minutes)
        self.matches = SessionReadings.declared(warehouse) if self.windows else None

    def apply(
        self, batch: FeedBatch, batch_id: BatchId, filled: set[str] | None = None
    ) -> None:
        """Apply `batch` to every table. Its registrations must already be in bronze.

        A caller that has cached the batch can pass `filled`, the names of the feeds with valid rows, to skip
        the emptiness checks and avoid caching it again.
        """
        valid_batch = FeedBatch(
            loads.with_reading_date(silver.filter_valid_readings(batch.bpm_readings)),
            silver.to_partial_sessions(batch.workout_events),
            silver.filter_valid_visits(batch.gym_visits),
            silver.filter_valid_profile_changes(batch.profile_changes),
            batch.device_registrations,
        )
        if filled is not None:
            self._take(valid_batch, filled, batch_id)
        elif self._is_first_load():
            # Skip caching: the initial load may span years, and only the silver writes consume it.
            self._take(
                valid_batch,
                {
                    name
                    for name, df in valid_batch._asdict().items()
                    if not df.isEmpty()
                },
                batch_id,
            )
        else:
            with _cache_feeds(valid_batch) as filled:
                self._take(valid_batch, filled, batch_id)

    def _is_first_load(self) -> bool:
        """Return whether all tables downstream of silver are still empty."""
        monitoring_tables = (
            [self.windows.table, self.matches.table] if self.windows else []
        )
        return all(
            table.is_empty()
            for table in (self.workout_summary, self.gym_summary, *monitoring_tables)
        )

    def _take(self, batch: FeedBatch, filled: set[str], batch_id: BatchId) -> None:
        """Write a validated batch to silver, then refresh the downstream tables. `filled` names the non-empty feeds."""
        if not filled:
            return
        silver_writers = [
            (partial(loads.store_readings, self.readings), "bpm_readings"),
            (partial(loads.store_sessions, self.sessions), "workout_events"),
            (partial(loads.store_visits, self.visits), "gym_visits"),
            (partial(self.profiles.apply, batch_id=batch_id), "profile_changes"),
            (
                partial(loads.store_device_owners, self.warehouse),
                "device_registrations",
            ),
            (
                partial(loads.store_address_owners, self.warehouse),
                "device_registrations",
            ),
        ]
        silver_tasks = [
            partial(writer, getattr(batch, feed))
            for writer, feed in silver_writers
            if feed in filled
        ]
        run_concurrently(self.warehouse.spark, silver_tasks)
        changed_sessions = self._changed_sessions(batch.workout_events)
        steps = (self._refresh_workouts, self._refresh_gym_summary)
        gold_tasks = [partial(step, batch, filled, changed_sessions) for step in steps]
        monitoring_tasks = (
            [partial(self.windows.update, batch.bpm_readings)] if self.windows else []
        )
        run_concurrently(self.warehouse.spark, gold_tasks + monitoring_tasks)

    def _changed_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        """Look up the time ranges of the stored sessions matching `partial_sessions`, once for both gold tables."""
        columns = [*silver.SESSION_KEY, "start_time", silver.LAST_STOP]
        if self._is_first_load():
            return self.sessions.read().select(*columns)
        return materialize(
            lookup(self.sessions, partial_sessions, silver.SESSION_KEY).select(*columns)
        )

    def _refresh_workouts(
        self, batch: FeedBatch, filled: set[str], changed_sessions: DataFrame
    ) -> None:
        owners = self.device_owners.read()

        @cache
        def get_scope() -> UserDayScope:
            affected_sessions = changed_sessions
            if "device_registrations" in filled:
                registrant_sessions = self._claimants_sessions(
                    batch.device_registrations
                )
                affected_sessions = affected_sessions.unionByName(
                    registrant_sessions, allowMissingColumns=True
                )
            return UserDayScope.affected(
                self.readings,
                self.sessions,
                owners,
                batch.bpm_readings,
                affected_sessions,
            )

        should_cache = (
            self.matches
            and not self.matches.table.is_empty()
            and not self.workout_summary.is_empty()
        )
        with cached(get_scope().readings) if should_cache else nullcontext():
            self._refresh_workout_summary(get_scope, owners, batch.profile_changes)
            if self.matches and self.matches.table.is_empty():
                self.matches.table.append(self.matches.build(owners))
            elif self.matches:
                self.matches.update(get_scope())

    def _claimants_sessions(self, registrations: DataFrame) -> DataFrame:
        # When a device changes owner, its readings are reattributed from one user's sessions to another's.
        valid_registrations = registrations.dropna(subset=["device_id", "user_id"])
        registrants = (
            self.warehouse.table("registration_raw")
            .read()
            .join(valid_registrations, "device_id", "left_semi")
        )
        return self.sessions.read().join(registrants, "user_id", "left_semi")

    def _refresh_workout_summary(
        self,
        get_scope: Callable[[], UserDayScope],
        owners: DataFrame,
        profile_changes: DataFrame,
    ) -> None:
        summary = self.workout_summary
        sessions = self.sessions.read()
        keys = ["user_id", "date"]
        profiles = self.profiles.versions.read().where("is_current")
        if summary.is_empty():
            summary.append(
                gold.workout_summary(self.readings.read(), sessions, owners, profiles)
            )
            return
        affected_keys = get_scope().pairs.withColumnRenamed("reading_date", "date")
        # Profile-only changes need no readings: reuse the stored rates and join the new demographics.
        profile_only_rows = materialize(
            lookup(summary, profile_changes, ["user_id"]).join(
                affected_keys, keys, "left_anti"
            )
        )
        rates = gold.session_rates(
            get_scope().readings, get_scope().sessions, get_scope().owners
        )
        updated_rows = gold.with_demographics(
            rates.union(profile_only_rows.select(*rates.columns)),
            profiles,
            like=affected_keys,
        )
        reconcile(
            summary,
            lookup(summary, affected_keys, keys).unionByName(profile_only_rows),
            updated_rows,
        )

    def _refresh_gym_summary(
        self, batch: FeedBatch, filled: set[str], changed_sessions: DataFrame
    ) -> None:
        visits = self.visits.read()
        sessions = self.sessions.read()
        owners = self.address_owners.read()
        if self.gym_summary.is_empty():
            self.gym_summary.append(gold.gym_summary(visits, sessions, owners))
            return
        if filled.isdisjoint(_GYM_FEEDS):
            return
        sessions_with_address = join_dimension(
            changed_sessions, owners, ["user_id"], "inner"
        )
        affected_ranges = (
            batch.gym_visits.selectExpr(
                "mac_address",
                "login_time AS since",
                "login_time AS until",
                "false AS always",
            )
            .union(
                sessions_with_address.select(
                    "mac_address", "start_time", silver.LAST_STOP, F.lit(False)
                )
            )
            .union(
                batch.device_registrations.selectExpr(
                    "mac_address", "NULL", "NULL", "true"
                )
            )
            .groupBy("mac_address")
            .agg(
                F.min("since").alias("since"),
                F.max("until").alias("until"),
                F.bool_or("always").alias("always"),
            )
        )
        dated_visits = visits.withColumn("date", day_of("login_time"))
        keys = ["mac_address", "date"]
        is_affected = "always OR login_time <= until AND greatest(login_time, logout_time) >= since"
        affected_keys = (
            join_dimension(dated_visits, affected_ranges, ["mac_address"], "inner")
            .where(is_affected)
            .select(*keys)
            .distinct()
        )
        affected_keys = materialize(affected_keys)
        visitors = materialize(owners.join(affected_keys, "mac_address", "left_semi"))
        visitor_sessions = sessions.join(visitors, "user_id", "left_semi")
        replace_by_keys(
            self.gym_summary,
            gold.gym_summary(
                dated_visits.join(affected_keys, keys, "left_semi"),
                visitor_sessions,
                visitors,
            ),
            affected_keys,
            keys,
        )
