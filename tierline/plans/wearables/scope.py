"""Incremental refresh scope: the user-days affected by new rows and the silver rows needed to recompute them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import day_of
from tierline.operators.joins import join_dimension
from tierline.plans.wearables.silver import LAST_STOP
from tierline.session import materialize
from tierline.tables.table import Table


@dataclass(frozen=True)
class UserDayScope:
    """The (`user_id`, `reading_date`) `pairs` to recompute, with all their `readings` and the users' `sessions`.

    `owners` is filtered to the devices of those users.
    """

    pairs: DataFrame
    readings: DataFrame
    sessions: DataFrame
    owners: DataFrame

    @classmethod
    def affected(
        cls,
        readings: Table,
        sessions: Table,
        owners: DataFrame,
        new_readings: DataFrame,
        changed_sessions: DataFrame,
    ) -> UserDayScope:
        """Build the scope from the days of `new_readings` and all days `changed_sessions` cover or previously covered.

        The tables must already contain the new rows, so that a replayed batch produces the same scope.
        """
        owners = owners.select("device_id", "user_id")
        reading_days = join_dimension(
            new_readings.select("device_id", "reading_date"),
            owners,
            ["device_id"],
            "inner",
        )
        # Only consider dates that have readings, since a session with bad timestamps can span years.
        partition_dates = F.split(
            F.lit(",".join({day for day, _ in readings.definition.folders})), ","
        )
        dates_in_session = F.filter(
            partition_dates.try_cast("array<date>"),
            lambda day: day.between(day_of("start_time"), day_of(LAST_STOP)),
        )
        session_days = changed_sessions.select(
            "user_id", F.explode(dates_in_session).alias("reading_date")
        )
        pairs = materialize(
            session_days.unionByName(reading_days.drop("device_id")).distinct()
        )

        date_strings = pairs.agg(
            F.sort_array(F.collect_set("reading_date")).cast("array<string>")
        ).first()[0]
        days = [F.lit(day).cast("date") for day in date_strings or [None]]
        candidate_readings = (
            readings.read().where(F.col("reading_date").isin(days)).drop("received_at")
        )
        affected_owners = materialize(owners.join(pairs, "user_id", "left_semi"))
        # Materialize so the size is known. If it is small enough to broadcast, the readings need no shuffle.
        device_days = materialize(
            join_dimension(pairs, affected_owners, ["user_id"], "inner").drop("user_id")
        )
        candidate_sessions = sessions.read().where(
            (F.col("stop_time") > days[0])
            & (F.col("start_time") < F.date_add(days[-1], 1))
        )
        return cls(
            pairs,
            candidate_readings.join(
                device_days, ["device_id", "reading_date"], "left_semi"
            ),
            materialize(
                candidate_sessions.join(
                    pairs.select("user_id").distinct(), "user_id", "left_semi"
                )
            ),
            affected_owners,
        )
