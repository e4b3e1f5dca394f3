"""Ordered window functions that stay parallel on skewed keys.

A standard window sorts all rows of a key in one task. `SlicedWindow` splits each hot key into contiguous
slices, evaluates the window within each slice, and corrects the results across slice boundaries using
one summary row per slice. The results match those of the standard window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from tierline.functions.numbers import add_skipping_nulls
from tierline.functions.times import epoch_micros
from tierline.operators.joins import join_null_safe
from tierline.operators.ranges import MAX_RANGES, RangeBoundaries
from tierline.session import get_shuffle_parallelism

_SLICE_COLUMN = "_slice"
_SLICES_PER_TASK = 4
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Total:
    """A mergeable aggregate: partial results for two sets of rows combine into the result for both."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> Total:
        return cls(value, F.sum, add_skipping_nulls)

    @classmethod
    def count(cls, value: Column) -> Total:
        return cls.sum(value.isNotNull().cast("long"))

    @classmethod
    def min(cls, value: Column) -> Total:
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column) -> Total:
        return cls(value, F.max, F.greatest)


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-aware `PARTITION BY keys ORDER BY order` window, ascending with nulls first. `keys` may be empty."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ranges: RangeBoundaries
    hot_hashes: tuple[int, ...]

    @classmethod
    def sampled(
        cls, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Sample `reference_df` to find hot keys and their slice boundaries.

        `reference_df` only needs a distribution similar to the window's input, so it can be a cheaper
        DataFrame such as the raw table. A key is hot if it spans at least two sampled range boundaries.
        """
        spark = reference_df.sparkSession
        ranges = RangeBoundaries.sampled(
            reference_df,
            [*keys, *order_by],
            min(_SLICES_PER_TASK * get_shuffle_parallelism(spark), MAX_RANGES),
        )
        key_hashes = F.transform(
            F.array_compact(ranges.cuts),
            lambda boundary: _key_hash([boundary[key] for key in keys]),
        )
        boundary_counts = Counter(spark.sql("VALUES (0)").select(key_hashes).first()[0])
        return cls(
            tuple(keys),
            tuple(order_by),
            ranges,
            tuple(key_hash for key_hash, n in boundary_counts.items() if n > 1),
        )

    def neighbours(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `previous` and `next` structs with the lag and lead of `columns`, null if the key has no such row."""
        values = F.struct(*columns)
        slice_window = self._within(self.order)
        sliced_df = self._sliced(df)
        windowed_df = sliced_df.withColumns(
            {
                "previous": F.lag(values).over(slice_window),
                "next": F.lead(values).over(slice_window),
            }
        )
        if not self.hot_hashes:
            return windowed_df.drop(_SLICE_COLUMN)
        sort_key = _sort_key(df, self.order)
        first, last = (
            F.struct(*(agg_func(name, sort_key).alias(name) for name in columns))
            for agg_func in (F.min_by, F.max_by)
        )
        corrections = {
            "_before": F.lag("_last").over(self._across),
            "_after": F.lead("_first").over(self._across),
        }
        results = {
            "previous": F.coalesce("previous", "_before"),
            "next": F.coalesce("next", "_after"),
        }
        return self._corrected(
            windowed_df,
            self._per_slice(sliced_df, _first=first, _last=last),
            corrections,
            results,
        )

    def totals(
        self,
        df: DataFrame,
        running: Mapping[str, Total],
        overall: Mapping[str, Total] | None = None,
    ) -> DataFrame:
        """Add per-key aggregates: `running` up to and including the current row, and `overall` over all rows."""
        overall = overall or {}
        totals = {**running, **overall}
        partial_aggs = {
            name: total.aggregate(total.value) for name, total in totals.items()
        }
        sliced_df = self._sliced(df)
        slice_window = self._within(self.order)
        windowed_df = sliced_df.withColumns(
            {
                name: partial_aggs[name].over(
                    slice_window.rowsBetween(*_CUMULATIVE_FRAME)
                )
                for name in running
            }
            | {
                name: partial_aggs[name].over(
                    slice_window.rowsBetween(*_UNBOUNDED_FRAME)
                )
                for name in overall
            }
        )
        if not self.hot_hashes:
            return windowed_df.drop(_SLICE_COLUMN)
        corrections, results = {}, {}
        for name, total in totals.items():
            window_frame, combine = (
                (_PRECEDING_FRAME, total.combine)
                if name in running
                else (_UNBOUNDED_FRAME, F.coalesce)
            )
            corrections[f"_carried_{name}"] = total.aggregate(F.col(name)).over(
                self._across.rowsBetween(*window_frame)
            )
            results[name] = combine(F.col(f"_carried_{name}"), F.col(name))
        return self._corrected(
            windowed_df,
            self._per_slice(sliced_df, **partial_aggs),
            corrections,
            results,
        )

    def ranks(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add `row_number`, `rank` and `dense_rank` as 64-bit integers.

        `by` is the prefix of the sort order that defines ties; the remaining columns only affect `row_number`.
        """
        if tuple(by) != self.order[: len(by)]:
            raise ValueError(f"{list(by)} does not lead the order {list(self.order)}.")
        ranked_df = self._sliced(df).withColumns(
            {
                "row_number": F.row_number()
                .over(self._within(self.order))
                .cast("long"),
                "rank": F.rank().over(self._within(by)).cast("long"),
                "dense_rank": F.dense_rank().over(self._within(by)).cast("long"),
            }
        )
        return (
            self._ranks_across_slices(ranked_df, F.struct(*by))
            if self.hot_hashes
            else ranked_df.drop(_SLICE_COLUMN)
        )

    def _ranks_across_slices(self, ranked_df: DataFrame, rank_key: Column) -> DataFrame:
        def sum_across_slices(name: str, window_frame: tuple[int, int]) -> Column:
            return F.coalesce(
                F.sum(name).over(self._across.rowsBetween(*window_frame)), F.lit(0)
            )

        summary_df = self._per_slice(
            ranked_df,
            _rows=F.max("row_number"),
            _values=F.max("dense_rank"),
            _last_rank=F.max("rank"),
            _first=F.min(rank_key),
            _last=F.max(rank_key),
        )
        # Tied rows can span several slices. They all take their rank from the slice where the tie begins.
        continues_tie = F.lag("_last").over(self._across).eqNullSafe(F.col("_first"))
        tie_window = Window.partitionBy(*self.keys, "_last")
        summary_df = summary_df.withColumns(
            {
                "_offset": sum_across_slices("_rows", _PRECEDING_FRAME),
                "_continues": continues_tie.cast("int"),
            }
        )
        summary_df = summary_df.withColumn(
            "_last_rank", F.min(F.col("_offset") + F.col("_last_rank")).over(tie_window)
        )
        corrections = {
            "_rows_before": F.col("_offset"),
            "_values_before": sum_across_slices("_values", _PRECEDING_FRAME)
            - sum_across_slices("_continues", _CUMULATIVE_FRAME),
            "_tie_rank": F.when(
                F.col("_continues") == 1, F.lag("_last_rank").over(self._across)
            ),
        }
        results = {
            "row_number": F.expr("row_number + coalesce(_rows_before, 0)"),
            "rank": F.expr(
                "coalesce(if(rank = 1, _tie_rank, NULL), rank + coalesce(_rows_before, 0))"
            ),
            "dense_rank": F.expr("dense_rank + coalesce(_values_before, 0)"),
        }
        return self._corrected(ranked_df, summary_df, corrections, results)

    @property
    def _is_hot(self) -> Column:
        return _key_hash([F.col(key) for key in self.keys]).isin(*self.hot_hashes)

    @property
    def _across(self) -> WindowSpec:
        # The always-true term avoids Spark's unpartitioned window warning on this small summary when there are no keys.
        return Window.partitionBy(*self.keys, F.col(_SLICE_COLUMN) >= 0).orderBy(
            _SLICE_COLUMN
        )

    def _within(self, order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*order_by)

    def _sliced(self, df: DataFrame) -> DataFrame:
        if not self.hot_hashes:
            return df.withColumn(_SLICE_COLUMN, F.lit(-1))
        return self.ranges.numbered(df, _SLICE_COLUMN).withColumn(
            _SLICE_COLUMN, F.when(self._is_hot, F.col(_SLICE_COLUMN)).otherwise(-1)
        )

    def _per_slice(self, sliced_df: DataFrame, **aggregates: Column) -> DataFrame:
        agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return (
            sliced_df.where(self._is_hot)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*agg_columns)
        )

    def _corrected(
        self,
        windowed_df: DataFrame,
        summary_df: DataFrame,
        corrections: Mapping[str, Column],
        results: dict[str, Column],
    ) -> DataFrame:
        # Only hot keys are sliced, so the broadcast has fewer than 2 * MAX_RANGES rows.
        corrections_df = summary_df.select(
            *self.keys,
            _SLICE_COLUMN,
            *(value.alias(name) for name, value in corrections.items()),
        )
        joined_df = join_null_safe(
            windowed_df,
            F.broadcast(corrections_df),
            [*self.keys, _SLICE_COLUMN],
            "left",
        )
        return joined_df.withColumns(results).drop(_SLICE_COLUMN, *corrections)


def _key_hash(keys: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _sort_key(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a non-null sort key for `order_by`, numeric where possible so Spark can aggregate without sorting."""
    data_type = df.schema[order_by[0]].dataType
    if len(order_by) > 1 or not isinstance(data_type, IntegralType | TimestampNTZType):
        return F.struct(*order_by)
    numeric_key = (
        F.col(order_by[0])
        if isinstance(data_type, IntegralType)
        else epoch_micros(F.col(order_by[0]))
    )
    return F.coalesce(numeric_key, F.lit(-(2**63)))


def with_nth_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    positions: Mapping[str, int],
) -> DataFrame:
    """Add columns with each key's `value_column` at the given positions: 1 is the first row, -1 the last.

    This uses a standard window and is intended for inherently short series, such as one row per day.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*_UNBOUNDED_FRAME)
    return df.withColumns(
        {
            name: (
                F.last_value(value_column)
                if position == -1
                else F.nth_value(value_column, position)
            ).over(window)
            for name, position in positions.items()
        }
    )


def join_as_of(
    facts_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Join each fact to its key's latest version at or before `time_column`, added as the struct `output_column`.

    Facts and versions are unioned into one timeline, so each fact matches at most one version.
    Null keys and null times never match. `facts_df` is read several times, so materialize it first
    if it is expensive to compute.
    """
    value_columns = [
        column for column in versions_df.columns if column not in (*keys, time_column)
    ]
    tagged_versions_df = versions_df.dropna(subset=[*keys, time_column]).select(
        *keys,
        time_column,
        F.lit(False).alias("_is_fact"),
        F.struct(time_column, *value_columns).alias("_version"),
    )
    # The row hash allows facts with the same key and time to be split across slices.
    tagged_facts_df = facts_df.withColumns(
        {"_is_fact": F.lit(True), "_spread": F.xxhash64(*facts_df.columns)}
    )
    timeline_df = tagged_facts_df.unionByName(
        tagged_versions_df, allowMissingColumns=True
    )
    window = SlicedWindow.sampled(
        timeline_df, keys, [time_column, "_is_fact", "_spread"]
    )
    return (
        window.totals(timeline_df, {output_column: Total.max(F.col("_version"))})
        .where("_is_fact")
        .select(*facts_df.columns, output_column)
    )
