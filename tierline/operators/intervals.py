"""Range joins and aggregations between points in time and intervals [start, stop) with the same key.

Joining on the key alone would compare each point with every interval for that key. Instead, time
is divided into bins, which become part of the join key. Bins are one hour wide; longer intervals
use a coarser level, so no interval spans more than a few hundred bins. Only points with the same
key are replicated to that level, and salting distributes them across tasks.

When many intervals of one key fall in the same bin, even the number of true matches is quadratic.
For these skewed keys, the aggregations use exact algorithms that never enumerate the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import MICROS_PER_HOUR, epoch_micros, micros_between
from tierline.operators.joins import join_dimension
from tierline.operators.windows import SlicedWindow, Total
from tierline.session import materialize, get_shuffle_parallelism

MAX_INTERVALS_PER_BIN = 32

_LEVEL_BITS = 8
_LEVELS = 5
_MAX_PARTS = 2**_LEVEL_BITS


@dataclass(frozen=True)
class Intervals:
    """Distinct rows that each represent the half-open interval [`start`, `stop`) for their `keys`."""

    rows: DataFrame
    keys: Sequence[str]
    start: str
    stop: str

    @property
    def covering(self) -> DataFrame:
        """The rows eligible to match: those with non-null keys and a positive duration."""
        return self.rows.dropna(subset=list(self.keys)).where(
            F.col(self.start) < F.col(self.stop)
        )

    def of_keys(self, keys_df: DataFrame) -> Intervals:
        """Return the intervals whose key is in `keys_df`, which must contain no duplicates."""
        return replace(
            self, rows=join_dimension(self.rows, keys_df, self.keys, "inner")
        )

    def without_keys(self, keys_df: DataFrame) -> Intervals:
        """Return the intervals whose key is not in `keys_df`, which must contain no duplicates."""
        flagged = join_dimension(
            self.rows, keys_df.withColumn("_listed", F.lit(True)), self.keys
        )
        return replace(self, rows=flagged.where("_listed IS NULL").drop("_listed"))


@dataclass(frozen=True)
class _BinnedIntervals:
    """Intervals with the statistics needed for a binned range join.

    `pile` is the maximum number of intervals per key and bin. `coarse_keys` lists the keys that use
    coarser bins, along with their `_levels`, or is None if there are no such keys.
    """

    intervals: Intervals
    pile: int
    coarse_keys: DataFrame | None

    @classmethod
    def of(cls, intervals: Intervals) -> _BinnedIntervals:
        max_level, max_per_bin = (
            _count_per_bin(intervals).agg(F.max("_level"), F.max("count")).first()
        )
        if not max_level:
            return cls(intervals, max_per_bin or 0, None)
        coarse_by_key = (
            _explode_to_bins(intervals).where("_level > 0").groupBy(*intervals.keys)
        )
        return cls(
            intervals,
            max_per_bin,
            materialize(coarse_by_key.agg(F.collect_set("_level").alias("_levels"))),
        )

    def without_keys(self, keys_df: DataFrame) -> _BinnedIntervals:
        return replace(self, intervals=self.intervals.without_keys(keys_df))

    def placed(self, points: DataFrame, time_col: str) -> DataFrame:
        """Assign each point a bin and salt at the finest level and at each coarser level its key's intervals use."""
        levels = F.array(F.lit(0))
        if self.coarse_keys is not None:
            points = join_dimension(points, self.coarse_keys, self.intervals.keys)
            levels = F.coalesce(F.array_append("_levels", 0), levels)
        with_level = points.withColumn("_hour", _epoch_hour(time_col)).withColumn(
            "_level", F.explode(levels)
        )
        bin_columns = {
            "_cell": _cell("_hour"),
            "_part": F.pmod("_hour", self._parts).cast("int"),
        }
        return with_level.withColumns(bin_columns).drop("_hour", "_levels")

    def join(self, points: DataFrame, time_col: str) -> DataFrame:
        bins = _explode_to_bins(self.intervals).withColumn(
            "_part", F.explode(F.sequence(F.lit(0), self._parts - 1))
        )
        in_range = (F.col(self.intervals.start) <= F.col(time_col)) & (
            F.col(time_col) < F.col(self.intervals.stop)
        )
        candidates = self.placed(points, time_col).join(
            bins, [*self.intervals.keys, "_level", "_cell", "_part"]
        )
        return candidates.where(in_range).drop("_level", "_cell", "_part")

    @property
    def _parts(self) -> Column:
        """The number of salt buckets per bin at the row's level. Points are salted by hour."""
        return F.when(F.col("_level") == 0, 1).otherwise(
            min(get_shuffle_parallelism(self.intervals.rows.sparkSession), _MAX_PARTS)
        )


def _epoch_hour(time_col: str) -> Column:
    return F.floor(epoch_micros(F.col(time_col)) / MICROS_PER_HOUR)


def _cell(hour_col: str) -> Column:
    return F.expr(f"shiftright({hour_col}, _level * {_LEVEL_BITS})")


def _explode_to_bins(intervals: Intervals) -> DataFrame:
    """Explode each interval into one row per bin it touches, at the finest level that keeps the bin count small."""
    hours = intervals.covering.withColumns(
        {"_from": _epoch_hour(intervals.start), "_to": _epoch_hour(intervals.stop)}
    )
    exceeds_level = [
        F.col("_to") - F.col("_from") >= 2 ** (_LEVEL_BITS * level)
        for level in range(1, _LEVELS)
    ]
    with_level = hours.withColumn(
        "_level", sum(condition.cast("int") for condition in exceeds_level)
    )
    return with_level.withColumn(
        "_cell", F.explode(F.sequence(_cell("_from"), _cell("_to")))
    ).drop("_from", "_to")


def _count_per_bin(intervals: Intervals) -> DataFrame:
    return (
        _explode_to_bins(intervals).groupBy(*intervals.keys, "_level", "_cell").count()
    )


def _find_skewed_keys(intervals: Intervals, skew_threshold: int) -> DataFrame:
    return (
        _count_per_bin(intervals)
        .where(F.col("count") > skew_threshold)
        .select(*intervals.keys)
        .distinct()
    )


def join_points(points: DataFrame, time_col: str, intervals: Intervals) -> DataFrame:
    """Join each point to the intervals with the same key that contain it. Only key columns may share names."""
    return _BinnedIntervals.of(intervals).join(points, time_col)


def join_overlaps(left: Intervals, right: Intervals) -> DataFrame:
    """Return each pair of overlapping intervals with the same key, with the overlap duration as `overlap_micros`."""
    return _find_overlapping_pairs(
        _BinnedIntervals.of(left), _BinnedIntervals.of(right)
    )


def _find_overlapping_pairs(
    left_binned: _BinnedIntervals, right_binned: _BinnedIntervals
) -> DataFrame:
    # Two intervals overlap if and only if one starts inside the other. The strict filter counts equal starts once.
    left = left_binned.intervals
    right = right_binned.intervals
    starts_in_left = left_binned.join(right.covering, right.start)
    starts_in_right = right_binned.join(left.covering, left.start).where(
        F.col(left.start) > F.col(right.start)
    )
    duration = micros_between(
        F.greatest(left.start, right.start), F.least(left.stop, right.stop)
    )
    return starts_in_left.unionByName(starts_in_right).withColumn(
        "overlap_micros", duration
    )


def sum_overlaps(
    left: Intervals,
    right: Intervals,
    by: Sequence[str],
    skew_threshold: int = MAX_INTERVALS_PER_BIN,
) -> DataFrame:
    """Sum `overlap_micros` per left interval, grouped by the `by` columns of the overlapping right intervals."""
    left_binned = _BinnedIntervals.of(left)
    right_binned = _BinnedIntervals.of(right)
    if max(left_binned.pile, right_binned.pile) <= skew_threshold:
        return _sum_overlaps_by_pair(left_binned, right_binned, by)
    skewed_keys = materialize(
        _find_skewed_keys(left, skew_threshold)
        .union(_find_skewed_keys(right, skew_threshold))
        .distinct()
    )
    non_skewed = _sum_overlaps_by_pair(
        left_binned.without_keys(skewed_keys),
        right_binned.without_keys(skewed_keys),
        by,
    )
    return non_skewed.unionByName(
        _sum_overlaps_by_sweep(
            left.of_keys(skewed_keys), right.of_keys(skewed_keys), by
        )
    )


def _sum_overlaps_by_pair(
    left: _BinnedIntervals, right: _BinnedIntervals, by: Sequence[str]
) -> DataFrame:
    total = F.sum(F.col("overlap_micros").cast("double")).alias("overlap_micros")
    return (
        _find_overlapping_pairs(left, right)
        .groupBy(*left.intervals.rows.columns, *by)
        .agg(total)
    )


def _explode_endpoints(intervals: Intervals, df: DataFrame) -> DataFrame:
    """Explode each interval into two (`_time`, `_step`) rows: (start, 1) and (stop, -1)."""
    return df.selectExpr(
        "*", f"stack(2, {intervals.start}, 1, {intervals.stop}, -1) AS (_time, _step)"
    )


def _sum_overlaps_by_sweep(
    left: Intervals, right: Intervals, by: Sequence[str]
) -> DataFrame:
    """Sum overlaps with a sweep line.

    Evaluates the cumulative duration of the right intervals at both endpoints of each left interval
    and takes the difference.
    """
    group_keys = [*left.keys, *by]
    probes = join_dimension(
        left.covering, right.covering.select(*group_keys).distinct(), left.keys, "inner"
    )
    deltas = _explode_endpoints(right, right.covering).select(
        *group_keys, "_time", F.col("_step").alias("_change")
    )
    events = materialize(
        _explode_endpoints(left, probes).unionByName(deltas, allowMissingColumns=True)
    )
    time_micros = epoch_micros(F.col("_time")).cast("decimal(20)")
    running_totals = SlicedWindow.sampled(events, group_keys, ["_time"]).totals(
        events,
        {
            "_open": Total.sum(F.col("_change")),
            "_since": Total.sum(F.col("_change") * time_micros),
        },
    )
    cumulative_micros = F.col("_open") * time_micros - F.col("_since")
    total = (
        F.sum(-F.col("_step") * cumulative_micros)
        .cast("double")
        .alias("overlap_micros")
    )
    totals = (
        running_totals.where("_step IS NOT NULL")
        .groupBy(*left.rows.columns, *by)
        .agg(total)
    )
    return totals.where("overlap_micros > 0")


def summarize_points(
    points: DataFrame,
    time_col: str,
    value_col: str,
    intervals: Intervals,
    by: Sequence[str] = (),
    skew_threshold: int = MAX_INTERVALS_PER_BIN,
    per: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the `count`, `sum`, `min` and `max` of `value_col` per interval, grouped by the points' `by` columns.

    If `per` is given, intervals with the same values in those columns are aggregated together.
    """
    point_aggs = points.select(
        *intervals.keys,
        time_col,
        *by,
        F.col(value_col).isNotNull().cast("long").alias("count"),
        *(F.col(value_col).alias(name) for name in ("sum", "min", "max")),
    )
    binned = _BinnedIntervals.of(intervals)
    if binned.pile <= skew_threshold:
        partial_aggs = binned.join(point_aggs, time_col)
    else:
        skewed_keys = materialize(_find_skewed_keys(intervals, skew_threshold))
        skewed_points = join_dimension(point_aggs, skewed_keys, intervals.keys, "inner")
        block_aggs = _join_blocks(
            skewed_points, time_col, intervals.of_keys(skewed_keys), by
        )
        partial_aggs = (
            binned.without_keys(skewed_keys)
            .join(point_aggs, time_col)
            .unionByName(block_aggs, allowMissingColumns=True)
        )
    return _merge_summaries(partial_aggs, [*(per or intervals.rows.columns), *by])


def _merge_summaries(
    partial_aggs: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    agg_funcs = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    return partial_aggs.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _join_blocks(
    point_aggs: DataFrame, time_col: str, intervals: Intervals, by: Sequence[str]
) -> DataFrame:
    """Join each interval to O(log n) partial aggregates that together cover exactly its points.

    The endpoints of a key's intervals split its timeline into numbered segments. Points are aggregated per
    segment and per aligned block of 2, 4, 8, ... segments, as in a segment tree.
    """
    keys = list(intervals.keys)
    interval_cols = intervals.rows.columns
    endpoints = materialize(_explode_endpoints(intervals, intervals.covering))
    running_endpoint_count = {"_segment": Total.count(F.col("_step"))}

    endpoint_order = ["_time", *(name for name in interval_cols if name not in keys)]
    numbered = SlicedWindow.sampled(endpoints, keys, endpoint_order).totals(
        endpoints, running_endpoint_count
    )
    spans = numbered.groupBy(*interval_cols).agg(
        F.min("_segment").alias("_from"), F.max("_segment").alias("_to")
    )
    spans = materialize(spans)
    heights = F.lit(
        list(range(spans.selectExpr("max(_to - _from)").first()[0].bit_length()))
    )

    events = point_aggs.withColumnRenamed(time_col, "_time").unionByName(
        endpoints.select(*keys, "_time", "_step"), allowMissingColumns=True
    )
    events = materialize(events.withColumn("_is_point", F.col("_step").isNull()))
    with_segment = SlicedWindow.sampled(events, keys, ["_time", "_is_point"]).totals(
        events, running_endpoint_count
    )
    segment_aggs = _merge_summaries(
        with_segment.where("_is_point"), [*keys, "_segment", *by]
    )
    block_aggs = _merge_summaries(
        segment_aggs.withColumn("_height", F.explode(heights)),
        [
            *keys,
            "_height",
            F.expr("shiftright(_segment, _height)").alias("_block"),
            *by,
        ],
    )

    # At each height, the span contains blocks _low to _high - 1. Only the first and last can have a sibling outside it.
    bounds = spans.withColumn("_height", F.explode(heights)).selectExpr(
        "*",
        "shiftright(_from - 1, _height) + 1 AS _low",
        "shiftright(_to, _height) AS _high",
    )
    unpaired = F.expr(
        "array_compact(array(if(_low % 2 = 1, _low, NULL), if(_high % 2 = 1, _high - 1, NULL)))"
    )
    lookups = bounds.where("_low < _high").select(
        *interval_cols, "_height", F.explode(unpaired).alias("_block")
    )
    return join_dimension(
        lookups, materialize(block_aggs), [*keys, "_height", "_block"], "inner"
    )


def count_in_progress(intervals: Intervals) -> DataFrame:
    """For each key and start time, count the intervals `started` and the total `in_progress` at that time."""
    deltas = materialize(
        _explode_endpoints(intervals, intervals.covering)
        .groupBy(*intervals.keys, "_time")
        .agg(
            F.sum("_step").alias("_change"),
            F.count_if(F.col("_step") == 1).alias("started"),
        )
    )
    window = SlicedWindow.sampled(deltas, intervals.keys, ["_time"])
    counts = window.totals(deltas, {"in_progress": Total.sum(F.col("_change"))}).where(
        "started > 0"
    )
    return counts.select(
        *intervals.keys, F.col("_time").alias(intervals.start), "started", "in_progress"
    )
