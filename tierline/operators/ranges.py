"""Deterministic range partitioning into ranges with similar row counts.

`repartitionByRange` samples new boundaries each time a plan runs, so two branches of one query can
get different boundaries. Here they are sampled once and embedded as a literal. A row's range is then
a pure function of its values, and is consistent across branches and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 100
_SAMPLE_SEED = 17
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sample_for_boundaries(df: DataFrame, num_ranges: int) -> DataFrame:
    """Sample enough rows from `df` to estimate boundaries for `num_ranges` ranges."""
    return df.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1)), _SAMPLE_SEED
    )


@dataclass(frozen=True)
class RangeBoundaries:
    """Range boundaries in ascending order of `columns`, nulls first.

    `cuts` is a constant sorted array of `count` - 1 structs. A value frequent enough to span
    multiple ranges appears in it multiple times.
    """

    columns: tuple[str, ...]
    count: int
    cuts: Column

    @classmethod
    def sampled(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_ranges: int,
        is_sample: bool = False,
    ) -> RangeBoundaries:
        """Estimate boundaries from a sample whose target size depends only on `num_ranges`, not on the data.

        The sample affects only how balanced the ranges are. If `is_sample` is true, `df` is the
        output of `sample_for_boundaries` and is not sampled again.
        """
        if not 1 <= num_ranges <= MAX_RANGES:
            raise ValueError(
                f"The number of ranges must be between 1 and {MAX_RANGES}, not {num_ranges}."
            )
        values = df.select(*columns)
        sample = values if is_sample else sample_for_boundaries(values, num_ranges)
        ordered = sample.agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias("ordered")
        )
        starts_sql = f"transform(sequence(0L, {num_ranges - 1}), n -> get(ordered, int(n * size(ordered) div {num_ranges})))"
        bounds_json = ordered.select(
            F.to_json(
                F.slice(F.expr(starts_sql), 2, num_ranges), _TIMESTAMP_FORMAT_OPTIONS
            )
        ).first()[0]
        return cls(
            tuple(columns),
            num_ranges,
            F.from_json(
                F.lit(bounds_json), ArrayType(values.schema), _TIMESTAMP_FORMAT_OPTIONS
            ),
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's range index, from 0 to `count` - 1, as `output_col`. Equal values get the same index.

        Uses an unrolled binary search with one projection per step, so Spark can apply code generation.
        A loop written as a higher-order function would be interpreted and many times slower.
        """
        df = df.withColumns(
            {
                "_cuts": self.cuts,
                "_sought": F.struct(*self.columns),
                "_passed": F.lit(0),
            }
        )
        for bit in reversed(range((self.count - 1).bit_length())):
            step_sql = f"_passed + if(get(_cuts, _passed + {2**bit - 1}) <= _sought, {2**bit}, 0)"
            df = df.withColumn("_passed", F.expr(step_sql))
        return df.withColumn(output_col, F.col("_passed")).drop(
            "_cuts", "_sought", "_passed"
        )
