"""A model of expected workout heart rate, trained on historical workout summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import join_dimension
from tierline.session import materialize

# Smoothing prior: this many zero-effect pseudo-observations shrink the effects of rare groups toward zero.
_PRIOR_ROWS = 100
_AGE_BAND_YEARS = 10
_PLAUSIBLE_AGES = (5, 110)


def _factors() -> dict[str, Column]:
    # Wrap each value in a struct so that null is a regular factor level and matches in joins.
    age_band = F.when(
        F.col("age").between(*_PLAUSIBLE_AGES), F.floor(F.col("age") / _AGE_BAND_YEARS)
    )
    return {
        "_workout": F.struct("workout_id"),
        "_age": F.struct(age_band.alias("band")),
        "_sex": F.struct("sex"),
    }


@dataclass(frozen=True)
class ExpectedRateModel:
    """An additive model: the global mean plus effects for workout, age band and sex.

    Each effect is fitted to the residuals of the previous ones. `effects` holds them as small tables
    that an analyst can inspect. Factor levels not seen in training have zero effect.
    """

    mean: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, summaries_df: DataFrame) -> ExpectedRateModel:
        """Fit `avg_bpm` on `workout_id`, `age` and `sex` in a single pass over the summaries."""
        factors = _factors()
        groups = summaries_df.withColumns(factors).groupBy(*factors)
        groups = materialize(
            groups.agg(
                F.count("avg_bpm").alias("rows"), F.sum("avg_bpm").alias("total")
            )
        )
        mean = groups.selectExpr("try_divide(sum(total), sum(rows))").first()[0]
        groups = groups.withColumn(
            "total", F.col("total") - F.col("rows") * F.lit(mean)
        )
        effects = {}
        for factor in factors:
            prior_rows = 0 if factor == "_workout" else _PRIOR_ROWS
            effect = F.try_divide(F.sum("total"), F.sum("rows") + prior_rows).alias(
                "effect"
            )
            effects[factor] = materialize(groups.groupBy(factor).agg(effect))
            groups = groups.join(effects[factor], factor).withColumn(
                "total", F.expr("total - rows * effect")
            )
            groups = groups.drop("effect")
        return cls(mean, effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `expected_bpm`, which is null only if the model had no usable training data."""
        features_df = df.withColumns(_factors())
        scored_df = features_df.withColumn(
            "expected_bpm", F.lit(self.mean).cast("double")
        )
        for factor, effects_df in self.effects.items():
            scored_df = join_dimension(
                scored_df, effects_df, [factor], like=features_df
            )
            scored_df = scored_df.withColumn(
                "expected_bpm", F.expr("expected_bpm + coalesce(effect, 0)")
            ).drop("effect")
        return scored_df.select(*df.columns, "expected_bpm")
