"""Mix sources to target weights with Pareto order sampling, using only native Spark expressions.

If a source's target is 2.4 times its size, every document gets two guaranteed copies and the remaining 0.4 is
sampled. Documents are ranked by the odds of a uniform random value divided by the odds of their inclusion
probability, and the lowest ranks are selected (Rosén, "On sampling with probability proportional to size", 1997).
The sample size is fixed up front in the same unit as the targets, so a source misses its target by at most half
a document.

To avoid sorting an entire source, a histogram locates the bucket containing the cutoff and only that bucket is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.documents import (
    evaluate_once,
    text_or_empty,
    pack_columns,
    unpack_columns,
    word_count,
)
from tierline.operators.joins import join_dimension
from tierline.operators.windows import SlicedWindow
from tierline.session import materialize

# Null-safe join key that sorts sources by code point, nulls last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("source_key", F.expr(_SOURCE_KEY))
    )
    ranked = SlicedWindow.sampled(sources, [], ["source_key"]).ranks(
        sources, ["source_key"]
    )
    cycle_index = ((F.col("row_number") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    preference: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    The budget is `total_share` of the total corpus size, split across sources by `weights` (`source`, `weight`).
    Each target is capped at `max_copies` times the source size, and the excess is redistributed to the other
    sources. Null is treated as a regular source. Sources without a positive weight get no copies.

    `size` defaults to the word count; pass a constant 1 to sample a fixed number of documents. Documents with a
    null or zero size get no copies. Inclusion probabilities are proportional to `preference`, which defaults to
    the log of the size to favour whole documents over fragments. Sampling is deterministic: random values are
    hashes of the seed, id, source and size, so rows that match on those tie and are selected or dropped together.
    """
    allocated = _compute_allocation(
        docs, weights, size, preference, total_share, max_copies, seed
    )
    return unpack_columns(allocated, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    preference: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset: each row of `docs`, unchanged, once per copy assigned by `allocate_copies`."""
    allocated = _compute_allocation(
        docs, weights, size, preference, total_share, max_copies, seed
    )
    return unpack_columns(
        allocated.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
    )


def _compute_allocation(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    preference: Column | None,
    total_share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    size = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    preference_cols = (
        {}
        if preference is None
        else {"preference": F.greatest(F.nanvl(preference, F.lit(0.0)), F.lit(0.0))}
    )
    sized_docs = docs.select(
        pack_columns(docs),
        evaluate_once(
            id=F.col("doc_id"),
            source_key=F.expr(_SOURCE_KEY),
            size=size,
            **preference_cols,
        ),
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "source_key", "size"), 12)
        + 0.5
    ) / 2**52
    sized_docs = sized_docs.withColumns(
        {"draw": uniform_draw}
        | ({} if preference_cols else {"preference": F.log1p("size")})
    )

    doc_stats = materialize(
        sized_docs.select("source_key", "size", "preference", "draw")
    )
    quotas = materialize(_compute_quotas(doc_stats, weights, total_share, max_copies))
    cutoffs = _compute_cutoffs(_add_pareto_rank(doc_stats.where("size > 0"), quotas))
    ranked = _add_pareto_rank(
        sized_docs, materialize(quotas.join(cutoffs, "source_key", "left"))
    )
    is_sampled_sql = (
        "bucket < last_bucket OR bucket = last_bucket AND rank <= last_rank"
    )
    return ranked.withColumn(
        "copies", F.expr(f"if(size > 0, whole_copies + if({is_sampled_sql}, 1, 0), 0)")
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, split into `whole_copies` of the source and a `remainder` to sample."""
    # Sum as decimal so that the result does not depend on row order.
    sources = doc_stats.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.expr(
            "double(sum(cast(size * preference AS decimal(28, 9)))) AS preferred_size"
        ),
        F.ceil(F.sqrt(F.count("*"))).alias("buckets"),
    )
    weights = weights.groupBy(F.expr(_SOURCE_KEY).alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    sources = sources.join(weights, "source_key", "left").withColumns(
        {
            "weight": F.expr("greatest(double(weight), 0D)"),
            "cap": F.col("source_size") * max_copies,
        }
    )
    sources = materialize(sources)
    return (
        sources.withColumn(
            "target",
            F.least(
                F.col("weight") * _size_per_weight(sources, total_share), F.col("cap")
            ),
        )
        .withColumn(
            "whole_copies", F.expr("int(floor(target / greatest(source_size, 1)))")
        )
        .withColumn("remainder", F.expr("target - whole_copies * source_size"))
        .drop("weight", "cap")
    )


def _size_per_weight(sources: DataFrame, total_share: float) -> float:
    """Return the size per unit of weight for uncapped sources, after redistributing the excess from capped ones."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate > F.col("cap")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (total_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _add_pareto_rank(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add each document's Pareto `rank` and a `bucket` that splits its source into roughly equal rank ranges."""

    def odds(probability: Column) -> Column:
        # Clamp to the open interval (0, 1), so that probabilities of 0 and 1 rank last and first.
        clamped = F.least(F.greatest(probability, F.lit(1e-100)), F.lit(1 - 2**-53))
        return clamped / (1 - clamped)

    inclusion_probability = F.expr("try_divide(remainder * preference, preferred_size)")
    sampling_fraction = F.expr("try_divide(remainder, source_size)")
    return (
        join_dimension(doc_stats, quotas, ["source_key"])
        .withColumn("rank", odds(F.col("draw")) / odds(inclusion_probability))
        .withColumn(
            "bucket",
            F.floor(
                F.col("buckets")
                * (1 - 1 / (1 + F.col("rank") * odds(sampling_fraction)))
            ),
        )
    )


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """For each source with a remainder, find the sample's `last_bucket` and the `last_rank` selected in it, if any."""

    def cumulative_size_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_col)
        ) - F.col("size")

    cutoff_buckets = materialize(
        ranked.groupBy("source_key", "remainder", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("missing", F.col("remainder") - cumulative_size_before("bucket"))
        .where("missing > 0 AND missing <= size")
        .select("source_key", "bucket", "missing")
    )
    return (
        join_dimension(ranked, cutoff_buckets, ["source_key", "bucket"], "inner")
        .groupBy("source_key", "bucket", "missing", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "comes_closer",
            cumulative_size_before("rank") + F.col("size") / 2 <= F.col("missing"),
        )
        .groupBy("source_key", F.col("bucket").alias("last_bucket"))
        .agg(F.expr("max(rank) FILTER (WHERE comes_closer) AS last_rank"))
    )
