"""Classify document quality with regularised quadratic discriminant analysis (QDA) on document-level statistics.

Good and bad documents are each modelled as a Gaussian. Spark aggregates the moments of all labelled documents,
the small covariance matrices are shrunk and factorised once, and scoring is a compiled expression with no shuffle
(Friedman, "Regularized discriminant analysis", 1989).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierline.llm.documents import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    pack_columns,
    unpack_columns,
)
from tierline.operators.joins import fits_broadcast

# Square root and log transforms make the counts more Gaussian. Smoothing constants stabilise ratios for short texts.
FEATURES = {
    "length": "log1p(words)",
    "word_length": "ln((characters + 60) / (words + 10))",
    "vocabulary": "ln(distinct_words + 10) / ln(words + 10)",
    "echo_share": "sqrt(echoes / (words + 10))",
    "repeated_line_share": "sqrt((lines - distinct_lines) / (lines + 10))",
    "capital_share": "sqrt(capitals / (characters + 60))",
    "stop_share": "sqrt(stops / (characters + 60))",
    "symbol_share": "sqrt(symbols / (words + 10))",
}


@dataclass(frozen=True)
class Gaussian:
    """The prior probability of one class, and the mean and covariance of its `FEATURES`."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self) -> Column:
        """Return log(prior * density) for a row's features, up to an additive constant."""
        centred = [
            f"({name} - {mean!r}D)" for name, mean in zip(FEATURES, self.mean.tolist())
        ]
        whitened = [
            " + ".join(
                f"{coefficient!r}D * {value}"
                for coefficient, value in zip(row[: i + 1], centred)
            )
            for i, row in enumerate(np.linalg.inv(self.cholesky).tolist())
        ]
        squared_mahalanobis = F.expr(
            " + ".join(f"pow({value}, 2)" for value in whitened)
        )
        return (
            float(np.log(self.prior) - np.log(np.diag(self.cholesky)).sum())
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is good, using only its text."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        shrinkage: float = 0.05,
    ) -> QualityModel:
        """Train on every document labelled 0 or 1 in `labels` (`doc_id`, `quality`).

        Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards a diagonal
        matrix by `shrinkage`. Other labels and null ids are ignored, and labels are deduplicated. If either class
        has no examples, every text is scored with the smoothed prior of the good class (0.5 with no labels).
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "Pooling must be from 0 to 1, and shrinkage above 0 and up to 1."
            )
        moments_by_label = {
            row.quality: row for row in _compute_moments(docs, labels).collect()
        }
        counts, means, scatters = map(
            np.array,
            zip(*(_mean_and_scatter(moments_by_label.get(label)) for label in (0, 1))),
        )
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian(prior, np.zeros(len(FEATURES)), np.eye(len(FEATURES)))
                    for prior in priors
                )
            )
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        blended_covs = (1 - pooling) * scatters / counts[
            :, None, None
        ] + pooling * pooled_cov
        # The variance floor prevents a constant feature from making the matrices singular.
        covariances = (1 - shrinkage) * blended_covs + shrinkage * np.diag(
            np.diag(pooled_cov) + 1e-4
        )
        return cls(*map(Gaussian, priors, means, covariances))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` between 0 and 1 to each row of `docs`. Null text is scored as an empty string."""
        return unpack_columns(self._scored(docs), "score")

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `docs` that score at least `threshold`, unchanged."""
        return unpack_columns(self._scored(docs).where(F.col("score") >= threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        probability = 1 / (1 + F.exp(self.bad.log_density() - self.good.log_density()))
        return _with_features(docs, pack_columns(docs)).select(
            "*", evaluate_once(score=probability)
        )


def _with_features(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return `passthrough_col` and the `FEATURES` of each document."""
    text = text_or_empty()
    tokenized = docs.select(
        passthrough_col,
        F.length(text).alias("characters"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("word_list"),
        F.regexp_extract_all(text, F.lit(r"[^\n]+"), 0).alias("line_list"),
        # Text is mostly lowercase letters, so strip them and count the other characters in a much shorter string.
        F.regexp_replace(text, r"[\p{Ll} ]+", " ").alias("marks"),
    )
    counts = evaluate_once(
        words=F.size("word_list"),
        distinct_words=F.size(F.array_distinct("word_list")),
        echoes=F.expr(
            "size(filter(word_list, (word, n) -> word = get(word_list, n - 1)))"
        ),
        lines=F.size("line_list"),
        distinct_lines=F.size(F.array_distinct("line_list")),
        capitals=F.regexp_count("marks", F.lit(r"\p{Lu}")),
        stops=F.regexp_count("marks", F.lit(r"[.,;:]")),
        symbols=F.regexp_count("marks", F.lit(r"[\p{S}#*%&!]+")),
    )
    passthrough_name = tokenized.columns[0]
    return tokenized.select(passthrough_name, "characters", counts).selectExpr(
        passthrough_name, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def _compute_moments(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate the count of `examples`, feature `sums` and summed pairwise feature `products` per `quality` label."""
    labels = (
        labels.where("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality) AS quality")
        .distinct()
    )
    docs = docs.select("doc_id", "text")
    # Broadcast a small label set to filter before feature extraction. Join a large one after, to avoid shuffling text.
    if fits_broadcast(labels):
        examples = _with_features(
            docs.join(F.broadcast(labels), "doc_id"), F.col("quality")
        )
    else:
        examples = _with_features(docs, F.col("doc_id")).join(labels, "doc_id")
    return examples.groupBy("quality").agg(
        F.count("*").alias("examples"),
        F.array(*map(F.sum, FEATURES)).alias("sums"),
        F.array(
            *(
                F.expr(f"sum({a} * {b})")
                for a, b in combinations_with_replacement(FEATURES, 2)
            )
        ).alias("products"),
    )


def _mean_and_scatter(moments: Row | None) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the example count, mean vector and scatter matrix of one class."""
    products = np.zeros((len(FEATURES), len(FEATURES)))
    if moments is None:
        return 0, np.zeros(len(FEATURES)), products
    rows, columns = np.triu_indices(len(FEATURES))
    products[rows, columns] = products[columns, rows] = moments.products
    mean = np.array(moments.sums) / moments.examples
    return moments.examples, mean, products - moments.examples * np.outer(mean, mean)
