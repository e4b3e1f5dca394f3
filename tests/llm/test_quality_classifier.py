import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    generate_text,
    read_dataset_columns,
)
from tests.support import executed_plan
from tierline.llm import queries
from tierline.llm.quality_classifier import FEATURES, Gaussian, QualityModel
from tierline.operators.joins import MAX_BROADCAST_BYTES
from tierline.session import settings

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    labels = dict(read_dataset_columns(medium_dir, "labels", "doc_id", "quality"))
    rows = scores.collect()
    assert len(rows) == len(read_dataset_columns(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
    assert not any(
        is_held_out(row.doc_id)
        for row in queries.training_labels(spark, medium_dir).collect()
    )
    assert "Exchange" not in executed_plan(scores)


def test_log_density_matches_reference_formula(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, len(FEATURES)))
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    mahalanobis = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    df = spark.createDataFrame(points.tolist(), list(FEATURES))
    densities = [
        row[0]
        for row in df.select(Gaussian(0.3, mean, covariance).log_density()).collect()
    ]
    assert densities == pytest.approx(
        np.log(0.3) - np.linalg.slogdet(covariance)[1] / 2 - mahalanobis / 2
    )


def test_broadcast_and_shuffle_joins_produce_same_model(spark):
    docs = create_documents(
        spark,
        [
            (n, generate_text(n, 40 + n).replace(" ", " " if n % 2 else " | "))
            for n in range(40)
        ],
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(30)], LABELS_SCHEMA)
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        shuffle_join_model = QualityModel.fit(docs, labels)
    assert QualityModel.fit(docs, labels).bad.covariance == pytest.approx(
        shuffle_join_model.bad.covariance
    )
    assert sorted(
        row.doc_id for row in shuffle_join_model.accepted(docs, 0.3).collect()
    ) == list(range(1, 40, 2))


def test_edge_case_rows_and_labels_produce_valid_probabilities(spark):
    docs = create_edge_case_documents(spark)
    labels = spark.createDataFrame(
        [(7, 1), (7, 1), (8, 0), (None, 0), (4, None), (5, 2), (99, 0)], LABELS_SCHEMA
    )
    model = QualityModel.fit(docs, labels)
    scores = model.score(docs).select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[1] == dict(scores)[2] and dict(scores)[8] < 0.3 < dict(scores)[7]
    )
    assert model.accepted(docs, 0.3).columns == docs.columns


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0)], 1 / 3)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_documents(spark, [(1, "a"), (2, "B | B")])
    model = QualityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score, score]
    )
    assert model.score(create_documents(spark, [])).isEmpty()
