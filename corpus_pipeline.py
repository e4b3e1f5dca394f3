"""Pretraining data pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` datasets.
All stages except the last preserve the schema and row values of `docs`. Null text is treated as an empty string, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tierline.llm.decontamination import drop_contaminated
from tierline.llm.mixing import cyclic_weights, mix_sources
from tierline.llm.quality_classifier import QualityModel
from tierline.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    round_trip_token_store,
    training_labels,
)
from tierline.llm.simhash import drop_near_duplicates
from tierline.session import materialize, releasing_intermediates
from tierline.sources.datasets import read_dataset


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled `documents`. Keep all rows if there are no labels."""
    model = QualityModel.fit(
        read_dataset(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.accepted(docs, QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Each document appears zero to three times in the output."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to the shared directory, read them back and return the resulting report."""
    return round_trip_token_store(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read.

    Intermediate outputs are deleted at the end, even on failure. The token store and its report are retained.
    """
    *preprocessing_stages, storage_stage = (stage for _, stage in STAGES)
    docs = read_dataset(spark, sf_dir, "documents")
    with releasing_intermediates():
        for stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        report = storage_stage(spark, docs, sf_dir)
    return materialize(report)
