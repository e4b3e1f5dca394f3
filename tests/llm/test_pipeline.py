from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents,
    create_edge_case_documents,
    read_dataset_columns,
)
from tests.support import assert_rows
from tierline.files import Location
from tierline.llm import queries
from tierline.session import materialize, get_checkpoint_dir
from tierline.sources.datasets import read_dataset


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    docs = read_dataset(spark, small_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, small_dir))
        assert output_df.dtypes == docs.dtypes
        results.append((docs := output_df).collect())
    filtered, deduplicated, decontaminated, mixed = results

    def sorted_ids(rows: list) -> list[int]:
        return sorted(row[0] for row in rows)

    overlap = brute_force.overlaps(
        deduplicated, read_dataset_columns(small_dir, "benchmark", "item_id", "text")
    )
    assert sorted_ids(filtered) == sorted_ids(
        queries.quality_scores(spark, small_dir).where("predicted = 1").collect()
    )
    assert sorted_ids(deduplicated) == sorted(
        {min_id for *_, min_id in brute_force.simhash_groups(filtered)}
    )
    assert sorted_ids(decontaminated) == sorted_ids(
        [row for row in overlap if not row[2]]
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated) and set(
        mixed
    ) <= set(decontaminated)

    copies = Counter(mixed)
    words = {row: brute_force.count_words(row.text) for row in decontaminated}
    sizes = Counter()
    for row in decontaminated:
        sizes[row.source] += words[row]
    targets = brute_force.compute_targets(sizes)
    brute_force.assert_near_targets(
        [
            (
                r.source,
                words[r],
                sizes[r.source],
                float(targets[r.source]),
                words[r] * copies[r],
            )
            for r in decontaminated
        ]
    )
    expected_tokens = brute_force.with_checksums(brute_force.token_ids(mixed))
    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    num_intermediates_before = len(checkpoint_dir.glob("intermediate-*"))
    assert_rows(corpus_pipeline.run(spark, small_dir), expected_tokens)
    assert len(checkpoint_dir.glob("intermediate-*")) == num_intermediates_before + 1


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, small_dir, name):
    docs = create_edge_case_documents(spark)
    stage = dict(corpus_pipeline.STAGES)[name]
    output_df = stage(spark, docs, small_dir)
    assert output_df.dtypes == docs.dtypes
    assert set() < set(output_df.collect()) <= set(docs.collect())


def test_all_stages_handle_empty_input(spark, small_dir):
    docs = create_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
    assert docs.isEmpty()
