import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, executed_plan
from tierline.operators import joins, reshape, skew
from tierline.queries import joins as queries
from tierline.session import settings

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def facts(spark):
    return spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key", "id"
    )


@pytest.fixture
def dimension(spark):
    rows = [(key, f"name {key}") for key in (*range(1, 300), 7, 1000, None)]
    return spark.createDataFrame(rows, "key int, name string")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("limit", [100_000, 100])
def test_dimension_join_matches_plain_join_and_broadcasts_only_below_threshold(
    spark, facts, dimension, how, limit
):
    with settings(spark, {joins.MAX_BROADCAST_BYTES: str(limit)}):
        joined_df = joins.join_dimension(facts, dimension, ["key"], how)
    assert_rows(joined_df, facts.join(dimension, "key", how).collect())
    assert ("Broadcast" in executed_plan(joined_df)) == (limit > 100)


def test_salting_distributes_hot_and_null_keys(spark, facts, dimension):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduplicated_df = dimension.distinct().cache()
        unsalted_profile = skew.partition_profile(
            facts.join(deduplicated_df, "key", "left")
        ).first()
        salted_profile = skew.partition_profile(
            joins.join_salted(facts, deduplicated_df, ["key"])
        ).first()
    assert unsalted_profile.row_count == salted_profile.row_count == 9000
    assert salted_profile.largest_rows < 2200 and unsalted_profile.largest_rows >= 3000


@pytest.mark.parametrize("limit", [100_000, 2_000, 0])
def test_selective_join_matches_plain_join_and_computes_facts_once(
    spark, facts, dimension, limit
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    with settings(spark, {joins.MAX_BROADCAST_BYTES: str(limit)}):
        joined_df = joins.join_selective(
            facts.mapInArrow(count_rows, facts.schema), dimension, ["key"]
        )
    assert_rows(facts.join(dimension, "key"), joined_df.collect())
    assert row_counter.value == 9000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    # The filter has 2,000 words for 10,000 keys. The key types differ: int here, bigint on the fact side.
    with settings(spark, {joins.MAX_BROADCAST_BYTES: "64000"}):
        keys_df = spark.range(0, 1_000_000, 100).selectExpr("int(id) AS id")
        assert not joins.fits_broadcast(keys_df)
        filtered_df = joins.bloom_prefilter(spark.range(1_000_000), keys_df, ["id"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 100 = 0)", "count_if(id % 100 > 0)"
    ).first()
    assert true_positives == 10_000 and false_positives < 20_000


def test_salted_join_rejects_join_type_that_preserves_replicated_side(facts, dimension):
    with pytest.raises(ValueError, match="not supported"):
        joins.join_salted(facts, dimension, ["key"], "full")


def test_measure_size_bytes_accounts_for_large_strings_and_arrays(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('x', 100000) AS text", "array_repeat(id, 10000) AS list", "NULL AS void"
    )
    assert joins.measure_size_bytes(wide_df) > 10 * (100_000 + 80_000)
    assert joins.measure_size_bytes(wide_df.limit(0)) == 0


@pytest.mark.parametrize(
    ("strategy", "operator"),
    [("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")],
)
def test_large_join_uses_requested_strategy(spark, small_dir, strategy, operator):
    result = queries.order_totals(spark, small_dir, strategy)
    assert operator in executed_plan(result)
    assert_rows(result, queries.order_totals(spark, small_dir).collect())


def test_predefined_queries_use_documented_join_strategies(spark, small_dir):
    assert "SortMergeJoin" in executed_plan(queries.shipping_delays(spark, small_dir))
    assert "ShuffledHashJoin" in executed_plan(queries.segment_totals(spark, small_dir))


@pytest.mark.parametrize(
    ("key", "operator"), [("id", "ShuffledHashJoin"), ("id div 1500", "SortMergeJoin")]
)
def test_oversized_hash_join_repartitions_or_falls_back_to_sort_merge(
    spark, key, operator
):
    right_df = spark.range(2_000).selectExpr(
        f"{key} AS id", "repeat('x', id % 2 + 100) AS padding"
    )
    joined_df = joins.join_large(
        spark.range(2_000), right_df, ["id"], "inner", "shuffle_hash", 20_000
    )
    assert operator in executed_plan(joined_df) and joined_df.count() == 2_000
    assert ("REPARTITION_BY_NUM" in executed_plan(joined_df)) == (key == "id")


def test_aqe_splits_skewed_partition_in_large_join(spark, large_dir):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.files.maxPartitionBytes": "200k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in executed_plan(queries.lines_with_names(spark, large_dir))


def test_small_dimension_join_does_not_shuffle_large_table(spark, small_dir):
    assert "Exchange hashpartitioning" not in executed_plan(
        queries.employees_in_departments(spark, small_dir)
    )


def test_bucketed_join_avoids_shuffle_regardless_of_bucket_count(spark, small_dir):
    four_bucket_df, seven_bucket_df = (
        queries.customer_totals(spark, small_dir, num_buckets) for num_buckets in (4, 7)
    )
    assert "Exchange" not in executed_plan(four_bucket_df) + executed_plan(
        seven_bucket_df
    )
    assert_rows(seven_bucket_df, four_bucket_df.collect())


def test_anti_join_returns_unmatched_rows_despite_null_keys(facts, dimension):
    assert_rows(
        joins.anti_join(dimension, facts, ["key"]).select("key"), [(1000,), (None,)]
    )


@pytest.mark.parametrize("block_size", [1, 1000])
def test_grid_has_every_combination_of_non_null_values(spark, block_size):
    rows = [("red", "S"), ("red", "S"), ("blue", "M"), (None, "L"), ("grey", None)]
    sales_df = spark.createDataFrame(rows, "color string, size string")
    grid_df = reshape.count_grid(sales_df, "color", "size", "n", block_size)
    assert_rows(
        grid_df,
        [
            (color, size, rows.count((color, size)))
            for color in ("red", "blue", "grey")
            for size in "SML"
        ],
    )


def test_unpivot_pivot_round_trip(spark):
    wide_df = spark.createDataFrame(
        [(1, 30.0, 5.5), (2, None, 7.0)], "id int, age double, pay double"
    )
    long_df = reshape.unpivot(wide_df, ["id"], ["age", "pay"], "measure", "amount")
    assert long_df.count() == 3
    pivoted_df = reshape.pivot_sum(
        long_df, ["id"], "measure", {"age": "age", "pay": "pay"}, F.col("amount")
    )
    assert_rows(pivoted_df, wide_df.collect())
