import random
from collections import defaultdict

import pytest

from tierline.operators.components import _label_within_partitions, connected_components
from tierline.session import settings

_rng = random.Random(3)
GRAPHS = {
    "long chain": [(n, n + 1) for n in range(-1000, 1000)],
    "hub": [(2**62, n) for n in range(2000)] + [(-1, -2)],
    "sparse": [(_rng.randrange(3000), _rng.randrange(3000)) for _ in range(1700)],
    "loops, repeats and nulls": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)],
    "empty": [],
}


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if a != b and None not in (a, b):
            smaller, larger = sorted(
                (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_brute_force_across_partitions(spark, name):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = connected_components(
            spark.createDataFrame(GRAPHS[name], "x long, y long"), "x", "y"
        ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in rows:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        GRAPHS[name]
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(rows) == sum(map(len, nodes_by_component.values()))


def test_components_are_correct_when_edges_are_processed_in_chunks(spark):
    chain = spark.range(400).selectExpr("id AS x", "id + 1 AS y")
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1k"}):
        components = connected_components(chain, "x", "y", links_at_once=200)
    assert components.selectExpr("count(*)", "count(DISTINCT component)").first() == (
        401,
        1,
    )


def test_partition_labels_are_independent_of_edge_order(spark):
    def compute_labels(edges: list[tuple]) -> list:
        edges_df = spark.createDataFrame(edges, "a long, b long").coalesce(1)
        return sorted(
            _label_within_partitions(edges_df, seed=0, links_at_once=200).collect()
        )

    chain = GRAPHS["long chain"]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1k"}):
        assert compute_labels(chain) == compute_labels(
            random.Random(0).sample(chain, len(chain))
        )
