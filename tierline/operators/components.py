"""Connected components of a graph whose nodes are 64-bit ids."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.joins import join_dimension
from tierline.session import materialize


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, links_at_once: int = 1_000_000
) -> DataFrame:
    """Return `node` and `component` for each node connected to another. A component's id is one of its node ids.

    Each iteration shuffles the edges by node and computes components locally within each task.
    Conflicting labels for the same node become the edges of the next iteration. Labels are chosen in a
    new pseudo-random order each time, so even a long chain shrinks by a constant factor per iteration
    (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020). A task buffers about `links_at_once`
    edges in memory, regardless of its partition size.
    """
    current_edges = edges.select(
        F.col(src_col).cast("long").alias("a"), F.col(dst_col).cast("long").alias("b")
    )
    current_edges = current_edges.where("a <> b").distinct()
    mappings = []
    for seed in itertools.count():
        # A node has one label per edge chunk it appears in, which bounds the window partition size.
        min_label = F.min("label").over(Window.partitionBy("node"))
        labels = materialize(
            _label_within_partitions(current_edges, seed, links_at_once).withColumn(
                "component", min_label
            )
        )
        mappings.append(
            labels.where("label = component").select("node", "component").distinct()
        )
        conflicts = labels.where("label <> component")
        if conflicts.isEmpty():
            break
        current_edges = conflicts.selectExpr("label AS a", "component AS b").distinct()

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        resolved = join_dimension(mapping, final_labels, ["component"])
        components = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _label_within_partitions(
    edges: DataFrame, seed: int, links_at_once: int
) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_at_once:
                yield label_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield label_chunk(pa.Table.from_batches(buffer))

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        a, b, a_order, b_order = (values.to_numpy() for values in chunk.columns)
        nodes = np.concatenate([a, b])
        _, first_idx, inverse = np.unique(
            np.concatenate([a_order, b_order]), return_index=True, return_inverse=True
        )
        nodes, (left, right) = nodes[first_idx], np.split(inverse, 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "label": nodes[root]})

    # Rebalancing keeps partitions near the advisory size, splitting high-degree nodes if necessary.
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    # Sort so a retried task produces the same chunks. Otherwise, mixing labels from two attempts could lose an edge.
    sorted_edges = symmetric_edges.sortWithinPartitions("a", "b")
    # For a fixed seed, xxhash64 maps distinct 64-bit ids to distinct values.
    hashed = sorted_edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_order", f"xxhash64({seed}, b) AS b_order"
    )
    return hashed.mapInArrow(label_partition, "node long, label long")
