"""Group duplicates by finding the connected components of an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from stallwatch.operators.components import connected_components
from stallwatch.operators.joins import salted_join
from stallwatch.sources.scratch import materialize

EDGES_PER_BLOCK = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (`node`, `component_id`) for each node in the materialized edge list (`a`, `b`).

    `component_id` is the smallest node id in the component. Each task first merges a bounded block of
    edges in memory. Duplicates have high locality, so few components span blocks, and only the
    cross-block edges go through the iterative algorithm.
    """

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, edges_per_block):
            yield pa.record_batch(
                list(
                    find_local_components(block["a"].to_numpy(), block["b"].to_numpy())
                ),
                ["node", "root"],
            )

    num_partitions = max(1, math.ceil(edges.count() / edges_per_block))
    local_components = (
        edges.select("a", "b")
        .coalesce(num_partitions)
        .mapInArrow(merge_blocks, "node long, root long")
    )
    if num_partitions == 1:
        return materialize(local_components.toDF("node", "component_id"))
    node_roots = materialize(
        local_components.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
    )
    cross_block_edges = node_roots.select(
        col("root").alias("a"), explode("roots").alias("b")
    ).filter("a <> b")
    if cross_block_edges.isEmpty():
        return node_roots.select("node", col("root").alias("component_id"))
    merged = materialize(connected_components(cross_block_edges))
    min_ids = merged.groupBy("component").agg(F.min("node").alias("smallest"))
    root_mapping = materialize(
        salted_join(merged, min_ids, ["component"]).select(
            col("node").alias("root"), "smallest"
        )
    )
    remapped = salted_join(
        node_roots.select("node", "root"), root_mapping, ["root"], "left"
    )
    return materialize(
        remapped.select("node", coalesce("smallest", "root").alias("component_id"))
    )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return nodes, nodes[roots]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            buffer.append(batch[start : start + block_size])
            row_count += buffer[-1].num_rows
            if row_count >= block_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
