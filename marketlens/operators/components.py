"""Connected components by iterative graph contraction.

Each task runs union-find on its edges and picks a root for each local component. A node shared by
several tasks links their roots, and those links form the next, much smaller graph. Roots are
picked at random, so the graph shrinks quickly even when it is one long chain.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.scratch import checkpoint_with_metrics

# Approximate maximum number of edges that a task merges at once.
CHUNK_EDGES = 500_000


def connected_components(
    edges_df: DataFrame, chunk_edges: int = CHUNK_EDGES, edge_count: int | None = None
) -> DataFrame:
    """Label each `node` in the edge list with its connected `component`.

    The last two columns are the bigint endpoints. Edges are partitioned by the first column, so
    prepend a partition key shared by neighbouring edges if one is available. Contraction is skipped
    when `edge_count` shows that the graph fits in a single chunk.
    """
    if edge_count is not None and edge_count < chunk_edges:
        merge = partial(_merge_chunks, chunk_edges=chunk_edges, attempt=0)
        endpoints_df = edges_df.select(edges_df.columns[-2:]).coalesce(1)
        return endpoints_df.mapInArrow(merge, "node bigint, component bigint")
    labels_by_pass = []
    edges_df = edges_df.repartition(edges_df.columns[0])
    while True:
        # Sort so a retried task builds identical chunks, as some of its old output may be in use.
        endpoints_df = edges_df.sortWithinPartitions(edges_df.columns).select(
            edges_df.columns[-2:]
        )
        merge = partial(
            _merge_chunks, chunk_edges=chunk_edges, attempt=len(labels_by_pass)
        )
        roots_df = endpoints_df.mapInArrow(merge, "node bigint, root bigint")
        # Each node has one row per chunk it appears in.
        node_window = Window.partitionBy("node").orderBy("root")
        labelled_df = roots_df.withColumns(
            {
                "component": F.first("root").over(node_window),
                "place": F.row_number().over(node_window),
            }
        )
        is_link = F.col("root") != F.col("component")
        labelled_df, metrics = checkpoint_with_metrics(
            labelled_df, ties=F.count_if(is_link)
        )
        labels_by_pass.append(
            labelled_df.filter(F.col("place") == 1).select("node", "component")
        )
        if not metrics["ties"]:
            break
        links_df = labelled_df.filter(is_link).select("root", "component").distinct()
        edges_df = links_df.repartition(
            math.ceil(metrics["ties"] / chunk_edges), "root"
        )

    labels_df = labels_by_pass.pop()
    for previous_df in reversed(labels_by_pass):
        joined_df = previous_df.join(
            labels_df.toDF("component", "merged"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels_df


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int, attempt: int
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, chunk)) >= chunk_edges:
            yield _find_roots(np.concatenate(chunk), attempt)
            chunk = []
    if chunk:
        yield _find_roots(np.concatenate(chunk), attempt)


def _find_roots(edges: np.ndarray, attempt: int) -> pa.RecordBatch:
    """Map each node to its component's root, the first node in an order seeded by `attempt`."""
    _, first_indices, inverse = np.unique(
        _permute_node_ids(edges.ravel(), attempt),
        return_index=True,
        return_inverse=True,
    )
    nodes = edges.ravel()[first_indices]
    endpoints = inverse.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _permute_node_ids(nodes: np.ndarray, attempt: int) -> np.ndarray:
    """Apply a bijective 64-bit hash, seeded by `attempt` so that it is consistent across tasks."""
    permuted = nodes.astype(np.uint64)
    for factor in (
        np.random.default_rng(attempt).integers(2**64, size=2, dtype=np.uint64) | 1
    ):
        permuted = (permuted ^ (permuted >> 32) ^ factor) * factor
    return permuted
