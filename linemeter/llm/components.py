"""Distributed connected components for graphs too large for a single machine.

Each iteration contracts the graph. Every task finds the components of its local edges, each node is
mapped to the smallest hash it reaches in any task, and the edges are rewritten to use the mapped
nodes. Nodes are rehashed on every iteration, so a constant fraction of them is expected to be
eliminated each time, regardless of the graph's shape. When the remaining edges fit in fewer tasks,
more nodes merge locally and fewer iterations are needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.llm import tasks
from linemeter.storage.workspace import write_scratch_table

# Number of edges a task processes in memory at a time.
EDGE_BATCH_SIZE = 1 << 19


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for each node connected to another node.

    ``component_id`` is the smallest ``id`` in the component. ``nodes_df`` has one row per node,
    with columns ``node`` and ``id``; ``edges_df`` has the endpoint columns ``a`` and ``b``.
    """
    labelled_df = write_scratch_table(
        _label_components(edges_df).join(nodes_df, "node"), "components"
    )
    min_ids_df = labelled_df.groupBy("component").agg(F.min("id").alias("component_id"))
    # Spark splits a huge component's skewed join partition only if both sides are table scans.
    return labelled_df.join(
        write_scratch_table(min_ids_df, "smallest"), "component"
    ).select("node", "component_id")


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find.

    ``src`` and ``dst`` hold the endpoints of the undirected edges. Linking each node only to its
    root preserves the components and avoids a row for every pair.
    """
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _label_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` label.

    The label holds the iteration in which the component collapsed to one node, and that node's ID.
    """
    mappings = []
    edges_df = write_scratch_table(_normalize_edges(edges_df), "links")
    while not mappings or not edges_df.isEmpty():
        # XXH64 of a single long is a bijection, so a node's hash can serve as its next ID.
        hashed_df = edges_df.withColumns(
            {f"hash_{endpoint}": F.xxhash64(endpoint) for endpoint in "ab"}
        )
        local_min_df = tasks.map_partitions(
            hashed_df, _find_local_min_hashes, "node long, to long"
        )
        mapping_df = write_scratch_table(
            local_min_df.groupBy("node").agg(F.min("to").alias("to")), "moves"
        )
        mappings.append(mapping_df)
        remapped_df = edges_df.join(mapping_df.toDF("a", "to_a"), "a").join(
            mapping_df.toDF("b", "to_b"), "b"
        )
        edges_df = write_scratch_table(
            _normalize_edges(remapped_df.select("to_a", "to_b").toDF("a", "b")), "links"
        )

    labels_df = None
    for iteration, mapping_df in reversed(list(enumerate(mappings))):
        label = F.struct(F.lit(iteration).alias("pass"), "to")
        if labels_df is not None:
            mapping_df = mapping_df.join(labels_df.toDF("to", "later"), "to", "left")
            label = F.coalesce("later", label)
        labels_df = mapping_df.select("node", label.alias("component"))
    return labels_df


def _find_local_min_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Map each ``node`` to the smallest hash (``to``) reachable within its batch of edges."""
    for edges in tasks.coalesce_batches(batches, EDGE_BATCH_SIZE):
        nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = np.concatenate(
            [edges["hash_a"].to_numpy(), edges["hash_b"].to_numpy()]
        )
        hashes, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        yield {
            "node": nodes[first_indices],
            "to": hashes[find_roots(len(hashes), *np.split(endpoints, 2))],
        }


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.where(F.col("a") != F.col("b")).distinct()
