"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from cinelake.llm.batches import Columns, map_batches
from cinelake.sources.storage import stage

# Maximum number of edges a task holds in memory: 16 MB of node IDs.
LINKS_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the labels after adding ``(left, right)`` edges. Each label is the smallest node in its component."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        yield nodes, nodes[
            merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        ]


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge nodes that share the same minimum-hash neighbour, using the smallest merged node as their parent.

    A node counts as its own neighbour. Returns each node's ``parent`` and the edges between parents.
    """
    endpoints = array("node", "other")
    neighbours = edges.select(
        explode(endpoints).alias("node"), explode(endpoints).alias("neighbour")
    )
    leader = min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias("pick")
    leaders = stage(neighbours.groupBy("node").agg(leader), "picks")
    parent_ids = stage(
        leaders.groupBy("pick").agg(F.min("node").alias("parent")), "pick-names"
    )
    parents = stage(leaders.join(parent_ids, "pick").drop("pick"), "parents")
    other_parents = parents.select(
        col("node").alias("other"), col("parent").alias("other_parent")
    )
    parent_edges = (
        edges.join(parents, "node")
        .join(other_parents, "other")
        .filter("parent != other_parent")
    )
    ordered = parent_edges.selectExpr(
        "least(parent, other_parent) AS node", "greatest(parent, other_parent) AS other"
    )
    return parents, ordered.distinct()


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each endpoint of the ``(node, other)`` edges with the smallest node in its component.

    Returns a materialized ``(node, component)`` table. Each round of distributed contraction removes a constant
    fraction of the nodes, even on a path graph (Lacki, Mirrokni and Wlodarczyk, 2018), until at most
    ``LINKS_PER_TASK`` edges remain for a single task to finish. High-degree nodes are partially aggregated before
    each shuffle, and joins read materialized tables so that Spark can split skewed partitions. The ``seed`` affects
    the intermediate contractions but not the result.
    """
    edges = stage(edges, "links")
    if edges.count() <= LINKS_PER_TASK:
        return stage(
            map_batches(
                edges.coalesce(1), _label_in_memory, "node long, component long"
            ),
            "components",
        )
    parents, contracted = _contract_graph(edges, seed)
    parent_components = connected_components(contracted, seed + 1).withColumnRenamed(
        "node", "parent"
    )
    component = coalesce("component", "parent").alias("component")
    return stage(
        parents.join(parent_components, "parent", "left").select("node", component),
        "components",
    )
