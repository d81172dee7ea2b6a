"""Connected components using task-local union-find and iterative graph contraction.

Each task merges its local edges into trees. A node that belongs to several trees connects their
roots, which gives a much smaller graph for the next iteration. Roots are chosen by hash, so even a
long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.tasks import map_batches
from platewise.sources.scratch import stage


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node from 0 to ``num_nodes - 1``, return the smallest node in its component."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents


def _find_local_components(links: pa.RecordBatch) -> Iterator[dict]:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    ranks = np.concatenate(
        [links["rank_of_a"].to_numpy(), links["rank_of_b"].to_numpy()]
    )
    _, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = nodes[union_find(len(nodes), *np.split(local_ids, 2))]
    yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _hash_priority(node_column: str) -> Column:
    """Return a pseudorandom node rank. The hash is bijective on longs, so there are no ties."""
    return F.xxhash64(node_column).alias(f"rank_of_{node_column}")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    ``edges`` is a materialized table of ``node`` and ``root`` pairs, both longs. Any edge list is
    valid, but fewer distinct roots mean fewer iterations. Each task processes one Arrow batch at a
    time, and the edges of a high-degree node are spread across many tasks.
    """
    members = edges.select(F.explode(F.array("node", "root")).alias("node"), "root")
    label, root = F.col("label"), F.col("root")
    labels = stage(
        members.groupBy("node").agg(
            F.min_by(root, _hash_priority("root")).alias("label"),
            (F.min(root) < F.max(root)).alias("joins_trees"),
        )
    )
    shared_nodes = labels.filter("joins_trees")
    if shared_nodes.isEmpty():
        return labels.select("node", label)

    symmetric_edges = [
        F.struct(a.alias("a"), b.alias("b")) for a, b in [(label, root), (root, label)]
    ]
    root_edges = (
        members.join(shared_nodes, "node")
        .filter(root != label)
        .select(F.inline(F.array(*symmetric_edges)))
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .select("a", "b", _hash_priority("a"), _hash_priority("b"))
    )
    contracted = stage(
        map_batches(root_edges, _find_local_components, "node long, root long")
    )
    label_mapping = connected_components(contracted).toDF("label", "new_label")
    relabeled = labels.join(label_mapping, "label", "left")
    return relabeled.select("node", F.coalesce("new_label", label).alias("label"))
