"""Connected components using recursive graph contraction.

Each task contracts the edges in its partition into local components, each labelled by a root node. A node in
several local components creates edges between their roots, and this smaller graph is contracted recursively.
Roots are chosen by hash, so each round eliminates a constant fraction of the nodes regardless of how they are
numbered. No task ever needs all the edges of a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, min_by, xxhash64

from tickertone.llm.arrays import mix64
from tickertone.llm.runtime import Batches, Columns, keep, map_batches
from tickertone.operators.scaling import salted_join, shuffled
from tickertone.scratch import materialize_with_metrics


def _find_local_components(batches: Batches) -> Iterator[Columns]:
    """Map each node in a partition to its root, the node with the smallest hash in its local component."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    _, first_indices, inverse_indices = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    pairs = inverse_indices.reshape(-1, 2)
    roots = np.arange(len(first_indices))
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
    yield nodes, nodes[roots]


def _relabel(labels: DataFrame, root_labels: DataFrame) -> DataFrame:
    """Look up each ``component`` as a node in ``root_labels`` and use its label. Unmatched rows are unchanged."""
    lookup = root_labels.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    joined = salted_join(labels, lookup, ["component"], "node", "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *labels.columns
    )


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return ``node`` and ``component`` for every node of an edge list with integer columns ``node`` and ``other``.

    Each component is labelled by one of its nodes. The label is independent of edge order and partitioning.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("node", "other"), keep, count=count("*")
    )
    n_partitions = max(1, -(-metrics["count"] // links_per_task))
    local_labels = keep(
        map_batches(
            edges.repartition(n_partitions),
            _find_local_components,
            "node long, component long",
        )
    )
    if n_partitions == 1:
        return local_labels
    labels = keep(
        local_labels.groupBy("node").agg(
            min_by("component", xxhash64("component")).alias("component")
        )
    )
    root_edges = local_labels.withColumnRenamed("component", "other").join(
        shuffled(labels), "node"
    )
    root_edges = (
        root_edges.filter(col("other") != col("component"))
        .select("other", "component")
        .distinct()
    )
    return keep(
        _relabel(
            labels,
            connected_components(root_edges.toDF("node", "other"), links_per_task),
        )
    )
