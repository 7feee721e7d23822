"""Connected components by iterative local contraction.

Each task finds the components of its own edges and assigns each a root. A node in several local
components links their roots, and those links form the next, smaller graph. Roots are chosen in
hash order, which shrinks any graph by a constant fraction per iteration (Lacki, Mirrokni and
Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import lookup
from blotter.operators.reshape import stack
from blotter.sources.scratch import materialize

# Bounds a task's memory: two million edges at Spark's default Arrow batch size.
BATCHES_AT_ONCE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` and component `size` for each `node` that has an edge to another node.

    `edges` must have two bigint columns. A component's ID is its smallest node ID.
    """
    levels = []
    edges = materialize(edges.toDF("x", "y").where("x != y"))
    while True:
        local_roots = materialize(_contract(edges, seed=len(levels)))
        levels.append(local_roots.where("root = chosen").select("node", "root"))
        root_edges = local_roots.where("root != chosen").select("root", "chosen")
        if root_edges.isEmpty():
            break
        edges = root_edges.distinct().toDF("x", "y")

    roots = levels.pop()
    for level in reversed(levels):
        joined_df = lookup(level, roots.toDF("root", "upper_root"), "root")
        roots = materialize(
            joined_df.select("node", F.coalesce("upper_root", "root").alias("root"))
        )
    component_stats = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, component_stats, "root").select("node", "component", "size")


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's distinct local roots, with the smallest in the `chosen` column."""
    # Range partitioning co-locates a node's edges but still splits those of a high-degree node. Each
    # node then has at most one local root per chunk of batches, which bounds the window below.
    return (
        edges.select(stack(["a", "b"], [(edges.x, edges.y), (edges.y, edges.x)]))
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .mapInPandas(
            partial(_assign_local_roots, seed=seed), "node bigint, root bigint"
        )
        .repartition("node")
        .distinct()
        .withColumn("chosen", F.min("root").over(Window.partitionBy("node")))
    )


def _assign_local_roots(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, BATCHES_AT_ONCE)):
        endpoints = pd.concat(chunk).to_numpy(dtype=np.int64).ravel()
        # The hash of a 64-bit integer is one-to-one, so it permutes the nodes without collisions.
        _, first_index, inverse = np.unique(
            pd.util.hash_array(endpoints ^ seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[
                    _label_components(len(nodes), inverse[::2], inverse[1::2])
                ],
            }
        )


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component. Nodes are indexed from 0."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
