"""Distributed union-find: tasks reduce bounded blocks of edges to forests, which are merged."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laneledger.llm.exchange import Batches, batch_records
from laneledger.llm.frames import stored
from laneledger.operators.graphs import connected_components

# Spark config key for the number of edges that a task processes per union-find block.
LINKS_PER_BLOCK = "spark.laneledger.linksPerBlock"
_DEFAULT_LINKS_PER_BLOCK = 2**21


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``key`` to its ``root``, the smallest node in its connected component.

    Within each partition, every block of edges is reduced to a star forest before the shuffle.
    The forests are then merged with the large-star/small-star algorithm. The result is
    materialized and has no rows for the roots themselves.

    Args:
        edges: Materialized ``key`` and ``root`` pairs, in either order. Duplicates are allowed.
    """
    block_size = int(
        edges.sparkSession.conf.get(LINKS_PER_BLOCK, str(_DEFAULT_LINKS_PER_BLOCK))
    )
    edges = edges.filter("key != root").select("key", "root")
    forests = edges.mapInArrow(
        partial(_build_star_forests, block_size), "node long, root long"
    )
    return connected_components(forests).withColumnRenamed("node", "key")


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edge endpoints."""
    parents = np.arange(n_nodes)
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _build_star_forests(block: int, batches: Batches) -> Batches:
    endpoints = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    for edges in batch_records(endpoints, block):
        nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
        roots = nodes[union_find(len(nodes), *node_indices.reshape(2, -1))]
        is_leaf = nodes != roots
        yield pa.record_batch({"node": nodes[is_leaf], "root": roots[is_leaf]})
