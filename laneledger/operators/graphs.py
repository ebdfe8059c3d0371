"""Graph algorithms that use a logarithmic number of joins and materialize each iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct, when

from laneledger.operators.joins import skew_join
from laneledger.workspace import materialize


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum ``cost`` between all pairs of distinct nodes, preferring fewer ``legs``.

    Edges are directed, unique per ``origin`` and ``dest``, and have a positive ``cost``. Each
    iteration doubles the maximum path length. Any longer shortest path starts with a shortest
    path of exactly the current maximum length, so only those are extended, until none remain.
    """
    paths = materialize(edges.select("origin", "dest", "cost", lit(1).alias("legs")))
    max_legs = 1
    while not (frontier := paths.filter(col("legs") == max_legs)).isEmpty():
        prefixes = frontier.select(
            "origin", col("dest").alias("via"), col("cost").alias("so_far")
        )
        suffixes = paths.withColumnRenamed("origin", "via")
        extended = skew_join(
            prefixes, suffixes, ["via"], "inner", spread_by="origin"
        ).select("origin", "dest", col("so_far") + col("cost"), max_legs + col("legs"))
        paths = materialize(
            paths.union(extended.filter(col("origin") != col("dest")))
            .groupBy("origin", "dest", "legs")
            .agg(F.min("cost").alias("cost"))
            .groupBy("origin", "dest")
            .agg(F.min(struct("cost", "legs")).alias("best"))
            .select("origin", "dest", "best.*")
        )
        max_legs *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` are undirected and must satisfy ``node > root``. Uses the alternating
    large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
    Beyond", SoCC 2014), which never increases the edge count.
    """
    edges = materialize(edges)
    while True:
        edges = materialize(_small_star_step(_large_star_step(edges), bound=edges))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbours, ["root"], "left", spread_by="node").select(
        "node",
        coalesce("lowest", "root").alias("root"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star_step(edges: DataFrame, bound: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    needs_relink = col("root") != col("lowest")
    new_node = when(needs_relink, col("root")).otherwise(col("node"))
    return (
        skew_join(
            edges, _find_min_neighbours(edges), ["node"], "inner", "root", [bound]
        )
        .groupBy(new_node.alias("node"), col("lowest").alias("root"))
        .agg(bool_or(col("moved") | needs_relink).alias("moved"))
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
