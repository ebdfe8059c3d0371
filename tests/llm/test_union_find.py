"""Test distributed union-find against an in-memory, set-based reference implementation."""

from random import Random

import pytest

from laneledger.llm.union_find import LINKS_PER_BLOCK, find_component_roots
from laneledger.operators.graphs import connected_components


def expected_component_roots(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (key, min(component))
        for key, component in components.items()
        if key != min(component)
    )


@pytest.mark.parametrize("block", [40, 10_000])
def test_components_are_independent_of_block_size(spark, configure, block):
    configure({LINKS_PER_BLOCK: str(block)})
    chain_edges = [(key, key + 1) for key in range(-6, 6)]
    star_edges = [(150, key) for key in range(100, 200)]
    edges = [*chain_edges, *chain_edges, *star_edges, (7, 7), (-(2**63), 2**63 - 1)]
    Random(0).shuffle(edges)
    roots_df = find_component_roots(spark.createDataFrame(edges, "key long, root long"))
    assert sorted(map(tuple, roots_df.collect())) == expected_component_roots(edges)


def test_small_input_preserves_partitioning_until_merge(spark, monkeypatch):
    partition_counts = []

    def spy_connected_components(forests_df):
        partition_counts.append(forests_df.rdd.getNumPartitions())
        return connected_components(forests_df)

    monkeypatch.setattr(
        "laneledger.llm.union_find.connected_components", spy_connected_components
    )
    roots_df = find_component_roots(
        spark.range(0, 12, 1, 4).selectExpr("id AS key", "id + 1 AS root")
    )
    assert sorted(map(tuple, roots_df.collect())) == [(key, 0) for key in range(1, 13)]
    assert partition_counts == [4]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_component_roots(spark.createDataFrame([], "key long, root long")).collect()
        == []
    )
