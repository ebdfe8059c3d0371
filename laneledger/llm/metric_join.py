"""Exact Jaccard self-join within regions of any size, using recursive Voronoi partitioning.

A region that fits in one task is joined locally. Larger regions are partitioned around a few pivots
across many tasks, and the resulting cells become the next level's regions. When pivots cannot split
a region effectively, its unresolved pairs are compared in tiles of bounded size. No task receives
an unbounded region or emits more than one row per text that it holds.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from laneledger.llm.arrays import split_grouped_batches, find_runs
from laneledger.llm.exchange import Batches
from laneledger.llm.frames import stored
from laneledger.llm.voronoi import (
    MIN_SHRINKAGE,
    MAX_GROWTH,
    MAX_PIVOTS,
    JaccardSpace,
    LocalJoin,
)
from laneledger.operators.joins import broadcast_if_small

# Spark config key for the maximum number of texts in a region joined by a single task.
REGION_ROWS = "spark.laneledger.regionRows"
_DEFAULT_REGION_ROWS = 512
_REGION_BYTES = 2**20

# Bitmask layout: two bits per level, then two for tiles, and the rest for task-local joins.
_MAX_LEVELS = 12
_TILE_BIT = 2 * _MAX_LEVELS
_TASK_BIT = _TILE_BIT + 2

_MEMBER_COLUMNS = ["key", "copies", "centrality", "text", "mask"]
_LINK_SCHEMA = "key long, root long, n_links long"
_SPLIT_SCHEMA = (
    f"{_LINK_SCHEMA}, parent long, pivot long, in_core boolean,"
    " copies long, centrality double, text string, mask long"
)


def link_similar(members: DataFrame, space: JaccardSpace) -> DataFrame:
    """Link similar texts within each region and return the materialized results.

    Each output row connects ``key`` to a ``root`` that is less than or equal to it. If
    ``space.count_links`` is set, a key's ``n_links`` values sum to the total ``copies`` of the
    other texts it is linked to.

    Args:
        members: One row per ``region`` and ``key``, with the key's ``text``, its number of
            ``copies``, and a ``centrality`` score that is higher for better pivot candidates.
    """
    regions = stored(members).withColumns(
        {
            "mask": lit(0).cast("long"),
            "parent": col("region"),
            "parent_load": lit(np.inf),
        }
    )
    max_rows = int(
        members.sparkSession.conf.get(REGION_ROWS, str(_DEFAULT_REGION_ROWS))
    )
    byte_load = least(octet_length("text") / _REGION_BYTES, lit(0.5))
    bounded_dfs, link_dfs = [], []
    for level in range(_MAX_LEVELS + 1):
        regions = regions.withColumn("load", greatest(byte_load, lit(1 / max_rows)))
        large_regions = stored(_find_large_regions(regions, level))
        unsplittable = large_regions.filter("stuck")
        splittable = large_regions.filter("NOT stuck")
        bounded_dfs.append(
            regions.join(broadcast_if_small(large_regions), "region", "left_anti")
        )
        if not unsplittable.isEmpty():
            bounded_dfs.append(
                _build_tiles(
                    regions.join(
                        broadcast_if_small(unsplittable), "region", "left_semi"
                    )
                )
            )
        if splittable.isEmpty():
            break
        split_results = stored(
            _split_large_regions(regions, splittable, space, 2 * level)
        )
        parents = splittable.select(col("region").alias("parent"), col("total"))
        regions = (
            split_results.join(broadcast_if_small(parents), "parent")
            .withColumn("region", xxhash64("parent", "pivot"))
            .withColumnRenamed("total", "parent_load")
        )
        link_dfs.append(
            split_results.filter("root IS NOT NULL").select("key", "root", "n_links")
        )
        if space.count_links:
            link_dfs.append(_links_within_cores(regions.filter("in_core")))
    local_links = (
        reduce(
            DataFrame.union,
            (df.select("region", *_MEMBER_COLUMNS) for df in bounded_dfs),
        )
        .repartition("region")
        .sortWithinPartitions("region", desc("centrality"), "key")
        .mapInArrow(partial(_join_regions, space), _LINK_SCHEMA)
    )
    return stored(reduce(DataFrame.union, link_dfs, local_links))


def _find_large_regions(regions: DataFrame, level: int) -> DataFrame:
    load_with_siblings = (
        F.sum("total").over(Window.partitionBy("parent")) if level else col("total")
    )
    is_unsplittable = (
        (col("total") > MIN_SHRINKAGE * col("parent_load"))
        | (load_with_siblings > MAX_GROWTH * col("parent_load"))
        | (col("common_bits") != 0)
        | lit(level == _MAX_LEVELS)
    )
    return (
        regions.groupBy("region", "parent", "parent_load")
        .agg(F.sum("load").alias("total"), bit_and("mask").alias("common_bits"))
        .select("region", "total", is_unsplittable.alias("stuck"))
        .filter("total > 1")
    )


def _hash_partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("key", "region"), n_partitions)


def _split_large_regions(
    regions: DataFrame, large_regions: DataFrame, space: JaccardSpace, bit: int
) -> DataFrame:
    """Hash-partition each large region into chunks and split them on the same pivot candidates."""
    chunk_counts = broadcast_if_small(
        large_regions.select("region", ceil("total").alias("chunks"))
    )
    members = regions.join(chunk_counts, "region")
    # The most central member represents the main cluster. Other candidates are sampled by hash.
    central_slot = struct(lit(0).alias("seat"), col("centrality").alias("claim"))
    slot_id = (1 + _hash_partition_id(lit(MAX_PIVOTS - 1))).cast("int")
    sampled_slot = struct(slot_id.alias("seat"), lit(0.0).alias("claim"))
    pivot_candidates = (
        members.select("*", inline(array(central_slot, sampled_slot)))
        .groupBy("region", "chunks", "seat")
        .agg(max_by(struct(*_MEMBER_COLUMNS), struct("claim", "key")).alias("member"))
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .select("region", "chunk", "seat", "member.*")
    )
    chunks = members.select(
        "region", _hash_partition_id(col("chunks")), lit(MAX_PIVOTS), *_MEMBER_COLUMNS
    )
    return (
        pivot_candidates.union(chunks)
        .withColumn("chunk", xxhash64("region", "chunk"))
        .repartition("chunk")
        .sortWithinPartitions("chunk", "seat")
        .mapInArrow(partial(_split_chunks, space, bit), _SPLIT_SCHEMA)
    )


def _links_within_cores(cores: DataFrame) -> DataFrame:
    core_sizes = stored(cores.groupBy("region").agg(F.sum("copies").alias("in_all")))
    n_links = (col("in_all") - col("copies")).alias("n_links")
    return cores.join(broadcast_if_small(core_sizes), "region").select(
        "key", col("key").alias("root"), n_links
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Split regions into blocks by mask and build a tile for each block pair left to compare."""
    mask_groups = stored(
        members.groupBy("region", "mask").agg(ceil(F.sum("load")).alias("parts"))
    )
    block_id = xxhash64("region", "mask", "part").alias("block")
    blocks = mask_groups.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    blocks = blocks.select("region", "mask", block_id)
    is_diagonal = col("block") == col("other")
    tile_sides = (
        blocks.join(blocks.toDF("region", "other_mask", "other"), "region")
        .filter("block <= other AND mask & other_mask = 0")
        .select(
            xxhash64("block", "other").alias("tile"),
            is_diagonal.alias("is_diagonal"),
            posexplode(array_distinct(array("block", "other"))).alias("side", "block"),
        )
    )
    side_bit = when(col("is_diagonal"), 0).otherwise((col("side") + 1) * 2**_TILE_BIT)
    return (
        members.join(broadcast_if_small(mask_groups), ["region", "mask"])
        .withColumn("part", _hash_partition_id(col("parts")))
        .withColumn("block", block_id)
        .join(broadcast_if_small(stored(tile_sides)), "block")
        .withColumns({"region": col("tile"), "mask": col("mask").bitwiseOR(side_bit)})
    )


def _join_regions(space: JaccardSpace, batches: Batches) -> Batches:
    for batch in split_grouped_batches(batches, "region", "text", _REGION_BYTES // 4):
        local_join = LocalJoin(batch, space)
        masks = batch["mask"].to_numpy()
        for start, length in zip(*find_runs(batch["region"].to_numpy()), strict=True):
            local_join.join(
                np.arange(start, start + length),
                masks[start : start + length],
                _TASK_BIT,
            )
        yield pa.record_batch(local_join.findings())


def _split_chunks(space: JaccardSpace, bit: int, batches: Batches) -> Batches:
    for batch in split_grouped_batches(batches, "chunk", "text", 1):
        local_join = LocalJoin(batch, space)
        masks = batch["mask"].to_numpy()
        n_candidates = np.count_nonzero(batch["seat"].to_numpy() < MAX_PIVOTS)
        candidates = dict(enumerate(masks[:n_candidates]))
        rows = np.arange(n_candidates, len(batch))
        cells = []
        for cell in local_join.split(candidates, rows, masks[rows], bit):
            members = batch.take(cell.members)
            cells.append(
                {
                    "parent": members["region"],
                    "pivot": pa.repeat(batch["key"][cell.pivot], len(members)),
                    "in_core": cell.in_core,
                    **{name: members[name] for name in _MEMBER_COLUMNS},
                    "mask": cell.masks,
                }
            )
        if cells:
            tables = map(pa.table, (local_join.findings(), *cells))
            yield from pa.concat_tables(tables, promote_options="default").to_batches()
