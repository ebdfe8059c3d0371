"""Exact document self-join on the Jaccard similarity of word shingles.

Similar pairs are found by the metric-space join in ``metric_join``. Unrelated texts are all at
distance 1 from each other, so pivots cannot partition them. The initial regions therefore come
from a lossless prefix filter, which groups texts that are transitively connected by rare shared
shingles. Texts and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from laneledger.llm.arrays import split_batches
from laneledger.llm.exchange import Batches
from laneledger.llm.frames import threshold_to_fraction, ceil_fraction_of, stored
from laneledger.llm.metric_join import link_similar
from laneledger.llm.sharing import summarize_shared_keys
from laneledger.llm.shingles import word_shingle_sets
from laneledger.llm.union_find import find_component_roots
from laneledger.llm.voronoi import JaccardSpace
from laneledger.operators.joins import broadcast_if_small, null_safe_join, skew_join

_SIZES_SCHEMA = "doc_id long, key long, n_shingles long"


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, count_links: bool = True
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row. Two
    rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. ``component_id`` is the minimum ``doc_id`` in the component, ignoring nulls, and
    ``n_links`` is the number of other rows that a row is linked to.

    ASCII letters are lowercased, and a text with fewer than ``width`` words is a single shingle.
    Null texts and texts without words have no links. Duplicate rows are linked like any other
    identical texts. Texts are never truncated, empty input produces empty output, and other
    columns are ignored.

    Args:
        count_links: If False, omit ``n_links`` and skip comparing texts already connected through
            a pivot, which saves most of the work in a large cluster of near duplicates.
    """
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    return _assign_components(docs, _space(threshold, width, count_links)).select(
        *columns
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_near_duplicates`` component.

    Ties are broken by hash. Rows without words are always kept.
    """
    clustered = _assign_components(
        docs, _space(threshold, width, count_links=False)
    ).filter("n_shingles > 0")
    clustered = stored(
        clustered.groupBy("doc_id", "key", "root", "component_id").count()
    )
    canonical = clustered.filter("doc_id <=> component_id").groupBy("root", "doc_id")
    canonical = canonical.agg(F.min("key").alias("key"), lit(True).alias("leads")).drop(
        "root"
    )
    # Only canonical rows that occur exactly once can skip deduplication.
    affected = null_safe_join(clustered, canonical, ["doc_id", "key"], "left")
    affected = stored(
        affected.filter("leads IS NULL OR count > 1").select("doc_id", "key", "leads")
    )

    records = docs.select(
        "doc_id", xxhash64("text").alias("key"), struct("*").alias("record")
    )
    join_keys = ["doc_id", "key"]
    unaffected = null_safe_join(
        records, broadcast_if_small(affected), join_keys, "left_anti"
    )
    if affected.filter("leads").isEmpty():
        return unaffected.select("record.*")
    duplicates = null_safe_join(
        records, broadcast_if_small(affected.filter("leads")), join_keys
    )
    canonical_record = min_by("record", xxhash64(to_json("record"))).alias("record")
    return unaffected.union(
        duplicates.groupBy(*join_keys).agg(canonical_record)
    ).select("record.*")


def _space(threshold: float, width: int, count_links: bool) -> JaccardSpace:
    shingle_fn = partial(word_shingle_sets, width=width)
    return JaccardSpace(shingle_fn, threshold_to_fraction(threshold), count_links)


def _assign_components(docs: DataFrame, space: JaccardSpace) -> DataFrame:
    """Self-join the distinct texts, then join components and link counts back to every row."""
    texts = docs.select(
        "doc_id", xxhash64("text").alias("key"), coalesce("text", lit("")).alias("text")
    )
    doc_sizes = stored(texts.mapInArrow(partial(_sizes, space), _SIZES_SCHEMA))
    distinct_texts = stored(
        doc_sizes.filter("n_shingles > 0")
        .groupBy("key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    regions = stored(
        _assign_regions(texts, distinct_texts, space).join(distinct_texts, "key")
    )
    members = null_safe_join(texts, broadcast_if_small(regions), ["doc_id", "key"])
    links = link_similar(members.dropDuplicates(["key"]), space)

    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    distinct_texts = stored(
        distinct_texts.join(find_component_roots(links), "key", "left")
        .join(link_counts, "key", "left")
        .withColumn("root", coalesce("root", "key"))
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
    )
    component_ids = stored(
        distinct_texts.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    components = skew_join(
        distinct_texts, component_ids, ["root"], "inner", spread_by="key"
    )
    components = stored(components.select("key", "root", "component_id", "n_links"))
    return skew_join(
        doc_sizes, components, ["key"], "left", spread_by="doc_id"
    ).withColumns(
        {
            "root": coalesce("root", "key"),
            "component_id": coalesce("component_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def _assign_regions(
    texts: DataFrame, distinct_texts: DataFrame, space: JaccardSpace
) -> DataFrame:
    """Assign a ``region`` and a ``centrality`` to every text that passes the prefix filter.

    Shingles are ordered by document frequency. For two linked texts, consider the shared shingle
    10% of the way through their overlap. In each text, at least 10% of the required overlap comes
    before that shingle and the other 90% comes at or after it. Connecting every text to the anchors
    of all its shingles that meet this condition therefore gives linked texts a common anchor.
    Skipping the first 10% prevents shingles shared by chance from merging regions.
    """
    n_shingles = distinct_texts.agg(F.sum("n_shingles")).first()[0] or 0
    shared_shingles = summarize_shared_keys(
        texts.withColumnRenamed("key", "holder"), space.sets_of, n_shingles
    )
    text_window = Window.partitionBy("key")
    min_overlap = ceil_fraction_of(col("n_shingles"), space.threshold)
    n_skipped = floor(min_overlap / 10)
    n_remaining = col("in_all") - col("so_far") + col("n_keys")
    anchor_edges = stored(
        shared_shingles.groupBy(col("holder").alias("key"), "size", "anchor")
        .agg(F.sum("n_keys").alias("n_keys"))
        .join(distinct_texts.select("key", "n_shingles"), "key")
        .withColumn(
            "so_far", F.sum("n_keys").over(text_window.orderBy("size", "anchor"))
        )
        .withColumn("in_all", F.sum("n_keys").over(text_window))
        .withColumn(
            "centrality",
            expr("sum(size * n_keys)").over(text_window) / col("n_shingles"),
        )
        .filter((col("in_all") >= min_overlap) & (col("so_far") > n_skipped))
        .filter(n_remaining >= min_overlap - n_skipped)
        .select("key", "anchor", "centrality")
        .distinct()
    )
    roots = find_component_roots(anchor_edges.withColumnRenamed("anchor", "root"))
    members = (
        anchor_edges.select("key", "centrality").distinct().join(roots, "key", "left")
    )
    return members.select("key", coalesce("root", "key").alias("region"), "centrality")


def _sizes(space: JaccardSpace, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 2**18):
        n_shingles = np.diff(space.sets_of(batch["text"])[1])
        doc_ids = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "key": batch["key"], "n_shingles": n_shingles}
        )
