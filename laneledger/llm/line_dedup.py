"""Remove near-duplicate lines across the corpus using MinHash LSH.

Lines whose MinHash signatures match in any band are candidate pairs. Candidates are verified by
exact Jaccard similarity and grouped into connected components, and the first line of each
component is kept. Lines and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from laneledger.llm.frames import WORD_PATTERN, threshold_to_fraction, let, stored
from laneledger.llm.metric_join import link_similar
from laneledger.llm.sharing import summarize_shared_keys
from laneledger.llm.shingles import MinHashBands, character_shingle_sets
from laneledger.llm.union_find import find_component_roots
from laneledger.llm.voronoi import JaccardSpace
from laneledger.operators.joins import broadcast_if_small, skew_join


@dataclass(frozen=True)
class LineDedupRules:
    """Settings for near-duplicate line detection.

    Attributes:
        width: Shingle size in characters. A shorter line is a single shingle.
        threshold: Minimum Jaccard similarity for two lines to count as duplicates.
        bands: Number of LSH bands, each with ``rows`` hashes. A pair with similarity ``s`` is
            missed with probability ``(1 - s ** rows) ** bands``: 0.2% at 0.8, and 1 in 8 million
            at 0.9.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 21
    rows: int = 6


def find_duplicate_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` lines for each row.

    Each removed line has a zero-based ``line_no``, plus the ``kept_doc_id`` and ``kept_line_no`` of
    its component's canonical line. The canonical line is the first by id (nulls last, ties broken
    by text hash) and then by line number.

    Lines are split on line feeds and may be any length. Whitespace-only lines are always kept, and
    null texts stay null. Rows with the same id and text are treated as one document and get the
    same result. Empty input produces empty output, and other columns are ignored.
    """
    return _remove_duplicate_lines(docs, rules).select(
        "record.doc_id", "text", coalesce("removed", array()).alias("removed")
    )


def drop_duplicate_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` and drop rows that lose all their words."""
    deduplicated = _remove_duplicate_lines(docs, rules)
    retained_text = F.filter(
        array("text"), lambda text: isnull("removed") | text.rlike(WORD_PATTERN)
    )
    return (
        deduplicated.select("record", explode(retained_text).alias("text"))
        .select(col("record").withField("text", col("text")).alias("record"))
        .select("record.*")
    )


def _remove_duplicate_lines(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    doc_key = xxhash64("doc_id", "text").alias("doc_key")
    lines = (
        docs.select("doc_id", doc_key, "text")
        .select(
            "doc_id",
            "doc_key",
            posexplode(split("text", "\n")).alias("line_no", "text"),
        )
        .filter(btrim("text", lit(" \t\v\f\r")) != "")
        .withColumn("key", xxhash64("text"))
    )
    occurrences = stored(lines.drop("text"))
    roots = _find_components(lines.select("key", "text"), occurrences.count(), rules)
    removals = stored(_collect_removals(occurrences, roots))

    def rebuild_text(all_lines: Column) -> Column:
        line_nos = sequence(lit(0), size(all_lines) - 1)
        retained_line_nos = array_except(line_nos, col("removed.line_no"))
        return array_join(
            transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    text = when(isnull("removed"), col("record.text"))
    return (
        docs.select(doc_key, struct("*").alias("record"))
        .join(broadcast_if_small(removals), "doc_key", "left")
        .withColumn(
            "text", text.otherwise(let(split("record.text", "\n"), rebuild_text))
        )
    )


def _find_components(
    lines: DataFrame, n_lines: int, rules: LineDedupRules
) -> DataFrame:
    """Return the component ``root`` of each line ``key`` that is connected to a smaller key."""
    lines = lines.withColumn("text", make_valid_utf8("text"))
    band_hasher = MinHashBands(rules.width, rules.bands, rules.rows)
    buckets = summarize_shared_keys(
        lines.withColumnRenamed("key", "holder"), band_hasher, n_lines * rules.bands
    )
    # Similar lines collide in many bands, so verify buckets with the same anchor together.
    regions = stored(
        buckets.groupBy(col("anchor").alias("region"), col("holder").alias("key")).agg(
            expr("sum(size * n_keys)").cast("double").alias("centrality")
        )
    )
    candidate_keys = broadcast_if_small(regions.select("key"), [regions])
    candidate_lines = lines.join(candidate_keys, "key", "left_semi").distinct()
    members = candidate_lines.join(broadcast_if_small(regions), "key")
    shingle_fn = partial(character_shingle_sets, width=rules.width)
    space = JaccardSpace(
        shingle_fn, threshold_to_fraction(rules.threshold), count_links=False
    )
    return find_component_roots(
        link_similar(members.withColumn("copies", lit(1).cast("long")), space)
    )


def _collect_removals(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    location = struct(isnull("doc_id").alias("is_last"), "doc_id", "doc_key", "line_no")
    clustered_lines = skew_join(
        occurrences, roots, ["key"], "left", spread_by="doc_key"
    ).select(coalesce("root", "key").alias("root"), "doc_key", location.alias("place"))
    canonical_lines = stored(
        clustered_lines.groupBy("root")
        .agg(F.min("place").alias("kept"), count("*").alias("places"))
        .filter("places > 1")
        .drop("places")
    )
    removal = struct(
        "place.line_no",
        col("kept.doc_id").alias("kept_doc_id"),
        col("kept.line_no").alias("kept_line_no"),
    )
    return (
        skew_join(
            clustered_lines, canonical_lines, ["root"], "inner", spread_by="doc_key"
        )
        .filter("place != kept")
        .groupBy("doc_key")
        .agg(sort_array(collect_set(removal)).alias("removed"))
    )
