"""Find short benchmark items inside long documents, using a MinHash containment search.

A short item and a long document have a Jaccard similarity near zero, so equal-length signatures
would rarely match. Instead, only items get a fixed-length signature: their smallest shingle hashes.
A document's sketch contains all its hashes up to the largest in any signature, so it grows with the
document and contains each signature value with a probability equal to the containment.

As in LSH Ensemble (Zhu et al., VLDB 2016), items are partitioned by size, and each partition uses
the signature length required by its largest possible item. Candidates are then verified against
the actual shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from laneledger.llm.frames import threshold_to_fraction, let, ceil_fraction_of, stored
from laneledger.operators.joins import broadcast_if_small

# Matching ignores case and punctuation, which often change when text is copied.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ContaminationRules:
    """Criteria for deciding whether a document contains a benchmark item.

    Attributes:
        width: Tokens per shingle. A shorter item is a single shingle and must match in full.
        threshold: The minimum fraction of the item's distinct shingles found in the document.
        miss_rate: The acceptable false negative rate for a large item right at the threshold.
            A small item's signature is longer than the number of shingles allowed to be absent,
            so it is never missed.
    """

    width: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-12


def detect_contamination(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Return ``contaminated``, the matched ``item_ids`` and maximum ``containment`` per document.

    Documents and items with no tokens, including null or empty text, never match. Duplicate rows
    get the same result, null ids are preserved, and texts are never truncated. Empty input gives
    empty output, and extra columns are ignored regardless of their names.

    Args:
        items: The benchmark, with ``item_id`` and ``text`` columns.
    """
    matches = stored(
        _find_contaminated_pairs(docs, items, rules)
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    doc_keys = docs.select("doc_id", _doc_key().alias("doc_key"))
    return doc_keys.join(broadcast_if_small(matches), "doc_key", "left").select(
        "doc_id",
        isnotnull("containment").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``detect_contamination`` does not flag."""
    contaminated = stored(
        _find_contaminated_pairs(docs, items, rules).select("doc_key").distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated),
        _doc_key() == contaminated["doc_key"],
        "left_anti",
    )


def _find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    index = stored(_index(items, rules))
    texts = docs.select(_doc_key().alias("doc_key"), "text")
    candidates = stored(_find_candidates(texts, index))
    return _verify_candidates(candidates, texts, index).filter(
        col("count")
        >= ceil_fraction_of(col("size"), threshold_to_fraction(rules.threshold))
    )


def _index(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build each item's shingles and signature. Sizes in a size partition differ by at most 2x."""
    threshold = threshold_to_fraction(rules.threshold)
    max_size = F.pow(2, F.ceil(log2(size("shingles")))).cast("long")
    exact_length = max_size - ceil_fraction_of(max_size, threshold) + 1
    approx_length = (
        ceil(log(rules.miss_rate) / log(1 - threshold)) if threshold < 1 else 1
    )
    hashes = transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    signature = F.slice(
        sort_array(hashes), 1, least(exact_length, lit(approx_length)).cast("int")
    )
    return (
        items.select(
            "item_id", xxhash64("item_id", "text").alias("item_key"), _tokenize()
        )
        .filter(size("tokens") > 0)
        .dropDuplicates(["item_key"])
        .withColumn("width", least(size("tokens"), lit(rules.width)))
        .withColumn("shingles", _build_shingles(col("tokens"), col("width")))
        .select(
            "item_id", "item_key", "width", "shingles", signature.alias("signature")
        )
    )


def _find_candidates(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the pairs where the document's sketch shares a hash with the item's signature."""
    postings = stored(
        index.select("item_key", "width", explode("signature").alias("hash"))
    )
    max_hashes = dict(postings.groupBy("width").agg(F.max("hash")).collect()) or {1: 0}

    def sketch_hash(width: int) -> Column:
        shingle_hash = xxhash64(*(get("tokens", col("at") + i) for i in range(width)))
        return when(shingle_hash <= max_hashes[width], shingle_hash)

    sketches = (
        texts.select("doc_key", _tokenize())
        .select("*", explode_outer(sequence(lit(0), size("tokens"))).alias("at"))
        .select("doc_key", explode(array(*map(sketch_hash, max_hashes))).alias("hash"))
    )
    matches = sketches.join(broadcast_if_small(postings), "hash")
    return matches.select("doc_key", "item_key", "width").distinct()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute each candidate's exact containment, shingling a text once per width, not per item."""
    item_shingles = index.select(
        "item_key", "item_id", size("shingles").alias("size"), explode("shingles")
    )
    item_shingles = broadcast_if_small(
        stored(item_shingles.withColumnRenamed("col", "shingle"))
    )
    candidate_docs = broadcast_if_small(
        candidates.select("doc_key", "width").distinct(), [candidates]
    )
    matched_shingles = (
        texts.join(candidate_docs, "doc_key")
        .select(
            "doc_key",
            explode(_build_shingles(_tokenize(), col("width"))).alias("shingle"),
        )
        .join(item_shingles, "shingle", "left_semi")
    )
    return (
        candidates.join(item_shingles, "item_key")
        .join(matched_shingles, ["doc_key", "shingle"], "left_semi")
        .groupBy("doc_key", "item_key", "item_id", "size")
        .count()
        .withColumn("containment", col("count") / col("size"))
    )


def _doc_key() -> Column:
    return xxhash64("doc_id", "text")


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0).alias("tokens")


def _build_shingles(tokens: Column, width: Column) -> Column:
    def to_shingles(words: Column) -> Column:
        starts = F.slice(words, 1, greatest(size(words) - width + 1, lit(0)))
        return transform(
            starts, lambda _, i: array_join(F.slice(words, i + 1, width), " ")
        )

    return array_distinct(let(tokens, to_shingles))
