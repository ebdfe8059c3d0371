"""Queries that run each operator with its production settings on the tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from laneledger.llm.corpus import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_labels,
)
from laneledger.llm.decontamination import detect_contamination
from laneledger.llm.jaccard_join import cluster_near_duplicates
from laneledger.llm.language_id import identify_languages, train_language_model
from laneledger.llm.line_dedup import find_duplicate_lines
from laneledger.llm.pieces import sample_segmentations
from laneledger.llm.quality import score_quality
from laneledger.llm.sharding import record_size, write_shards
from laneledger.llm.suffix_dedup import remove_duplicate_substrings
from laneledger.llm.toxicity import score_toxicity
from laneledger.llm.vocabulary import Vocabulary
from laneledger.workspace import resolve_output_path

# A false negative costs more than a false positive, so the threshold is below 0.5.
_TOXICITY_THRESHOLD = 0.3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return score_quality(read_documents(spark, data_dir))


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample several distinct segmentations of each document, as SentencePiece ids."""
    return sample_segmentations(read_documents(spark, data_dir), Vocabulary(model_path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    train_labels = read_labels(spark, data_dir).filter(~is_held_out())
    return score_toxicity(read_documents(spark, data_dir), train_labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from each document and report where each retained copy is."""
    deduplicated = find_duplicate_lines(read_documents(spark, data_dir))
    return deduplicated.withColumn("n_removed", size("removed").cast("long"))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document that duplicate earlier text, and hash the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents not held out."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Write the documents as shuffled shards and return a manifest of the written records."""
    path = resolve_output_path(spark, output_dir, "shards")
    return write_shards(read_documents(spark, data_dir), path, shards).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    return detect_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
