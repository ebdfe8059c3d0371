"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Every stage takes the Spark session, the output of the previous stage, and the table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
accepts an empty DataFrame, and no stage truncates long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from laneledger.llm.corpus import read_benchmark, read_documents
from laneledger.llm.decontamination import drop_contaminated
from laneledger.llm.frames import stored
from laneledger.llm.jaccard_join import drop_near_duplicates
from laneledger.llm.line_dedup import drop_duplicate_lines
from laneledger.llm.pieces import sample_segmentations
from laneledger.llm.quality import drop_low_quality
from laneledger.llm.vocabulary import Vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers and null or too-short texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents with no lines left, and recompute ``n_chars``.

    Null and blank texts pass through. Rows with the same ID and text keep the same lines.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts with no words pass through."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample segmentations for each row. A null or empty text gets one empty segmentation."""
    return sample_segmentations(docs, Vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sampled_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
