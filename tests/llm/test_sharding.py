"""Test the two-pass shuffle and the shards it produces."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from laneledger.llm.queries import shard_manifest
from laneledger.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import to_multiset, create_documents_df, make_edge_case_rows


def assert_shards_balanced_and_contiguous(sharded_df, num_shards):
    assignments = to_multiset(sharded_df.select("shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments.elements())
    assert set(sizes) == set(range(num_shards))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert assignments == Counter(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )


def test_writes_each_row_once_in_slot_order(spark, tmp_path, many_tasks):
    rows = (
        [(n, f"text {n}") for n in range(200)]
        + 100 * [(7, "a third of all")]
        + make_edge_case_rows()
    )
    docs_df = create_documents_df(spark, rows)
    written_df = write_shards(
        docs_df.withColumn("shard", lit("old")), str(tmp_path / "new"), 7
    )
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(docs_df)
    assert_shards_balanced_and_contiguous(written_df, 7)
    files = sorted((tmp_path / "new" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots)))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(create_documents_df(spark, []), str(tmp_path / "new"), 7)


def test_shuffle_order_is_uncorrelated_and_depends_only_on_seed(spark):
    def get_shuffled_ids(files, seed):
        docs_df = create_documents_df(spark, [(n, "") for n in range(1000)], files)
        sharded_df = shuffle_into_shards(docs_df, 3, seed, bucket_rows=50).orderBy(
            "shard", "slot"
        )
        return [row.doc_id for row in sharded_df.select("doc_id").collect()]

    baseline = get_shuffled_ids(files=1, seed=0)
    assert (
        baseline
        == get_shuffled_ids(files=5, seed=0)
        != get_shuffled_ids(files=1, seed=1)
    )
    assert abs(np.corrcoef(baseline, range(1000))[0, 1]) < 0.1
    assert abs(np.corrcoef(baseline[1:], baseline[:-1])[0, 1]) < 0.1


def test_fisher_yates_permutations_are_uniform(spark):
    permutation_counts = to_multiset(
        spark.range(12_000).select(fisher_yates(lit([1, 2, 3, 4]), col("id")))
    )
    assert len(permutation_counts) == 24
    assert sum((count - 500) ** 2 / 500 for count in permutation_counts.values()) < 49.7


def test_manifest_matches_sample_data(spark, sample_dir):
    manifest_df = shard_manifest(spark, sample_dir)
    assert_shards_balanced_and_contiguous(manifest_df, 40)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected_df = docs_df.selectExpr("doc_id", "octet_length(text) + 16", "crc32(text)")
    assert to_multiset(
        manifest_df.select("doc_id", "size", "text_crc32")
    ) == to_multiset(expected_df)
