"""Test the corpus pipeline stages and every query's handling of empty input."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from laneledger.llm import queries
from laneledger.llm.pieces import decode_pieces
from laneledger.llm.vocabulary import Vocabulary
from laneledger.workspace import materialize
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_TEXT = generate_text("item", 30)


def write_corpus(spark, output_dir, rows):
    create_documents_df(spark, rows).write.parquet(
        str(output_dir / "documents.parquet")
    )
    tables = {
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
        "labels": spark.createDataFrame([(1, 1)], "doc_id long, toxic int"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    clean_rows = [(n, generate_text(n)) for n in range(50)]
    bad_rows = [
        (100, generate_text(100).replace(" ", " ### ")),
        (101, f"{generate_text(101)}\n{generate_text(1)}."),
        (102, generate_text(2)),
        (103, generate_text(3).replace(" ", "\t")),
        (104, f"{generate_text(104)} {BENCHMARK_TEXT}"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, clean_rows + bad_rows + make_edge_case_rows()
    )
    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in to_multiset(docs_df[["doc_id"]])
                - to_multiset(output_df[["doc_id"]])
            }
        )
        docs_df = output_df
    assert dropped_ids == [
        {100, 9000, 9001, 9002, 9003, 9004, None},
        {102},
        {103, 9006},
        {104},
    ]
    assert docs_df.filter("doc_id = 101").first()[1:5:3] == (
        generate_text(101),
        len(generate_text(101)),
    )
    encoded_df = corpus_pipeline.encode(spark, docs_df, data_dir).filter(
        "sample_no = 0"
    )
    decoded_df = encoded_df.select("doc_id", decode_pieces(col("ids"), Vocabulary()))
    assert to_multiset(decoded_df) == to_multiset(docs_df.select("doc_id", "text"))


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("no_documents"), [])


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.sampled_pieces,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.similarity_components,
        queries.repeated_bytes,
        queries.predicted_languages,
        queries.shard_manifest,
        queries.benchmark_leaks,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []
