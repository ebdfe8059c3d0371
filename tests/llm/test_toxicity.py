"""Test the index against brute-force cosine search, and held-out scores. Toxic text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from laneledger.llm import side_tables, toxicity
from laneledger.llm.block_max import Block, BlockMaxIndex, SparseRows
from laneledger.llm.queries import toxicity_scores
from laneledger.llm.toxicity import score_toxicity
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
)


def random_unit_vectors(rng, count, num_terms=300):
    weights = rng.random((count, num_terms)) ** 3 * (
        rng.random((count, num_terms)) < 0.015
    )
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-30)


def to_sparse_rows(vectors):
    return SparseRows(len(vectors), *vectors.nonzero(), vectors[vectors > 0])


def make_toxic_text(n):
    return f"{generate_text(n)} Grobnik{generate_text(n, 1)}, {generate_text(-n)} {['snarfle', 'blorch'][n % 2]}!"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_index_finds_exact_neighbours_without_scoring_every_block():
    rng = np.random.default_rng(0)
    examples = random_unit_vectors(rng, 3000)
    queries = np.vstack([examples[:200], random_unit_vectors(rng, 2500)])
    keys = np.append(np.arange(200), np.full(2500, -1))
    index = BlockMaxIndex(to_sparse_rows(examples), np.arange(3000), 300)
    nearest = index.search(to_sparse_rows(queries), keys, 5)
    cosines = queries @ examples.T
    cosines[range(200), range(200)] = 0
    assert nearest.cosines == pytest.approx(-np.sort(-cosines)[:, :5])
    neighbour_cosines = np.take_along_axis(cosines, nearest.examples, axis=1)
    assert neighbour_cosines[nearest.cosines > 0] == pytest.approx(
        nearest.cosines[nearest.cosines > 0]
    )
    assert nearest.blocks_scored < 0.2 * len(queries) * 3000 / 32


def test_search_with_frequent_terms_is_exact_regardless_of_batching():
    rng = np.random.default_rng(1)
    vectors = rng.random((700, 400)) * (rng.random((700, 400)) < 4 / np.arange(4, 404))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = vectors[:600]
    queries = vectors[600:]
    keys = np.full(100, -1)
    index = BlockMaxIndex(to_sparse_rows(examples), np.arange(600), 400, block_size=128)
    nearest = index.search(to_sparse_rows(queries), keys, 5)
    assert (nearest.examples == np.argsort(-queries @ examples.T)[:, :5]).all()
    assert nearest.cosines == pytest.approx(-np.sort(-queries @ examples.T)[:, :5])
    assert (
        index.search(to_sparse_rows(queries[7:8]), keys[:1], 5).cosines
        == nearest.cosines[7]
    ).all()


def test_distinguishes_neighbours_closer_than_float32_precision():
    rng = np.random.default_rng(2)
    vectors = (2**20 - rng.integers(0, 3, (301, 256))) / 2**24
    examples, query = vectors[:300], vectors[300:]
    index = BlockMaxIndex(to_sparse_rows(examples), np.arange(300), 256, block_size=128)
    nearest = index.search(to_sparse_rows(query), np.array([-1]), 5)
    assert (nearest.cosines == -np.sort(-query @ examples.T)[:, :5]).all()


def test_deduplicates_terms_with_identical_postings():
    rng = np.random.default_rng(3)
    examples = rng.random((500, 200)) * (rng.random((500, 200)) < 4 / np.arange(4, 204))
    examples = examples.repeat(2, axis=1)
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    block = Block.of(to_sparse_rows(examples), (examples > 0).mean(axis=0), 512)
    assert (block.ranks[::2] == block.ranks[1::2]).all()
    queries = np.vstack([examples[:50], random_unit_vectors(rng, 50, 400)])
    index = BlockMaxIndex(to_sparse_rows(examples), np.arange(500), 400, block_size=128)
    nearest = index.search(to_sparse_rows(queries), np.full(100, -1), 5)
    assert nearest.cosines == pytest.approx(-np.sort(-queries @ examples.T)[:, :5])


def test_only_top_candidates_in_block_are_scored_exactly(monkeypatch):
    # The first block has the higher upper bound, but every example in the second is more similar.
    near_examples = np.linspace(0.5, 0.9, 64)[:, None] * [1, 0, 0, 1] / 2**0.5
    examples = np.vstack([np.eye(4)[np.arange(64) % 3] / 2, near_examples])
    candidate_counts = []
    original_contenders = Block.contenders

    def spy_contenders(*args):
        candidates = original_contenders(*args)
        candidate_counts.append(len(candidates[0]))
        return candidates

    monkeypatch.setattr(Block, "contenders", spy_contenders)
    index = BlockMaxIndex(to_sparse_rows(examples), np.arange(128), 4, block_size=64)
    nearest = index.search(to_sparse_rows(np.full((1, 4), 0.5)), np.array([-1]), 3)
    assert nearest.examples.tolist() == [[127, 126, 125]]
    assert candidate_counts[1] == 3


@pytest.mark.parametrize(
    "terms", [[], ["\0a", "a", "a\0", "abcdefg", "abcdefé", "é", "日本語で"]]
)
def test_vocabulary_matches_stems_of_any_length_bytewise(terms):
    stems = [None, "", "b", "abcdef", "abcdefè", "\0\0a", *reversed(terms)]
    term_ids = toxicity._Vocabulary(pa.array(terms, pa.string())).find(pa.array(stems))
    assert term_ids.tolist() == [
        terms.index(stem) if stem in terms else -1 for stem in stems
    ]


def test_terms_and_blocks_are_not_collected_to_driver(spark, monkeypatch):
    docs_df = create_documents_df(
        spark,
        [
            (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n))
            for n in range(60)
        ],
    )
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(50)])
    collected_columns = set()
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast

    def make_spy(action):
        return lambda df: collected_columns.update(df.columns) or action(df)

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(docs_df), name, make_spy(getattr(type(docs_df), name)))
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda x: broadcast_values.append(x) or broadcast(x),
    )
    scores = sorted(score_toxicity(docs_df, labels_df).collect())
    assert not broadcast_values and not collected_columns & {"term", "data"}

    # When the shared directory is only accessible through Spark, the files are broadcast instead.
    monkeypatch.setattr(side_tables, "_MOUNTED", ())
    assert sorted(score_toxicity(docs_df, labels_df).collect()) == scores
    assert broadcast_values


def test_indexes_examples_without_collecting_text(spark, monkeypatch):
    rows = [(n, generate_text(n, 30)) for n in range(2500)]
    rows += [(10_000 + n, make_near_duplicate(text, 1, n)) for n, text in rows[::25]]
    docs_df = create_documents_df(spark, rows)
    collected_columns = set()

    def make_spy(action):
        return lambda df: collected_columns.update(df.columns) or action(df)

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(docs_df), name, make_spy(getattr(type(docs_df), name)))
    scored_df = score_toxicity(docs_df, labels(spark, [(n, 0) for n in range(2500)]))
    neighbour_ids = dict(
        scored_df.where("doc_id >= 10000").select("doc_id", "evidence.doc_id").collect()
    )
    assert "text" not in collected_columns
    assert [neighbour_ids[10_000 + n][0] for n in range(0, 2500, 25)] == list(
        range(0, 2500, 25)
    )


def test_flags_near_duplicate_of_isolated_toxic_example(spark):
    toxic_text = generate_text("lone", lang="cc")
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n)) for n in range(300)
    ]
    rows += [(n, generate_text(n, lang="cc")) for n in range(300, 320)]
    rows += [(400, toxic_text), (401, make_near_duplicate(toxic_text, 3, 0))]
    label_rows = [(n, int(n % 5 == 0 and n < 300)) for n in range(315)] + [(400, 1)]
    scored_rows = score_toxicity(
        create_documents_df(spark, rows), labels(spark, label_rows)
    ).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert all(row.evidence for row in scored_rows)
    assert by_id[401].evidence[0].doc_id == 400
    assert by_id[401].score >= 0.3
    assert all(by_id[n].score < 0.3 for n in range(315, 320))


def test_flags_unseen_toxic_text_at_any_position_with_evidence(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n)) for n in range(400)
    ]
    rows += [
        (500, f"{generate_text('long', 50_000)} «GROBNIKS»"),
        *make_edge_case_rows(),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (5, 0),
        (301, None),
        (None, 1),
        (777, 1),
    ]
    scored_rows = score_toxicity(
        create_documents_df(spark, rows), labels(spark, label_rows)
    ).collect()
    assert to_multiset([row.doc_id] for row in scored_rows) == to_multiset(
        row[:1] for row in rows
    )
    toxic_rows = [row for row in scored_rows if row.score >= 0.3]
    assert {row.doc_id for row in toxic_rows} == {*range(0, 400, 5), 500}
    assert all(0 <= row.score <= 1 for row in scored_rows)
    for row in toxic_rows:
        assert [
            (neighbour.doc_id % 5, neighbour.toxic) for neighbour in row.evidence
        ] == 3 * [(0, 1)]
        assert row.doc_id not in [neighbour.doc_id for neighbour in row.evidence]


@pytest.mark.parametrize("known", [[], [(9003, 0)], [(9003, 1)]])
def test_scores_are_constant_with_too_few_labels(spark, known):
    scores = to_multiset(
        score_toxicity(
            create_documents_df(spark, make_edge_case_rows()), labels(spark, known)
        ).drop("doc_id")
    )
    assert list(scores.values()) == [len(make_edge_case_rows())]


def test_held_out_f1_on_sample_data(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    confusion = to_multiset(held_out_df.select("toxic", "predicted"))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.7
    )


def test_held_out_recall_per_language(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").where("toxic = 1")
    languages_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        toxicity_scores(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    recall = dict(
        held_out_df.join(languages_df, "doc_id")
        .groupBy("lang")
        .avg("predicted")
        .collect()
    )
    assert set(recall) == {"de", "en", "fr"}
    assert min(recall.values()) >= 0.5, recall
