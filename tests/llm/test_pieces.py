"""Test segmentation sampling against exhaustive enumeration and SentencePiece."""

import os
from collections import Counter
from itertools import chain
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from laneledger.llm.lattice import Lattice, sample_without_replacement
from laneledger.llm.pieces import decode_pieces, sample_segmentations
from laneledger.llm.vocabulary import Vocabulary
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def all_segmentations(tokenizer, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := tokenizer.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest) for rest in all_segmentations(tokenizer, text[end:])
            )


def segmentation_probabilities(tokenizer, vocabulary, text, sharpness):
    paths = list(all_segmentations(tokenizer, tokenizer.normalize(text)))
    weights = np.exp(
        [sharpness * vocabulary.log_probs[list(path)].sum() for path in paths]
    )
    return dict(zip(paths, weights / weights.sum(), strict=True))


def draw(vocabulary, text, num_trials, k, sharpness):
    lattice = Lattice(
        pa.array(num_trials * [vocabulary.normalize(text)]), vocabulary, sharpness
    )
    return sample_without_replacement(lattice, np.arange(num_trials), k)


@pytest.mark.parametrize("sharpness", [0.0, 0.5, 4.0])
def test_returns_each_segmentation_once_when_k_exceeds_total(
    library, vocabulary, sharpness
):
    expected = segmentation_probabilities(library, vocabulary, "the  1 cat", sharpness)
    (samples,) = draw(vocabulary, "the  1 cat", 1, len(expected) + 5, sharpness)
    assert len(samples) == len(expected)
    assert {
        tuple(sample.ids): exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)
    assert {sample.log_inclusion for sample in samples} == {0.0}


def test_distribution_matches_sampling_without_replacement(library, vocabulary):
    expected = segmentation_probabilities(library, vocabulary, "to be a", 0.1)
    num_trials = 8000
    trials = draw(vocabulary, "to be a", num_trials, 3, 0.1)
    first_probs = np.array(list(expected.values()))
    pair_probs = np.outer(first_probs / (1 - first_probs), first_probs) * (
        1 - np.eye(len(first_probs))
    )
    pair_weights = pair_probs / (1 - first_probs - first_probs[:, None])
    third_probs = first_probs * (
        pair_weights.sum() - pair_weights.sum(axis=0) - pair_weights.sum(axis=1)
    )
    for rank, probs in enumerate([first_probs, pair_probs.sum(axis=0), third_probs]):
        observed = Counter(tuple(samples[rank].ids) for samples in trials)
        residuals = np.array([observed[path] for path in expected]) - num_trials * probs
        assert (residuals**2 / (num_trials * probs)).sum() < 2 * len(expected)
    mass_estimates = [
        sum(exp(sample.log_prob - sample.log_inclusion) for sample in samples)
        for samples in trials
    ]
    assert np.mean(mass_estimates) == pytest.approx(1, abs=0.02)


def test_inclusion_probability_is_one_when_k_equals_total(library, vocabulary):
    k = len(segmentation_probabilities(library, vocabulary, "at 1", 0.5))
    trials = draw(vocabulary, "at 1", 50, k, 0.5)
    assert {sample.log_inclusion for samples in trials for sample in samples} == {0.0}


def test_samples_are_independent_of_other_texts_in_lattice(vocabulary):
    letters = np.random.default_rng(0).choice(list("aeinrst "), 200_000)
    texts = pa.array(
        map(
            vocabulary.normalize,
            ["".join(letters), "", generate_text(1), "", generate_text(2)],
        )
    )
    seeds = np.arange(3)
    batch_samples = sample_without_replacement(
        Lattice(texts, vocabulary, 0.5), seeds, 3, first=1
    )
    subset_samples = sample_without_replacement(
        Lattice(texts[1:4], vocabulary, 0.5), seeds, 3
    )
    for actual, expected in zip(
        chain(*batch_samples), chain(*subset_samples), strict=True
    ):
        assert actual.ids.tolist() == expected.ids.tolist()
        assert actual[1:] == pytest.approx(expected[1:])


def test_samples_are_distinct_deterministic_and_round_trip(spark, library, vocabulary):
    rows = [
        (n, generate_text(0, 30, lang))
        for n, lang in enumerate(["aa", "aa", "bb", "cc"])
    ]
    rows += [(4, "  <s> </s> <0x41> 𝔘\t"), (5, "a" * 3000), *make_edge_case_rows()]
    samples_df = sample_segmentations(create_documents_df(spark, rows), vocabulary)
    decoded_rows = samples_df.withColumn(
        "text", decode_pieces(col("ids"), vocabulary)
    ).collect()
    assert all(
        row.round_trips and library.decode(row.ids) == row.text for row in decoded_rows
    )
    first_samples = [
        (row.doc_id, row.text) for row in decoded_rows if row.sample_no == 0
    ]
    assert to_multiset(first_samples) == to_multiset(
        (row[0], row[1] or "") for row in rows
    )
    assert len({tuple(row.ids) for row in decoded_rows if row.doc_id in (0, 1)}) == 6
    assert [row.ids for row in decoded_rows if row.doc_id == 9000] == [[]]
    assert to_multiset(
        sample_segmentations(create_documents_df(spark, rows, files=1), vocabulary)
    ) == to_multiset(samples_df)


def test_invalid_piece_ids_decode_to_null(spark, library, vocabulary):
    id_lists = [
        library.encode("Grüße", add_bos=True),
        None,
        [5, None],
        [-1],
        [32_000],
        [],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded_rows = ids_df.select(decode_pieces(col("ids"), vocabulary)).collect()
    assert [text for (text,) in decoded_rows] == ["Grüße", None, None, None, None, ""]
