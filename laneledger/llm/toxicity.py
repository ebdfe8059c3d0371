"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are compared by cosine similarity of TF-IDF vectors over the examples' full vocabulary. Plain
TF-IDF would mostly measure topic and language, since abuse is only a few words in hundreds. Terms
are therefore weighted by their association with the toxic label, always with a positive weight.
The weights are L2-normalized per text so that ordinary words cannot outweigh abusive ones, and
clearly discriminative terms get their full weight added on top. An extra text-length feature
distinguishes an isolated word in a long text from sustained abuse. Terms are word prefixes, a
simple form of stemming that matches different inflections of a word.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    make_valid_utf8,
    min_by,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from laneledger.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    find_runs,
    split_batches,
)
from laneledger.llm.block_max import (
    Block,
    BlockMaxIndex,
    Neighbours,
    SparseRows,
    find_top_terms,
    order_examples_for_blocks,
)
from laneledger.llm.exchange import Batches
from laneledger.llm.frames import let, map_ngrams, stored
from laneledger.llm.side_tables import SideTable
from laneledger.operators.joins import broadcast_if_small

_STEM_LENGTHS = (4, 5, 6, 7)
_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_UNICODE_PUNCTUATION = "¡¿«»‹›„“”‘’…–—、。"

# Scales the length feature. The L2 norm of n mostly distinct words is about sqrt(n).
_LENGTH_WEIGHT = 0.5

# Smoothing added to every term's G statistic so that no term gets zero weight.
_PRIOR_EVIDENCE = 2.0

_BLOCK_SIZE = 2048

_COUNTS_SCHEMA = (
    "term string, toxic long, clean long, toxic_in_trial long, clean_in_trial long"
)
_TOP_TERMS_SCHEMA = "key long, doc_id long, toxic int, heaviest int, weight float"
_BLOCKS_SCHEMA = "block long, data binary, size long"
_LOG_ODDS_SCHEMA = "key long, toxic int, log_odds double"
_SCORES_SCHEMA = "doc_id long, score double, evidence array<struct<doc_id:long,cosine:double,toxic:int>>"

# Fixed-point scale for term counts. Integer sums do not depend on aggregation order.
_PARTS = 1024


@dataclass(frozen=True)
class ToxicitySettings:
    """Configuration for the toxicity model.

    Attributes:
        most_examples: Maximum number of labelled texts to train on, sampled by hash. This bounds
            the size of the index, which is copied to every worker.
        half_evidence: The term-label G statistic at which a term gets half its maximum weight.
        least_ratio: Minimum ratio of a term's frequency in toxic texts to that in clean texts for
            it to be weighted above an ordinary term.
        neighbours: Number of nearest neighbours that vote.
        shown: Number of those neighbours returned as evidence, nearest first.
    """

    most_examples: int = 20_000
    half_evidence: float = 32.0
    least_ratio: float = 4.0
    neighbours: int = 15
    shown: int = 3


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and nearest examples as ``evidence``.

    A row is scored on its full text alone, and examples with identical text are excluded from its
    vote. A text has no neighbours only if it shares no term with any example (including null and
    empty texts), and it then falls back to the toxic rate of examples without words. Document
    frequencies are computed over all ``docs``. With no labels, every score is near 0. Ids may be
    null or duplicated, ties between neighbours are broken deterministically, empty input gives
    empty output, and other columns are ignored.

    Args:
        labels: ``doc_id`` and ``toxic``. Rows with a null are ignored. An id or text with
            conflicting labels is treated as toxic.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64(coalesce("text", lit(""))).alias("key"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    examples = stored(_examples(texts, labels, settings.most_examples))
    terms = SideTable.of(_compute_g_statistics(examples, settings).orderBy("term"))
    corpus_freqs, example_freqs = (
        _compute_document_frequencies(df, terms) for df in (texts, examples)
    )
    weighting = partial(_Vectorizer, terms, corpus_freqs, texts.count(), settings)

    def build_model(column: str) -> _KnnModel:
        return _build_index(
            examples, partial(weighting, column), example_freqs, settings.neighbours
        )

    calibration = _calibrate(
        build_model("evidence_without_aside"), examples.where("aside")
    )
    model = build_model("evidence")
    return texts.mapInArrow(
        partial(_scores, model, calibration, settings.shown), _SCORES_SCHEMA
    )


def _examples(texts: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample labelled texts and flag a quarter of them as the calibration holdout (``aside``).

    Near-duplicates would make every word of one toxic text look discriminative. Most of them share
    their minimum or maximum shingle hash, so the examples are deduplicated on each of those.
    """
    sampled = stored(
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .join(texts.select("doc_id", "key").distinct(), "doc_id")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy("key")
        .limit(max_examples)
    )
    hashes = let(split("text", r"\s+"), lambda words: map_ngrams(words, 5, xxhash64))
    examples = texts.join(broadcast_if_small(sampled), ["doc_id", "key"])
    for select_hash in (array_min, array_max):
        grouped = examples.groupBy(coalesce(select_hash(hashes), "key"))
        examples = grouped.agg(min_by(struct("*"), "key").alias("one")).select("one.*")
    return examples.withColumn("aside", pmod("key", lit(4)) == 0)


def _compute_g_statistics(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Compute each term's G statistic, with and without the holdout examples.

    Term counts are compared with the total over all terms rather than the number of texts.
    Otherwise, ordinary words would look discriminative whenever the toxic texts are longer.
    """
    partial_counts = examples.mapInArrow(_count_terms_by_label, _COUNTS_SCHEMA)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in partial_counts.columns[1:]
    ]
    counts = stored(partial_counts.groupBy("term").agg(*sums))
    totals = {
        name: total / _PARTS
        for name, total in counts.agg(*sums).first().asDict().items()
    }

    def g_statistic(
        toxic: Column, clean: Column, n_toxic: float, n_clean: float
    ) -> Column:
        def log_likelihood(*counts: Column) -> Column:
            total = sum(counts)
            return sum(when(n > 0, n * log(n / total)).otherwise(0) for n in counts)

        alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
            n_toxic - toxic, n_clean - clean
        )
        meets_ratio = toxic * n_clean >= settings.least_ratio * clean * n_toxic
        return when(
            meets_ratio,
            2 * (alt_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean))),
        ).otherwise(0)

    g_all, g_train = (
        g_statistic(
            col(toxic) / _PARTS, col(clean) / _PARTS, totals[toxic], totals[clean]
        )
        for toxic, clean in (("toxic", "clean"), ("toxic_in_trial", "clean_in_trial"))
    )
    return counts.select(
        "term", g_all.alias("evidence"), g_train.alias("evidence_without_aside")
    )


def _serialize(value: object) -> tuple[bytes, int]:
    data = pickle.dumps(value, protocol=5)
    return pa.compress(data, "zstd", asbytes=True), len(data)


def _deserialize(data: bytes, size: int) -> Any:
    return pickle.loads(pa.decompress(data, size, "zstd", asbytes=True))


def _compute_document_frequencies(texts: DataFrame, terms: SideTable) -> SideTable:
    """Return the document frequency ``n`` for each vocabulary index ``term``."""
    counts = texts.select("text").mapInArrow(
        partial(_count_documents_per_term, terms), "term int, n long"
    )
    return SideTable.of(counts.groupBy("term").agg(F.sum("n").alias("n")))


def _to_frequency_array(doc_freqs: SideTable, n_terms: int) -> np.ndarray:
    counts = doc_freqs.read("term", "n")
    return np.bincount(counts["term"].to_numpy(), counts["n"].to_numpy(), n_terms)


class _Vocabulary:
    """Maps terms to indices. Short terms are hashed once per task rather than once per batch."""

    def __init__(self, terms: pa.Array) -> None:
        short, codes, long = _encode_short_terms(terms)
        self.size = len(terms)
        self._short = np.append(short, -1)
        self._long = np.append(long, -1)
        self._codes = pd.Index(codes)
        self._long_terms = terms.take(long)

    def find(self, stems: pa.Array) -> np.ndarray:
        """Return each stem's vocabulary index, or -1 if it is null or out of vocabulary."""
        (short, codes, long), indices = _encode_short_terms(stems), np.full(
            len(stems), -1, np.int32
        )
        indices[short] = self._short[self._codes.get_indexer(codes)]
        long_matches = pc.index_in(stems.take(long), self._long_terms)
        indices[long] = self._long[long_matches.fill_null(-1).to_numpy()]
        return indices


def _encode_short_terms(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices of 1- to 7-byte terms, their unique codes, and indices of longer terms."""
    data, offsets = to_byte_buffers(terms.fill_null(""))
    lengths = np.diff(offsets).astype(np.uint64)
    short = np.flatnonzero((lengths > 0) & (lengths < 8))
    long = np.flatnonzero(lengths >= 8)
    uint64_view = np.ndarray(len(data), ">u8", data.tobytes() + bytes(8), strides=1)
    codes = (
        uint64_view[offsets[short]] >> (64 - 8 * lengths[short]) | lengths[short] << 56
    )
    return short, mix64(codes), long


class _Vectorizer:
    """Converts texts to L2-normalized vectors. Every vocabulary term has a positive weight."""

    def __init__(
        self,
        terms: SideTable,
        doc_freqs: SideTable,
        n_texts: int,
        settings: ToxicitySettings,
        column: str,
    ) -> None:
        term_stats = terms.read("term", column)
        self.n_terms = len(term_stats)
        self._vocabulary = _Vocabulary(term_stats["term"].combine_chunks())
        self._idf = (
            np.log((1 + n_texts) / (1 + _to_frequency_array(doc_freqs, self.n_terms)))
            + 1
        )
        g_stats = term_stats[column].to_numpy() + _PRIOR_EVIDENCE
        self._weights = g_stats / (g_stats + settings.half_evidence)
        # G is twice a log-likelihood ratio, so this is the probability a term is discriminative.
        self._certainties = _logistic((g_stats - settings.half_evidence) / 2)

    def weigh(self, texts: pa.Table) -> SparseRows:
        """Vectorize each ``text``. The length feature is indexed after the last vocabulary term."""
        # Extend these buffers in place to avoid holding two copies of all entries in memory.
        all_rows = bytearray()
        all_terms = bytearray()
        all_weights = bytearray()
        row_offset = 0
        for batch in split_batches(texts.to_batches(), "text", 2**22):
            rows, terms, counts, n_words = _count_terms(self._vocabulary, batch["text"])
            tfidf = counts * self._idf[terms]
            certainties = self._certainties[terms]
            normalized = _l2_normalize(rows, tfidf * self._weights[terms])
            starts, _ = find_runs(rows)
            length_feature = _LENGTH_WEIGHT * np.sqrt(n_words[rows[starts]])
            length_feature *= np.maximum.reduceat(certainties, starts)
            weights = np.insert(
                normalized + tfidf * certainties, starts, length_feature
            )
            rows = np.insert(rows, starts, rows[starts])
            all_rows += (row_offset + rows).astype("i4").tobytes()
            all_terms += np.insert(terms, starts, len(self._idf)).tobytes()
            all_weights += _l2_normalize(rows, weights).astype("f4").tobytes()
            row_offset += len(batch)
        columns = map(
            np.frombuffer, (all_rows, all_terms, all_weights), ("i4", "i4", "f4")
        )
        return SparseRows(len(texts), *columns)


def _l2_normalize(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


class _KnnModel(NamedTuple):
    """Model state for k-NN scoring. Terms and index blocks are only loaded inside tasks."""

    weighting: Callable[[], _Vectorizer]
    examples: pa.Table
    indexed: np.ndarray
    blocks: SideTable
    neighbours: int


class _KnnScorer:
    """Scores texts against the example index, which is deserialized once per task."""

    def __init__(self, model: _KnnModel) -> None:
        self.ids, self.labels, keys = (
            model.examples[name].to_numpy() for name in ("doc_id", "toxic", "key")
        )
        self._weighting = model.weighting()
        self._k = model.neighbours
        block_data = {
            row["block"]: _deserialize(row["data"], row["size"])
            for row in model.blocks.rows()
        }
        blocks = (Block(*block_data[block_id]) for block_id in range(len(block_data)))
        self._index = BlockMaxIndex.of_blocks(blocks, model.indexed, keys, _BLOCK_SIZE)
        self._base_rate, self._rate_without_terms = (
            (labels.sum() + 0.02) / (len(labels) + 1)
            for labels in (self.labels, np.delete(self.labels, model.indexed))
        )

    def poll(self, texts: pa.Table) -> tuple[np.ndarray, Neighbours]:
        """Return the log odds of a similarity-weighted vote, and the nearest neighbours.

        The base rate is included as a prior with weight 1.
        """
        nearest = self._index.search(
            self._weighting.weigh(texts), texts["key"].to_numpy(), self._k
        )
        weights = nearest.cosines**2 / (1.1 - nearest.cosines)
        toxic_votes = (weights * np.append(self.labels, 0)[nearest.examples]).sum(
            axis=1
        )
        base_rates = np.where(
            weights.any(axis=1), self._base_rate, self._rate_without_terms
        )
        probs = (toxic_votes + base_rates) / (weights.sum(axis=1) + 1)
        return np.log(probs / (1 - probs)), nearest


def _build_index(
    examples: DataFrame,
    weighting: Callable[[], _Vectorizer],
    doc_freqs: SideTable,
    n_neighbours: int,
) -> _KnnModel:
    """Build the index block by block on executors so that no process holds all example vectors."""
    spark = examples.sparkSession
    metadata = (
        examples.mapInArrow(partial(_extract_top_terms, weighting), _TOP_TERMS_SCHEMA)
        .toArrow()
        .sort_by("key")
    )
    keys, top_terms, weights = (
        metadata[name].to_numpy() for name in ("key", "heaviest", "weight")
    )
    indexed = order_examples_for_blocks(keys, top_terms, weights)
    n_indexed = len(indexed)
    n_examples = len(metadata)
    positions = np.arange(len(indexed))
    assignments = pa.table(
        {"key": keys[indexed], "place": positions, "block": positions // _BLOCK_SIZE}
    )

    def build_block(group: pa.Table) -> pa.Table:
        vectorizer = weighting()
        relative_freqs = (
            np.append(_to_frequency_array(doc_freqs, vectorizer.n_terms), n_indexed)
            / n_examples
        )
        vectors = vectorizer.weigh(group.sort_by("place"))
        data, size = _serialize(tuple(Block.of(vectors, relative_freqs, _BLOCK_SIZE)))
        return pa.table({"block": group["block"][:1], "data": [data], "size": [size]})

    blocks = SideTable([])
    if n_indexed:
        assigned = examples.join(broadcast(spark.createDataFrame(assignments)), "key")
        blocks = SideTable.of(
            assigned.groupBy("block").applyInArrow(build_block, _BLOCKS_SCHEMA)
        )
    return _KnnModel(weighting, metadata, indexed, blocks, n_neighbours)


def _extract_top_terms(
    weighting: Callable[[], _Vectorizer], batches: Batches
) -> Batches:
    vectorize = weighting().weigh
    for batch in split_batches(batches, "text", 2**22):
        top_terms, weights = find_top_terms(vectorize(pa.table(batch)))
        columns = {name: batch[name] for name in ("key", "doc_id", "toxic")}
        yield pa.record_batch({**columns, "heaviest": top_terms, "weight": weights})


def _calibrate(model: _KnnModel, holdout: DataFrame) -> np.ndarray:
    predictions = (
        holdout.mapInArrow(partial(_predict_log_odds, model), _LOG_ODDS_SCHEMA)
        .toArrow()
        .sort_by("key")
    )
    return _fit_calibration(
        predictions["log_odds"].to_numpy(), predictions["toxic"].to_numpy()
    )


def _predict_log_odds(model: _KnnModel, batches: Batches) -> Batches:
    scorer = _KnnScorer(model)
    for batch in split_batches(batches, "text", 2**22):
        log_odds, _ = scorer.poll(pa.table(batch))
        yield pa.record_batch(
            {"key": batch["key"], "toxic": batch["toxic"], "log_odds": log_odds}
        )


def _fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, regularized towards 1 and 0 for small samples."""
    features = np.stack((log_odds, np.ones(len(log_odds))), axis=1)
    prior = np.array([1.0, 0.0])
    # Using this bound on the Hessian ensures steps never overshoot (Böhning and Lindsay, 1988).
    inv_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    coef = prior
    for _ in range(500):
        coef = coef - inv_hessian @ (
            features.T @ (_logistic(features @ coef) - labels) + coef - prior
        )
    return coef if coef[0] > 0 else prior


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_stems(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield each word's row and dictionary index, and the dictionary's stems, per stem length."""
    data, offsets = to_byte_buffers(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words = pc.ascii_split_whitespace(
        from_byte_buffers(cleaned, offsets).view(pa.large_string())
    )
    encoded = words.values.dictionary_encode()
    rows = words.value_parent_indices().to_numpy()
    word_ids = encoded.indices.to_numpy()
    distinct = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary), _UNICODE_PUNCTUATION
    ).cast(pa.string())
    for length in _STEM_LENGTHS:
        min_length = 1 if length == _STEM_LENGTHS[0] else length
        is_long_enough = pc.greater_equal(pc.utf8_length(distinct), min_length)
        stems = pc.if_else(
            is_long_enough, pc.utf8_slice_codeunits(distinct, 0, length), None
        )
        yield rows, word_ids, stems


def _count_row_term_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts. Terms of -1 are dropped."""
    pairs = np.sort(rows[terms >= 0].astype(np.int64) << 32 | terms[terms >= 0])
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts].astype(np.int32), counts.astype(np.int32)


def _count_terms_by_label(batches: Batches) -> Batches:
    """Sum sublinear term frequencies (1 + ln n) by label.

    Counting repetitions lets a term be learnt from a few texts that use it heavily.
    """
    for batch in split_batches(batches, "text", 2**22):
        is_toxic = batch["toxic"].to_numpy() > 0
        is_holdout = batch["aside"].to_numpy(zero_copy_only=False)
        masks = {"toxic": is_toxic, "clean": ~is_toxic}
        masks |= {
            f"{name}_in_trial": mask & ~is_holdout for name, mask in masks.items()
        }
        for rows, word_ids, stems in _extract_stems(batch["text"]):
            encoded = stems.dictionary_encode()
            rows, terms, counts = _count_row_term_pairs(
                rows, encoded.indices.fill_null(-1).to_numpy()[word_ids]
            )
            scaled_tf = np.rint(_PARTS * (1 + np.log(counts)))
            counts_by_label = {
                name: np.bincount(
                    terms, scaled_tf * mask[rows], len(encoded.dictionary)
                ).astype("i8")
                for name, mask in masks.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **counts_by_label})


def _count_terms(vocabulary: _Vocabulary, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return in-vocabulary (row, term) pairs, their counts, and each row's word count."""
    (rows, *_), (word_ids, *_), stems = zip(*_extract_stems(texts), strict=True)
    term_ids = vocabulary.find(pa.concat_arrays(stems))
    terms = term_ids.reshape(len(stems), -1).take(word_ids, axis=1).ravel()
    return *_count_row_term_pairs(np.tile(rows, len(stems)), terms), np.bincount(
        rows, minlength=len(texts)
    )


def _count_documents_per_term(known: SideTable, batches: Batches) -> Batches:
    vocabulary = _Vocabulary(known.read("term")["term"].combine_chunks())
    doc_freqs = np.zeros(vocabulary.size, np.int64)
    for batch in split_batches(batches, "text", 2**22):
        doc_freqs += np.bincount(
            _count_terms(vocabulary, batch["text"])[1], minlength=len(doc_freqs)
        )
    terms = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"term": terms.astype(np.int32), "n": doc_freqs[terms]})


def _scores(
    model: _KnnModel, calibration: np.ndarray, shown: int, batches: Batches
) -> Batches:
    scorer = _KnnScorer(model)
    slope, intercept = calibration
    for batch in split_batches(batches, "text", 2**22):
        log_odds, nearest = scorer.poll(pa.table(batch))
        is_match = nearest.cosines[:, :shown] > 0
        examples = nearest.examples[:, :shown][is_match]
        cosines = nearest.cosines[:, :shown][is_match]
        evidence = pa.StructArray.from_arrays(
            [scorer.ids[examples], cosines, scorer.labels[examples]],
            ["doc_id", "cosine", "toxic"],
        )
        offsets = lengths_to_offsets(is_match.sum(axis=1)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": _logistic(slope * log_odds + intercept),
                "evidence": pa.ListArray.from_arrays(offsets, evidence),
            }
        )
