"""Exact nearest neighbours of sparse unit vectors, with a block-max inverted index.

Each term's postings are split into blocks of consecutive examples, and each block's maximum weight
is stored (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). These
give an upper bound on a query's cosine similarity with any example in a block. The block with the
highest bound is scored first, and the others only if their bound reaches the current k-th best
cosine. Each step is vectorized over a batch of queries.

Terms that are common within a block are stored in a dense matrix, because multiplying it is faster
than traversing their postings. The product is computed in single precision, then recomputed exactly
for the top-k candidates. Consecutive terms with identical postings in a block, such as the stems of
one word, are stored and scored as a single term.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from laneledger.llm.arrays import (
    from_byte_buffers,
    split_by_weight,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    run_start_mask,
)

_ENTRIES_PER_BATCH = 2**19
_POSTINGS_PER_BATCH = 2**15
_EPSILON = 1e-12

# A term goes in a block's dense matrix if more than this fraction of query-example pairs share it.
_COMMON_TERM_FRACTION = 1 / 200
_PAIRS_PER_BATCH = 32

# Dot products of multiples of this step are exact, so they do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-24

# A posting is a float32 weight widened to float64, with the example's slot in the unused low bits.
_SLOT_MASK = 2**29 - 1


class SparseRows(NamedTuple):
    """The non-zero entries of ``count`` vectors in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return each vector's start offset, followed by the end offset of the last vector."""
        return self.rows.searchsorted(np.arange(self.count + 1, dtype=self.rows.dtype))

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the vectors at ``indices``, with rows renumbered from zero."""
        offsets = self.offsets()
        rows = np.arange(len(indices)).repeat(offsets[indices + 1] - offsets[indices])
        terms, weights = (
            _concat_packed_lists(_pack_lists(values, offsets), indices, values.dtype)
            for values in (self.terms, self.weights)
        )
        return SparseRows(
            len(indices), rows, terms, weights.astype(np.float64, copy=False)
        )


class Neighbours(NamedTuple):
    """Each query's nearest examples and their cosines, best first. Padding has cosine 0."""

    examples: np.ndarray
    cosines: np.ndarray
    blocks_scored: int


class BlockMaxIndex:
    """An index of examples with positive weights. Ties are broken deterministically."""

    def __init__(
        self, examples: SparseRows, keys: np.ndarray, n_terms: int, block_size: int = 32
    ) -> None:
        """Build the index. ``keys`` identifies each example, so a query can exclude itself."""
        example_order = order_examples_for_blocks(keys, *find_top_terms(examples))
        doc_freqs = np.bincount(examples.terms, minlength=n_terms) / max(
            examples.count, 1
        )
        block_rows = np.split(
            example_order, range(block_size, len(example_order), block_size)
        )
        blocks = (
            Block.of(examples.take(indices), doc_freqs, block_size)
            for indices in block_rows
        )
        self._assemble(blocks, example_order, keys, block_size)

    @classmethod
    def of_blocks(
        cls,
        blocks: Iterable[Block],
        example_order: np.ndarray,
        keys: np.ndarray,
        block_size: int,
    ) -> BlockMaxIndex:
        """Assemble prebuilt blocks, with ``example_order`` from ``order_examples_for_blocks``."""
        index = cls.__new__(cls)
        index._assemble(blocks, example_order, keys, block_size)
        return index

    def _assemble(
        self,
        blocks: Iterable[Block],
        example_order: np.ndarray,
        keys: np.ndarray,
        block_size: int,
    ) -> None:
        self._blocks, self._block_size = list(blocks), block_size
        self._examples, self._keys = np.zeros(
            (2, len(self._blocks) * block_size + 1), np.int64
        )
        self._examples[: len(example_order)], self._keys[: len(example_order)] = (
            example_order,
            keys[example_order],
        )

    def search(self, queries: SparseRows, keys: np.ndarray, k: int) -> Neighbours:
        """Return the ``k`` nearest examples for each query, excluding those with the same key."""
        positions = np.zeros((queries.count, k), np.int64)
        cosines = np.zeros((queries.count, k))
        if not self._blocks:
            return Neighbours(positions, cosines, 0)
        lengths = np.diff(queries.offsets())
        blocks_scored = 0
        for start, end in split_by_weight(
            lengths + self._block_size // 8, _ENTRIES_PER_BATCH
        ):
            bounds = self._bounds(queries.take(np.arange(start, end)))
            is_highest = np.arange(len(bounds))[:, None] == bounds.argmax(axis=0)
            for block, bound in (
                *enumerate(bounds * is_highest),
                *enumerate(bounds * ~is_highest),
            ):
                needs_scoring = (bound > 0) & (
                    bound + _EPSILON >= cosines[start:end, -1]
                )
                active = start + np.flatnonzero(needs_scoring)
                if not len(active):
                    continue
                blocks_scored += len(active)
                offset = block * self._block_size
                is_self_match = (
                    self._keys[offset : offset + self._block_size] == keys[active, None]
                )
                rows, slots, scores = self._blocks[block].contenders(
                    queries.take(active), is_self_match, cosines[active]
                )
                top_k = _merge_top_k(
                    positions[active], cosines[active], rows, offset + slots, scores
                )
                positions[active], cosines[active] = top_k
        return Neighbours(self._examples[positions], cosines, blocks_scored)

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the cosine similarity for each block and query."""
        bounds, (starts, _) = np.zeros((len(self._blocks), queries.count)), find_runs(
            queries.rows
        )
        for bound, block in zip(bounds, self._blocks, strict=True):
            term_bounds = queries.weights * block.maxima.take(queries.terms)
            bound[queries.rows[starts]] = np.add.reduceat(term_bounds, starts)
        return bounds


def find_top_terms(examples: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's highest-weighted term (-1 if it has none) and that term's weight."""
    top_terms = np.full(examples.count, -1, examples.terms.dtype)
    top_weights = np.zeros(examples.count, examples.weights.dtype)
    np.maximum.at(top_weights, examples.rows, examples.weights)
    is_top_term = examples.weights == top_weights[examples.rows]
    np.maximum.at(top_terms, examples.rows[is_top_term], examples.terms[is_top_term])
    return top_terms, top_weights


def order_examples_for_blocks(
    keys: np.ndarray, top_terms: np.ndarray, top_weights: np.ndarray
) -> np.ndarray:
    """Return the indices of the non-empty examples, in the order they are assigned to blocks."""
    # Examples with the same top term share blocks, which keeps the bounds tight.
    return np.lexsort((keys, top_weights, top_terms))[np.count_nonzero(top_terms < 0) :]


class Block(NamedTuple):
    """A block of examples, with a dense matrix for common terms and postings for rare terms."""

    maxima: np.ndarray
    ranks: np.ndarray
    matrix: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, examples: SparseRows, doc_freqs: np.ndarray, block_size: int) -> Block:
        """Build a block. ``doc_freqs`` is the fraction of all indexed examples with each term."""
        order = np.sort(
            examples.terms.astype(np.int64) << 32 | np.arange(len(examples.terms))
        )
        order &= 2**32 - 1
        slots, terms, weights = (column.take(order) for column in examples[1:])
        maxima = np.zeros(len(doc_freqs), np.float32)
        np.maximum.at(
            maxima, terms, np.nextafter(weights.astype(np.float32), np.float32(np.inf))
        )
        starts, counts = find_runs(terms)
        terms = terms[starts]
        is_common = doc_freqs[terms] * counts / block_size > _COMMON_TERM_FRACTION
        is_new = _differs_from_previous(
            counts, slots, weights, is_common.repeat(counts)
        )
        common = is_new & is_common
        rare = is_new & ~is_common
        n_common = np.count_nonzero(common)
        # Common terms rank first. The last rank is a sentinel for terms absent from the block.
        ranks = np.full(len(doc_freqs), np.count_nonzero(is_new), np.int32)
        ranks[terms] = (
            np.where(is_common, common.cumsum(), n_common + rare.cumsum()) - 1
        )
        matrix = np.zeros((block_size, n_common), np.float32)
        mask = common.repeat(counts)
        matrix[slots[mask], np.arange(n_common).repeat(counts[common])] = _quantize(
            weights[mask]
        )
        mask = rare.repeat(counts)
        postings = (
            weights[mask].astype(np.float32).astype(np.float64).view(np.int64)
            | slots[mask]
        )
        return cls(maxima, ranks, matrix, lengths_to_offsets(counts[rare]), postings)

    def contenders(
        self, queries: SparseRows, is_self_match: np.ndarray, top_cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, slot and cosine of every candidate for a query's top k.

        Args:
            is_self_match: For each query and slot, whether to exclude that example.
            top_cosines: Each query's current top-k cosines.
        """
        (block_size, n_common), k = self.matrix.shape, top_cosines.shape[1]
        ranks = self.ranks.take(queries.terms)
        common = np.flatnonzero(ranks < n_common)
        flat_indices = queries.rows.take(common) * n_common + ranks.take(common)
        dense = np.zeros((queries.count, n_common))
        np.add.at(dense.ravel(), flat_indices, _quantize(queries.weights.take(common)))
        rare = np.flatnonzero(
            (ranks >= n_common) & (ranks < n_common + len(self.offsets) - 1)
        )
        entries = (
            queries.rows.take(rare),
            ranks.take(rare) - n_common,
            queries.weights.take(rare),
        )
        rare_scores = self._walk(
            _sum_duplicate_terms(SparseRows(queries.count, *entries))
        )
        approx_scores = dense.astype(np.float32) @ self.matrix.T
        approx_scores += rare_scores.astype(np.float32)
        approx_scores[is_self_match] = 0

        kth_best = top_cosines[:, -1].astype(np.float32)
        improved = np.flatnonzero(approx_scores.max(axis=1) > kth_best)
        merged = np.hstack(
            (approx_scores[improved], top_cosines[improved]), dtype=np.float32
        )
        merged.partition(-k)
        kth_best[improved] = merged[:, -k]
        # No summand is negative, so each rounding's relative error is at most _QUANTIZATION_STEP.
        slack = max(1 - 4 * (n_common + 5) * _QUANTIZATION_STEP, 0)
        cutoff = np.maximum(kth_best * slack, np.finfo(np.float32).smallest_subnormal)
        rows, slots = np.divmod(
            np.flatnonzero(approx_scores >= cutoff[:, None]), block_size
        )
        cosines = rare_scores[rows, slots]
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            cosines[batch] += np.vecdot(dense[rows[batch]], self.matrix[slots[batch]])
        return rows, slots, cosines

    def _walk(self, queries: SparseRows) -> np.ndarray:
        """Compute dot products with every example. Query terms must be posting list indices."""
        block_size = len(self.matrix)
        posting_lists = _pack_lists(self.postings, self.offsets)
        scores = np.empty((queries.count, block_size))
        query_offsets = queries.offsets()
        terms = pa.array(queries.terms)
        counts = np.diff(self.offsets).take(queries.terms)
        posting_offsets = lengths_to_offsets(counts)[query_offsets]
        for start_row, end_row in split_by_weight(
            np.diff(posting_offsets), _POSTINGS_PER_BATCH
        ):
            batch = slice(query_offsets[start_row], query_offsets[end_row])
            postings = _concat_packed_lists(
                posting_lists, terms[batch], self.postings.dtype
            )
            slots = postings & _SLOT_MASK
            products = (postings ^ slots).view(np.float64)
            products *= queries.weights[batch].repeat(counts[batch])
            spans = pairwise(
                (
                    posting_offsets[start_row : end_row + 1]
                    - posting_offsets[start_row]
                ).tolist()
            )
            for row, (start, stop) in enumerate(spans, start_row):
                scores[row] = np.bincount(
                    slots[start:stop], products[start:stop], block_size
                )
        return scores


def _differs_from_previous(lengths: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Flag each list that differs from the previous one, given flattened lists of ``lengths``."""
    differs = np.diff(lengths, prepend=0) != 0
    same_length = np.flatnonzero(~differs)
    entries = concat_ranges(
        lengths_to_offsets(lengths)[same_length], lengths[same_length]
    )
    list_ids = same_length.repeat(lengths[same_length])
    previous_entries = entries - lengths[list_ids]
    for column in columns:
        differs[list_ids[column.take(entries) != column.take(previous_entries)]] = True
    return differs


def _sum_duplicate_terms(vectors: SparseRows) -> SparseRows:
    """Sum the weights of consecutive entries with the same term within each vector."""
    is_run_start = run_start_mask(vectors.rows, vectors.terms)
    starts = np.flatnonzero(is_run_start)
    weights = np.zeros(len(starts) + 1)
    np.add.at(weights, is_run_start.cumsum(), vectors.weights)
    rows = vectors.rows.take(starts)
    terms = vectors.terms.take(starts)
    return SparseRows(vectors.count, rows, terms, weights[1:])


def _pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into a byte string, so it is copied in bulk instead of element by element."""
    return from_byte_buffers(np.ascontiguousarray(values), offsets * values.itemsize)


def _concat_packed_lists(
    lists: pa.Array, indices: pa.Array | np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Concatenate the lists at ``indices`` from the output of ``_pack_lists``."""
    selected = lists.take(indices)
    count = selected.total_values_length // dtype.itemsize
    return np.frombuffer(selected.buffers()[2] or b"", dtype, count)


def _quantize(weights: np.ndarray) -> np.ndarray:
    return np.floor(weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _merge_top_k(
    positions: np.ndarray,
    cosines: np.ndarray,
    rows: np.ndarray,
    new_positions: np.ndarray,
    new_cosines: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's candidates into each query's top k, breaking ties by lowest position."""
    n_queries, k = cosines.shape
    query_ids = np.append(np.arange(n_queries).repeat(k), rows)
    positions = np.append(positions, new_positions)
    cosines = np.append(cosines, new_cosines)
    order = np.lexsort((positions, -cosines, query_ids))
    top_k = order[lengths_to_offsets(np.bincount(query_ids))[:-1, None] + np.arange(k)]
    return positions[top_k], cosines[top_k]
