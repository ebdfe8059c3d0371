"""Sample text segmentations without replacement using Gumbel-perturbed A* search.

Adding independent Gumbel noise to each segmentation's log probability and taking the top k gives
a sample without replacement. The noise can be sampled top-down (Maddison, Tarlow and Minka,
"A* Sampling", 2014; Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them", 2019):
a node's priority is the maximum perturbed score in its subtree. Its children's priorities are
Gumbel variables located at their exact log mass, conditioned on their maximum equalling the
parent's priority.

One child always inherits the highest priority in the queue, so the search descends directly to a
leaf, taking each edge with its unperturbed probability. These descents are vectorized over all
words in a batch. The siblings skipped by a descent share one queue entry, which is expanded lazily
when it is popped.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from math import exp, expm1, inf, log, log1p
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from laneledger.llm.arrays import (
    GOLDEN_GAMMA,
    from_byte_buffers,
    to_byte_buffers,
    split_by_weight,
    mix64,
    concat_ranges,
)
from laneledger.llm.vocabulary import SEPARATOR, Vocabulary

# Build nodes in blocks that fit in the CPU cache.
_NODES_PER_BATCH = 2**16


class Sample(NamedTuple):
    """A segmentation with its log probability and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Branch(NamedTuple):
    """All segmentations with the prefix ``ids``, which ends at byte offset ``position``."""

    ids: np.ndarray
    position: int
    log_mass: float


class _PathSegment(NamedTuple):
    """All segmentations that match ``ids`` up to ``first`` but diverge before ``last``.

    ``position`` is the byte offset at ``first``. ``log_mass`` and ``log_mass_at_last`` are the log
    probabilities of the prefixes ending at ``first`` and ``last``.
    """

    ids: np.ndarray
    first: int
    last: int
    position: int
    log_mass: float
    log_mass_at_last: float


class Lattice:
    """Segmentation lattice for a batch of normalized texts.

    Texts are split into words wherever no piece can span two adjacent bytes. Words are segmented
    independently, so nodes are built only for distinct words.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: Vocabulary, sharpness: float
    ) -> None:
        self._scores = vocabulary.log_probs * sharpness
        self._lengths = vocabulary.lengths
        self._shorter = vocabulary.shorter
        data, self.offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary[1:-1] = (~vocabulary.joins).take(byte_pairs)
        is_boundary[self.offsets] = True
        self._borders = np.flatnonzero(is_boundary)

        words = from_byte_buffers(data, self._borders).dictionary_encode()
        word_bytes, word_offsets = to_byte_buffers(words.dictionary)
        nodes = np.insert(word_bytes, word_offsets[1:], SEPARATOR)
        word_offsets += np.arange(len(word_offsets))
        self._shifts = word_offsets[words.indices.to_numpy()] - self._borders[:-1]
        self._is_inner = nodes != SEPARATOR
        self._longest = np.zeros(len(nodes), np.int64)
        self._to_go, self._chance_of_longest = np.zeros((2, len(nodes)))
        for start, end in split_by_weight(np.diff(word_offsets), _NODES_PER_BATCH):
            block = slice(word_offsets[start], word_offsets[end])
            self._longest[block] = vocabulary.longest_pieces(nodes[block])
            self._sum_backwards(word_offsets[start + 1 : end + 1] - 1)
            inner = np.flatnonzero(self._is_inner[block]) + block.start
            self._chance_of_longest[inner] = np.exp(
                self._log_chance(inner, self._longest[inner])
            )

    def forks(self, ids: np.ndarray, position: int) -> Iterator[tuple[int, int, float]]:
        """Yield the index, byte offset and log probability of each piece that has an alternative.

        The path ``ids`` is traversed from byte offset ``position``.
        """
        word_index = int(self._borders.searchsorted(position, "right")) - 1
        for index, piece in enumerate(ids.data):
            word_index += position == self._borders.item(word_index + 1)
            node = position + self._shifts.item(word_index)
            length = self._lengths.item(piece)
            if self._shorter.item(self._longest.item(node)) >= 0:
                log_weight = self._scores.item(piece) + self._to_go.item(node + length)
                yield index, position, log_weight - self._to_go.item(node)
            position += length

    def edges(self, position: int) -> Iterator[tuple[int, int, float]]:
        """Yield the piece id, end offset and log probability of each edge from ``position``."""
        node = position + self._shifts.item(
            self._borders.searchsorted(position, "right") - 1
        )
        piece = self._longest.item(node)
        log_norm = self._to_go.item(node)
        while piece >= 0:
            length = self._lengths.item(piece)
            log_weight = self._scores.item(piece) + self._to_go.item(node + length)
            yield piece, position + length, log_weight - log_norm
            piece = self._shorter.item(piece)

    def descend(
        self, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Sample a segmentation of each byte range, yielding its piece ids and log probability.

        Ranges must be in ascending order. The random draw at each byte depends only on the range's
        seed and the byte's distance from the end of the range.
        """
        first_words = self._borders.searchsorted(starts, "right") - 1
        word_counts = self._borders.searchsorted(ends) - first_words
        word_indices = concat_ranges(first_words, word_counts)
        positions = np.maximum(self._borders[word_indices], starts.repeat(word_counts))
        nodes = positions + self._shifts[word_indices]
        log_norms = np.bincount(
            np.arange(len(starts)).repeat(word_counts), self._to_go[nodes], len(starts)
        )
        positions, starts, ends = (
            offsets - starts[0] for offsets in (positions, starts, ends)
        )
        streams = (seeds - ends).repeat(word_counts)
        sampled_pieces = np.full(ends[-1], -1, np.int32)
        while len(nodes):
            bits = mix64((streams + positions).view(np.uint64) * GOLDEN_GAMMA) >> 11
            sampled_pieces[positions] = pieces = self._choose(
                nodes, bits.view(np.int64) * 2.0**-53
            )
            lengths = self._lengths[pieces]
            nodes += lengths
            positions += lengths
            active = np.flatnonzero(self._is_inner[nodes])
            nodes, positions, streams = (
                nodes[active],
                positions[active],
                streams[active],
            )
        positions = np.flatnonzero(sampled_pieces >= 0)
        ids = sampled_pieces[positions]
        scores = self._scores.take(ids)
        bounds = (
            positions.searchsorted(starts).tolist(),
            positions.searchsorted(ends).tolist(),
        )
        for start, end, log_norm in zip(*bounds, log_norms.tolist(), strict=True):
            yield ids[start:end], float(scores[start:end].sum()) - log_norm

    def _choose(self, nodes: np.ndarray, uniform_draws: np.ndarray) -> np.ndarray:
        pieces = self._longest[nodes]
        uniform_draws -= self._chance_of_longest[nodes]
        pending = np.flatnonzero(uniform_draws >= 0)
        while len(pending := pending[self._shorter[pieces[pending]] >= 0]):
            pieces[pending] = candidates = self._shorter[pieces[pending]]
            uniform_draws[pending] -= np.exp(
                self._log_chance(nodes[pending], candidates)
            )
            pending = pending[uniform_draws[pending] >= 0]
        return pieces

    def _weight(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces] + self._to_go[nodes + self._lengths[pieces]]

    def _log_chance(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._weight(nodes, pieces) - self._to_go[nodes]

    def _sum_backwards(self, nodes: np.ndarray) -> None:
        """Compute the log of the total weight of all paths from each node to the end of its word.

        This backward pass gives the exact A* heuristic.
        """
        while len(nodes := nodes[self._is_inner[nodes - 1]] - 1):
            active, pieces = nodes, self._longest[nodes]
            self._to_go[nodes] = self._weight(nodes, pieces)
            while len(pending := np.flatnonzero(self._shorter[pieces] >= 0)):
                active = active[pending]
                pieces = self._shorter[pieces[pending]]
                self._to_go[active] = np.logaddexp(
                    self._to_go[active], self._weight(active, pieces)
                )


def sample_without_replacement(
    lattice: Lattice, seeds: np.ndarray, k: int, first: int = 0
) -> list[list[Sample]]:
    """Return ``k`` distinct segmentations per text in sampling order, or all if there are fewer.

    Args:
        seeds: One seed per text to sample, starting at text index ``first`` in the lattice.
    """
    offsets = lattice.offsets[first : first + len(seeds) + 1].tolist()
    searches = list(
        map(_SearchState, [lattice] * len(seeds), offsets, offsets[1:], seeds.tolist())
    )
    for sample_no in range(1, k + 1):
        active = [search for search in searches if search.turn]
        if not active:
            break
        descents = [
            (search.turn.position, search.end, search.random.getrandbits(62))
            for search in active
        ]
        for search, leaf in zip(
            active, lattice.descend(*np.array(descents).T), strict=True
        ):
            search.reach_leaf(*leaf, is_last=sample_no == k)
    return [search.samples() for search in searches]


class _SearchState:
    """A* search state for one text. ``turn`` is the next branch to descend, or None if exhausted."""

    def __init__(self, lattice: Lattice, start: int, end: int, seed: int) -> None:
        self.end, self.random = end, Random(seed % 2**64)
        self.turn = _Branch(np.empty(0, np.int32), start, 0.0)
        self._priority = self._gumbel(0.0)
        self._lattice, self._serial = lattice, count()
        self._agenda: list[tuple[float, int, _Branch | _PathSegment]] = []
        self._leaves: list[tuple[np.ndarray, float]] = []

    def reach_leaf(self, suffix: np.ndarray, log_prob: float, is_last: bool) -> None:
        """Complete the current branch with the sampled suffix and advance to the next branch.

        After the last leaf, only the next branch's priority is needed. It equals the priority of
        its path segment, so that segment is not expanded.
        """
        prefix, position, log_mass = self.turn
        ids = np.concatenate((prefix, suffix))
        self._leaves.append((ids, log_mass + log_prob))
        self._postpone(
            _PathSegment(
                ids, len(prefix), len(ids), position, log_mass, log_mass + log_prob
            )
        )
        while self._agenda:
            neg_priority, _, entry = heapq.heappop(self._agenda)
            self._priority = -neg_priority
            if isinstance(entry, _Branch):
                self.turn = entry
                return
            if is_last and self._has_fork(entry):
                return
            self._expand(entry)
        self.turn, self._priority = None, -inf

    def samples(self) -> list[Sample]:
        """Return the sampled leaves, using the best remaining priority as the inclusion threshold."""
        return [
            Sample(ids, min(log_prob, 0.0), _log_survival(self._priority - log_prob))
            for ids, log_prob in self._leaves
        ]

    def _has_fork(self, segment: _PathSegment) -> bool:
        return any(
            self._lattice.forks(
                segment.ids[segment.first : segment.last], segment.position
            )
        )

    def _expand(self, segment: _PathSegment) -> None:
        """Sample the fork where the segment's best path diverges, and split the segment there."""
        ids, first, last, start, log_mass, log_mass_at_last = segment
        log_threshold = log_mass + log1p(
            self.random.random() * expm1(log_mass_at_last - log_mass)
        )
        fork, log_mass_after = None, log_mass
        for fork in self._lattice.forks(ids[first:last], start):
            log_mass_before = log_mass_after
            log_mass_after = log_mass_after + fork[2]
            if log_mass_after < log_threshold:
                break
        if fork is None:
            return
        fork_index, branches = first + fork[0], []
        self._postpone(
            _PathSegment(ids, first, fork_index, start, log_mass, log_mass_before)
        )
        for piece, end, log_prob in self._lattice.edges(fork[1]):
            if piece == ids.item(fork_index):
                self._postpone(
                    _PathSegment(
                        ids, fork_index + 1, last, end, log_mass_after, log_mass_at_last
                    )
                )
            else:
                branches.append(
                    _Branch(
                        ids[: fork_index + 1].copy(), end, log_mass_before + log_prob
                    )
                )
                branches[-1].ids[fork_index] = piece
        draws = [self._gumbel(branch.log_mass) for branch in branches]
        max_draw = max(draws)
        for branch, draw in zip(branches, draws, strict=True):
            self._push(
                branch, draw - log(-expm1(draw - max_draw)) if draw < max_draw else inf
            )

    def _postpone(self, segment: _PathSegment) -> None:
        if segment.first < segment.last:
            # Clamp below zero so that rounding cannot drop a very low-probability sibling.
            log_path_prob = min(segment.log_mass_at_last - segment.log_mass, -1e-12)
            self._push(
                segment, self._gumbel(segment.log_mass + log(-expm1(log_path_prob)))
            )

    def _push(self, entry: _Branch | _PathSegment, draw: float) -> None:
        priority = _truncate_gumbel(self._priority, draw)
        heapq.heappush(self._agenda, (-priority, next(self._serial), entry))

    def _gumbel(self, location: float) -> float:
        return location - log(self.random.expovariate(1.0) or 1e-300)


def _truncate_gumbel(upper_bound: float, draw: float) -> float:
    """Convert a Gumbel sample to a Gumbel sample truncated at ``upper_bound``."""
    return min(upper_bound, draw) - log1p(exp(-abs(upper_bound - draw)))


def _log_survival(margin: float) -> float:
    """Return the log probability that a standard Gumbel variable exceeds ``margin``."""
    return -margin if margin > 30 else log(-expm1(-exp(min(-margin, 30))))
