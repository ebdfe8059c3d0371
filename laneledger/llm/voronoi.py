"""Task-local part of the metric-space similarity join, run on a bounded number of texts.

Jaccard distance is a metric. If two sets are within ``reach`` of each other and have different
nearest pivots, the triangle inequality puts each of them at most ``2 * reach`` further from the
other's pivot than from its own. Each Voronoi cell can therefore be joined independently once the
sets in that window are replicated into it (Jacox and Samet, "Metric Space Similarity Joins", 2008).

Every member of a partition has a bitmask. Pairs whose masks share a bit are skipped, for example
when both are replicas from other cells, or both are so close to a pivot that the result is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from laneledger.llm.arrays import lengths_to_offsets, find_runs
from laneledger.llm.sharing import HashFunction
from laneledger.llm.union_find import union_find

MAX_PIVOTS = 8

# A cell is split recursively only if it is at most MIN_SHRINKAGE times the size of its parent,
# and all cells combined are at most MAX_GROWTH times that size.
MIN_SHRINKAGE = 0.75
MAX_GROWTH = 1.5

_LAST_BIT = 62
_EPSILON = 1e-9
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class JaccardSpace:
    """Configuration for a Jaccard similarity join.

    Attributes:
        sets_of: Returns each text's sorted, distinct hashes. Sets must be non-empty.
        threshold: Minimum Jaccard similarity for two texts to be linked.
        count_links: Whether to count every link, or only find enough to connect the texts.
    """

    sets_of: HashFunction
    threshold: Fraction
    count_links: bool

    @property
    def reach(self) -> float:
        """Maximum Jaccard distance between linked texts."""
        return 1 - self.threshold.numerator / self.threshold.denominator


class VoronoiCell(NamedTuple):
    """A pivot's partition. ``in_core`` members are connected (pairwise if links are counted)."""

    pivot: int
    members: np.ndarray
    masks: np.ndarray
    in_core: np.ndarray


class LocalJoin:
    """Similarity self-join over one record batch, with rows identified by index."""

    def __init__(self, batch: pa.RecordBatch, space: JaccardSpace) -> None:
        hashes, offsets = space.sets_of(batch["text"])
        self._space = space
        self._sets = [hashes[start:end] for start, end in pairwise(offsets.tolist())]
        self._sizes = np.diff(offsets)
        self._keys = batch["key"].to_numpy()
        self._copies = batch["copies"].to_numpy()
        self._n_links = np.zeros(len(batch), np.int64)
        self._links = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def join(self, members: np.ndarray, masks: np.ndarray, bit: int) -> None:
        """Join a partition, given most central member first. Mask bits from ``bit`` are unused."""
        if len(members) < 2 or np.bitwise_and.reduce(masks):
            return
        if len(members) == 2:
            self._join_pair(members)
            return
        stride = max(MAX_PIVOTS, -(-len(members) // MAX_PIVOTS))
        candidates = dict(zip(members[::stride], masks[::stride], strict=True))
        cells = list(self.split(candidates, members, masks, bit))
        within_growth_limit = sum(
            len(cell.members) for cell in cells
        ) <= MAX_GROWTH * len(members)
        for cell in cells:
            core = cell.members[cell.in_core]
            self._n_links[core] += self._copies[core].sum() - self._copies[core]
            has_shrunk = len(cell.members) <= MIN_SHRINKAGE * len(members)
            if within_growth_limit and has_shrunk and bit + 3 <= _LAST_BIT:
                self.join(cell.members, cell.masks, bit + 2)
            elif len(cell.members) > 1 and not np.bitwise_and.reduce(cell.masks):
                self._join_leaf(cell.members, cell.masks)

    def split(
        self,
        candidates: dict[int, int],
        members: np.ndarray,
        masks: np.ndarray,
        bit: int,
    ) -> Iterator[VoronoiCell]:
        """Select pivots, record their links, and partition the remaining members into cells.

        Args:
            candidates: Row index to mask for each candidate pivot, in order of preference.
        """
        radius = self._space.reach
        pivots = self._well_separated(np.array(list(candidates)))
        is_non_pivot = (self._keys[members] != self._keys[pivots][:, None]).all(axis=0)
        members = members[is_non_pivot]
        masks = masks[is_non_pivot]
        if not len(members):
            return
        distances = np.empty((len(pivots), len(members)))
        for i, pivot in enumerate(pivots):
            overlap, union = self._overlaps(pivot, members)
            distances[i] = 1 - overlap / union
            linked = members[
                self._are_similar(overlap, union) & (masks & candidates[pivot] == 0)
            ]
            self._links.append((linked, np.full(len(linked), pivot)))
            self._n_links[linked] += self._copies[pivot]
            self._n_links[pivot] += self._copies[linked].sum()
        nearest = distances.argmin(axis=0)
        window = distances.min(axis=0) + 2 * radius + _EPSILON
        for i, pivot in enumerate(pivots):
            is_replica = (nearest > i) & (distances[i] <= window)
            if self._space.count_links:
                in_core = (distances[i] < radius / 2 - _EPSILON) & (masks == 0)
            else:
                in_core = distances[i] < radius - _EPSILON
            in_cell = is_replica | (nearest == i)
            cell_masks = masks | (is_replica * 2 + in_core) << bit
            yield VoronoiCell(
                pivot, members[in_cell], cell_masks[in_cell], in_core[in_cell]
            )

    def findings(self) -> dict[str, np.ndarray]:
        """Return each linked row's ``key``, ``root`` (smallest connected key) and ``n_links``."""
        keys, ranks = np.unique(self._keys, return_inverse=True)
        left, right = (
            ranks[np.concatenate(nodes)] for nodes in zip(*self._links, strict=True)
        )
        roots = keys[union_find(len(keys), left, right)[ranks]]
        linked = self._n_links > 0
        return {
            "key": self._keys[linked],
            "root": roots[linked],
            "n_links": self._n_links[linked],
        }

    def _well_separated(self, candidates: np.ndarray) -> list[int]:
        """Select pivots more than ``2 * reach`` apart; closer ones would replicate entire cells."""
        pivots = []
        while len(candidates) > 1:
            pivots.append(candidates[0])
            overlap, union = self._overlaps(candidates[0], candidates[1:])
            candidates = candidates[1:][
                1 - overlap / union > 2 * self._space.reach + _EPSILON
            ]
        return [*pivots, *candidates]

    def _are_similar(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        threshold = self._space.threshold
        return overlap * threshold.denominator >= union * threshold.numerator

    def _hashes(self, members: np.ndarray) -> np.ndarray:
        return np.concatenate([self._sets[member] for member in members.tolist()])

    def _overlaps(
        self, pivot: int, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pivot_hashes = self._sets[pivot]
        hashes = self._hashes(members)
        sizes = self._sizes[members]
        is_shared = (
            pivot_hashes.take(pivot_hashes.searchsorted(hashes), mode="clip") == hashes
        )
        overlap = np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)
        return overlap, len(pivot_hashes) + sizes - overlap

    def _join_pair(self, members: np.ndarray) -> None:
        """Compare two members directly. This is the common case and is cheaper than splitting."""
        hashes = np.sort(self._hashes(members))
        overlap = np.count_nonzero(hashes[1:] == hashes[:-1])
        if self._are_similar(overlap, len(hashes) - overlap):
            self._n_links[members] += self._copies[members[::-1]]
            self._links.append((members[:1], members[1:]))

    def _join_leaf(self, members: np.ndarray, masks: np.ndarray) -> None:
        """Compare all pairs in an unsplittable partition using an incidence matrix product."""
        hashes = self._hashes(members)
        sizes = self._sizes[members]
        order = hashes.argsort()
        _, doc_freqs = find_runs(hashes[order])
        postings = np.arange(len(members)).repeat(sizes)[
            order[(doc_freqs > 1).repeat(doc_freqs)]
        ]
        doc_freqs = doc_freqs[doc_freqs > 1]
        offsets = lengths_to_offsets(doc_freqs)
        overlap = np.zeros((len(members), len(members)))
        for start in range(0, len(doc_freqs), _COLUMNS_PER_BATCH):
            counts = doc_freqs[start : start + _COLUMNS_PER_BATCH]
            incidence = np.zeros((len(counts), len(members)), np.float32)
            batch_postings = postings[offsets[start] : offsets[start + len(counts)]]
            incidence[np.arange(len(counts)).repeat(counts), batch_postings] = 1
            overlap += incidence.T @ incidence
        linked = self._are_similar(overlap, sizes + sizes[:, None] - overlap)
        linked &= masks & masks[:, None] == 0
        np.fill_diagonal(linked, False)
        self._n_links[members] += linked @ self._copies[members]
        self._links.append(
            (members, members[union_find(len(members), *np.triu(linked).nonzero())])
        )
