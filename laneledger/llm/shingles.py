"""Word and character shingles as 64-bit hashes, and MinHash band keys.

Every function takes an Arrow array of non-null texts. It returns a flat array of all their hashes
and the start offset of each text's hashes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laneledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

Hashes = tuple[np.ndarray, np.ndarray]

_EMPTY_BIN = np.uint32(2**32 - 1)

# The shifts and multipliers of MurmurHash3's 32-bit finalizer.
_MIX32_STEPS = (16, np.uint32(0x85EBCA6B)), (13, np.uint32(0xC2B2AE35))


class RangeHasher:
    """Polynomial rolling hash that hashes any range of a byte string in constant time."""

    def __init__(self, base: np.uint64 = GOLDEN_GAMMA) -> None:
        self._bases = np.array([[base], [pow(int(base), -1, 2**64)]], np.uint64)
        self._powers = self._inverse_powers = self._sums = np.empty(0, np.uint64)

    def load(self, data: np.ndarray) -> RangeHasher:
        """Precompute the prefix sums for hashing ranges of ``data``."""
        if len(data) > len(self._powers):
            factors = np.broadcast_to(self._bases, (2, len(data) * 5 // 4))
            self._powers, self._inverse_powers = factors.cumprod(axis=1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.add(data, np.uint64(1), out=self._sums[1:])
        self._sums[1:] *= self._powers[: len(data)]
        self._sums.cumsum(out=self._sums)
        return self

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given ranges, which must be non-empty."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` bytes. Only the high bits are well mixed."""
        sums = self._sums[width:] - self._sums[:-width]
        sums *= self._inverse_powers[: len(sums)]
        return sums


def word_shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return each text's sorted, distinct word shingle hashes, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words is one shingle.
    """
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts, ends = (
        np.flatnonzero(is_boundary & side) for side in (in_word[1:], in_word[:-1])
    )
    word_hashes = RangeHasher().load(data).between(starts, ends)
    return _deduplicate_hashes(
        *_hash_shingles(word_hashes, starts.searchsorted(offsets), width)
    )


def character_shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return sorted, distinct code point shingle hashes. A text under ``width`` is one shingle."""
    return _deduplicate_hashes(*_hash_character_shingles(texts, width, np.uint64))


class MinHashBands:
    """MinHash LSH band keys for the character shingles of non-empty texts.

    The signature uses one permutation hashing (Li, Owen and Zhang, 2012), so its cost does not
    grow with its length. Empty bins are densified by copying the first non-empty bin in their own
    probe sequence (Shrivastava, 2017), which keeps the probability that two texts agree on a bin
    equal to their Jaccard similarity.
    """

    def __init__(self, width: int, bands: int, rows: int) -> None:
        self._width = width
        self._bands = bands
        self._rows = rows
        self._bins = 1 << (bands * rows - 1).bit_length()
        random_keys = mix64(
            np.arange(1, self._bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        self._detours = random_keys.reshape(self._bins, -1).argsort(axis=0) - np.arange(
            self._bins
        )

    def __call__(self, texts: pa.Array) -> Hashes:
        signatures = self._signatures(texts)
        keys = np.tile(np.arange(self._bands, dtype=np.uint64), (len(texts), 1))
        for row in range(self._rows):
            keys *= GOLDEN_GAMMA
            keys += signatures[:, row * self._bands : (row + 1) * self._bands]
        return mix64(keys.ravel()), np.arange(len(texts) + 1) * self._bands

    def _signatures(self, texts: pa.Array) -> np.ndarray:
        # 32-bit hashes are enough for candidate generation and are several times faster.
        hashes, offsets = _hash_character_shingles(texts, self._width, np.uint32)
        for shift, multiplier in _MIX32_STEPS:
            hashes ^= hashes >> shift
            hashes *= multiplier
        hashes ^= hashes >> 16
        bin_indices = (np.arange(len(texts)) * self._bins).repeat(np.diff(offsets))
        bin_indices += hashes & (self._bins - 1)
        hashes >>= 1
        sparse = np.full(len(texts) * self._bins, _EMPTY_BIN)
        np.minimum.at(sparse, bin_indices, hashes)
        dense = sparse.copy()
        empty = np.flatnonzero(sparse == _EMPTY_BIN)
        for probe_offsets in self._detours:
            if not len(empty):
                break
            dense[empty] = probed = sparse[
                empty + probe_offsets[empty & (self._bins - 1)]
            ]
            empty = empty[probed == _EMPTY_BIN]
        return dense.reshape(len(texts), self._bins)


def _hash_character_shingles(
    texts: pa.Array, width: int, dtype: type[np.unsignedinteger]
) -> Hashes:
    utf32_bytes = str(to_byte_buffers(texts)[0].data, "utf-8").encode("utf-32-le")
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return _hash_shingles(
        np.frombuffer(utf32_bytes, np.uint32) + dtype(1), offsets, width
    )


def _hash_shingles(symbols: np.ndarray, offsets: np.ndarray, width: int) -> Hashes:
    """Return one unmixed hash per symbol, using the text's first hash where no full shingle fits."""
    hashes = symbols.copy()
    base = GOLDEN_GAMMA.astype(symbols.dtype)
    for step in range(1, width):
        hashes *= base
        hashes[:-step] += symbols[step:]
    lengths = np.diff(offsets)
    short_texts = np.flatnonzero((lengths > 0) & (lengths < width))
    hashes[offsets[short_texts]] = 0
    for step in range(width - 1):
        starts = offsets[short_texts[lengths[short_texts] > step]]
        hashes[starts] = hashes[starts] * base + symbols[starts + step]
    padding = np.clip(lengths - 1, 0, width - 1)
    hashes[concat_ranges(offsets[1:] - padding, padding)] = hashes[
        offsets[:-1].repeat(padding)
    ]
    return hashes, offsets


def _deduplicate_hashes(hashes: np.ndarray, offsets: np.ndarray) -> Hashes:
    hashes = mix64(hashes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    unique_indices = np.flatnonzero(is_first)
    return hashes[unique_indices], unique_indices.searchsorted(offsets)
