"""NumPy and Arrow helpers for executor-side processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    return runs_from_mask(run_start_mask(*columns))


def runs_from_mask(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    bounds = np.concatenate((is_start, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(lengths)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, "i8" if is_large else "i4", texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split into index ranges of total weight at most ``limit``, excluding each one's last item."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return zip(starts.tolist(), (starts + lengths).tolist(), strict=True)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column`` data each, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes + 16, target_bytes):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by ``column`` so that no group spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(find_runs(batch[column].to_numpy())[0][-1])
        if last_group_start or (pending and pending[0][column][0] != batch[column][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def split_grouped_batches(
    batches: Iterable[pa.RecordBatch], group_key: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``split_batches``, but keep groups intact. Input must be sorted by ``group_key``."""
    for batch in align_batches_to_groups(batches, group_key):
        starts, lengths = find_runs(batch[group_key].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(batch[column]).to_numpy(), starts, dtype=np.int64
        )
        for start_group, end_group in split_by_weight(sizes, target_bytes):
            yield batch.slice(starts[start_group], lengths[start_group:end_group].sum())
