"""Find texts that share a hashed key, avoiding pair enumeration and skew from hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    mix64,
    concat_ranges,
    find_runs,
    split_batches,
    run_start_mask,
)
from laneledger.llm.exchange import Batches, shuffle_by_key, key_mask
from laneledger.llm.frames import stored
from laneledger.operators.joins import skew_join

# A key with this many records in one combine step is hot. One partial count (_TALLY) is shuffled
# under the key instead, and the records are salted (_RIDER) to spread them across partitions.
_HOT_KEY_THRESHOLD = 32

# A record is (shuffle key, holder, weight, tag). A salted record's tag also holds its original key.
_PLAIN = np.uint64(0)
_TALLY = np.uint64(1)
_RIDER = np.uint64(2)

_SHARED_KEYS_SCHEMA = (
    "kind byte, key long, holder long, size long, anchor long, n_keys long"
)
_SLICE_BYTES = 2**18

# Returns the hashes of an array of texts and the start offset of each text's hashes.
HashFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def summarize_shared_keys(
    texts: DataFrame, hash_fn: HashFunction, n_keys: int
) -> DataFrame:
    """Summarize the keys that each text shares with other texts.

    A shared key has a ``size``, the number of texts that contain it, and an ``anchor``, one of
    those texts. ``n_keys`` in the result counts keys per ``holder``, size and anchor, and may be
    split over several rows that must be summed. All texts with a key get the same size and anchor,
    so there are no false negatives. Overcounting is possible: two keys may rarely collide, and
    duplicate texts may inflate the counts of hot keys.

    Args:
        texts: Non-null ``text`` and its hash as ``holder``. May contain duplicate rows.
        n_keys: Estimated total number of keys across all texts.
    """
    mask = key_mask(n_keys)

    def emit_records(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            distinct = batch.filter(run_start_mask(batch["holder"].to_numpy()))
            keys, offsets = hash_fn(distinct["text"])
            text_ids = (
                distinct["holder"].to_numpy().view(np.uint64).repeat(np.diff(offsets))
            )
            keys &= mask
            starts, weights = find_runs(keys, text_ids)
            yield _build_records(keys[starts], text_ids[starts], weights, _PLAIN)

    sorted_texts = texts.select("holder", "text").sortWithinPartitions("holder")
    reduced = stored(
        shuffle_by_key(
            sorted_texts,
            n_keys,
            emit_records,
            _combine_hot_keys,
            _build_shared_keys_batch,
            _SHARED_KEYS_SCHEMA,
        )
    )
    plain, hot_key_counts, salted = (
        reduced.filter(f"kind = {kind}") for kind in (_PLAIN, _TALLY, _RIDER)
    )
    hot_key_counts = stored(hot_key_counts.select("key", "size", "anchor"))
    salted = skew_join(
        salted.drop("size", "anchor"), hot_key_counts, ["key"], "inner", "holder"
    )
    return plain.unionByName(salted).select("holder", "size", "anchor", "n_keys")


def _build_records(shuffle_keys: np.ndarray, *fields: np.ndarray) -> np.ndarray:
    records = np.empty((4, len(shuffle_keys)), np.uint64)
    for row, values in enumerate((shuffle_keys, *fields)):
        records[row] = values
    return records


def _count_texts_per_key(records: np.ndarray, starts: np.ndarray) -> np.ndarray:
    _, _, weight, tag = records
    return np.add.reduceat(np.where(tag == _TALLY, weight, np.uint64(1)), starts)


def _combine_hot_keys(records: np.ndarray) -> np.ndarray:
    keep_mask = run_start_mask(*records) | (records[3] == _TALLY)
    is_salted = records[3] >= _RIDER
    unsalted_indices = np.flatnonzero(keep_mask & ~is_salted)
    starts, lengths = find_runs(records[0][unsalted_indices])
    is_hot = lengths >= _HOT_KEY_THRESHOLD
    hot_indices = unsalted_indices[concat_ranges(starts[is_hot], lengths[is_hot])]
    keep_mask[hot_indices] = False
    hot_records = records.take(hot_indices, axis=1)
    starts, _ = find_runs(hot_records[0])
    partial_counts = _build_records(
        *hot_records[:2, starts], _count_texts_per_key(hot_records, starts), _TALLY
    )
    key, text_id, weight, _ = hot_records.compress(hot_records[3] == _PLAIN, axis=1)
    newly_salted = _build_records(mix64(key ^ text_id), text_id, weight, key | _RIDER)
    return np.hstack(
        (records.compress(keep_mask, axis=1), partial_counts, newly_salted)
    )


def _build_shared_keys_batch(records: np.ndarray) -> pa.RecordBatch:
    is_salted = records[3] >= _RIDER
    is_first = run_start_mask(records[0])
    is_singleton = is_first & np.append(is_first[1:], True) & (records[3] == _PLAIN)
    salted = records.compress(is_salted, axis=1)
    records = records.compress(~is_salted & ~is_singleton, axis=1)
    key, text_id, weight, tag = records
    starts, lengths = find_runs(key)
    size = _count_texts_per_key(records, starts).repeat(lengths)
    anchor = text_id[starts].repeat(lengths)
    shared_indices = ((tag == _PLAIN) & (size > 1)).nonzero()
    count_indices = (tag == _TALLY).nonzero()
    parts = [
        (
            _PLAIN,
            0,
            text_id[shared_indices],
            size[shared_indices],
            anchor[shared_indices],
            weight[shared_indices],
        ),
        (_TALLY, key[count_indices], 0, size[count_indices], anchor[count_indices], 0),
        (_RIDER, salted[3] ^ _RIDER, salted[1], 0, 0, salted[2]),
    ]
    columns = np.hstack([np.broadcast_arrays(*map(np.uint64, part)) for part in parts])
    names = ["kind", "key", "holder", "size", "anchor", "n_keys"]
    table = pa.table([columns[0].astype(np.int8), *columns[1:].view(np.int64)], names)
    aggregated = table.group_by(names[:-1], use_threads=False).aggregate(
        [("n_keys", "sum")]
    )
    aggregated = aggregated.select([*names[:-1], "n_keys_sum"])
    return pa.record_batch(
        [column.combine_chunks() for column in aggregated.columns], names
    )
