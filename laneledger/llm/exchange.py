"""A shuffle for large numbers of tiny records, such as one per shingle in a corpus.

As Spark rows, these records would take several times their own size. Instead, each task sorts its
records by hashed key and sends one binary packet per bucket. As in a partial aggregation,
``combine`` runs before every shuffle, which lets callers reduce skew from hot keys.

Records are the columns of an unsigned 64-bit matrix, whose first row is the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laneledger.llm.arrays import find_runs, align_batches_to_groups

# Session config keys: how many records a task buffers, and how many buckets it writes to.
RECORDS_PER_BUCKET = "spark.laneledger.recordsPerBucket"
FAN_OUT = "spark.laneledger.fanOut"
_DEFAULTS = {RECORDS_PER_BUCKET: 2**19, FAN_OUT: 2**10}

_MAX_TASKS = 2**17
_PACKET_SCHEMA = "bucket int, fields int, records int, data binary"

Batches = Iterable[pa.RecordBatch]


def key_mask(n_records: int) -> np.uint64:
    """Return a mask of enough leading hash bits to make collisions rare. The rest compress away."""
    bits = min(max(n_records.bit_length() + 14, 32), 62)
    return np.uint64((2**bits - 1) << (64 - bits))


def shuffle_by_key(
    df: DataFrame,
    n_records: int,
    produce: Callable[[Batches], Iterable[np.ndarray]],
    combine: Callable[[np.ndarray], np.ndarray],
    finalize: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Partition records by key into buckets of bounded size.

    If there are more buckets than the fan-out, the shuffle runs in multiple stages, so that packets
    stay large and each task's fan-in is roughly bounded by the fan-out.

    Args:
        df: The input. Row order within partitions must be deterministic, so that a retried task
            combines the same records.
        n_records: The approximate number of records that ``produce`` emits for the whole input.
        combine: Transforms sorted records. It must accept its own output, and preserve the order
            of records whose key it does not change.
        finalize: Converts a bucket's combined records into rows matching ``schema``.
    """
    conf = df.sparkSession.conf
    bucket_size, fan_out = (
        int(conf.get(key, str(value))) for key, value in _DEFAULTS.items()
    )
    n_buckets = max(
        ceil(n_records / bucket_size), int(conf.get("spark.sql.shuffle.partitions"))
    )
    stride = 1
    while stride * fan_out < n_buckets:
        stride *= fan_out

    def send(source: Callable, stride: int, batches: Batches) -> Batches:
        for records in source(batches):
            yield _pack(combine(_sort_records(records)), n_buckets, stride)

    def receive(batches: Batches) -> Batches:
        return (
            finalize(combine(_sort_records(records))) for records in _unpack(batches)
        )

    def read_input(batches: Batches) -> Iterator[np.ndarray]:
        return batch_records(produce(batches), bucket_size)

    source = read_input
    while stride:
        packets = df.mapInArrow(partial(send, source, stride), _PACKET_SCHEMA)
        df = packets.repartitionById(min(n_buckets, _MAX_TASKS), "bucket")
        df = df.sortWithinPartitions("bucket")
        source, stride = _unpack, stride // fan_out
    return df.mapInArrow(receive, schema)


def batch_records(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate chunks into batches of ``batch_size`` or more records. The last may be smaller."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= batch_size:
            records, buffer, count = np.hstack(buffer), [], 0
            yield records
    if count:
        yield np.hstack(buffer)


def _sort_records(records: np.ndarray) -> np.ndarray:
    """Sort by all fields. Most keys are unique, so only duplicates need the slower lexsort."""
    order = records[0].argsort()
    _, lengths = find_runs(records[0][order])
    is_tied = (lengths > 1).repeat(lengths)
    tied_indices = order[is_tied]
    order[is_tied] = tied_indices[np.lexsort(records.take(tied_indices, axis=1)[::-1])]
    return records.take(order, axis=1)


def _pack(records: np.ndarray, n_buckets: int, stride: int) -> pa.RecordBatch:
    """Serialize one packet per range of ``stride`` buckets, routed to one bucket in that range."""
    buckets = (((records[0] >> 32) * np.uint64(n_buckets)) >> 32).astype(np.int32)
    buckets += (int(records[0].sum()) >> 32) % stride - buckets % stride
    order = buckets.argsort(kind="stable")
    starts, lengths = find_runs(buckets[order])
    payloads = []
    for start, length in zip(starts, lengths, strict=True):
        bucket_records = records.take(order[start : start + length], axis=1)
        # Byte-shuffle (group bytes by position) so that unused bits compress to almost nothing.
        planes = (
            bucket_records.view(np.uint8)
            .reshape(len(records), length, 8)
            .transpose(0, 2, 1)
        )
        payloads.append(
            pa.compress(planes.copy().data.cast("B"), "lz4_raw", asbytes=True)
        )
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]],
            "fields": np.full(len(starts), len(records), np.int32),
            "records": lengths.astype(np.int32),
            "data": pa.array(payloads, pa.binary()),
        }
    )


def _unpack(batches: Batches) -> Iterator[np.ndarray]:
    for batch in align_batches_to_groups(batches, "bucket"):
        for start, length in zip(*find_runs(batch["bucket"].to_numpy()), strict=True):
            yield np.hstack(
                [_opened(packet) for packet in batch.slice(start, length).to_pylist()]
            )


def _opened(packet: dict) -> np.ndarray:
    n_fields = packet["fields"]
    n_records = packet["records"]
    data = pa.decompress(
        packet["data"], n_fields * n_records * 8, "lz4_raw", asbytes=True
    )
    planes = np.frombuffer(data, np.uint8).reshape(n_fields, 8, n_records)
    return (
        np.stack(planes.swapaxes(0, 1), axis=2)
        .view(np.uint64)
        .reshape(n_fields, n_records)
    )
