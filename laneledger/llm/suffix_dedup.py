"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array would not fit in one task, so the corpus is first split into snippets.
Each window of ``length`` bytes has a minimizer, its k-gram with the smallest hash, and a snippet
is a run of consecutive windows with the same minimizer. Identical windows have identical
minimizers, so a minimizer that occurs once has no duplicates, and the snippets of every other
minimizer can be searched independently. They are shuffled to a lane, a bucket keyed by the text
region where the minimizer first occurs, and nearby snippets in a lane are merged into segments.
Identical windows are adjacent in a lane's suffix array, and all but the earliest are duplicates.

To limit skew and keep lanes small, hot minimizers are pruned before any shuffle. Later copies of a
snippet are identified by fingerprint and marked as duplicates in full. If too many distinct
snippets remain, as at the boundary of a very common passage, the minimizer is marked as crowded
and its snippets are split into single-window snippets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from laneledger.llm.arrays import (
    MIX_MULTIPLIERS,
    to_byte_buffers,
    split_grouped_batches,
    mix64,
    concat_ranges,
    find_runs,
    runs_from_mask,
    split_batches,
    run_start_mask,
)
from laneledger.llm.exchange import Batches, shuffle_by_key, key_mask
from laneledger.llm.frames import let, stored
from laneledger.llm.shingles import RangeHasher
from laneledger.llm.suffix_array import build_suffix_arrays
from laneledger.operators.joins import broadcast_if_small

# Max windows per snippet; occurrences that make a minimizer hot; max lane snippets per minimizer.
_MAX_WINDOWS = 64
_HOT_MINIMIZER_THRESHOLD = 9
_MAX_SNIPPETS = 24

# Log2 sizes in bytes: the region whose minimizers share a lane, and the region for snippet merging.
_LANE_BITS = 8
_SEGMENT_BITS = 11

# Texts are processed in chunks so that an offset within a few chunks fits in _POSITION_BITS.
_CHUNK_BYTES = 2**18
_POSITION_BITS = 24

# A record is (minimizer, fingerprint, doc, tie, extent). The extent packs the window count in its
# lowest byte, one of these states in the next byte, and the start offset in the remaining bytes.
_OPEN, _CROWD_MARK, _REPEAT, _CROWDED, _IN_LANE = range(5)

_DOCUMENT_KEYS = ["doc", "tie"]
_WINDOWS_SCHEMA = "doc long, tie long, start long, count long"
_SNIPPETS_SCHEMA = f"{_WINDOWS_SCHEMA}, state long, lane long"


def remove_duplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Texts are compared as UTF-8 bytes, with null treated as empty. A byte is removed if it lies in a
    window of ``length`` bytes that also occurs earlier: in a document with a smaller id, or at a
    lower offset in the same document. Spans are maximal removed ranges, given as ``start`` and
    ``end``, and may split a multibyte character. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document and get the
    same result. Texts are never truncated, empty input gives empty output, and other columns are
    ignored.
    """
    if not 0 < length <= _CHUNK_BYTES:
        raise ValueError(f"The length must be from 1 to {_CHUNK_BYTES}, not {length}")
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        shiftrightunsigned(xxhash64("text"), 1).alias("tie"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    reach = min(_MAX_WINDOWS, (2 * length + 2) // 3)
    snippets = _find_candidate_snippets(
        _split_into_chunks(texts, length), length, reach
    )
    segments = _merge_snippets(snippets.filter(col("state") != _REPEAT))
    segments_with_bytes = stored(_attach_segment_bytes(segments, texts, length))
    single_windows = _find_candidate_snippets(
        segments_with_bytes.filter(col("state") == _CROWDED), length, 1
    )
    lane_duplicates = (
        segments_with_bytes.filter(col("state") == _IN_LANE)
        .distinct()
        .withColumn(
            "lane_bytes", F.sum(octet_length("bytes")).over(Window.partitionBy("lane"))
        )
        .sortWithinPartitions("lane_bytes", "lane", *_DOCUMENT_KEYS, "start")
        .mapInArrow(partial(_search_lanes, length), _WINDOWS_SCHEMA)
    )
    duplicates = snippets.union(single_windows).filter(col("state") == _REPEAT)
    spans = stored(
        _merge_spans(
            duplicates.select(*lane_duplicates.columns).union(lane_duplicates), length
        )
    )
    return (
        texts.join(broadcast_if_small(spans), _DOCUMENT_KEYS, "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            octet_length("bytes").cast("long").alias("n_bytes"),
            "spans",
            let(col("bytes"), _remove_spans).alias("kept"),
        )
    )


def _split_into_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each window is in exactly one chunk."""

    def to_chunks(data: Column) -> Column:
        starts = sequence(lit(0), octet_length(data) - length, lit(_CHUNK_BYTES))
        return transform(
            when(octet_length(data) >= length, starts),
            lambda start: struct(
                start.cast("long").alias("start"),
                _slice_bytes(data, start, lit(_CHUNK_BYTES + length - 1)).alias(
                    "bytes"
                ),
            ),
        )

    return texts.select(*_DOCUMENT_KEYS, inline(let(col("bytes"), to_chunks)))


def _find_candidate_snippets(chunks: DataFrame, length: int, reach: int) -> DataFrame:
    """Return snippets of at most ``reach`` windows that are confirmed or candidate duplicates."""
    n_windows = chunks.agg(F.sum(octet_length("bytes") - (length - 1))).first()[0] or 0
    n_snippets = 2 * n_windows // (reach + 1)
    produce = partial(_build_snippet_records, length, reach, key_mask(n_snippets))
    combine = partial(
        _resolve_hot_minimizers,
        *((_HOT_MINIMIZER_THRESHOLD, _MAX_SNIPPETS) if reach > 1 else (2, np.inf)),
    )
    # Identical texts share a ``tie`` hash, so sorting by it lets a task deduplicate them together.
    sort_cols = ["tie", "doc", "start"]
    sorted_chunks = chunks.select(*sort_cols, "bytes").sortWithinPartitions(*sort_cols)
    return stored(
        shuffle_by_key(
            sorted_chunks,
            n_snippets,
            produce,
            combine,
            _snippets_to_batch,
            _SNIPPETS_SCHEMA,
        )
    )


def _merge_snippets(snippets: DataFrame) -> DataFrame:
    """Merge nearby snippets in the same lane into segments, since their bytes overlap."""
    start = F.min("start")
    end = F.max(col("start") + col("count"))
    bucket = when(col("state") == _IN_LANE, shiftright("start", _SEGMENT_BITS))
    return (
        snippets.repartition(*_DOCUMENT_KEYS)
        .groupBy(
            *_DOCUMENT_KEYS,
            "state",
            "lane",
            bucket.otherwise(col("start")).alias("near"),
        )
        .agg(start.alias("start"), (end - start).alias("count"))
        .drop("near")
    )


def _attach_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    segment_struct = struct(*segments.drop(*_DOCUMENT_KEYS).columns)
    segments_by_doc = segments.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list(segment_struct).alias("wanted")
    )

    def slice_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "bytes",
                _slice_bytes(data, segment["start"], segment["count"] + (length - 1)),
            ),
        )

    joined = texts.join(stored(segments_by_doc), _DOCUMENT_KEYS)
    return joined.select(*_DOCUMENT_KEYS, inline(let(col("bytes"), slice_segments)))


def _merge_spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge the byte ranges of duplicate windows into each document's ``spans``."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("end", col("start") + col("count") + (length - 1))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEYS, "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column) -> Column:
    starts = array_prepend("spans.end", lit(0).cast("long"))
    ends = array_append("spans.start", octet_length(data).cast("long"))
    parts = zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end - start)
    )
    # These casts only reinterpret the bytes, so invalid UTF-8 is preserved.
    return array_join(parts.cast("array<string>"), "").cast("binary")


def _slice_bytes(data: Column, start: Column, count: Column) -> Column:
    return substring(data, (start + 1).cast("int"), count.cast("int"))


def _build_snippet_records(
    length: int, reach: int, mask: np.uint64, batches: Batches
) -> Iterator[np.ndarray]:
    minimizer_hasher, fingerprint_hasher = map(RangeHasher, MIX_MULTIPLIERS)
    for batch in split_batches(batches, "bytes", _CHUNK_BYTES):
        data, offsets = to_byte_buffers(batch["bytes"])
        hashes = minimizer_hasher.load(data).sliding(length - reach + 1)
        minimizers = _sliding_argmin(hashes, reach)
        is_start = np.append(run_start_mask(minimizers), True)
        is_start[offsets[:-1]] = is_start[offsets[1:] - length + 1] = True
        starts, counts = runs_from_mask(is_start[:-1])
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + length <= offsets[rows + 1]
        starts, counts, rows = starts[in_bounds], counts[in_bounds], rows[in_bounds]
        doc, tie, start = (
            batch[name].to_numpy()[rows] for name in (*_DOCUMENT_KEYS, "start")
        )
        fields = (
            mix64(hashes[minimizers[starts]]) & mask,
            fingerprint_hasher.load(data).between(starts, starts + counts + length - 1),
            doc ^ np.int64(-(2**63)),
            tie,
            (start + starts - offsets[rows]) << 16 | _OPEN << 8 | counts,
        )
        yield np.stack([field.view(np.uint64) for field in fields])


def _sliding_argmin(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``reach`` hashes."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & position_mask).view(np.int64)


def _resolve_hot_minimizers(
    hot_from: int, most_snippets: float, records: np.ndarray
) -> np.ndarray:
    """Mark the duplicate snippets of hot minimizers and all snippets of crowded minimizers.

    Resolved records are rehashed across shuffle keys so that a common passage does not cause skew.
    """
    states = _extract_states(records)
    is_distinct = run_start_mask(*records)
    resolved = np.flatnonzero(is_distinct & (states >= _REPEAT))
    pending = np.flatnonzero(is_distinct & (states < _REPEAT))
    minimizers = records[0][pending]
    _, lengths = find_runs(minimizers)
    keep_mask = run_start_mask(minimizers, records[1][pending], states[pending])
    keep_mask |= (lengths < hot_from).repeat(lengths)
    duplicates = pending[~keep_mask]
    pending = pending[keep_mask]
    starts, lengths = find_runs(minimizers[keep_mask])
    has_marker = np.logical_or.reduceat(states[pending] == _CROWD_MARK, starts)
    is_crowded_group = has_marker | (lengths > most_snippets)
    is_crowded = is_crowded_group.repeat(lengths)
    crowded = pending[is_crowded & (states[pending] == _OPEN)]

    parts = (
        pending[~is_crowded],
        pending[starts[is_crowded_group]],
        resolved,
        duplicates,
        crowded,
    )
    result = records.take(np.concatenate(parts), axis=1)
    split_points = np.cumsum([len(part) for part in parts[:-1]])
    _, markers, _, duplicate_records, crowded_records = np.split(
        result, split_points, axis=1
    )
    markers[1:4], markers[4] = 0, _CROWD_MARK << 8
    for newly_resolved, state in (
        (duplicate_records, _REPEAT),
        (crowded_records, _CROWDED),
    ):
        shuffle_key, fingerprint, doc, tie, extent = newly_resolved
        shuffle_key[:], fingerprint[:] = mix64(mix64(doc) ^ tie ^ extent) >> 32 << 32, 0
        extent |= np.uint64(state << 8)
    return result


def _extract_states(records: np.ndarray) -> np.ndarray:
    return records[4].astype(np.uint16) >> 8


def _snippets_to_batch(records: np.ndarray) -> pa.RecordBatch:
    """Return resolved snippets and those that share a minimizer, with their lane assignments."""
    _, lengths = find_runs(records[0])
    records = records.compress(
        (lengths > 1).repeat(lengths) | (_extract_states(records) != _OPEN), axis=1
    )
    minimizer, _, doc, tie, extent = records.view(np.int64)
    state = _extract_states(records).astype(np.int64)
    start = extent >> 16
    doc = doc ^ np.int64(-(2**63))
    starts, lengths = find_runs(minimizer, state)
    in_lane = (state == _OPEN) & (lengths > 1).repeat(lengths)
    state[in_lane] = _IN_LANE
    # Any occurrence could be the lane key, but the first most often co-locates adjacent snippets.
    first_indices = np.lexsort((start, tie, doc, starts.repeat(lengths)))[starts]
    lanes = tie[first_indices] + (start[first_indices] >> _LANE_BITS)
    columns = {
        "doc": doc,
        "tie": tie,
        "start": start,
        "count": extent & 0xFF,
        "state": state,
        "lane": lanes.repeat(lengths) * in_lane,
    }
    return pa.record_batch(columns).filter(state >= _REPEAT)


def _search_lanes(length: int, batches: Batches) -> Batches:
    """Yield runs of duplicate windows. Each lane's segments must arrive in corpus order.

    A segment may include windows from other lanes, so matches only count within the same lane.
    """
    for batch in split_grouped_batches(batches, "lane", "bytes", 2 * _CHUNK_BYTES):
        data, offsets = to_byte_buffers(batch["bytes"])
        lane_starts, lane_sizes = find_runs(batch["lane"].to_numpy())
        symbols = np.insert(data + np.uint16(1), offsets[lane_starts + lane_sizes], 0)
        starts = offsets[:-1] + np.arange(len(lane_starts)).repeat(lane_sizes)
        is_window = np.zeros(len(symbols), bool)
        is_window[concat_ranges(starts, batch["count"].to_numpy())] = True

        suffixes = build_suffix_arrays(symbols)
        suffixes = suffixes[is_window[suffixes]]
        windows = sliding_window_view(symbols.astype(np.uint8), length)[suffixes]
        is_run_start = run_start_mask(np.cumsum(symbols == 0)[suffixes])
        is_run_start[1:] |= (windows[1:] != windows[:-1]).any(axis=1)
        run_starts, run_lengths = runs_from_mask(is_run_start)
        earliest = np.minimum.reduceat(suffixes, run_starts).repeat(run_lengths)
        duplicates = np.sort(suffixes[suffixes != earliest])

        rows = starts.searchsorted(duplicates, "right") - 1
        run_starts, counts = find_runs(rows, duplicates - np.arange(len(duplicates)))
        rows = rows[run_starts]
        doc, tie, start = (
            batch[name].to_numpy()[rows] for name in (*_DOCUMENT_KEYS, "start")
        )
        start += duplicates[run_starts] - starts[rows]
        yield pa.record_batch({"doc": doc, "tie": tie, "start": start, "count": counts})
