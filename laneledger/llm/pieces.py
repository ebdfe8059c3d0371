"""SentencePiece encoding and decoding, with multiple sampled segmentations per text."""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from laneledger.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from laneledger.llm.exchange import Batches
from laneledger.llm.lattice import Lattice, Sample, sample_without_replacement
from laneledger.llm.vocabulary import Vocabulary

_SAMPLES_SCHEMA = (
    "doc_id long, sample_no int, ids array<int>, log_prob double, log_inclusion double,"
    " round_trips boolean"
)

# Larger lattice batches have a lower proportion of distinct words. Sampling uses far more memory
# per byte, so it runs in smaller batches.
_LATTICE_BYTES = 2**20
_SAMPLING_BYTES = 2**18


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    k: int = 3,
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` segmentations of each text without replacement.

    Returns one row per ``doc_id`` and zero-based ``sample_no``, with the piece ``ids``, their
    ``log_prob`` over all segmentations of the text, and ``log_inclusion``. Weighting samples by
    ``exp(log_prob - log_inclusion)`` gives unbiased estimates of means over all segmentations.
    ``round_trips`` indicates whether the ids decode to the normalized text.

    Sampling is deterministic given the seed, the id (which may be null) and the text, so duplicate
    rows and retried tasks produce the same samples. Texts are never truncated. If a text has fewer
    than ``k`` segmentations, all are returned; a null or empty text has a single empty one. Empty
    input produces empty output, and other columns are ignored.

    Args:
        sharpness: Exponent applied to the probabilities (inverse temperature). At 0, all
            segmentations are equally likely.
    """
    if k < 1:
        raise ValueError(f"At least one sample is needed, not {k}")
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64(lit(seed), "doc_id").alias("seed"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        partial(_sample_batches, vocabulary, k, sharpness), _SAMPLES_SCHEMA
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, returning null if the array is null or has a null or unknown id.

    As in SentencePiece, a U+2581 in the original text decodes to a space.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        normalized_texts = vocabulary.spell(
            id_lists.flatten().to_numpy(), offsets
        ).to_pylist()
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            list(map(vocabulary.denormalize, normalized_texts)),
            pa.string(),
            mask=is_null,
        )

    all_ids_valid = forall(
        ids, lambda piece_id: piece_id.between(0, len(vocabulary.lengths) - 1)
    )
    return arrow_udf(decode, "string")(when(all_ids_valid, ids))


def _sample_batches(
    vocabulary: Vocabulary, k: int, sharpness: float, batches: Batches
) -> Batches:
    for batch in split_batches(batches, "text", _LATTICE_BYTES):
        texts = pa.array(
            map(vocabulary.normalize, batch["text"].to_pylist()), pa.large_binary()
        )
        lattice = Lattice(texts, vocabulary, sharpness)
        seeds = batch["seed"].to_numpy()
        for start, end in split_by_weight(
            np.diff(lattice.offsets) + 16, _SAMPLING_BYTES
        ):
            doc_samples = sample_without_replacement(
                lattice, seeds[start:end], k, start
            )
            yield _samples_to_batch(
                batch["doc_id"][start:end], texts[start:end], doc_samples, vocabulary
            )


def _samples_to_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    doc_samples: list[list[Sample]],
    vocabulary: Vocabulary,
) -> pa.RecordBatch:
    sample_counts = np.array([len(samples) for samples in doc_samples])
    doc_indices = np.arange(len(doc_samples)).repeat(sample_counts)
    paths, log_probs, log_inclusions = zip(
        *chain.from_iterable(doc_samples), strict=True
    )
    ids = np.concatenate(paths)
    offsets = lengths_to_offsets([len(path) for path in paths])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "sample_no": concat_ranges(0, sample_counts).astype(np.int32),
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trips": pc.equal(
                vocabulary.spell(ids, offsets), texts.take(doc_indices)
            ),
        }
    )
