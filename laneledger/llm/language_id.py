"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from laneledger.llm.arrays import to_byte_buffers, split_batches
from laneledger.llm.byte_network import PADDING, ByteNetwork, split_into_windows
from laneledger.llm.exchange import Batches
from laneledger.llm.frames import let, stored
from laneledger.operators.joins import broadcast_if_small

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training hyperparameters.

    Attributes:
        window: Input window size in bytes.
        widths: Convolution kernel widths, with ``filters`` filters per width.
        most_windows: Maximum number of labelled training windows. Windows are sampled by hash,
            roughly balanced across languages.
        steps: Number of training batches.
    """

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    most_windows: int = 20_000
    steps: int = 500
    seed: int = 0


class LanguageModel(NamedTuple):
    """A trained network with its language labels, in class order, and its window size."""

    network: ByteNetwork
    languages: list[str]
    window: int


def train_language_model(
    examples: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or letters."""
    labelled = examples.filter(isnotnull("lang") & _has_letter()).select("lang", "text")
    sample = _sample_windows(labelled, settings).toArrow()
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    network = ByteNetwork(
        len(languages), settings.widths, settings.filters, settings.seed
    )
    if len(languages) > 1:
        windows, _ = split_into_windows(
            *to_byte_buffers(sample["window"].combine_chunks()), settings.window
        )
        network.train(windows, labels, settings.steps)
    return LanguageModel(network, languages.tolist(), settings.window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's mean probability over all windows of the text, weighted
    by byte count, so mixed-language texts score lower. Ties are broken alphabetically. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ids do not affect predictions and may be null or duplicated. Empty input produces
    empty output, and other columns are ignored.
    """
    text = when(_has_letter() & lit(bool(model.languages)), col("text")).otherwise("")
    texts = docs.select(col("doc_id").cast("long"), text.cast("binary").alias("text"))
    return texts.mapInArrow(
        partial(_predict_batches, model), "doc_id long, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_windows(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    n_windows = F.sum(ceil(octet_length("text") / settings.window))
    window_counts = stored(labelled.groupBy("lang").agg(n_windows.alias("n_windows")))
    sample_rate = (
        settings.most_windows / max(window_counts.count(), 1) / col("n_windows")
    )

    def extract_windows(data: Column) -> Column:
        starts = sequence(lit(1), octet_length(data), lit(settings.window))
        return transform(starts, lambda start: substring(data, start, settings.window))

    hash_fraction = xxhash64(lit(settings.seed), "window") / 2.0**64 + 0.5
    return (
        labelled.join(broadcast_if_small(window_counts), "lang")
        .withColumn("window", explode(let(col("text").cast("binary"), extract_windows)))
        .select("lang", "window", (hash_fraction / sample_rate).alias("rank"))
        .filter("rank <= 1")
        .distinct()
        .orderBy("rank", "lang", "window")
        .limit(settings.most_windows)
    )


def _predict_batches(model: LanguageModel, batches: Batches) -> Batches:
    languages = pa.array([UNDETERMINED, *model.languages])
    for batch in split_batches(batches, "text", 2**20):
        data, offsets = to_byte_buffers(batch["text"])
        scores = np.zeros((len(batch), len(languages)))
        if len(data):
            windows, window_offsets = split_into_windows(data, offsets, model.window)
            byte_counts = np.count_nonzero(windows != PADDING, axis=1)[:, None]
            weighted_sums = np.add.reduceat(
                model.network.predict(windows) * byte_counts, window_offsets
            )
            scores[:, 1:] = weighted_sums / np.maximum(np.diff(offsets), 1)[:, None]
        predictions = {
            "lang_pred": languages.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})
