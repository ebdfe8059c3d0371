"""SentencePiece vocabulary lookup tables for lattice construction and decoding."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from laneledger.llm.arrays import from_byte_buffers, to_byte_buffers

# This byte never occurs in valid UTF-8, so no text piece contains it.
SEPARATOR = 0xFF

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"


class Vocabulary:
    """A SentencePiece vocabulary with byte fallback, over UTF-8 text with plain spaces.

    Attributes:
        log_probs: Each piece's log probability. Unigram models provide these as their scores. BPE
            scores are merge ranks, so probabilities are estimated from the ids using Zipf's law.
        lengths: The length in bytes of each piece's surface form.
        shorter: The id of each piece's longest proper prefix that is also a piece, or -1.
        joins: For every pair of bytes, whether they are adjacent in any piece.
    """

    def __init__(self, model_path: str | None = None) -> None:
        """Load the model from ``model_path``, or the default model from ``TOKENIZER_DIR``."""
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL))
        self._model = model = SentencePieceProcessor(model_proto=path.read_bytes())
        piece_ids = range(len(model))
        self._byte_ids = np.array(
            [piece for piece in piece_ids if model.is_byte(piece)]
        )
        if len(self._byte_ids) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        surfaces = [_piece_to_bytes(model, piece) for piece in piece_ids]
        text_to_id = {
            surfaces[piece]: piece
            for piece in piece_ids
            if _is_text_piece(model, piece)
        }
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_space = self.normalize("a") == b" a"

        self.lengths = np.array([len(surface) for surface in surfaces])
        self.log_probs = np.array([model.get_score(piece) for piece in piece_ids])
        if (self.log_probs == self.log_probs.round()).all():
            weights = 1 / np.arange(1, len(model) + 1)
            self.log_probs = np.log(weights / weights.sum())
        self.shorter = np.full(len(model), -1)
        self.joins = np.zeros((256, 256), bool)
        nodes = {b"": -1}
        for text, piece in text_to_id.items():
            for end in range(1, len(text) + 1):
                nodes.setdefault(text[:end], len(nodes) - 1)
                self.shorter[piece] = text_to_id.get(
                    text[: end - 1], self.shorter[piece]
                )
            self.joins[list(text[:-1]), list(text[1:])] = True
        prefixes = list(nodes)[1:]
        self._trie = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at_node = np.array(
            [text_to_id.get(prefix, -1) for prefix in prefixes]
        )

    def normalize(self, text: str) -> bytes:
        """Apply the model's normalization and return UTF-8 bytes with plain spaces."""
        return self._model.normalize(text).replace(_SPACE_MARK, " ").encode()

    def longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return the longest matching piece at each offset. Data must end with ``SEPARATOR``."""
        longest = self._byte_ids[data]
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(starts):
            nodes = self._trie.get_indexer(nodes * 256 + data[starts + depth])
            active = np.flatnonzero(nodes >= 0)
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
            pieces = self._piece_at_node[nodes]
            matches = np.flatnonzero(pieces >= 0)
            longest[starts[matches]] = pieces[matches]
        return longest

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences that start at the given offsets into normalized bytes."""
        data, piece_offsets = to_byte_buffers(self._surfaces.take(ids))
        return from_byte_buffers(data, piece_offsets[offsets])

    def denormalize(self, normalized: bytes) -> str:
        """Strip the leading space added by the model and decode, replacing invalid UTF-8."""
        return normalized.removeprefix(b" " * self._adds_space).decode(errors="replace")


def _is_text_piece(model: SentencePieceProcessor, piece: int) -> bool:
    predicates = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return not any(predicate(piece) for predicate in predicates)


def _piece_to_bytes(model: SentencePieceProcessor, piece: int) -> bytes:
    token = model.id_to_piece(piece)
    if model.is_byte(piece):
        return bytes([int(token.strip("<>"), 16)])
    if _is_text_piece(model, piece):
        return token.replace(_SPACE_MARK, " ").encode()
    return model.decode([piece]).encode()
