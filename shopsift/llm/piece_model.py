"""Loading and validation of SentencePiece model files."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_ALGORITHM, _UNIGRAM, _BPE = 3, 1, 2
_WHITESPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``pieces`` and ``scores`` are indexed by id; special and byte tokens have piece ''.

    Pieces store the space marker as a plain space. ``byte_ids`` holds the ids of the 256 byte tokens, ``merges`` is
    true for BPE and false for unigram models, and ``leading_space`` controls whether a space is prepended to each text.
    """

    pieces: Sequence[str]
    scores: Sequence[float]
    byte_ids: Sequence[int]
    merges: bool
    leading_space: bool = True


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file on the driver, by default ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory.

    Only lossless unigram and BPE models are supported: those with byte fallback and no input normalisation.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    pieces = []
    scores = []
    byte_ids = {}
    piece_types = set()
    specs: dict[int, dict] = {_TRAINER: {}, _NORMALISER: {}}
    for field_number, message in _iter_protobuf_fields(Path(path).read_bytes()):
        if field_number in specs:
            specs[field_number].update(_iter_protobuf_fields(message))
        elif field_number == _PIECE:
            entry = dict(_iter_protobuf_fields(message))
            text = entry[_TEXT].decode()
            piece_type = entry.get(_KIND, _NORMAL)
            if piece_type == _BYTE:
                byte_ids[int(text[1:-1], 16)] = len(pieces)
            piece_types.add(piece_type)
            pieces.append(
                text.replace(SPACE_MARKER, " ") if piece_type == _NORMAL else ""
            )
            scores.append(struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0])

    trainer = specs[_TRAINER]
    normaliser = specs[_NORMALISER]
    algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
    violations = {
        "is neither a unigram nor a BPE model": algorithm not in (_UNIGRAM, _BPE),
        "has no byte fallback": len(byte_ids) < 256,
        "rewrites its input": normaliser.get(_CHARACTER_MAP)
        or normaliser.get(_SQUEEZE_SPACES, True),
        "has user-defined symbols": _USER_DEFINED in piece_types,
        "marks the ends of words": trainer.get(_WHITESPACE_AS_SUFFIX_FIELD),
    }
    if any(violations.values()):
        raise ValueError(
            f"{path} {' and '.join(reason for reason, failed in violations.items() if failed)}"
        )
    leading_space = bool(normaliser.get(_DUMMY_PREFIX, True))
    return PieceModel(
        pieces,
        scores,
        [byte_ids[value] for value in range(256)],
        algorithm == _BPE,
        leading_space,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
