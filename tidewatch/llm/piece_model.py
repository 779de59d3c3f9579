"""Read the vocabulary from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections import defaultdict
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

import numpy as np

# Protobuf field numbers in the model file. UNIGRAM is the model type whose scores are log probabilities.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, UNIGRAM = 3, 1
ADD_DUMMY_PREFIX = 3


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind = PieceKind.NORMAL


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary, with pieces ordered by id and scored by log probability."""

    pieces: list[Piece]
    dummy_prefix: bool = True

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Read a model file. BPE scores are merge ranks, so they are converted to log probabilities."""
        model = _fields(Path(path).read_bytes())
        trainer, normalizer = (
            _fields(b"".join(model[field_number]))
            for field_number in (TRAINER, NORMALIZER)
        )
        pieces = [_parse_piece(_fields(message)) for message in model[PIECES]]
        if trainer.get(MODEL_TYPE, [UNIGRAM])[-1] != UNIGRAM:
            pieces = _with_zipf_scores(pieces)
        return cls(pieces, bool(normalizer.get(ADD_DUMMY_PREFIX, [True])[-1]))


def _with_zipf_scores(pieces: list[Piece]) -> list[Piece]:
    """Assign log probabilities using Zipf's law: the probability at rank ``r`` is proportional to ``1 / r``."""
    normal_ids = [
        piece_id
        for piece_id, piece in enumerate(pieces)
        if piece.kind == PieceKind.NORMAL
    ]
    weights = 1 / np.arange(1, len(normal_ids) + 1)
    ranked_ids = sorted(normal_ids, key=lambda piece_id: -pieces[piece_id].score)
    scores = dict(zip(ranked_ids, np.log(weights / weights.sum()).tolist()))
    return [
        piece._replace(score=scores.get(piece_id, 0.0))
        for piece_id, piece in enumerate(pieces)
    ]


def _parse_piece(fields: dict[int, list]) -> Piece:
    [score] = struct.unpack("<f", fields.get(PIECE_SCORE, [bytes(4)])[-1])
    return Piece(
        fields[PIECE_TEXT][-1].decode(),
        score,
        PieceKind(fields.get(PIECE_KIND, [PieceKind.NORMAL])[-1]),
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: ints for varints, bytes otherwise."""
    fixed_sizes = {1: 8, 5: 4}
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = (
            stream.read(fixed_sizes.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )
        fields[field_number].append(value)
    return fields


def _read_varint(stream: BytesIO) -> int:
    [byte] = stream.read(1)
    return byte if byte < 0x80 else (byte & 0x7F) | _read_varint(stream) << 7
