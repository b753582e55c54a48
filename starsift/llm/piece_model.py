"""Parser for the vocabulary and settings in a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the public SentencePiece protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_TRAINER_SPACE_AS_SUFFIX = 24
_TRAINER_UNKNOWN_SURFACE = 44
_NORMALIZER_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``pieces`` maps the text of each normal piece, with space markers replaced by spaces, to its id and score.
    ``surfaces`` holds the bytes that each id decodes to. ``byte_ids`` is empty without byte fallback.
    """

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    adds_leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raises ``ValueError`` if it has user-defined or disabled pieces."""
        fields = list(_fields(content))
        trainer = dict(_fields(dict(fields).get(_MODEL_TRAINER, b"")))
        normalizer = dict(_fields(dict(fields).get(_MODEL_NORMALIZER, b"")))
        model_type = trainer.get(_TRAINER_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_TRAINER_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models whose spaces lead a word are supported"
            )

        pieces = {}
        surfaces = []
        byte_ids = {}
        unknown_id = 0
        for piece_id, entry in enumerate(
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _MODEL_PIECE
        ):
            text = entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
            piece_type = entry.get(_PIECE_KIND, _NORMAL)
            if piece_type == _NORMAL:
                pieces[text] = (
                    piece_id,
                    struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0],
                )
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                surfaces.append(
                    bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
                )
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece_type == _UNKNOWN:
                surfaces.append(trainer.get(_TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode()))
                unknown_id = piece_id
            elif piece_type == _CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(f"piece {text!r} is user-defined or disabled")
        adds_leading_space = bool(normalizer.get(_NORMALIZER_DUMMY_PREFIX, True))
        return cls(
            pieces,
            surfaces,
            byte_ids,
            unknown_id,
            model_type == _BPE,
            adds_leading_space,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = message[position], position + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, position
