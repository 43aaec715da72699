"""Parse SentencePiece `.model` files, which are serialized protocol buffers."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Piece types, model types and field numbers, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER = 1, 2
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE_FIELD = 3
_VARINT, _LENGTH_PREFIXED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceModel(NamedTuple):
    """A parsed BPE or unigram model, with pieces, scores and types indexed by piece ID."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    serialized: bytes


def parse_model(serialized: bytes) -> PieceModel:
    """Read a BPE or unigram model. It needs byte fallback, and may have no user-defined pieces."""
    fields = list(_iter_protobuf_fields(serialized))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    model_type = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b""))).get(
        _MODEL_TYPE_FIELD, _UNIGRAM
    )
    types = [entry.get(_TYPE, NORMAL) for entry in entries]
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("Only BPE and unigram models are supported")
    if types.count(BYTE) != 256 or {USER_DEFINED, UNUSED} & set(types):
        raise ValueError(
            "The model needs byte fallback, and no user-defined or unused pieces"
        )
    return PieceModel(
        [entry[_TEXT].decode() for entry in entries],
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
        types,
        model_type == _BPE,
        serialized,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_WIRE_TYPE_SIZES:
            size = _FIXED_WIRE_TYPE_SIZES[wire_type]
        elif wire_type in (_VARINT, _LENGTH_PREFIXED):
            size, offset = _read_varint(message, offset)
        else:
            raise ValueError("This is not a SentencePiece model")
        if wire_type == _VARINT:
            yield field_number, size
        else:
            yield field_number, message[offset : offset + size]
            offset += size


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("This is not a SentencePiece model")
