"""Parse the fields needed for encoding and decoding from a SentencePiece ``.model`` file."""

import struct
from collections import defaultdict
from dataclasses import dataclass

SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces``, ``scores`` and ``kinds`` are indexed by id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    character_rules: bytes


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialised unigram or BPE model.

    Raises ``ValueError`` for features the transducers do not support, to avoid producing wrong ids.
    """
    model = _parse_fields(model_bytes)
    entries = [_parse_fields(entry) for entry in model[1]]
    trainer = _parse_fields(b"".join(model[2]))
    normaliser = _parse_fields(b"".join(model[3]))
    pieces = [_last_or_default(entry[1], b"").decode() for entry in entries]
    kinds = [_last_or_default(entry[3], NORMAL) for entry in entries]
    normal_pieces = {
        piece for piece, kind in zip(pieces, kinds, strict=True) if kind == NORMAL
    }
    checks = {
        "is neither unigram nor BPE": _last_or_default(trainer[3], UNIGRAM)
        not in (UNIGRAM, BPE),
        "lacks some of the byte pieces": kinds.count(BYTE)
        != 256 * _last_or_default(trainer[35], 0),
        "marks spaces at the ends of words": _last_or_default(trainer[24], 0),
        "leaves spaces unmarked": not _last_or_default(normaliser[5], 1)
        or " " in normal_pieces,
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces with characters that are no pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"Unsupported SentencePiece model: it {' and '.join(errors)}")
    return PieceModel(
        pieces,
        scores=[
            struct.unpack("<f", _last_or_default(entry[2], bytes(4)))[0]
            for entry in entries
        ],
        kinds=kinds,
        is_bpe=_last_or_default(trainer[3], UNIGRAM) == BPE,
        dummy_prefix=bool(_last_or_default(normaliser[3], 1)),
        squeeze_spaces=bool(_last_or_default(normaliser[4], 1)),
        character_rules=_last_or_default(normaliser[2], b""),
    )


def _last_or_default(values: list, default):
    return values[-1] if values else default


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size = {1: 8, 5: 4}.get(tag & 7)
            if size is None:
                size, pos = _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, pos + index + 1
    raise ValueError("Not a SentencePiece model")
