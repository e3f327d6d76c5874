"""Parse the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type enum values used in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer and normaliser messages, in that order.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_RULES = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE = 2
# Layout of the precompiled rules: trie size, trie, then null-terminated replacement strings.
_TRIE_START = 4
_VARINT, _FIXED_WIDTHS = 0, {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_WIDTHS:
            value = _FIXED_WIDTHS[wire_type]
        else:
            value, pos = _read_varint(message, pos)
        if wire_type != _VARINT:
            value, pos = message[pos : pos + value], pos + value
        yield field_number, value


@dataclass(frozen=True)
class PieceFile:
    """A parsed model: each piece's text (spaces unescaped), score and type, plus model settings."""

    spellings: list[str]
    scores: list[float]
    kinds: list[int]
    unknown_surface: str
    has_byte_fallback: bool
    adds_leading_space: bool
    squeezes_spaces: bool
    rule_trie: bytes
    replacements: list[bytes]

    @property
    def whole_pieces(self) -> dict[str, int]:
        """A mapping from each user-defined piece to its id."""
        return {
            self.spellings[i]: i
            for i, kind in enumerate(self.kinds)
            if kind == USER_DEFINED
        }

    @classmethod
    def parse(cls, content: bytes) -> PieceFile:
        """Parse a BPE model, raising ValueError if it might be encoded or decoded incorrectly."""
        fields = list(_iter_fields(content))
        pieces = [
            dict(_iter_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(_iter_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        piece_texts = [piece[_SPELLING].decode() for piece in pieces]
        rules = normaliser.get(_RULES, b"")
        collapses_spaces = bool(normaliser.get(_SQUEEZE_SPACES, True))
        trie_end = _TRIE_START + int.from_bytes(rules[:_TRIE_START], "little")
        unsupported_checks = {
            "is not BPE": trainer.get(_ALGORITHM) != _BPE,
            "has rules for decoding": denormaliser.get(_RULES),
            "both makes and squeezes runs of spaces": collapses_spaces
            and b"  " in rules[trie_end:],
            "has pieces with unmarked spaces": " " in "".join(piece_texts),
            "does not mark spaces": not normaliser.get(_MARK_SPACES, True),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "has unused pieces": UNUSED in kinds,
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise ValueError(
                f"cannot use a SentencePiece model that {' and '.join(reasons)}"
            )
        return cls(
            [piece_text.replace(SPACE_MARK, " ") for piece_text in piece_texts],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            kinds,
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            has_byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            adds_leading_space=bool(normaliser.get(_LEADING_SPACE, True)),
            squeezes_spaces=collapses_spaces,
            rule_trie=rules[_TRIE_START:trie_end],
            replacements=rules[trie_end:].split(b"\0"),
        )
