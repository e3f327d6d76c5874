"""Encode texts as token ids with the `tokenizers` library, caching the result per distinct word.

A byte-level tokenizer never merges across pre-tokens. A text can therefore be split at any
guaranteed pre-token boundary, and concatenating the ids of its pieces gives the ids of the text.
"""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pairfold.llm.tasks import lengths_to_offsets
from pairfold.llm.vocabularies import ID_LIST_TYPE, EncodingCache

_CACHE_BYTES = 8 << 20

# In ASCII text, a transition to a later class in this order always ends a pre-token.
_CHAR_CLASSES = (
    string.ascii_letters + string.digits,
    string.punctuation,
    string.whitespace,
)
_CHAR_RANKS = {
    ord(char): rank for rank, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_LEFT_BYTE_RANKS = bytes(
    _CHAR_RANKS.get(byte, len(_CHAR_CLASSES)) for byte in range(256)
)
_RIGHT_BYTE_RANKS = bytes(_CHAR_RANKS.get(byte, 0) for byte in range(256))
# A space before a visible character starts a pre-token. These bytes may start non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_VISIBLE_LEAD_BYTE = bytes(
    byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)
)

# A Latin-1 word is a single pre-token, so it can be passed directly to the tokenizer's model. In
# the model's alphabet, printable bytes map to themselves and the rest to code points from U+0100.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at pre-token boundaries and return all pieces and each text's first piece index."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(contents)
    text_offsets = lengths_to_offsets(list(map(len, contents)))

    def translate_bytes(table: bytes | None) -> np.ndarray:
        return np.frombuffer(data.translate(table), np.uint8)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        translate_bytes(_LEFT_BYTE_RANKS)[:-1] < translate_bytes(_RIGHT_BYTE_RANKS)[1:]
    )
    is_boundary[:-2] |= (translate_bytes(None)[:-1] == ord(" ")) & translate_bytes(
        _IS_VISIBLE_LEAD_BYTE
    )[1:].view(bool)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


def _supports_presplitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
    )


class TextEncoder:
    """A tokenizer that adds no special tokens and encodes any in the input as ordinary text."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._may_cut = _supports_presplitting(json.loads(definition))
        self._memo = EncodingCache(self._encode_pieces, _CACHE_BYTES)
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_piece(self, piece: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(piece):
            return self._encode_text(piece)
        byte_level_text = (
            piece.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return [token.id for token in self._model.tokenize(byte_level_text)]

    def _encode_pieces(self, pieces: list[str]) -> pa.LargeListArray:
        return pa.array(map(self._encode_piece, pieces), ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        if not self._may_cut:
            return pa.array(map(self._encode_text, texts.to_pylist()), ID_LIST_TYPE)
        pieces, offsets = _split_texts(texts)
        return self._memo.encode_texts(pieces.dictionary_encode(), offsets)


@lru_cache(maxsize=1)
def get_text_encoder(definition: bytes) -> TextEncoder:
    return TextEncoder(definition)
