"""Loaders for public tokenizer files, and a cache that avoids re-tokenizing repeated words."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Pre-tokenization regex for the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_LIST_TYPE = pa.large_list(pa.int32())


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving a relative path against $TOKENIZER_DIR if it is set.

    The content is serialized with the tasks, so only the driver needs the file.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    lines = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


class EncodingCache:
    """Encodes text pieces and caches the token ids for about `max_bytes` of text.

    When full, it evicts the least frequently used pieces, counting one use per batch.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.LargeListArray], max_bytes: int
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)

    def _places(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        # Build the hash table on the input, the smaller side, and probe it with the cached pieces.
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        new_ids = self._encode(misses.to_numpy(zero_copy_only=False).tolist())
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._uses = np.pad(self._uses + (input_indices >= 0), (0, len(misses)))
        return cache_indices

    def _forget_rare(self) -> None:
        sizes = pc.binary_length(self._pieces).to_numpy()
        if sizes.sum() > self._max_bytes:
            by_frequency = np.argsort(-self._uses, kind="stable")
            retained_indices = by_frequency[
                np.cumsum(sizes[by_frequency]) <= self._max_bytes * 3 // 4
            ]
            self._pieces, self._ids = self._pieces.take(
                retained_indices
            ), self._ids.take(retained_indices)
            self._uses = (self._uses[retained_indices] + 1) // 2

    def encode_texts(
        self, pieces: pa.DictionaryArray, offsets: np.ndarray
    ) -> pa.LargeListArray:
        """Return each text's token ids, where text i is `pieces[offsets[i]:offsets[i + 1]]`."""
        cache_indices = self._places(pieces.dictionary.cast(pa.large_string()))
        ids = self._ids.take(cache_indices[pieces.indices.to_numpy()])
        self._forget_rare()
        return pa.LargeListArray.from_arrays(ids.offsets.take(offsets), ids.values)
