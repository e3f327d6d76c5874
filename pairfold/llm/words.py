"""Encode the words and sliding word windows of a batch of texts as integer arrays."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairfold.llm.tasks import lengths_to_offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _factorize(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1]


def factorize_tuples(code_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Assign dense, collision-free ids to the tuples formed by parallel arrays of 32-bit codes."""
    codes, *remaining = code_arrays
    for next_codes in remaining:
        radix = int(next_codes.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = _factorize(codes)
        codes = codes.astype(np.int64) * radix + next_codes
    return _factorize(codes)


@dataclass(frozen=True)
class WordWindows:
    """Sliding word windows (n-grams). `places[k]` holds the code of each window's k-th word."""

    places: list[np.ndarray]
    first_words: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, in order. Text i starts at `offsets[i]`.

    Words are delimited by ASCII whitespace.
    """

    values: pa.DictionaryArray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(tokens.values.filter(is_word).dictionary_encode(), offsets)

    @property
    def codes(self) -> np.ndarray:
        return self.values.indices.to_numpy()

    @property
    def distinct(self) -> pa.Array:
        return self.values.dictionary

    def windows(self, width: int) -> WordWindows:
        """Return the sliding windows of `width` words for each text.

        A text shorter than `width` produces one window, padded with the code `len(distinct)`.
        A text with no words produces none.
        """
        n_words = np.diff(self.offsets)
        offsets = lengths_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
        text_ids = offsets_to_segment_ids(offsets)
        window_starts = np.arange(offsets[-1]) + (self.offsets - offsets)[text_ids]
        text_lengths = n_words[text_ids]
        pad_code = len(self.distinct)
        codes_by_position = [
            np.where(
                k < text_lengths,
                self.codes.take(window_starts + k, mode="clip"),
                pad_code,
            )
            for k in range(width)
        ]
        return WordWindows(codes_by_position, window_starts, offsets)
