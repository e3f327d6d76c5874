"""SentencePiece text normalisation: replacement rules and whitespace handling.

Each batch is concatenated into one byte buffer and matched at all positions at once. When matches
overlap, the one that a left-to-right scan would find first is kept.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairfold.llm.piece_file import SPACE_MARK, PieceFile
from pairfold.llm.runs import split_bytes, concat_utf8
from pairfold.llm.tasks import lengths_to_offsets

# Rows of (start, stop, replacement index), where start and stop are byte offsets into the batch.
Matches = np.ndarray

_UNCHANGED = -1
_POSITIONS_PER_STEP = 1 << 17


def select_leftmost_matches(matches: Matches) -> Matches:
    """Select non-overlapping matches from left to right, breaking ties by input order."""
    matches = matches[np.argsort(matches[:, 0], kind="stable")]
    starts, stops, _ = matches.T
    keep_mask = np.ones(len(matches), bool)
    last_stop = 0
    for prev_index in np.flatnonzero(starts[1:] < np.maximum.accumulate(stops)[:-1]):
        last_stop = stops[prev_index] if keep_mask[prev_index] else last_stop
        keep_mask[prev_index + 1] = starts[prev_index + 1] >= last_stop
    return matches[keep_mask]


class UserDefinedPieceMatcher:
    """Finds a model's user-defined pieces, which are never normalised, split or merged."""

    def __init__(self, pieces: Sequence[str]):
        longest_first = sorted(
            (piece.encode() for piece in pieces), key=len, reverse=True
        )
        alternation = b"|".join(map(re.escape, longest_first))
        self._pattern = re.compile(b"(?=(%b))" % alternation) if alternation else None

    def matches(self, content: bytes, offsets: np.ndarray) -> Matches:
        """Find the longest piece at each position within the texts delimited by `offsets`."""
        text_bounds = pairwise(offsets.tolist()) if self._pattern else ()
        matches = (
            match
            for bounds in text_bounds
            for match in self._pattern.finditer(content, *bounds)
        )
        return np.fromiter(
            ((*match.span(1), _UNCHANGED) for match in matches), (np.int64, 3)
        )


class _NormalisationRules:
    """A model's replacement rules, with keys stored in a double-array trie (Aoe, 1989)."""

    def __init__(self, trie: bytes, replacements: Sequence[bytes]):
        units = np.frombuffer(trie, "<u4").astype(np.int64)
        # A unit holds either a value, or a byte label, an end-of-key flag and a child offset.
        self._bytes = units & 0x800000FF
        self._ends_key = units & 0x100 > 0
        self._to_children = units >> 10 << ((units & 0x200) >> 6)
        starts = lengths_to_offsets([len(text) + 1 for text in replacements])
        self._replacement_of = starts.searchsorted(units & 0x7FFFFFFF)
        self.replacements = pa.array(replacements, pa.large_binary())

    def _longest(
        self, content: np.ndarray, is_boundary: np.ndarray, starts: np.ndarray
    ) -> Matches:
        """Find the longest matches by traversing the trie from all starts at once, byte by byte."""
        matches = np.column_stack([starts, starts, starts])
        active = np.arange(len(starts))
        positions = starts
        nodes = self._to_children[0]
        while len(active):
            nodes = nodes ^ content[positions]
            matched = np.flatnonzero(self._bytes[nodes] == content[positions])
            active = active[matched]
            positions = positions[matched] + 1
            nodes = nodes[matched]
            is_terminal = self._ends_key[nodes]
            nodes = nodes ^ self._to_children[nodes]
            matches[active[is_terminal], 1] = positions[is_terminal]
            matches[active[is_terminal], 2] = self._replacement_of[nodes[is_terminal]]
            in_bounds = ~is_boundary[positions]
            active = active[in_bounds]
            positions = positions[in_bounds]
            nodes = nodes[in_bounds]
        return matches[matches[:, 1] > starts]

    def matches(self, content: bytes, offsets: np.ndarray) -> list[Matches]:
        """Find the longest key at each position within the texts delimited by `offsets`."""
        buffer = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        chunks = pairwise([*range(0, len(buffer), _POSITIONS_PER_STEP), len(buffer)])
        return [
            self._longest(buffer, is_boundary, np.arange(*chunk)) for chunk in chunks
        ]


class Normaliser:
    """Normalises texts for BPE merging, using plain spaces in place of the space marker."""

    def __init__(self, file: PieceFile):
        self._prefix = " " * file.adds_leading_space
        self._squeezes = file.squeezes_spaces
        self._rules = (
            _NormalisationRules(file.rule_trie, file.replacements)
            if file.rule_trie
            else None
        )
        self._spared = UserDefinedPieceMatcher(
            [piece.replace(" ", SPACE_MARK) for piece in file.whole_pieces]
        )

    def _replaced(self, texts: pa.Array) -> pa.Array:
        content, offsets = concat_utf8(texts)
        candidates = self._spared.matches(content, offsets), *self._rules.matches(
            content, offsets
        )
        matches = select_leftmost_matches(np.concatenate(candidates))
        starts, stops, replacements = matches[matches[:, 2] != _UNCHANGED].T
        boundaries = np.unique(np.concatenate([offsets, starts, stops]))
        segments = split_bytes(content, boundaries)
        part_indices = np.arange(len(segments))
        part_indices[boundaries.searchsorted(starts)] = len(segments) + replacements
        parts = pa.concat_arrays([segments, self._rules.replacements]).take(
            part_indices
        )
        parts_by_text = pa.LargeListArray.from_arrays(
            boundaries.searchsorted(offsets), parts
        )
        return pc.binary_join(parts_by_text, pa.scalar(b"", pa.large_binary())).cast(
            pa.large_string()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalise texts. Literal space markers are right-trimmed like spaces, not collapsed."""
        is_empty = pc.equal(texts, "")
        if self._rules:
            texts = self._replaced(texts)
        if self._squeezes:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            is_empty, unescaped, pc.binary_replace_slice(unescaped, 0, 0, self._prefix)
        )
        return pc.utf8_rtrim(prefixed, " ") if self._squeezes else prefixed
