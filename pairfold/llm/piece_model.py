"""SentencePiece BPE, implemented as vectorised merge rounds.

The symbols of all words are stored in one flat array. Each round finds the lowest pair rank in
every word, merges the leftmost pair with that rank, and compacts the array. Words with no mergeable
pair are removed from the array until it is empty.

Other pairs of the same rank in a word are merged in the same round if no merge involving the new
piece could take priority, so a long run of one character takes only a few rounds. The rare word
still unfinished after `_ROUNDS` falls back to a heap, which gives the same ids in O(n log n) time.
"""

from __future__ import annotations

import codecs
import heapq
import re
from functools import cache, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairfold.llm.piece_file import BYTE, CONTROL, NORMAL, UNKNOWN, PieceFile
from pairfold.llm.piece_text import (
    Normaliser,
    UserDefinedPieceMatcher,
    select_leftmost_matches,
)
from pairfold.llm.runs import (
    code_points,
    split_bytes,
    differs_from_previous,
    concat_utf8,
    positions_in_runs,
    expand_ranges,
)
from pairfold.llm.tasks import lengths_to_offsets, chunk_slices
from pairfold.llm.words import offsets_to_segment_ids

_ROUNDS = 128
_NO_PAIR = np.iinfo(np.int32).max
_REMOVED = -1
_N_CODE_POINTS = 0x110000
_BYTES_PER_STEP = 1 << 18
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _replace_one_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _replace_one_byte)


class _PairHashTable:
    """A linear-probing hash table with vectorised lookups."""

    def __init__(self, keys: np.ndarray):
        self._bits = len(keys).bit_length() + 2
        order = np.argsort(self._home(keys), kind="stable")
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys[order]) - indices) + indices
        self._keys = np.append(keys, _REMOVED)
        self._entries = np.full((1 << self._bits) + len(keys), len(keys), np.int32)
        self._entries[slots] = order

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the stored keys, or the number of stored keys if missing."""
        slots = self._home(keys)
        indices = self._entries[slots]
        pending = np.arange(len(keys))
        probed_keys = self._keys[indices]
        while len(
            collisions := np.flatnonzero(
                (probed_keys != keys) & (probed_keys != _REMOVED)
            )
        ):
            pending = pending[collisions]
            keys = keys[collisions]
            slots = slots[collisions] + 1
            indices[pending] = self._entries[slots]
            probed_keys = self._keys[indices[pending]]
        return indices


class PieceEncoder:
    """Encodes texts as ids. Symbols are piece ids, or higher for out-of-vocabulary characters."""

    def __init__(self, file: PieceFile):
        self._normalised = Normaliser(file)
        self._n_ids = len(file.kinds)
        self._unknown_id = None if file.has_byte_fallback else file.kinds.index(UNKNOWN)
        user_defined = file.whole_pieces
        self._whole_pieces = UserDefinedPieceMatcher(list(user_defined))
        self._whole_words = pa.array(
            [piece.encode() for piece in user_defined], pa.large_binary()
        )
        self._whole_ids = pa.array(
            [[i] for i in user_defined.values()], pa.large_list(pa.int32())
        )
        self._byte_ids = np.zeros(256, np.int32)
        symbols = {}
        for piece_id, (piece_text, kind) in enumerate(zip(file.spellings, file.kinds)):
            if kind == NORMAL:
                symbols[piece_text] = piece_id
            elif kind == BYTE:
                self._byte_ids[int(piece_text[1:-1], 16)] = piece_id
        self._cuts_at_spaces = not any(re.search("[^ ] ", piece) for piece in symbols)
        oov_chars = sorted(set("".join(symbols)) - set(symbols))
        symbols |= {char: self._n_ids + i for i, char in enumerate(oov_chars)}
        self._n_symbols = self._n_ids + len(oov_chars) + 1
        self._symbol_of = np.full(_N_CODE_POINTS, self._n_symbols - 1, np.int32)
        for char in (piece for piece in symbols if len(piece) == 1):
            self._symbol_of[ord(char)] = symbols[char]

        merges = sorted(
            (symbols[piece[:split]], symbols[piece[split:]], piece_id)
            for piece, piece_id in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        # Equal scores share a rank. Out-of-vocabulary symbols rank last.
        scores = np.pad(
            file.scores, (0, self._n_symbols - self._n_ids), constant_values=-np.inf
        )
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self._pairs = _PairHashTable(left * self._n_symbols + right)
        self._joined = np.append(merged, _REMOVED).astype(np.int32)
        self._ranks = np.append(ranks[merged], np.int32(_NO_PAIR))
        self._merges_all_at_once = np.ones(self._n_symbols, bool)
        for part in (left, right):
            self._merges_all_at_once[ranks[part[ranks[merged] <= ranks[part]]]] = False

    def _join(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merge rank (_NO_PAIR if unmergeable) and merged piece id."""
        indices = self._pairs.find(
            np.multiply(left, self._n_symbols, dtype=np.int64) + right
        )
        return self._ranks[indices], self._joined[indices]

    def _chosen(
        self, ranks: np.ndarray, lowest: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the start indices of the pairs to merge in this round."""
        candidates = np.flatnonzero((ranks == lowest) & (ranks != _NO_PAIR))
        run_positions = positions_in_runs(
            differs_from_previous(candidates - np.arange(len(candidates)))
        )
        can_batch_merge = self._merges_all_at_once[ranks[candidates]] & (
            run_positions % 2 == 0
        )
        return candidates[differs_from_previous(word_ids[candidates]) | can_batch_merge]

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply all merges, returning final symbols at their start index and _REMOVED elsewhere."""
        result = np.full(len(symbols), _REMOVED, np.int32)
        positions, word_ids = np.arange(
            len(symbols), dtype=np.int32
        ), offsets_to_segment_ids(offsets).astype(np.int32)
        ranks = self._join(symbols, np.roll(symbols, -1))[0]
        ranks[offsets[1:] - 1] = _NO_PAIR
        for _ in range(_ROUNDS):
            if not len(symbols):
                return result
            word_starts = np.flatnonzero(differs_from_previous(word_ids))
            lengths = np.diff(word_starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            is_active = min_ranks != _NO_PAIR
            done = np.flatnonzero(~is_active)
            result[positions[done]] = symbols[done]

            merge_starts = self._chosen(ranks, min_ranks, word_ids)
            symbols[merge_starts] = self._join(
                symbols[merge_starts], symbols[merge_starts + 1]
            )[1]
            ranks[merge_starts], is_active[merge_starts + 1] = _NO_PAIR, False
            active = np.flatnonzero(is_active)
            symbols, ranks, positions, word_ids = (
                a[active] for a in (symbols, ranks, positions, word_ids)
            )

            merged = active.searchsorted(merge_starts)
            stale = np.concatenate(
                [merged[merged > 0] - 1, merged[merged < len(active) - 1]]
            )
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            ranks[stale] = self._join(symbols[stale], symbols[stale + 1])[0]
        for start, stop in pairwise(
            [*np.flatnonzero(differs_from_previous(word_ids)), len(word_ids)]
        ):
            result[positions[start:stop]] = self._finish(symbols[start:stop].tolist())
        return result

    def _finish(self, symbols: list[int]) -> list[int]:
        """Like `_merge`, but merge a single long word one pair at a time using a heap."""
        size, heap = len(symbols), []
        next_index = list(range(1, size + 1))
        prev_index = list(range(-1, size))

        @cache
        def lookup_merge(left: int, right: int) -> list[int]:
            return np.concatenate(
                self._join(np.array([left]), np.array([right]))
            ).tolist()

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < size:
                rank, piece = lookup_merge(symbols[left], symbols[right])
                if rank != _NO_PAIR:
                    heapq.heappush(heap, (rank, left, right, symbols[right], piece))

        for left in range(size):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, expected, piece = heapq.heappop(heap)
            if symbols[left] != _REMOVED and symbols[right] == expected:
                symbols[left], symbols[right] = piece, _REMOVED
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return symbols

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        char_codes, offsets = code_points(words)
        symbols = self._merge(self._symbol_of[char_codes], offsets)
        is_oov = symbols >= self._n_ids
        oov_codes = char_codes[is_oov]
        counts = (symbols != _REMOVED).astype(np.int64)
        fallback_ids = self._unknown_id
        if fallback_ids is None:
            counts[is_oov] += np.searchsorted(
                [0x80, 0x800, 0x10000], oov_codes, "right"
            )
            content = oov_codes.tobytes().decode("utf-32-le").encode()
            fallback_ids = self._byte_ids[np.frombuffer(content, np.uint8)]
        ids = np.repeat(symbols, counts)
        ids[ids >= self._n_ids] = fallback_ids
        return pa.LargeListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, including leading spaces, and the index of each text's first word.

        Each user-defined piece is treated as a separate word.
        """
        content, offsets = concat_utf8(self._normalised(texts))
        is_space = np.frombuffer(content, np.uint8) == _SPACE
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuts_at_spaces:
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        starts, stops, _ = select_leftmost_matches(
            self._whole_pieces.matches(content, offsets)
        ).T
        is_boundary[expand_ranges(starts, stops - starts)[1]] = False
        is_boundary[np.concatenate([offsets, starts, stops])] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(content, boundaries), boundaries.searchsorted(offsets)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the ids of each text. Words are deduplicated so each is encoded only once."""
        words, text_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.large_string())
        chunks = list(
            chunk_slices(pc.binary_length(distinct_words).to_numpy(), _BYTES_PER_STEP)
        )
        ids_by_word = [
            self._encode_words(distinct_words[chunk]) for chunk in chunks or [slice(0)]
        ]
        bpe_indices = pa.array(
            np.arange(len(distinct_words), dtype=np.int32) + len(self._whole_ids)
        )
        lookup_indices = pc.coalesce(
            pc.index_in(dict_encoded.dictionary, self._whole_words), bpe_indices
        )
        ids = pa.concat_arrays([self._whole_ids, *ids_by_word]).take(
            lookup_indices.take(dict_encoded.indices)
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            ids.offsets.take(text_offsets), ids.values
        )
        return (
            ids_by_text
            if self._unknown_id is None
            else _collapse_repeats(ids_by_text, self._unknown_id)
        )


def _collapse_repeats(lists: pa.LargeListArray, value: int) -> pa.LargeListArray:
    """Collapse consecutive occurrences of `value` in each list into one."""
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()
    keep_mask = (values != value) | differs_from_previous(
        values, offsets_to_segment_ids(offsets)
    )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], values[keep_mask]
    )


class PieceDecoder:
    """Decodes piece ids to texts."""

    def __init__(self, file: PieceFile):
        def get_surface(piece_text: str, kind: int, is_first: bool) -> bytes:
            if kind == BYTE:
                return bytes([int(piece_text[1:-1], 16)])
            strips_space = is_first and (
                file.adds_leading_space or file.squeezes_spaces
            )
            text = piece_text.removeprefix(" " * strips_space)
            return {CONTROL: "", UNKNOWN: file.unknown_surface}.get(kind, text).encode()

        # Store the mid-text surface forms of all pieces, followed by their start-of-text forms.
        pieces = list(zip(file.spellings, file.kinds))
        surfaces = [
            get_surface(*piece, is_first)
            for is_first in (False, True)
            for piece in pieces
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_shown = np.array(file.kinds) != CONTROL
        is_trimmed_space = [
            file.squeezes_spaces and piece_text == " " for piece_text in file.spellings
        ]
        self._begins_text = self._is_shown & ~np.array(is_trimmed_space)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, or to null if it contains an invalid id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        n_ids = len(self._is_shown)
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        is_visible = self._is_shown.take(flat_ids, mode="clip")
        content_positions = np.append(
            np.flatnonzero(self._begins_text.take(flat_ids, mode="clip")), len(flat_ids)
        )
        prefix_ends = np.minimum(
            content_positions[content_positions.searchsorted(offsets[:-1])] + 1,
            offsets[1:],
        )
        surface_indices = flat_ids.astype(np.int64)
        surface_indices[
            expand_ranges(offsets[:-1], prefix_ends - offsets[:-1])[1]
        ] += n_ids
        surfaces = self._surfaces.take(
            pa.array(surface_indices, mask=(flat_ids < 0) | (flat_ids >= n_ids))
        )
        surfaces_by_text = pa.LargeListArray.from_arrays(offsets, surfaces)
        if is_visible.all():
            segments = (
                [content]
                for content in pc.binary_join(surfaces_by_text, b"").to_pylist()
            )
        else:
            segments = map(_split_on_controls, surfaces_by_text.to_pylist())
        return pa.array(map(_decode_segments, segments), pa.large_string())


def _split_on_controls(surfaces: list[bytes | None]) -> list[bytes | None]:
    """Split at control pieces, which decode to nothing but cannot be spanned by a character."""
    return (
        [None]
        if None in surfaces
        else [b"".join(run) for _, run in groupby(surfaces, bool)]
    )


def _decode_segments(stretches: list[bytes | None]) -> str | None:
    if None in stretches:
        return None
    return "".join(segment.decode(errors="replace_each_byte") for segment in stretches)


@lru_cache(maxsize=2)
def load_piece_codec(model_file: bytes) -> tuple[PieceEncoder, PieceDecoder]:
    file = PieceFile.parse(model_file)
    return PieceEncoder(file), PieceDecoder(file)
