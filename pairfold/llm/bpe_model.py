"""Byte-level BPE model built from a rank file. Encodes pre-tokens to ids and decodes ids to bytes.

Adjacent parts of a pre-token are merged, lowest rank first and leftmost on ties, until no pair
forms a token. Short pre-tokens are merged in vectorised steps, with one matrix row each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairfold.llm.tasks import lengths_to_offsets
from pairfold.llm.vocabularies import parse_ranks

_MAX_MATRIX_WIDTH = 48
_NO_TOKEN = np.iinfo(np.int32).max


def _drop_one_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with element `columns[i]` removed from each row i."""
    keep_mask = np.ones(matrix.shape, bool)
    keep_mask[np.arange(len(matrix)), columns] = False
    return matrix[keep_mask].reshape(-1, matrix.shape[1] - 1)


class BpeModel:
    """A BPE vocabulary in which a token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._ranks = ranks
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged_ids = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NO_TOKEN)]
        ).T
        self._pairs = pairs.copy()
        self._joined = merged_ids.astype(np.int32)
        # The sentinel value 256 marks a pre-token boundary and never merges.
        self._byte_ids = np.array(
            [*(ranks[bytes([b])] for b in range(256)), _NO_TOKEN], np.int32
        )
        self._joined_bytes = self._join(self._byte_ids[:, None], self._byte_ids)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or _NO_TOKEN if it cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._joined[indices], _NO_TOKEN)

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return an array aligned with `data`, with each short pre-token's ids at its start offset.

        Each iteration adds the pre-tokens whose length equals the current width, then merges one
        pair per row. Rows with no mergeable pair are written to the output and dropped.
        """
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        max_width = lengths[lengths <= _MAX_MATRIX_WIDTH].max(initial=0)
        row_starts = starts[:0]
        parts, merges = (
            np.empty((0, max_width + padding), np.int32) for padding in (2, 1)
        )
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            padded = np.full((len(new_starts), width + 2), 256)
            padded[:, 1:-1] = data[new_starts[:, None] + np.arange(width)]
            row_starts = np.concatenate([row_starts, new_starts])
            parts = np.concatenate([parts, self._byte_ids[padded]])
            merges = np.concatenate(
                [merges, self._joined_bytes[padded[:, :-1], padded[:, 1:]]]
            )

            best = merges.argmin(axis=1)
            token = merges[np.arange(len(row_starts)), best]
            done = token == _NO_TOKEN
            ids[row_starts[done, None] + np.arange(width)] = parts[done, 1:-1]
            row_starts = row_starts[~done]
            best = best[~done]
            token = token[~done]
            parts = _drop_one_per_row(parts[~done], best)
            merges = _drop_one_per_row(merges[~done], best)
            rows = np.arange(len(row_starts))
            parts[rows, best] = token
            merges[rows, best - 1] = self._join(parts[rows, best - 1], token)
            merges[rows, best] = self._join(token, parts[rows, best + 1])
        return ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a single pre-token of any length in O(n log n) time."""
        size, get_rank = len(piece), self._ranks.get
        # The part that begins at i ends at ends[i]; the one that ends at i begins at starts[i].
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(piece[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(ends[:size]) if end
        ]

    def merge(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the ids of each pre-token. Pre-tokens found in the vocabulary are never split."""
        pieces = pre_tokens.cast(pa.binary())
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        content = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pieces)], pieces), b""
        )[0]
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        starts = offsets[:-1]
        is_split = vocab_ids == _NO_TOKEN
        data = np.frombuffer(content.as_py(), np.uint8)
        ids = self._merge_short(data, starts[is_split], lengths[is_split])
        ids[starts[~is_split]] = vocab_ids[~is_split]
        for i in np.flatnonzero(is_split & (lengths > _MAX_MATRIX_WIDTH)):
            piece_ids = self._merge_long(pieces[i].as_py())
            ids[starts[i] : starts[i] + len(piece_ids)] = piece_ids
        is_id = ids != _NO_TOKEN
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_id)[offsets], ids[is_id]
        )

    def encode(self, split_texts: Iterable[list[str]]) -> pa.LargeListArray:
        """Encode pre-tokenised texts to ids, merging each distinct pre-token only once."""
        pre_tokens, offsets = [], [0]
        for split_text in split_texts:
            pre_tokens += split_text
            offsets.append(len(pre_tokens))
        pieces = pa.array(pre_tokens, pa.string()).dictionary_encode()
        ids = self.merge(pieces.dictionary).take(pieces.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.array(offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to concatenated bytes, or null if it contains an invalid id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(is_known, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")


@lru_cache(maxsize=2)
def load_bpe_model(rank_file: bytes) -> BpeModel:
    return BpeModel(parse_ranks(rank_file))
