"""MinHash signatures of shingle sets, and near-duplicate verification of text pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pairfold.llm.words import TokenizedTexts, factorize_tuples

SKETCH_TYPE = "struct<n_shingles bigint, digest binary, buckets array<bigint>>"

_SHINGLES_PER_STEP = 128


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, in which every output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _unique_per_run(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted distinct values of each segment delimited by `offsets`."""
    for start, stop in pairwise(offsets.tolist()):
        ordered = np.sort(values[start:stop])
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _binomial_lower_bound(n_trials: int, p: float, alpha: float) -> int:
    """Return the largest k <= n_trials with P(X < k) <= alpha, for X ~ Binomial(n_trials, p)."""
    pmf = (
        math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
        for k in range(n_trials)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Each text is represented by its set of shingles of `shingle_words` words, after ASCII
    lower-casing. A shorter text forms a single shingle. Two texts are near duplicates if the
    Jaccard similarity of their sets is at least `min_percent`. At exactly that threshold, banding
    and the signature check each have a false negative rate of at most `miss_chance`. The rate is
    far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 64
    band_size: int = 4
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.n_bands, self.band_size) < 1:
            raise ValueError("shingle_words, n_bands and band_size must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        if not self.min_shared_bands:
            raise ValueError("to reach miss_chance, use more bands or smaller ones")

    @cached_property
    def min_shared_bands(self) -> int:
        band_match_prob = (self.min_percent / 100) ** self.band_size
        return _binomial_lower_bound(self.n_bands, band_match_prob, self.miss_chance)

    @cached_property
    def min_equal_minima(self) -> int:
        n_hashes = self.n_bands * self.band_size
        return _binomial_lower_bound(n_hashes, self.min_percent / 100, self.miss_chance)

    @cached_property
    def _hash_family(self) -> np.ndarray:
        """Coefficients for multiply-add-shift, a strongly universal hash of 32-bit keys."""
        indices = range(2 * self.n_bands * self.band_size)
        coefficients = [xxhash.xxh64_intdigest(b"%d" % i, self.seed) for i in indices]
        return np.array(coefficients, np.uint64).reshape(2, -1)

    def _hashed_sets(self, tokens: TokenizedTexts) -> list[np.ndarray]:
        vocab = [
            *tokens.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        windows = tokens.windows(self.shingle_words)
        hashes = np.zeros(len(windows.first_words), np.uint64)
        for word_ids in windows.places:
            hashes = _mix64(hashes + word_hashes[word_ids])
        return list(_unique_per_run(hashes, windows.offsets))

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the distinct 64-bit shingle hashes of each text."""
        sets = self._hashed_sets(TokenizedTexts.split(pc.ascii_lower(texts)))
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.large_list(pa.int64())
        )

    def _signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures as an array of shape (len(sets), n_bands, band_size)."""
        multipliers, addends = self._hash_family
        minima = np.full((len(sets), len(multipliers)), np.iinfo(np.uint64).max)
        for signature, hashes in zip(minima, sets):
            keys = hashes[:, None] >> np.uint64(32)
            for start in range(0, len(keys), _SHINGLES_PER_STEP):
                values = keys[start : start + _SHINGLES_PER_STEP] * multipliers
                values += addends
                np.minimum(signature, values.min(axis=0), out=signature)
        return (
            (minima >> np.uint64(32))
            .astype(np.uint32)
            .reshape(-1, self.n_bands, self.band_size)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, digest (null if empty) and LSH bucket per band."""
        sets = self._hashed_sets(TokenizedTexts.split(pc.ascii_lower(texts)))
        buckets = _mix64(np.arange(self.n_bands, dtype=np.uint64))
        for minima in np.moveaxis(self._signatures(sets), 2, 0):
            buckets = _mix64(buckets + minima)
        offsets = np.arange(len(sets) + 1) * self.n_bands
        fields = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            ),
            pa.LargeListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "buckets"])

    def _is_enough(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def connect(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Merge the `groups` connected by near-duplicate pairs in a bounded batch of texts.

        A candidate pair must share enough bands and MinHash values, and is then verified on its
        exact, unhashed shingle sets. Pairs that are already connected are skipped, so a cluster of
        near duplicates takes about one comparison per text. Pairs are also skipped if either text
        has too many shingles unique to it. A merged group takes the group id of its first text.
        """
        tokens = TokenizedTexts.split(pc.ascii_lower(texts))
        signatures = self._signatures(self._hashed_sets(tokens))
        windows = tokens.windows(self.shingle_words)
        sets = list(_unique_per_run(factorize_tuples(windows.places), windows.offsets))
        is_shared = np.bincount(np.concatenate(sets)) > 1
        shared = [shingles[is_shared[shingles]] for shingles in sets]
        sizes = np.array(list(map(len, sets)))
        n_shared = np.array(list(map(len, shared)))

        labels = groups.copy()
        in_current = np.zeros_like(is_shared)
        for current in range(len(sets) - 1):
            others = current + np.flatnonzero(labels[current:] != labels[current])
            max_overlap = np.minimum(n_shared[others], n_shared[current])
            others = others[
                self._is_enough(max_overlap, sizes[others] + sizes[current])
            ]
            if not len(others):
                continue
            is_equal = signatures[others] == signatures[current]
            is_candidate = is_equal.all(axis=2).sum(axis=1) >= self.min_shared_bands
            others = others[
                is_candidate & (is_equal.sum(axis=(1, 2)) >= self.min_equal_minima)
            ]
            in_current[shared[current]] = True
            overlap = np.array(
                [np.count_nonzero(in_current[shared[other]]) for other in others]
            )
            in_current[shared[current]] = False
            matches = others[self._is_enough(overlap, sizes[others] + sizes[current])]
            labels[np.isin(labels, labels[matches])] = labels[current]
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        return groups[first_indices[inverse]]
