"""Compact similarity fingerprints using one-permutation MinHash and only native Spark expressions.

Each shingle is hashed once, and the top bits of the hash select its bin (Li, Owen and Zhang, 2012).
An empty bin is filled from the first non-empty bin in its probe sequence (Shrivastava, "Optimal
densification for fast and accurate minwise hashing", 2017). Only the lowest bits of each minimum
are kept, and the estimate is corrected for the resulting random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.llm.frames import let, text_of

_LONG_BITS = 64
_HASH_BITS = 62
_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """A fingerprint scheme over word shingles, keeping `n_bins` minima of `bits` bits each."""

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.shingle_words < 1:
            raise ValueError(
                "bits must be a power of two up to 32, and shingle_words positive"
            )
        if self.n_bins.bit_count() != 1 or self.n_bins * self.bits < _LONG_BITS:
            raise ValueError(
                "n_bins must be a power of two that fills at least 64 bits"
            )

    @property
    def _bin_shift(self) -> int:
        return _HASH_BITS - (self.n_bins.bit_length() - 1)

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, self._bin_shift)

    def shingle_hashes(self, text: Column) -> Column:
        """Return one 62-bit hash per shingle. Empty or too-short texts form a single shingle."""
        words = F.array_remove(F.split(F.lower(text), r"\s+"), "")

        def hash_shingles(hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                value = F.xxhash64(
                    F.lit(self.seed), F.slice(hashes, start, self.shingle_words)
                )
                return F.shiftrightunsigned(value, _LONG_BITS - _HASH_BITS)

            count = F.greatest(F.size(hashes) - (self.shingle_words - 1), F.lit(1))
            return F.transform(F.sequence(F.lit(1), count), hash_shingle_at)

        return let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)

    def bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for empty bins.

        Each bin's largest possible value is added as a sentinel, so every bin has a first element.
        """
        bin_max = (1 << self._bin_shift) - 1
        sentinels = F.sequence(
            F.lit(bin_max), F.lit((1 << _HASH_BITS) - 1), F.lit(bin_max + 1)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first(value: Column, index: Column) -> Column:
                return ~self._bin(value).eqNullSafe(
                    self._bin(F.get(sorted_hashes, index - 1))
                )

            return F.filter(sorted_hashes, is_first)

        minima = let(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)
        return F.transform(
            minima, lambda v: F.when(v.bitwiseAND(bin_max) != bin_max, v)
        )

    def densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence.

        A few direct probes nearly always succeed. The fallback ranks candidates by a hash of both
        bin indices, so it only needs to scan non-empty bins. The copied value is rehashed; otherwise
        bins filled from the same source would have correlated collisions.
        """

        def fill(bins: Column, non_empty: Column) -> Column:
            def get_fill_value(index: Column) -> Column:
                probes = [
                    F.get(
                        bins, F.pmod(F.hash(index, F.lit(attempt)), F.lit(self.n_bins))
                    )
                    for attempt in range(_PROBES)
                ]
                ranked = F.transform(
                    non_empty,
                    lambda v: F.struct(
                        F.xxhash64(index, self._bin(v)), v.alias("value")
                    ),
                )
                return F.xxhash64(
                    index, F.coalesce(*probes, F.array_min(ranked)["value"])
                )

            return F.transform(
                bins, lambda value, index: F.coalesce(value, get_fill_value(index))
            )

        return let(
            minima,
            lambda bins: let(
                F.array_compact(bins), lambda non_empty: fill(bins, non_empty)
            ),
        )

    def packed(self, values: Column) -> Column:
        """Pack the low bits of each value into an array of longs."""
        per_long = _LONG_BITS // self.bits
        mask = (1 << self.bits) - 1

        def append(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(value.bitwiseAND(mask))

        def pack(bins: Column) -> Column:
            starts = F.sequence(F.lit(1), F.lit(self.n_bins), F.lit(per_long))
            chunks = F.transform(starts, lambda start: F.slice(bins, start, per_long))
            return F.transform(
                chunks,
                lambda chunk: F.aggregate(chunk, F.lit(0).cast("bigint"), append),
            )

        return let(values, pack)

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as `n_bins * bits / 64` longs. Null text is treated as empty."""
        hashes = self.shingle_hashes(F.coalesce(text, F.lit("")))
        return self.packed(self.densified(self.bin_minima(hashes)))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lowest_bits = sum(1 << offset for offset in range(0, _LONG_BITS, self.bits))
        mask = F.lit(-1 if self.bits == 1 else lowest_bits).cast("bigint")

        def add_mismatches(acc: Column, difference: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(difference, shift) for shift in range(self.bits)
            ]
            any_bit = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return acc + F.bit_count(any_bit.bitwiseAND(mask))

        differences = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        match_rate = (
            1 - F.aggregate(differences, F.lit(0), add_mismatches) / self.n_bins
        )
        collision_prob = 2.0**-self.bits
        estimate = (match_rate - collision_prob) / (1 - collision_prob)
        return F.when(estimate < 0, 0.0).otherwise(estimate)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per long."""
    return F.array_join(
        F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
    )


def add_fingerprints(
    docs: DataFrame,
    scheme: OnePermutationMinHash = OnePermutationMinHash(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add the column `name` with the fingerprint of each full text, without a shuffle or Python UDF.

    Texts that differ only in case and whitespace have equal fingerprints. Null, empty and blank
    texts share one, so their similarity is 1 to each other and about 0 to any other text.
    """
    return docs.withColumn(name, scheme.fingerprint(text_of(text)))
