"""Seeded hashes, the library's only source of randomness.

`rand(seed)` depends on partitioning and row order. Hashing a row's key is deterministic, so task
retries and later runs on other clusters produce the same values.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column


def seed_or_random(seed: int | None) -> int:
    """Resolve the seed up front so that all steps of an unseeded run share one random seed."""
    return secrets.randbits(62) if seed is None else seed


def seeded_hash(seed: int, salt: str, key_cols: Sequence[Column]) -> Column:
    """Return a uniform 64-bit hash of the key, independent across seeds and salts."""
    # Spark's hash skips nulls, so without the flags (x, null) and (null, x) would collide.
    null_flags = [value.isNull() for value in key_cols]
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols, *null_flags)


def leading_bits(hash_value: Column, n_bits: int) -> Column:
    """Map a hash to one of 2**n_bits equally likely buckets, preserving hash order."""
    return F.shiftright(hash_value, 64 - n_bits)


def hash_range(hash_value: Column, n_ranges: int) -> Column:
    """Map a hash to one of `n_ranges` equally likely ranges, numbered from 0 in hash order."""
    fraction = leading_bits(hash_value, 31) + (1 << 30)
    return F.shiftright(fraction * n_ranges, 31).cast("int")


def key_bucket(key_cols: Sequence[Column], n_buckets: int) -> Column:
    """Hash a key into one of `n_buckets` buckets. Equal keys map to the same bucket."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)).cast("int")


def id_code(entity_id: Column) -> Column:
    """Hash a long id to eight bytes to reduce shuffle size."""
    return F.xxhash64(entity_id)


def content_digest(df: DataFrame) -> Column:
    """Build an aggregate expression for a checksum of `df` that is independent of row order."""
    # Spark cannot hash maps, so columns that contain one are cast to string first.
    values = [
        (
            column(f.name).cast("string")
            if "map<" in f.dataType.simpleString()
            else column(f.name)
        )
        for f in df.schema
    ]
    return F.concat_ws(
        ":", F.count("*"), F.hex(F.bit_xor(seeded_hash(0, "digest", values)))
    )
