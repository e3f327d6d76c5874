"""Deterministic range partitioning, with bounds that depend only on the keys.

Spark's built-in range partitioner samples by input position, so its bounds change between runs.
Sampling by key hash gives the same ranges regardless of input order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import literal_array
from pairfold.runtime.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 32


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    steps = literal_array(
        [1 << bit for bit in reversed(range(length.bit_length()))], "int"
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


@dataclass(frozen=True)
class Ranges:
    """Contiguous key ranges. `firsts` is an array of their inclusive lower bounds."""

    firsts: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, n_ranges: int | None = None) -> Ranges:
        """Compute up to `n_ranges` ranges over a struct key, with roughly equal row counts.

        `n_ranges` defaults to the session's number of shuffle partitions. About 32 keys per range
        are collected to the driver.
        """
        n_ranges = n_ranges or get_shuffle_partitions(df.sparkSession)
        keys_df = df.select(key.alias("key"))
        n_rows, min_key = keys_df.agg(F.count("*"), F.min("key")).first()
        stride = max(1, n_rows // (n_ranges * _SAMPLES_PER_RANGE))
        sampled_df = keys_df.where(F.pmod(F.xxhash64("key"), F.lit(stride)) == 0)
        sampled_keys = sampled_df.agg(F.sort_array(F.collect_set("key"))).first()[0]
        bound_indices = sorted(
            {len(sampled_keys) * i // n_ranges for i in range(n_ranges)} - {0}
        )
        lower_bounds = (
            [min_key, *(sampled_keys[index] for index in bound_indices)]
            if n_rows
            else []
        )
        key_type = keys_df.schema["key"].dataType.simpleString()
        return cls(
            literal_array([row.asDict() for row in lower_bounds], key_type),
            max(len(lower_bounds), 1),
        )

    def index(self, key: Column) -> Column:
        """Return the zero-based index of the range that contains `key`."""
        return count_at_most(self.firsts, self.count, key) - 1

    def sort(
        self, df: DataFrame, key: Column, *secondary_keys: Column | str
    ) -> DataFrame:
        """Repartition so that range i is partition i, and sort each partition by key."""
        return df.repartitionById(self.count, self.index(key)).sortWithinPartitions(
            key, *secondary_keys
        )
