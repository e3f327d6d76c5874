"""Joins and aggregations for skewed data, where one key may hold a large share of all rows."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.runtime.session import get_shuffle_partitions
from pairfold.runtime.workspace import SizedFrame

_SPLITS_PER_TASK = 4
_SAMPLES_PER_SPLIT = 32
_BLOOM_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4


def get_skew_split_count(spark: SparkSession) -> int:
    """Return the split count n. A key is hot if it holds more than 1/n of its table's rows."""
    return _SPLITS_PER_TASK * get_shuffle_partitions(spark)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a many-to-one join that salts hot keys, for lookup tables that grow with the corpus.

    Nothing is broadcast. `rows` is read twice, so it should be materialized or cheap to recompute.
    """
    unbounded = SizedFrame(lookup_df, sys.maxsize, sys.maxsize)
    return apply_lookups(rows, Lookup(unbounded, {key: F.col(key)}, how))


def bloom_prefilter(rows: DataFrame, join_keys: SizedFrame, key: str) -> DataFrame:
    """Shrink a later join's input to rows whose `key` is in `join_keys`, plus false positives.

    The keys are broadcast as a Bloom filter of bounded size, in which each key sets three bits of
    one word. If there are too many keys for the filter to help, `rows` is returned unchanged.
    """
    if join_keys.n_rows > _BLOOM_FILTER_WORDS * 64:
        return rows
    n_words = min(join_keys.n_rows // _KEYS_PER_WORD + 1, _BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    mask = F.expr(" | ".join(f"shiftleft(1L, hash({i}, {key}) & 63)" for i in range(3)))
    bloom = join_keys.frame.groupBy(word_index.alias("__word")).agg(
        F.bit_or(mask).alias("__bits")
    )
    might_contain = (word_index == F.col("__word")) & (
        F.col("__bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom), might_contain, "left_semi")


def with_group_totals(
    rows: DataFrame, n_rows: int, key: str, **totals: Column
) -> DataFrame:
    """Add exact aggregates over each row's group, shuffling the `n_rows` distinct rows only once.

    Hot keys are detected by sampling, and their number is roughly bounded by
    `get_skew_split_count`. Their rows are aggregated map-side and then salted across all tasks;
    only the other groups are each shuffled to a single partition. `rows` is read three times, so it
    should be materialized or cheap to recompute.
    """
    fraction = min(
        _SAMPLES_PER_SPLIT * get_skew_split_count(rows.sparkSession) / max(n_rows, 1),
        1.0,
    )
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = sample_counts.where(F.col("count") > _SAMPLES_PER_SPLIT).select(key)
    totals_struct = F.struct(
        *(total.alias(name) for name, total in totals.items())
    ).alias("hot")
    hot_totals = (
        rows.join(F.broadcast(hot_keys), key, "left_semi")
        .groupBy(key)
        .agg(totals_struct)
    )

    is_hot = F.col("hot").isNotNull()
    window = Window.partitionBy(key, "salt")
    salt = F.when(is_hot, F.xxhash64(*rows.columns))
    total_columns = [
        F.when(is_hot, F.col("hot")[name]).otherwise(total.over(window)).alias(name)
        for name, total in totals.items()
    ]
    salted = rows.join(F.broadcast(hot_totals), key, "left").withColumn("salt", salt)
    return salted.select(*rows.columns, *total_columns)
