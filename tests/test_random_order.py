"""Tests for random fold assignment, seeded shuffling and row indexing."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pairfold.functions.hashing import seeded_hash
from pairfold.operators import ordering, random_folds
from pairfold.operators.random_folds import random_kfold, repeated_random_kfold
from tests.support import (
    NAN,
    to_multiset,
    even_fold_sizes,
    frame,
    physical_plan,
    override_spark_conf,
)


def assign_folds_by_global_sort(df, n_folds, seed):
    window = Window.orderBy(seeded_hash(seed, "fold", [F.col("id")]))
    return df.withColumn("fold", F.ntile(n_folds).over(window))


@pytest.mark.parametrize(
    "n_rows, n_folds", [(2, 2), (13, 13), (47, 10), (700, 500), (30_001, 7)]
)
def test_fold_assignment_matches_global_sort(spark, n_rows, n_folds):
    df = spark.range(n_rows)
    assert to_multiset(random_kfold(df, n_folds, 3, ["id"])) == to_multiset(
        assign_folds_by_global_sort(df, n_folds, 3)
    )


def test_large_buckets_are_split_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(random_folds, "_BITS_PER_PASS", 2)
    monkeypatch.setattr(random_folds, "_MAX_SORTED_ROWS", 10)
    df = spark.range(2_000)
    assert to_multiset(random_kfold(df, 9, 3, ["id"])) == to_multiset(
        assign_folds_by_global_sort(df, 9, 3)
    )


def test_fold_assignment_avoids_shuffle(spark):
    assert "Exchange" not in physical_plan(random_kfold(spark.range(100), 5, 3, ["id"]))


def test_folds_depend_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(500)
    folds = to_multiset(random_kfold(df, 5, 3, ["id"]))
    assert (
        to_multiset(random_kfold(df.orderBy(F.desc("id")).repartition(3), 5, 3, ["id"]))
        == folds
    )
    assert to_multiset(random_kfold(df, 5, 4, ["id"])) != folds


def test_each_repeat_matches_single_run_with_same_seed(spark):
    df = spark.range(200)
    repeats_df = repeated_random_kfold(df, 4, [7, 8], ["id"])
    for seed in (7, 8):
        single_run_df = random_kfold(df, 4, seed, ["id"])
        assert to_multiset(
            repeats_df.where(F.col("seed") == seed).drop("seed")
        ) == to_multiset(single_run_df)


def test_duplicate_rows_are_assigned_independently(spark):
    input_rows = [("same", None)] * 90 + [(None, "same")] * 13
    assigned_rows = random_kfold(
        frame(spark, input_rows, "a string, b string"), 5, 3
    ).collect()
    assert to_multiset(row[:2] for row in assigned_rows) == to_multiset(input_rows)
    assert Counter(row.fold for row in assigned_rows) == even_fold_sizes(103, 5)


@pytest.mark.parametrize("n_rows, n_folds", [(5, 1), (5, 6), (0, 2)])
def test_rejects_invalid_fold_counts(spark, n_rows, n_folds):
    with pytest.raises(ValueError, match="folds"):
        random_kfold(spark.range(n_rows), n_folds, 3, ["id"])


def test_duplicate_index_spans_chunks_and_preserves_values(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_COPIES_PER_PIECE", 4)
    counts = {"1e-300": 9, "-0.0": 4, "0.0": 1, "nan": 2}
    input_rows = [
        (float(text),) for text, count in counts.items() for _ in range(count)
    ]
    indexed_rows = ordering.add_duplicate_index(
        frame(spark, input_rows, "`dose.a` double")
    ).collect()
    expected = [
        (text, index) for text, count in counts.items() for index in range(count)
    ]
    assert to_multiset(
        (repr(value), index) for value, index in indexed_rows
    ) == to_multiset(expected)


@pytest.mark.usefixtures("many_partitions")
def test_row_index_is_contiguous_across_partitions(spark):
    indexed_df = ordering.add_row_index(
        spark.range(1_000), [F.desc("id")], "place"
    ).frame
    assert to_multiset(indexed_df) == to_multiset((i, 999 - i) for i in range(1_000))


@pytest.mark.parametrize("n_partitions", [3, 8])
def test_seeded_shuffle_matches_per_group_sort(spark, n_partitions):
    df = frame(
        spark,
        [(i, [None, NAN, 1.0, 1.0][i % 4]) for i in range(400)],
        "id int, g double",
    )
    group_window = Window.partitionBy("g").orderBy(ordering.shuffle_key(3, ["id"]))
    with override_spark_conf(spark, "spark.sql.shuffle.partitions", n_partitions):
        shuffled = to_multiset(ordering.seeded_shuffle(df, ["id"], 3, within=["g"]))
    assert shuffled == to_multiset(
        df.withColumn("pos", F.row_number().over(group_window))
    )
