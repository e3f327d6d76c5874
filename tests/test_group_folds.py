import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairfold.operators import group_folds
from pairfold.operators.mirroring import reverse_drug_pairs
from pairfold.operators.turns import assign_round_robin
from tests.support import (
    EXPERIMENT_SCHEMA,
    to_multiset,
    make_experiment_rows,
    frame,
    greedy_folds,
    get_pair_key,
    filter_valid_rows,
)

ROWS = filter_valid_rows(make_experiment_rows())


def collect_folds_by_row(folds_df):
    return dict(folds_df.select("row_no", "fold").collect())


@settings(max_examples=500, deadline=None, database=None)
@given(
    sizes=st.lists(st.one_of(st.integers(1, 4), st.integers(1, 200)), max_size=80),
    start_loads=st.lists(st.integers(0, 60), min_size=2, max_size=9),
)
def test_round_robin_matches_greedy_assignment(sizes, start_loads):
    loads, folds = list(start_loads), []
    for size, n_groups in sorted(Counter(sizes).items(), reverse=True):
        for count, rotation in assign_round_robin(loads, size, n_groups):
            folds += [rotation[i % len(rotation)] for i in range(count)]
    assert folds == list(
        greedy_folds(dict(enumerate(sizes)), len(loads), start_loads).values()
    )


def test_round_robin_steps_are_bounded_by_fold_count():
    loads = [5 * 10**11, 0, 7]
    assert len(list(assign_round_robin(loads, 2, 10**12))) <= len(loads)
    assert max(loads) - min(loads) <= 2


@pytest.mark.usefixtures("many_partitions")
def test_group_kfold_matches_greedy_assignment_with_null_group(spark):
    rng = random.Random(2)
    sizes = {key: rng.choice([1, 1, 1, 2, 5]) for key in range(-50, 250)} | {
        None: 2,
        999: 150,
    }
    df = frame(
        spark, [(key,) for key, size in sizes.items() for _ in range(size)], "`a b` int"
    )
    expected = greedy_folds(sizes, 4)
    assert to_multiset(group_folds.group_kfold(df, ["a b"], 4)) == {
        (key, expected[key]): size for key, size in sizes.items()
    }


def test_group_keys_can_be_expressions(spark):
    folds_df = group_folds.group_kfold(
        spark.range(10), [F.col("id") % 3, F.lit("all")], 3
    )
    assert dict(folds_df.collect()) == {i: {0: 1, 2: 2, 1: 3}[i % 3] for i in range(10)}


def test_pair_folds_ignore_drug_order_and_row_order(spark):
    pair_folds = greedy_folds(Counter(map(get_pair_key, ROWS)), 5)
    expected = {row[0]: pair_folds[get_pair_key(row)] for row in ROWS}
    df = frame(spark, ROWS, EXPERIMENT_SCHEMA)
    for variant_df in (df, reverse_drug_pairs(df).repartition(5)):
        assert (
            collect_folds_by_row(group_folds.drug_pair_kfold(variant_df, 5)) == expected
        )


def test_rejects_existing_fold_column(spark):
    with pytest.raises(ValueError, match="rename"):
        group_folds.group_kfold(spark.range(4).withColumn("Fold", F.lit(1)), ["id"], 2)


@pytest.mark.usefixtures("many_partitions")
def test_each_cell_line_is_split_independently(spark):
    rows = [*ROWS, (1001, "CCO", "Zn", "rare", 0.0), (1002, "NA", "Zn", "rare", 0.0)]
    expected = {1001: None, 1002: None}
    for cell_line in {row[3] for row in ROWS}:
        cell_line_rows = [row for row in ROWS if row[3] == cell_line]
        folds = greedy_folds(Counter(map(get_pair_key, cell_line_rows)), 3)
        expected |= {row[0]: folds[get_pair_key(row)] for row in cell_line_rows}
    folds_df = group_folds.pair_kfold_per_cell_line(
        frame(spark, rows, EXPERIMENT_SCHEMA), 3
    )
    assert collect_folds_by_row(folds_df) == expected


def test_inner_folds_split_each_outer_training_set_independently(spark):
    sizes = Counter(map(get_pair_key, ROWS))
    outer, expected = greedy_folds(sizes, 3), []
    for held_out in (1, 2, 3):
        inner = greedy_folds(
            {pair: n for pair, n in sizes.items() if outer[pair] != held_out}, 4
        )
        expected += [
            (held_out, *pair, sizes[pair], fold) for pair, fold in inner.items()
        ]
    df = frame(spark, ROWS, EXPERIMENT_SCHEMA)
    assert to_multiset(group_folds.nested_pair_folds(df, 3, 4)) == to_multiset(expected)
    with pytest.raises(ValueError, match="training side"):
        group_folds.nested_pair_folds(df, 3, len(sizes) - 1)


def test_hashed_folds_are_stable_when_rows_are_added(spark):
    def collect_assignments(rows):
        folds_df = group_folds.stable_pair_folds(
            frame(spark, rows, EXPERIMENT_SCHEMA), 4, seed=3
        )
        return set(folds_df.drop("n_rows").collect())

    assert collect_assignments(ROWS[:40]) < collect_assignments(ROWS)
