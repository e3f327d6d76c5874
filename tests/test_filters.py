from collections import Counter

import pytest

from pairfold import FeatureTable, Roles, Screen
from pairfold.functions.pairs import canonical_pair
from pairfold.operators import filters
from pairfold.operators.mirroring import augment_reversed_pairs, reverse_drug_pairs
from tests.support import (
    NAN,
    to_multiset,
    make_experiment_rows,
    frame,
    make_small_screen,
    filter_valid_rows,
)

PAIR_SCHEMA = "drug_a_id bigint, drug_b_id bigint"


@pytest.mark.parametrize(
    "given, staying",
    [
        ([], []),
        ([(6, 6)], []),
        ([(6, 6), (6, 7), (6, 7)], [(6, 7), (6, 7)]),
        ([(None, 1), (1, None), (None, None)], [(None, 1), (1, None), (None, None)]),
    ],
)
def test_drop_monotherapies_drops_only_equal_non_null_ids(spark, given, staying):
    assert to_multiset(
        filters.drop_monotherapies(frame(spark, given, PAIR_SCHEMA))
    ) == to_multiset(staying)


def test_nan_ids_count_as_missing(spark):
    df = frame(spark, [(NAN, NAN), (1.0, 1.0)], "drug_a_id double, drug_b_id double")
    assert to_multiset(filters.drop_monotherapies(df)) == to_multiset([(NAN, NAN)])
    assert to_multiset(
        filters.cell_line_frequencies(df.toDF("cell_line_id", "x"))
    ) == to_multiset([(1.0, 1)])


def test_dataframe_without_columns_passes_through(spark):
    empty_df = spark.range(0).drop("id")
    assert (
        filters.drop_monotherapies(empty_df).columns
        == reverse_drug_pairs(empty_df).columns
        == []
    )


def test_reverse_drug_pairs_swaps_only_drug_ids(spark):
    df = frame(
        spark, [(1, 0.5, None, NAN)], "`drug a` int, `dose.a` double, b int, y double"
    )
    reversed_df = reverse_drug_pairs(df, Roles("drug a", "b"))
    assert reversed_df.columns == df.columns
    assert to_multiset(reversed_df) == to_multiset([(None, 0.5, 1, NAN)])


def test_mirroring_adds_reversed_copy_of_every_row(spark):
    augmented_df = augment_reversed_pairs(
        frame(spark, [(1, 2), (2, 1), (3, 3)], PAIR_SCHEMA)
    )
    originals = [(1, 2, False), (2, 1, False), (3, 3, False)]
    assert to_multiset(augmented_df) == to_multiset(
        [*originals, (2, 1, True), (1, 2, True), (3, 3, True)]
    )


def test_canonical_pair_orders_bytewise_and_requires_both_ids(spark):
    rows = [("a", "B"), ("\U0001f600", "￿"), ("", " "), ("a", None)]
    pairs_df = frame(spark, rows, "drug_a_id string, drug_b_id string").select(
        *canonical_pair(Roles())
    )
    assert to_multiset(pairs_df) == to_multiset(
        [("B", "a"), ("￿", "\U0001f600"), ("", " "), (None, None)]
    )


@pytest.mark.parametrize(
    "cell_lines, limit, expected",
    [
        ([], 3, []),
        ([5, 5, None, None, None], 3, [(1, 5, 2)]),
        ([9, 8, 7, 7, 8, 9, 6], 2, [(1, 7, 2), (2, 8, 2)]),
        ([4, 2, 4], 0, []),
    ],
)
def test_top_cell_lines_break_ties_by_id(spark, cell_lines, limit, expected):
    df = frame(spark, zip(cell_lines), "cell_line_id bigint")
    assert to_multiset(filters.top_cell_lines(df, limit)) == to_multiset(expected)


def test_rejects_negative_limit(spark):
    screen = make_small_screen(spark)
    with pytest.raises(ValueError, match="negative"):
        filters.top_cell_lines(screen.combinations, -1)
    with pytest.raises(ValueError, match="negative"):
        filters.filter_usable_rows(screen, -1)


@pytest.mark.parametrize("limit, n_kept", [(None, 4), (0, 4), (2, 2), (99, 4)])
def test_filter_usable_rows_keeps_most_frequent_cell_lines(spark, limit, n_kept):
    valid_rows = filter_valid_rows(make_experiment_rows())
    top_cell_lines = dict(Counter(row[3] for row in valid_rows).most_common(n_kept))
    filtered_df = filters.filter_usable_rows(make_small_screen(spark), limit)
    assert to_multiset(filtered_df) == to_multiset(
        row for row in valid_rows if row[3] in top_cell_lines
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_filters_return_same_rows_without_broadcasts(spark):
    screen = make_small_screen(spark)
    valid_rows = to_multiset(filter_valid_rows(make_experiment_rows()))
    assert to_multiset(filters.filter_usable_rows(screen)) == valid_rows
    classified = filters.classify_rows(screen).collect()
    assert to_multiset(row[:-1] for row in classified) == to_multiset(
        make_experiment_rows()
    )
    assert (
        to_multiset(row[:-1] for row in classified if row.status == "valid")
        == valid_rows
    )


def test_first_failed_check_determines_status(spark):
    rows = [
        (1, "unknown", "unknown", None, 0.0),
        (2, None, "CCO", None, 0.0),
        (3, "cco", "CCO", "d", 0.0),
        (4, "cco", "CCO", "D", None),
    ]
    statuses = dict(
        filters.classify_rows(make_small_screen(spark, rows))
        .select("row_no", "status")
        .collect()
    )
    assert statuses == {
        1: "self_pair",
        2: "unknown_drug",
        3: "unknown_cell_line",
        4: "valid",
    }


def test_screen_rejects_missing_columns_and_mismatched_id_types(spark):
    screen = make_small_screen(spark)
    with pytest.raises(ValueError, match="drug_b_id"):
        screen.with_rows(screen.combinations.drop("drug_b_id"))
    with pytest.raises(ValueError, match="smiles"):
        FeatureTable(screen.cell_lines.frame, "smiles")
    with pytest.raises(ValueError, match="has type bigint"):
        Screen(
            screen.combinations, FeatureTable(spark.range(3), "id"), screen.cell_lines
        )
    with pytest.raises(ValueError, match="four different"):
        Roles("drug", "drug")
