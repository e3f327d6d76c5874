"""Edge-case tests that build ten folds from only a few dozen rows with integer IDs."""

from collections import Counter
from itertools import zip_longest

from pairfold import (
    FeatureTable,
    Roles,
    Screen,
    Settings,
    at_random,
    by_drug_pair,
    prepare_folds,
)
from pairfold.audits import folds
from pairfold.operators.filters import filter_usable_rows
from tests.support import frame

ROLES = Roles("first drug", "second drug", "cell line", "synergy")


def make_tiny_screen(spark, pairs, n_measured, n_drugs):
    """Build a screen whose first `n_measured` rows have distinct cell lines, the last without features."""
    cell_lines = range(1, 2 * n_measured, 2)
    rows = [
        (*pair, cell_line, 0.5) for pair, cell_line in zip_longest(pairs, cell_lines)
    ]
    schema = (
        "`first drug` bigint, `second drug` bigint, `cell line` bigint, synergy double"
    )

    def make_feature_table(n_entities):
        values = [(key, key / 7, 4, -key / 3) for key in range(1, n_entities + 1)]
        return FeatureTable(
            frame(spark, values, "id bigint, `2` double, `3` int, `10` double"), "id"
        )

    return Screen(
        frame(spark, rows, schema),
        make_feature_table(n_drugs),
        make_feature_table(cell_lines[-2]),
        ROLES,
    )


def make_duplicated_mirrored_pairs(max_drug_id):
    odd_ids = range(1, max_drug_id + 1, 2)
    mirrored_pairs = list(zip(odd_ids, reversed(odd_ids)))
    self_pairs = [(1, 1), (3, 3)]
    return self_pairs + mirrored_pairs + self_pairs + mirrored_pairs + self_pairs


def fold_sizes(df):
    return sorted(Counter(row.fold for row in df.collect()).values())


def test_random_folds_are_balanced_and_preserve_rows_but_leak_pairs(spark):
    screen = make_tiny_screen(
        spark, make_duplicated_mirrored_pairs(49), n_measured=50, n_drugs=47
    )
    prepared = prepare_folds(screen, Settings(at_random, n_folds=10, seed=3))
    assert fold_sizes(prepared.rows()) == [4] * 10
    assert folds.reconstruction_diff(
        filter_usable_rows(screen), prepared.rows(), ROLES
    ).isEmpty()
    assert not folds.pair_leakage(prepared.rows(), ROLES).isEmpty()
    feature_cols = [
        f"{role}_{name}" for role in ("drug_a", "drug_b", "gene") for name in (2, 10)
    ]
    assert prepared.feature_matrix().columns == ["fold", *feature_cols, "synergy"]


def test_ten_pairs_fill_ten_mirrored_folds(spark):
    screen = make_tiny_screen(
        spark, make_duplicated_mirrored_pairs(43), n_measured=43, n_drugs=41
    )
    folds_df = prepare_folds(
        screen, Settings(by_drug_pair, n_folds=10, seed=3, mirror=True)
    ).rows()
    assert fold_sizes(folds_df) == [6] * 5 + [8] * 5
    assert folds.pair_leakage(folds_df, ROLES).isEmpty()


def test_unique_pairs_are_assigned_round_robin_not_by_range(spark):
    screen = make_tiny_screen(
        spark, [(i, i + 100) for i in range(1, 49)], n_measured=48, n_drugs=200
    )
    folds_df = prepare_folds(screen, Settings(by_drug_pair, n_folds=10, seed=3)).rows()
    assert fold_sizes(folds_df) == [4] * 3 + [5] * 7
    assert all(
        fold.passed
        for fold in folds.shuffle_dispersion(folds_df, "first drug").collect()
    )
