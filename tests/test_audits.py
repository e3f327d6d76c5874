import random
from collections import Counter
from dataclasses import replace

from pairfold import FeatureTable
from pairfold.audits import folds, inputs, mirroring, sketches
from tests.support import (
    EXPERIMENT_SCHEMA,
    INF,
    NAN,
    to_multiset,
    frame,
    make_small_screen,
)

FOLD_SCHEMA = (
    "fold int, drug_a_id string, drug_b_id string, cell_line_id string, synergy double"
)


def test_fold_balance_reports_empty_and_unexpected_folds(spark):
    report_df = folds.fold_balance(
        frame(spark, zip([1, 1, 2, 2, 2, 2, 0]), "fold int"), 3
    )
    assert to_multiset(report_df) == to_multiset(
        [
            (0, 1, 2, 3, "unexpected"),
            (1, 2, 2, 3, "ok"),
            (2, 4, 2, 3, "over"),
            (3, 0, 2, 3, "under"),
        ]
    )


def test_shuffle_dispersion_matches_sort_based_reference(spark):
    rng = random.Random(6)
    positions_by_fold = {
        1: [5],
        2: list(range(-130, 130)),
        3: [rng.randint(-300, 300) for _ in range(700)],
        4: [62, 125, 127, 2**62, 2**62 + 1],
    }
    df = frame(
        spark,
        [(f, p) for f, ps in positions_by_fold.items() for p in ps],
        "fold int, at bigint",
    )
    report = {row.fold: row for row in folds.shuffle_dispersion(df, "at").collect()}
    for fold, positions in positions_by_fold.items():
        gaps = [
            curr - prev for prev, curr in zip(sorted(positions), sorted(positions)[1:])
        ]
        assert report[fold][1:3] == (len(gaps), sum(gap > 1 for gap in gaps))
    assert report[1][3:] == (None, None, False)
    assert report[3].running_dispersion == report[3].n_apart / (259 + 699)


def test_leakage_ignores_drug_order_and_incomplete_pairs(spark):
    rows = [
        (1, "a", "b"),
        (3, "b", "a"),
        (3, "a", "b"),
        (1, "c", "d"),
        (1, "c", "d"),
        (2, "", ""),
    ]
    incomplete_pairs = [(1, "a", None), (2, "a", None)]
    schema = "fold int, drug_a_id string, drug_b_id string"
    leakage_df = folds.pair_leakage(frame(spark, rows + incomplete_pairs, schema))
    assert to_multiset(leakage_df) == to_multiset([("a", "b", 2, [1, 3], 3)])
    assert to_multiset(folds.leaked_rows(frame(spark, rows, schema))) == to_multiset(
        [(1, 3, 1), (2, 1, 0), (3, 2, 2)]
    )


def test_reconstruction_diff_compares_multisets(spark):
    source_rows = [
        (1, "a", "b", "c", NAN),
        (2, "a", "b", "c", 1.0),
        (3, "a", "b", "c", 1.0),
    ]
    fold_rows = [
        (1, "a", "b", "c", None),
        (2, "a", "b", "c", 1.0),
        (2, "b", "a", "c", 1.0),
    ]
    diff_df = folds.reconstruction_diff(
        frame(spark, source_rows, EXPERIMENT_SCHEMA),
        frame(spark, fold_rows, FOLD_SCHEMA),
    )
    assert to_multiset(diff_df) == to_multiset(
        [("a", "b", "c", 1.0, 2, 1), ("b", "a", "c", 1.0, 0, 1)]
    )


def test_unseen_entities_and_response_profile(spark):
    rows = [
        (1, "a", "b", "x", 1.0),
        (1, "c", "d", "x", 3.0),
        (1, "d", "c", "y", 5.0),
        (2, "e", "a", "x", INF),
        (3, "a", "e", "x", 2.0),
    ]
    df = frame(spark, rows, FOLD_SCHEMA)
    assert to_multiset(folds.fold_unseen_entities(df)) == to_multiset(
        [(1, 3, 1, 2, 1), (2, 1, 0, 0, 0), (3, 1, 0, 0, 0)]
    )
    assert to_multiset(folds.fold_response_profile(df)) == to_multiset(
        [
            (1, 3, 2, 3, 3.0, 2.0, 1.0, 5.0),
            (2, 1, 1, 0, *[None] * 4),
            (3, 1, 1, 1, 2.0, None, 2.0, 2.0),
        ]
    )


def test_heavy_pairs_returns_exact_heavy_hitters(spark):
    pair_counts = Counter({(i, i + 1): 1 for i in range(2, 901)}) | Counter(
        {(0, 1): 82, (0, 2): 10, (0, 3): 9}
    )
    df = frame(spark, pair_counts.elements(), "drug_a_id int, drug_b_id int")
    assert to_multiset(sketches.heavy_pairs(df, one_in=100)) == to_multiset(
        [(0, 1, 82), (0, 2, 10)]
    )


def test_mirror_feature_loss_reports_constant_features_that_vary_after_mirroring(spark):
    drugs = [("p", 1.0, 5, 0), ("q", 1.0, 6, 0), ("r", NAN, 7, 0), ("s", 2.0, 7, 0)]
    rows = [(1, "p", "r", "D", 0.0), (2, "q", "r", "D", 0.0), (3, "q", "s", "D", 0.0)]
    table = FeatureTable(
        frame(spark, drugs, "id string, x double, y int, flat int"), "id"
    )
    loss_df = mirroring.mirror_feature_loss(
        replace(make_small_screen(spark, rows), drugs=table)
    )
    assert to_multiset(loss_df) == to_multiset(
        [("drug_a_x", 1.0, 3), ("drug_b_y", 7.0, 3)]
    )


def test_empty_screen_reports_zero_experiment_counts(spark):
    screen = make_small_screen(spark, [])
    checks = dict(inputs.validate_inputs(screen).collect())
    key_violations = {
        "null_drug_key": 1,
        "repeated_drug_key": 1,
        "repeated_cell_line_key": 1,
    }
    assert len(checks) == 12 and checks == dict.fromkeys(checks, 0) | key_violations
    stages = [
        (number, name, 0, 0, 0, 0, 0)
        for number, name in enumerate(inputs.STAGES, start=1)
    ]
    assert to_multiset(inputs.filter_attrition(screen, 3)) == to_multiset(stages)
