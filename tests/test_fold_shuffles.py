"""Shuffle tests for writing folds when the drug table cannot be broadcast. Long IDs are synthetic."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pairfold import FeatureTable, FoldFolder, Output, Screen, Settings, prepare_folds
from pairfold.operators import group_folds, layout, lookup
from pairfold.operators.matrix import FeatureMatrix
from pairfold.plans.publish import PreparationRun
from pairfold.plans.rules import by_value
from pairfold.runtime.session import BROADCAST_CONF_KEY
from tests.support import (
    to_multiset,
    capture_shuffle_metrics,
    physical_plan,
    override_spark_conf,
    make_small_screen,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")

N_ROWS = 4_000
N_DRUGS = 200
N_SHARDS = 4
ID_BYTES = 512


def long_id_expr(index_expr):
    return f"concat({', '.join(f'sha2(string({index_expr} * 4 + {i}), 512)' for i in range(4))})"


def make_screen_with_long_ids(spark):
    """Build a screen where row i pairs drugs i and i + 1, whose only feature is their index."""
    id_exprs = (
        f"{long_id_expr(f'(id + {i}) % {N_DRUGS}')} drug_{side}_id"
        for i, side in enumerate("ab")
    )
    df = spark.range(N_ROWS).selectExpr(
        "id", *id_exprs, "'D' cell_line_id", "double(id) synergy"
    )
    drugs = FeatureTable(
        spark.range(N_DRUGS).selectExpr(f"{long_id_expr('id')} key", "id f"), "key"
    )
    return Screen(df, drugs, make_small_screen(spark).cell_lines, row_key="id")


@pytest.fixture
def prepared(spark):
    return prepare_folds(make_screen_with_long_ids(spark), Settings(n_folds=2, seed=1))


def select_text_records(prepared):
    joined_df = prepared.layout.joined_in_file_order(
        prepared.matrix.text_lookups(), Observation()
    )
    return joined_df.select(prepared.matrix.text_record(joined_df))


def expected_records(prepared):
    row_ids = (row.id for row in prepared.layout.in_file_order(Observation()).collect())
    return [(f"{i % N_DRUGS},{(i + 1) % N_DRUGS},{i}.0",) for i in row_ids]


def test_features_are_hash_joined_without_sorting_or_shuffling_ids(spark, prepared):
    records_df = select_text_records(prepared)
    expected = expected_records(prepared)
    assert physical_plan(records_df).count("ShuffledHashJoin") >= 2
    assert "Sort " not in physical_plan(records_df).partition("ShuffledHashJoin")[0]
    with capture_shuffle_metrics(spark) as metrics:
        assert records_df.collect() == expected
    assert metrics["shuffled_bytes"] < N_SHARDS * N_DRUGS * ID_BYTES / 4


def test_records_are_correct_with_hash_collisions_and_insufficient_task_memory(
    prepared, monkeypatch
):
    monkeypatch.setattr(lookup, "id_code", lambda id_col: F.xxhash64(id_col) % 7)
    monkeypatch.setattr(layout, "task_heap_bytes", lambda _: 0)
    records_df = select_text_records(prepared)
    assert "ShuffledHashJoin" not in physical_plan(records_df)
    assert records_df.collect() == expected_records(prepared)


def test_feature_vectors_are_joined_without_shuffling_ids(spark, prepared):
    columns = ["id", *prepared.layout.roles.ids]
    rows = prepared.rows().select(*columns).collect()
    with capture_shuffle_metrics(spark) as metrics:
        actual = to_multiset(prepared.feature_vectors(columns))
    assert actual == to_multiset(
        (*row, (row.id % N_DRUGS, (row.id + 1) % N_DRUGS)) for row in rows
    )
    assert metrics["shuffled_bytes"] < N_ROWS * ID_BYTES / 2


def write_and_assert_no_id_shuffle(spark, settings, output):
    """Write folds, assert drug IDs are not shuffled, and return each row's fold, ID and drug features."""
    prepared = prepare_folds(make_screen_with_long_ids(spark), settings)
    # Referenced drugs are looked up by ID only once, regardless of the shard count.
    prepared.matrix.text_lookups()
    with capture_shuffle_metrics(spark) as metrics:
        PreparationRun(spark, output).write(prepared)
    assert metrics["shuffled_bytes"] < N_SHARDS * N_DRUGS * ID_BYTES / 4
    matched_df = FoldFolder(spark, output.path).read_matched()
    return matched_df.select(
        "fold", "meta.id", "features.drug_a_f", "features.drug_b_f"
    )


def test_mirrored_random_folds_are_written_without_shuffling_ids(spark, tmp_path):
    settings = Settings(n_folds=2, seed=1, mirror=True)
    actual = write_and_assert_no_id_shuffle(
        spark, settings, Output(str(tmp_path))
    ).drop("fold")
    expected = (
        (i, (i + a) % N_DRUGS, (i + 1 - a) % N_DRUGS)
        for i in range(N_ROWS)
        for a in (0, 1)
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_folds_are_replaced_without_shuffling_ids(spark, tmp_path, prepared):
    PreparationRun(spark, Output(str(tmp_path))).write(prepared)
    output = Output(str(tmp_path), "replace")
    actual = write_and_assert_no_id_shuffle(
        spark, Settings(n_folds=3, seed=1), output
    ).collect()
    assert {row.fold for row in actual} == {1, 2, 3}
    expected = ((i, i % N_DRUGS, (i + 1) % N_DRUGS) for i in range(N_ROWS))
    assert to_multiset(row[1:] for row in actual) == to_multiset(expected)


def test_custom_rule_folds_are_written_without_shuffling_ids(spark, tmp_path):
    rule = by_value(F.nullif(F.col("id") % 3, F.lit(0)))
    actual = write_and_assert_no_id_shuffle(
        spark, Settings(rule, seed=1), Output(str(tmp_path))
    )
    expected = (
        (i % 3, i, i % N_DRUGS, (i + 1) % N_DRUGS) for i in range(N_ROWS) if i % 3
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_vector_lookups_reuse_feature_selection_join(spark):
    # `side` is nonzero only in the drug B position, and `spare` only for unreferenced drugs.
    df = spark.range(50).selectExpr(
        "id drug_a_id", "id + 25 drug_b_id", "'D' cell_line_id", "0D synergy"
    )
    drugs_df = spark.range(100).selectExpr(
        "id", "-id f", "id div 50 side", "id div 75 spare"
    )
    screen = Screen(
        df, FeatureTable(drugs_df, "id"), make_small_screen(spark).cell_lines
    )
    matrix = FeatureMatrix.of_varying_features(screen)
    assert matrix.selection == {"drug_a": ["f"], "drug_b": ["f", "side"], "gene": []}
    with capture_shuffle_metrics(spark) as metrics:
        vectors = to_multiset(matrix.vector_lookups()[1].table.frame)
    assert vectors == to_multiset((i, (-i, i // 50)) for i in range(75))
    assert metrics["shuffled_rows"] == 0


def expected_pair_folds(df):
    pairs = group_folds.pair_folds(df, 3).frame.collect()
    fold_by_pair = {
        frozenset((pair.drug_lo, pair.drug_hi)): pair.fold for pair in pairs
    }
    return to_multiset(
        (*row, fold_by_pair[frozenset((row.drug_a_id, row.drug_b_id))])
        for row in df.collect()
    )


def test_rows_are_not_shuffled_when_only_hashed_pair_ids_fit_broadcast_limit(spark):
    df = make_screen_with_long_ids(spark).combinations
    with (
        override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "1"),
        override_spark_conf(spark, BROADCAST_CONF_KEY, 20 * N_DRUGS),
    ):
        folds_df = group_folds.drug_pair_kfold(df, 3)
        with capture_shuffle_metrics(spark) as metrics:
            actual = to_multiset(folds_df)
    assert actual == expected_pair_folds(df)
    assert metrics["shuffled_rows"] == 0


@pytest.mark.parametrize("n_codes", [7, 1 << 62])
def test_pair_folds_are_correct_with_and_without_hash_collisions(
    spark, monkeypatch, n_codes
):
    monkeypatch.setattr(
        group_folds, "id_code", lambda id_col: F.xxhash64(id_col) % n_codes
    )
    df = make_screen_with_long_ids(spark).combinations
    assert to_multiset(group_folds.drug_pair_kfold(df, 3)) == expected_pair_folds(df)


def test_feature_vector_join_does_not_shuffle_mirrored_rows(spark):
    rule = by_value(F.nullif(F.col("id") % 9, F.lit(0)))
    prepared = prepare_folds(
        make_screen_with_long_ids(spark), Settings(rule, seed=1, mirror=True)
    )
    columns = ["mirrored", "id", "fold", *prepared.layout.roles.ids]
    expected = [
        (
            *row,
            ((row.id + row.mirrored) % N_DRUGS, (row.id + 1 - row.mirrored) % N_DRUGS),
        )
        for row in prepared.rows().select(*columns).collect()
    ]
    with capture_shuffle_metrics(spark) as metrics:
        vectors_df = prepared.feature_vectors(columns)
    assert to_multiset(vectors_df) == to_multiset(expected)
    assert metrics["shuffled_rows"] < len(expected)
    assert to_multiset(prepared.feature_vectors(columns[1:])) == to_multiset(
        row[1:] for row in expected
    )
