"""End-to-end tests for fold preparation, validating the output files as read outside Spark."""

import gzip
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pairfold import (
    FeatureTable,
    FoldFolder,
    Output,
    Roles,
    Screen,
    Settings,
    UnfinishedOutput,
    at_random,
    by_drug_pair,
    prepare_folds,
    run_preparation,
)
from pairfold.operators.lookup import apply_lookups
from pairfold.operators.matrix import FeatureMatrix
from pairfold.runtime import storage
from pairfold.sources import fold_folder
from pairfold.sources.fold_folder import FoldWriter
from tests.support import (
    to_multiset,
    drug_values,
    even_fold_sizes,
    make_experiment_rows,
    frame,
    gene_values,
    greedy_folds,
    capture_shuffle_metrics,
    get_pair_key,
    read_csv_file,
    override_spark_conf,
    make_small_screen,
    filter_valid_rows,
)

VALID_ROWS = filter_valid_rows(make_experiment_rows())
PAIR_FOLD_SETTINGS = Settings(
    by_drug_pair, n_folds=3, seed=3, mirror=True, files_per_fold=3
)
RANDOM_FOLD_SETTINGS = Settings(at_random, n_folds=4, seed=3)
META_HEADER = ["row_no", "drug_a_id", "drug_b_id", "cell_line_id", "synergy"]
FEATURE_HEADER = [
    *(f"drug_{side}_{name}" for side in "ab" for name in ("weight", "rings", "sparse")),
    "gene_g1",
    "synergy",
]


def read_verified_metadata(spark, path):
    """Return each fold's metadata records in order, validated against the feature records."""
    folder, folds = FoldFolder(spark, path), {}
    for fold in folder.published()["folds"]:
        for feature_file, meta_file in folder.files(fold):
            features = read_csv_file(feature_file)
            meta = read_csv_file(meta_file)
            assert (features[0], meta[0]) == (FEATURE_HEADER, META_HEADER)
            for values, (row_no, a, b, cell_line, synergy) in zip(
                features[1:], meta[1:], strict=True
            ):
                drug_features = [
                    drug_values(drug)[i] for drug in (a, b) for i in (0, 2, 3)
                ]
                actual = [float(value) if value else None for value in values[:-1]]
                assert (actual, values[-1]) == (
                    [*drug_features, gene_values(cell_line)[0]],
                    synergy,
                )
                folds.setdefault(fold, []).append((int(row_no), a, b, cell_line))
    return folds


def list_data_files(path):
    return set(Path(path).rglob("part-*"))


@pytest.fixture(scope="module")
def pair_folds(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pairs") / "not" / "there")
    run_preparation(make_small_screen(spark), PAIR_FOLD_SETTINGS, Output(path))
    return read_verified_metadata(spark, path)


@pytest.fixture(scope="module")
def random_folds(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("random"))
    run_preparation(make_small_screen(spark), RANDOM_FOLD_SETTINGS, Output(path))
    return read_verified_metadata(spark, path)


def test_valid_rows_and_their_mirrors_are_assigned_to_their_pair_fold(pair_folds):
    fold_by_pair = greedy_folds(Counter(map(get_pair_key, VALID_ROWS)), 3)
    expected = [
        (fold_by_pair[get_pair_key(row)], row[0], *drugs, row[3])
        for row in VALID_ROWS
        for drugs in ((row[1], row[2]), (row[2], row[1]))
    ]
    assert to_multiset(
        (fold, *row) for fold, rows in pair_folds.items() for row in rows
    ) == to_multiset(expected)


def test_folds_are_shuffled_after_mirroring(pair_folds):
    for rows in pair_folds.values():
        row_no_diffs = [curr[0] - prev[0] for prev, curr in zip(rows, rows[1:])]
        assert 0.35 < sum(diff > 0 for diff in row_no_diffs) / len(row_no_diffs) < 0.65
        assert row_no_diffs.count(0) < len(row_no_diffs) / 10


def test_random_folds_are_balanced_and_split_pairs(random_folds):
    assert {fold: len(rows) for fold, rows in random_folds.items()} == even_fold_sizes(
        len(VALID_ROWS), 4
    )
    assert set(map(get_pair_key, random_folds[1])) & set(
        map(get_pair_key, random_folds[2])
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_output_does_not_depend_on_joins_partitions_or_file_counts(
    spark, tmp_path, pair_folds
):
    screen = make_small_screen(spark, make_experiment_rows()[::-1])
    with override_spark_conf(spark, "spark.sql.files.maxRecordsPerFile", 7):
        run_preparation(
            screen, replace(PAIR_FOLD_SETTINGS, files_per_fold=5), Output(str(tmp_path))
        )
    assert read_verified_metadata(spark, tmp_path) == pair_folds


def test_seed_changes_only_row_order_within_pair_folds(spark, tmp_path, pair_folds):
    run_preparation(
        make_small_screen(spark),
        replace(PAIR_FOLD_SETTINGS, seed=4),
        Output(str(tmp_path)),
    )
    for fold, rows in read_verified_metadata(spark, tmp_path).items():
        assert rows != pair_folds[fold] and sorted(rows) == sorted(pair_folds[fold])


def test_features_match_metadata_without_seed_or_row_key(spark, tmp_path):
    rows = VALID_ROWS + VALID_ROWS[:1] * 60
    screen = make_small_screen(spark, rows, row_key=None)
    run_preparation(screen, Settings(files_per_fold=2), Output(str(tmp_path)))
    folds = read_verified_metadata(spark, tmp_path)
    assert {fold: len(records) for fold, records in folds.items()} == even_fold_sizes(
        len(rows), 5
    )
    assert to_multiset(sum(folds.values(), [])) == to_multiset(row[:4] for row in rows)


def test_custom_fold_rule_can_be_nondeterministic_and_exclude_rows(spark, tmp_path):
    def nondeterministic_rule(df, context):
        return df.withColumn(
            "fold", F.when(F.col("row_no") > 100, F.ceil(F.rand() * 2) * 10)
        )

    run_preparation(
        make_small_screen(spark), Settings(nondeterministic_rule), Output(str(tmp_path))
    )
    folds = read_verified_metadata(spark, tmp_path)
    assert to_multiset(folds[10] + folds[20]) == to_multiset(
        row[:4] for row in VALID_ROWS if row[0] > 100
    )


@pytest.mark.parametrize(
    "file_format, compression", [("csv", "gzip"), ("parquet", None)]
)
def test_supports_integer_ids_special_characters_and_text_features(
    spark, tmp_path, file_format, compression
):
    def text_feature(drug):
        return f'kind "{drug}",\nline two'

    rows = [(a, a + 1, a % 2, a / 8, f"note\n{a}") for a in range(12)]
    schema = "`drug a` bigint, `drug.b` bigint, `cell line` int, `y, %` double, `a``note` string"
    screen = Screen(
        frame(spark, rows, schema),
        FeatureTable(
            frame(
                spark,
                [(text_feature(d), d) for d in range(13)],
                "`1` string, `k.` bigint",
            ),
            "k.",
        ),
        FeatureTable(
            frame(spark, [(0, True), (1, False)], "id int, `on, off` boolean"), "id"
        ),
        Roles("drug a", "drug.b", "cell line", "y, %"),
    )
    output = Output(str(tmp_path), file_format=file_format, compression=compression)
    prepared = run_preparation(screen, Settings(by_drug_pair, files_per_fold=2), output)
    folder = FoldFolder(spark, tmp_path)
    assert folder.read_features().columns == [
        "drug_a_1",
        "drug_b_1",
        "gene_on, off",
        "y, %",
        "fold",
    ]
    expected = [
        (row, (text_feature(row[0]), text_feature(row[1]), not row[2], row[3]))
        for row in rows
    ]
    assert to_multiset(folder.read_matched().drop("fold")) == to_multiset(expected)
    assert to_multiset(prepared.feature_matrix().drop("fold")) == to_multiset(
        values for _, values in expected
    )


def test_fold_rule_that_changes_ids_cannot_publish_mismatched_files(spark, tmp_path):
    def uppercase_ids_rule(df, context):
        return at_random(df, context).withColumn("drug_a_id", F.upper("drug_a_id"))

    with pytest.raises(ValueError, match="rows have features"):
        run_preparation(
            make_small_screen(spark),
            Settings(uppercase_ids_rule),
            Output(str(tmp_path)),
        )
    assert not FoldFolder(spark, tmp_path).is_finished()


def test_preserves_empty_ids_and_all_null_records(spark, tmp_path):
    rows = [(row_no, "CCO", "Zn", "", None) for row_no in range(4)]
    drugs_df = frame(spark, [("CCO", 1), ("Zn", 2)], "smiles string, f int")
    cell_lines_df = frame(spark, [("", 1), ("D", 2)], "name string, g int")
    tables = FeatureTable(drugs_df, "smiles"), FeatureTable(cell_lines_df, "name")
    screen = Screen(make_small_screen(spark, rows).combinations, *tables)
    run_preparation(screen, Settings(n_folds=2), Output(str(tmp_path)))
    matched_df = FoldFolder(spark, tmp_path).read_matched()
    assert to_multiset(matched_df.drop("fold")) == to_multiset(
        (row, (None,)) for row in rows
    )


@pytest.mark.parametrize(
    "wrong", [{"n_folds": 1}, {"max_cell_lines": -1}, {"files_per_fold": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


@pytest.mark.parametrize(
    "genes, complaint",
    [
        ([("D", 1.0), ("A-1", 1.0)], "no varying column"),
        ([("D", 1.0), ("D", 2.0)], "conflicting"),
        ([("unscreened", 1.0), ("unscreened too", 2.0)], "from 0 rows"),
    ],
)
def test_rejects_invalid_feature_tables(spark, genes, complaint):
    cell_lines = FeatureTable(frame(spark, genes, "name string, g double"), "name")
    with pytest.raises(ValueError, match=complaint):
        prepare_folds(
            replace(make_small_screen(spark), cell_lines=cell_lines), Settings()
        )


def test_replace_mode_keeps_only_new_folds(spark, tmp_path):
    screen = make_small_screen(spark)
    path = str(tmp_path)
    run_preparation(screen, PAIR_FOLD_SETTINGS, Output(path))
    original_files = list_data_files(path)
    (tmp_path / "notes.txt").write_text("kept by a colleague")
    one_cell_line_settings = Settings(by_drug_pair, n_folds=2, max_cell_lines=1)
    with pytest.raises(FileExistsError):
        run_preparation(screen, one_cell_line_settings, Output(path))
    run_preparation(screen, one_cell_line_settings, Output(path, "replace"))

    folder = FoldFolder(spark, path)
    assert (
        not list_data_files(path) & original_files and (tmp_path / "notes.txt").exists()
    )
    assert to_multiset(folder.read_meta().select("row_no")) == to_multiset(
        r[:1] for r in VALID_ROWS if r[3] == "A-1"
    )
    assert {len(record) for record in read_csv_file(folder.files(1)[0][0])} == {
        len(FEATURE_HEADER) - 1
    }


def test_folds_from_another_application_are_superseded_but_not_deleted(
    spark, tmp_path, monkeypatch, random_folds
):
    run_preparation(make_small_screen(spark), PAIR_FOLD_SETTINGS, Output(str(tmp_path)))
    original_files = list_data_files(tmp_path)
    monkeypatch.setattr(storage, "_own_folders", set())
    prepared = run_preparation(
        make_small_screen(spark), RANDOM_FOLD_SETTINGS, Output(str(tmp_path), "replace")
    )
    assert read_verified_metadata(spark, tmp_path) == random_folds
    (orphan_dir,) = FoldFolder(spark, tmp_path).leftovers()
    assert list_data_files(
        orphan_dir.path
    ) == original_files and prepared.leftovers == (orphan_dir.path,)


def test_old_folds_stay_readable_until_incremental_replace_completes(
    spark, tmp_path, pair_folds, random_folds
):
    run_preparation(make_small_screen(spark), PAIR_FOLD_SETTINGS, Output(str(tmp_path)))
    partial_output = Output(str(tmp_path), "replace", folds_per_step=1, max_steps=2)
    run_preparation(make_small_screen(spark), RANDOM_FOLD_SETTINGS, partial_output)
    folder = FoldFolder(spark, tmp_path)
    assert not folder.is_finished() and not folder.leftovers()
    assert read_verified_metadata(spark, tmp_path) == pair_folds
    run_preparation(
        make_small_screen(spark), RANDOM_FOLD_SETTINGS, Output(str(tmp_path), "resume")
    )
    assert read_verified_metadata(spark, tmp_path) == random_folds


def test_one_file_per_fold_uses_one_partition_per_fold(spark):
    prepared = prepare_folds(
        make_small_screen(spark), replace(RANDOM_FOLD_SETTINGS, files_per_fold=1)
    )
    fold_partitions = (
        prepared.layout.rows.select("fold", F.spark_partition_id()).distinct().collect()
    )
    assert (
        len(fold_partitions)
        == len(dict(fold_partitions))
        == len(set(dict(fold_partitions).values()))
        == 4
    )


def test_resumes_after_write_failure(spark, tmp_path, monkeypatch, random_folds):
    output = Output(str(tmp_path), "resume", folds_per_step=2)
    folder = FoldFolder(spark, tmp_path)
    original_write_features = FoldWriter._write_features

    def fail_on_second_step(writer, layout, path):
        if 3 in layout.folds:
            raise OSError("disk lost")
        return original_write_features(writer, layout, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FoldWriter, "_write_features", fail_on_second_step)
        run_preparation(make_small_screen(spark), RANDOM_FOLD_SETTINGS, output)
    assert not folder.is_finished()
    with pytest.raises(UnfinishedOutput):
        folder.read_meta()
    committed_files = list_data_files(tmp_path / folder.manifest()["written"]["1"])

    changed_rows = [(*row[:4], 0.0) for row in make_experiment_rows()]
    with pytest.raises(ValueError, match="cannot resume"):
        run_preparation(
            make_small_screen(spark, changed_rows), RANDOM_FOLD_SETTINGS, output
        )

    run_preparation(
        make_small_screen(spark), replace(RANDOM_FOLD_SETTINGS, seed=None), output
    )
    assert folder.is_finished() and committed_files < list_data_files(tmp_path)
    assert read_verified_metadata(spark, tmp_path) == random_folds


def test_large_csv_folds_are_gzipped_unless_compression_is_disabled(
    spark, tmp_path, monkeypatch
):
    def write_fold_files(name, compression):
        path = str(tmp_path / name)
        run_preparation(
            make_small_screen(spark),
            RANDOM_FOLD_SETTINGS,
            Output(path, compression=compression),
        )
        return [
            Path(file) for pair in FoldFolder(spark, path).files(1) for file in pair
        ]

    monkeypatch.setattr(fold_folder, "MAX_PLAIN_VALUES", len(VALID_ROWS))
    for gzip_file, csv_file in zip(
        write_fold_files("packed", None), write_fold_files("plain", "none"), strict=True
    ):
        assert (gzip_file.suffix, csv_file.suffix) == (".gz", ".csv")
        assert gzip.decompress(gzip_file.read_bytes()) == csv_file.read_bytes()


def test_sparse_features_are_compressed_for_joins_and_expanded_on_write(spark):
    values = [{3: 1, 40: 100, 41: None, 90: -10}.get(i, 0) for i in range(150)]
    feature_cols = [f"f{i}" for i in range(len(values))]
    schema = ", ".join(["smiles string", *(f"{name} int" for name in feature_cols)])
    drugs = FeatureTable(frame(spark, [("CCO", *values)], schema), "smiles")
    screen = replace(
        make_small_screen(spark, [(1, "CCO", "Zn", "D", 2.5)]), drugs=drugs
    )
    matrix = FeatureMatrix(screen, {"drug_a": feature_cols})
    joined_df = apply_lookups(screen.combinations, *matrix.text_lookups())
    encoded, record = joined_df.select(
        joined_df.columns[-1], matrix.text_record(joined_df)
    ).first()
    assert record == ",".join(
        "" if value is None else str(value) for value in [*values, 2.5]
    )
    assert len(encoded) < len(record) / 5


@pytest.mark.usefixtures("no_broadcasts")
def test_drug_vectors_are_not_replicated_to_every_shard(spark):
    n_pairs, drug_id_expr = 200, "id div 30 * 2"
    combinations_df = spark.range(30 * n_pairs).selectExpr(
        "id",
        f"{drug_id_expr} drug_a_id",
        f"{drug_id_expr} + 1 drug_b_id",
        "'D' cell_line_id",
        "0D synergy",
    )
    drugs = FeatureTable(spark.range(2 * n_pairs).selectExpr("id", "id / 2 half"), "id")
    screen = Screen(
        combinations_df, drugs, make_small_screen(spark).cell_lines, row_key="id"
    )
    prepared = prepare_folds(screen, Settings(n_folds=2, seed=1, files_per_fold=5))
    vectors_df = prepared.feature_vectors(screen.roles.ids).select(
        "drug_a_id", "features"
    )
    with capture_shuffle_metrics(spark) as metrics:
        assert to_multiset(vectors_df) == to_multiset(
            [(2 * i, (i, i + 0.5)) for i in range(n_pairs)] * 30
        )
    assert metrics["shuffled_rows"] < 15 * n_pairs
