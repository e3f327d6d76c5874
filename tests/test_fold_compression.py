"""Compression tests for large folds whose features repeat beyond gzip's sliding window."""

from pathlib import Path

import pyarrow as pa

from pairfold import FeatureTable, FoldFolder, Output, Screen, Settings, prepare_folds
from pairfold.plans.publish import PreparationRun, run_preparation
from pairfold.sources import fold_folder
from tests.support import to_multiset, capture_shuffle_metrics, make_small_screen


def test_long_range_repeats_compress_better_than_gzip_and_round_trip(
    spark, tmp_path, monkeypatch
):
    n_rows, n_cell_lines = 6_000, 200
    df = spark.range(n_rows).selectExpr(
        "id",
        "'CCO' drug_a_id",
        "'Zn' drug_b_id",
        f"id % {n_cell_lines} cell_line_id",
        "0D synergy",
    )
    genes_df = spark.range(n_cell_lines).selectExpr(
        "id", *(f"hash(id, {i}) g{i}" for i in range(40))
    )
    screen = Screen(
        df, make_small_screen(spark).drugs, FeatureTable(genes_df, "id"), row_key="id"
    )
    prepared = prepare_folds(screen, Settings(n_folds=2, seed=1, files_per_fold=1))
    monkeypatch.setattr(fold_folder, "MAX_PLAIN_VALUES", n_rows)

    def write_folds(name, compression):
        PreparationRun(
            spark, Output(str(tmp_path / name), compression=compression)
        ).write(prepared)
        return FoldFolder(spark, tmp_path / name)

    folder = write_folds("default", None)
    (default_files,), (gzip_files,) = folder.files(1), write_folds(
        "gzip", "gzip"
    ).files(1)
    assert (
        Path(default_files[0]).stat().st_size < Path(gzip_files[0]).stat().st_size / 3
    )
    for default_file, gzip_file in zip(default_files, gzip_files):
        assert pa.input_stream(default_file).read() == pa.input_stream(gzip_file).read()
    assert to_multiset(folder.read_meta().drop("fold")) == to_multiset(df)
    with capture_shuffle_metrics(spark) as metrics:
        assert to_multiset(folder.read_matched().select("meta.*")) == to_multiset(df)
    assert metrics["shuffled_rows"] == 2


def test_compressed_bytes_per_row_do_not_grow_with_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fold_folder, "MAX_PLAIN_VALUES", 0)
    genes_df = spark.range(200).selectExpr(
        "id", *(f"hash(id, {i}) g{i}" for i in range(40))
    )
    # Synthetic notes of 40 words each, drawn from a 500-word vocabulary.
    word_expr = "md5(string(pmod(hash(id, i), 500)))"
    note_expr = f"array_join(transform(sequence(1, 40), i -> {word_expr}), ' ') note"

    def measure_bytes_per_row(n_rows):
        id_exprs = "'CCO' drug_a_id", "'Zn' drug_b_id", "id % 200 cell_line_id"
        df = spark.range(n_rows).selectExpr("id", *id_exprs, "0D synergy", note_expr)
        screen = Screen(
            df,
            make_small_screen(spark).drugs,
            FeatureTable(genes_df, "id"),
            row_key="id",
        )
        path = str(tmp_path / str(n_rows))
        run_preparation(
            screen, Settings(n_folds=2, seed=1, files_per_fold=1), Output(path)
        )
        (files,) = FoldFolder(spark, path).files(1)
        assert all(file.endswith(".csv.zst") for file in files)
        assert {pa.input_stream(file).read().count(b"\n") for file in files} == {
            n_rows // 2 + 1
        }
        return sum(Path(file).stat().st_size for file in files) / n_rows

    assert measure_bytes_per_row(30_000) <= measure_bytes_per_row(3_000)
