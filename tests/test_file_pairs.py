"""Tests for reading paired fold files. The edge-case notes and file corruption are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from pairfold import FoldFolder, Output, Settings, run_preparation
from tests.support import (
    EXPERIMENT_SCHEMA,
    INF,
    to_multiset,
    frame,
    capture_shuffle_metrics,
    make_small_screen,
)

NOTES = [
    "",
    None,
    " a ",
    '"',
    '""\n"',
    "a\rb",
    "\r",
    "a\r\n\nb",
    "\n",
    "#,",
    "é\\",
    "NaN",
    "\t",
]
NUMBERS = [INF, -INF, -0.0, None, 1e-300]
ROWS = [
    (note, i, "CCO", "Zn", "D", NUMBERS[i % 5], datetime(2024, 1, 2, 3, 4, 5, i), note)
    for i, note in enumerate(NOTES * 20)
]


def write_fold_folder(spark, path, compression=None):
    df = frame(
        spark, ROWS, f"lead string, {EXPERIMENT_SCHEMA}, at timestamp_ntz, note string"
    )
    settings = Settings(n_folds=2, seed=1)
    output = Output(str(path), compression=compression)
    run_preparation(make_small_screen(spark).with_rows(df), settings, output)
    return FoldFolder(spark, path)


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_records_are_paired_without_being_shuffled(spark, tmp_path, compression):
    folder = write_fold_folder(spark, tmp_path / "two words", compression)
    with capture_shuffle_metrics(spark) as metrics:
        actual = to_multiset(folder.read_matched().select("meta", "features.synergy"))
    assert actual == to_multiset((row, row[5]) for row in ROWS)
    assert metrics["shuffled_rows"] == len(folder.files(1) + folder.files(2))


def test_truncated_feature_file_leaves_metadata_records_unmatched(spark, tmp_path):
    folder = write_fold_folder(spark, tmp_path)
    feature_file = Path(folder.files(1)[0][0])
    header, *removed_lines = feature_file.read_text().splitlines(keepends=True)
    feature_file.write_text(header)
    rows = folder.read_matched().collect()
    assert to_multiset(row.meta for row in rows) == to_multiset(ROWS)
    assert sum(row.features is None for row in rows) == len(removed_lines)
