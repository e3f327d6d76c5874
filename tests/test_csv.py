"""Tests for reading raw CSV, writing fold CSV, and the CLI. All malformed lines are synthetic."""

import csv
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from pairfold import (
    Roles,
)
from pairfold.sources.fold_csv import read_fold_csv, read_numbered_csv, write_fold_csv
from pairfold.sources.line_tables import restore_csv_files
from tests.support import INF, NAN, to_multiset, frame, read_csv_file

ROLES = Roles("a", "b", "cell line", "y")
HEADER = "a,b,cell line,y,note"


def write_lines(path, *lines, end="\n"):
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def write_records(path, records):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(records)
    return str(path)


def random_texts(alphabet, n_texts):
    rng = random.Random(4)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(n_texts)]


def test_restores_archived_lines_as_part_files_with_headers(spark, tmp_path):
    lines = [("f.csv", 1, "k,x")] + [("f.csv", i, f"k{i},{i}") for i in range(2, 12)]
    lines_df = frame(
        spark, lines[::-1], "file_name string, line_no bigint, line_text string"
    )
    restore_csv_files(lines_df, str(tmp_path / "out"), lines_per_file=4)
    parts = [read_csv_file(path) for path in sorted(tmp_path.rglob("part-*"))]
    assert [part[0] for part in parts] == [["k", "x"]] * 3
    assert [int(x) for part in parts for _, x in part[1:]] == list(range(2, 12))


def test_arbitrary_text_round_trips_through_fold_csv(spark, tmp_path):
    texts = [
        "NA",
        "null",
        "x" * 20_000,
        "note",
        *random_texts('",\\ x#再\n\r\t', 3_000),
    ]
    rows = [
        (text, i % 3 - 1, other)
        for i, (text, other) in enumerate(zip(texts, texts[::-1]))
    ]
    df = frame(spark, rows, "note string, fold int, `other, too` string")
    path = tmp_path / "out"
    write_fold_csv(df, str(path), max_rows_per_file=100)
    assert to_multiset(read_fold_csv(spark, str(path), df.schema)) == to_multiset(rows)
    stdlib_records = [
        record for file in path.rglob("part-*") for record in read_csv_file(file)[1:]
    ]
    assert to_multiset(stdlib_records) == to_multiset(
        (text, other) for text, _, other in rows
    )


def test_numbers_and_timestamps_round_trip_exactly(spark, tmp_path):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    lossless_rows = [
        (1, 0.1 + 0.2, 2**63 - 1, timestamp, " "),
        (12, -INF, None, datetime(1, 1, 1), None),
    ]
    schema = "fold int, x double, n bigint, at timestamp_ntz, note string"
    df = frame(spark, [*lossless_rows, (1, NAN, None, None, "")], schema)
    write_fold_csv(df, str(tmp_path / "out"))
    actual = (
        read_fold_csv(spark, str(tmp_path / "out"), df.schema).toArrow().to_pylist()
    )
    assert to_multiset(tuple(row.values()) for row in actual) == to_multiset(
        [*lossless_rows, (1, None, None, None, None)]
    )


def test_read_numbered_csv_infers_fold_from_file_name(spark, tmp_path):
    write_lines(tmp_path / "run2_meta_p1.csv", "a,y", "x,1.5")
    write_lines(tmp_path / "run2_meta_p10.csv", "a,y", "z,", end="\r\n")
    folds_df = read_numbered_csv(
        spark, f"{tmp_path}/*_p*.csv", StructType.fromDDL("a string, y double")
    )
    assert to_multiset(folds_df) == to_multiset([("x", 1.5, 1), ("z", None, 10)])


@pytest.fixture
def command_line(tmp_path):
    experiments = [f"d{i},e{i},c{i % 3},{i},007" for i in range(9)] + [
        "d1,e1,c1,failed,"
    ]
    drugs = ['smiles,"f, ""x"".1"'] + [
        f"{letter}{i},{i}" for letter in "de" for i in range(9)
    ]
    return [
        f"--combinations={write_lines(tmp_path / 'x.csv', HEADER, *experiments)}",
        f"--drug-features={write_lines(tmp_path / 'd.csv', *drugs)}",
        f"--cell-line-features={write_lines(tmp_path / 'c.csv', 'g,name', '0,c0', '1,c1', '2,c2')}",
        f"--output={tmp_path / 'out'}",
        *[
            "--drug-a=a",
            "--drug-b=b",
            "--cell-line=cell line",
            "--response=y",
            "--folds=3",
        ],
    ]
