"""Small test screens, pure-Python reference implementations, and DataFrame comparison helpers."""

import csv
import json
import math
import random
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairfold import FeatureTable, Screen
from pairfold.queries import sql_parts

NAN = float("nan")
INF = float("inf")
EXPERIMENT_SCHEMA = "row_no bigint, drug_a_id string, drug_b_id string, cell_line_id string, synergy double"


def frame(spark, rows, schema):
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def _normalize_nan(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_nan, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset of tuples, treating NaNs as equal."""
    return Counter(
        map(_normalize_nan, rows.collect() if hasattr(rows, "collect") else rows)
    )


@contextmanager
def override_spark_conf(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_shuffle_metrics(spark):
    """Sum the shuffle rows and bytes written by jobs in the `with` block, using an event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    with TemporaryDirectory() as log_dir:
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for file in Path(log_dir).rglob("events_*"):
            for event in map(json.loads, file.read_bytes().splitlines()):
                if write_metrics := event.get("Task Metrics", {}).get(
                    "Shuffle Write Metrics"
                ):
                    metrics["shuffled_rows"] += write_metrics["Shuffle Records Written"]
                    metrics["shuffled_bytes"] += write_metrics["Shuffle Bytes Written"]
    assert metrics, "the event log shows no task"


@cache
def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def query_valid_rows(data_dir, *fragments):
    """Run SQL over the CTEs `valid` (usable rows) and `kept` (those of the top three cell lines)."""
    statement = sql_parts.build_query(
        sql_parts.valid_rows_cte(), sql_parts.kept(3), *fragments
    )
    return connect_duckdb(data_dir).sql(statement).fetchall()


def greedy_folds(sizes, n_folds, loads=None):
    """Assign each group to the least-loaded fold, in descending order of size, then key."""
    loads, folds = list(loads or [0] * n_folds), {}
    for key in sorted(
        sizes, key=lambda key: (sizes[key], key is not None, key), reverse=True
    ):
        least_loaded = loads.index(min(loads))
        loads[least_loaded] += sizes[key]
        folds[key] = least_loaded + 1
    return folds


def even_fold_sizes(n_rows, n_folds):
    return {
        fold + 1: n_rows // n_folds + (fold < n_rows % n_folds)
        for fold in range(n_folds)
    }


def get_pair_key(row):
    return tuple(sorted(row[1:3]))


# Synthetic IDs containing characters that tend to break CSV parsing and string comparisons.
DRUGS = [
    "C/C=C\\C",
    "CCO",
    "cco",
    " CCO",
    'N"N',
    "O,O",
    "é",
    "é",
    "[Na+]",
    "#N",
    "NA",
    "Zn",
]
CELL_LINES = ["A-1", "B, clone 2", "C β", "D"]


def make_experiment_rows(n_rows=240, seed=1, first_row_no=1):
    """Generate skewed experiments (one pair has about a third), including assorted invalid rows."""
    rng = random.Random(seed)
    drugs = [*DRUGS, "unknown", None]
    cell_lines = [*CELL_LINES, "unknown", None]
    rows = []
    for row_no in range(first_row_no, first_row_no + n_rows):
        pair = (
            rng.sample(DRUGS[:2], 2)
            if rng.random() < 1 / 3
            else rng.choices(drugs, k=2)
        )
        cell_line = rng.choices(cell_lines, [8, 5, 3, 2, 1, 1])[0]
        synergy = rng.choices([rng.gauss(0, 10), None, NAN], [18, 1, 1])[0]
        rows.append((row_no, *pair, cell_line, synergy))
    return rows


def filter_valid_rows(rows):
    matched_rows = (
        row
        for row in rows
        if row[1] in DRUGS and row[2] in DRUGS and row[3] in CELL_LINES
    )
    return [row for row in matched_rows if row[1] != row[2]]


def drug_values(drug):
    """Return the features `weight`, `flat`, `rings` and `sparse`; only `flat` is constant."""
    i = DRUGS.index(drug)
    return 100.0 + i / 3, 7.0, i % 3, None if i % 2 else 1.0


def gene_values(cell_line):
    """Return the features `g1` (varying) and `g2` (constant)."""
    return 1e-7 * CELL_LINES.index(cell_line), 0.0


def make_small_screen(spark, rows=None, row_key="row_no"):
    drugs = [(drug, *drug_values(drug)) for drug in [*DRUGS, DRUGS[0]]] + [
        (None, 1.0, 7.0, 1, 1.0)
    ]
    cell_lines = [(name, *gene_values(name)) for name in [*CELL_LINES, CELL_LINES[1]]]
    drug_schema = "smiles string, weight double, flat double, rings int, sparse double"
    return Screen(
        frame(
            spark, make_experiment_rows() if rows is None else rows, EXPERIMENT_SCHEMA
        ),
        FeatureTable(frame(spark, drugs, drug_schema), "smiles"),
        FeatureTable(
            frame(spark, cell_lines, "name string, g1 double, g2 double"), "name"
        ),
        row_key=row_key,
    )


def read_csv_file(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))
