"""Default settings and input loaders shared by the queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pairfold.operators.filters import prepare_screen_for_reuse, filter_usable_rows
from pairfold.screen import Screen
from pairfold.sources.tables import load_screen

SEED = 3
N_FOLDS = 10
FEW_FOLDS = 5
TOP_CELL_LINES = 3

IDS = ("drug_a_id", "drug_b_id", "cell_line_id")
SYNERGY = "synergy"


def load_usable_screen(
    spark: SparkSession, data_dir: str, max_cell_lines: int | None = None
) -> Screen:
    """Load the screen filtered to usable experiments, for queries that read them once."""
    screen = load_screen(spark, data_dir)
    return screen.with_rows(filter_usable_rows(screen, max_cell_lines))


def load_usable_ids(
    spark: SparkSession,
    data_dir: str,
    *extra_cols: str,
    max_cell_lines: int | None = None,
) -> Screen:
    """Load the usable experiments for repeated reads, with only the id columns and `extra_cols`."""
    return prepare_screen_for_reuse(
        load_screen(spark, data_dir).narrowed(*extra_cols), max_cell_lines
    )
