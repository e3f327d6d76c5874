"""Queries for fold assignment and seeded shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairfold.functions.pairs import canonical_pair
from pairfold.operators import components, group_folds, ordering, random_folds
from pairfold.operators.mirroring import augment_reversed_pairs
from pairfold.queries import sql_parts as sql
from pairfold.queries.common import (
    FEW_FOLDS,
    N_FOLDS,
    SEED,
    load_usable_ids,
    load_usable_screen,
)
from pairfold.roles import FOLD, MIRRORED, Roles
from pairfold.runtime.workspace import materialize
from pairfold.sources.tables import ROW_NO, read_table

REPEAT_SEEDS = (3, 4, 5)


def _load_valid_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_usable_screen(spark, data_dir).combinations.select(ROW_NO)
    ).frame


def _load_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_usable_ids(spark, data_dir, ROW_NO).combinations


def random_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid experiments into ten random folds of equal size."""
    return random_folds.random_kfold(
        _load_valid_row_numbers(spark, data_dir), N_FOLDS, SEED, [ROW_NO]
    )


def repeated_random_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid experiments into five random folds for each of three seeds."""
    row_numbers_df = _load_valid_row_numbers(spark, data_dir)
    splits_df = random_folds.repeated_random_kfold(
        row_numbers_df, FEW_FOLDS, REPEAT_SEEDS, [ROW_NO]
    )
    return splits_df.select("seed", ROW_NO, FOLD)


def drug_pair_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid experiments into ten balanced folds, keeping each drug pair in a single fold."""
    folds_df = group_folds.drug_pair_kfold(_load_valid_rows(spark, data_dir), N_FOLDS)
    return folds_df.select(ROW_NO, *canonical_pair(Roles()), FOLD)


DRUG_PAIR_KFOLD_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.pair_folds_cte("valid", 10),
    "SELECT row_no, drug_lo, drug_hi, fold FROM folded",
)


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all experiments into five balanced folds, keeping each assay batch in a single fold."""
    combinations_df = read_table(spark, data_dir, "combinations").select(
        ROW_NO, "batch_id"
    )
    return group_folds.group_kfold(combinations_df, ["batch_id"], FEW_FOLDS)


GROUP_KFOLD_SQL = sql.build_query(
    sql.balanced_folds_cte(
        "batches",
        "SELECT batch_id, count(*) AS n_rows FROM combinations GROUP BY ALL",
        "batch_id DESC NULLS LAST",
        5,
    ),
    """SELECT row_no, c.batch_id, fold
       FROM combinations c JOIN batches b ON c.batch_id IS NOT DISTINCT FROM b.batch_id""",
)


def nested_pair_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five outer drug-pair folds and split each training set into five inner folds by pair."""
    valid_df = load_usable_screen(spark, data_dir).combinations
    return group_folds.nested_pair_folds(valid_df, FEW_FOLDS, FEW_FOLDS)


NESTED_PAIR_KFOLD_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.pair_folds_cte("valid", 5),
    sql.balanced_folds_cte(
        "inner_folds",
        """SELECT * EXCLUDE (fold)
           FROM (SELECT unnest([1, 2, 3, 4, 5]) AS outer_fold, * FROM pair_folds)
           WHERE fold <> outer_fold""",
        sql.PAIR_TIEBREAKER,
        5,
        scope="outer_fold",
    ),
    "SELECT outer_fold, drug_lo, drug_hi, n_rows, fold AS inner_fold FROM inner_folds",
)


def pair_kfold_per_cell_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cell line's valid experiments independently into five drug-pair folds."""
    folds_df = group_folds.pair_kfold_per_cell_line(
        _load_valid_rows(spark, data_dir), FEW_FOLDS
    )
    return folds_df.select(ROW_NO, "cell_line_id", FOLD)


PAIR_KFOLD_PER_CELL_LINE_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.balanced_folds_cte(
        "pair_folds",
        """SELECT cell_line_id, drug_lo, drug_hi, count(*) AS n_rows FROM valid GROUP BY 1, 2, 3
           QUALIFY count(*) OVER (PARTITION BY cell_line_id) >= 5""",
        sql.PAIR_TIEBREAKER,
        5,
        scope="cell_line_id",
    ),
    """SELECT row_no, cell_line_id, fold
       FROM valid LEFT JOIN pair_folds USING (cell_line_id, drug_lo, drug_hi)""",
)


def drug_disjoint_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid experiments into five folds that share no drugs."""
    folds_df = components.drug_disjoint_kfold(
        _load_valid_rows(spark, data_dir), FEW_FOLDS
    )
    return folds_df.select(ROW_NO, components.COMPONENT, FOLD)


def approx_balanced_pair_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign drug pairs to ten approximately balanced folds that stay stable as the screen grows."""
    return group_folds.stable_pair_folds(
        load_usable_screen(spark, data_dir).combinations, N_FOLDS, SEED
    )


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random order to all experiments."""
    row_numbers_df = read_table(spark, data_dir, "combinations").select(ROW_NO)
    return ordering.seeded_shuffle(row_numbers_df, [ROW_NO], SEED)


def shuffle_within_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle original and mirrored rows together within each of ten drug-pair folds."""
    folds_df = group_folds.drug_pair_kfold(_load_valid_rows(spark, data_dir), N_FOLDS)
    augmented_df = materialize(
        augment_reversed_pairs(folds_df).select(ROW_NO, MIRRORED, FOLD)
    ).frame
    return ordering.seeded_shuffle(
        augmented_df, [ROW_NO, MIRRORED], SEED, within=[FOLD]
    )
