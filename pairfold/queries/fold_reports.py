"""Quality reports for archived folds and drug-pair folds computed on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairfold.audits import folds, sketches
from pairfold.audits.strategies import compare_strategies
from pairfold.operators.group_folds import balance_groups, drug_pair_kfold
from pairfold.queries import sql_parts as sql
from pairfold.queries.common import N_FOLDS, SEED, load_usable_ids, load_usable_screen
from pairfold.roles import PAIR
from pairfold.sources.tables import ROW_NO, read_table

PERCENTILES = (5, 25, 50, 75, 95)


def _read_archived_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_folds")


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archived ten-fold split for unbalanced fold sizes and unexpected fold IDs."""
    return folds.fold_balance(_read_archived_folds(spark, data_dir), N_FOLDS)


FOLD_BALANCE_SQL = sql.build_query(
    "sizes AS (SELECT fold, count(*) AS n FROM archived_folds GROUP BY fold)",
    """SELECT fold::INT AS fold, coalesce(n, 0) AS n_rows,
              (SELECT count(*) // 10 FROM archived_folds) AS min_rows,
              (SELECT (count(*) + 9) // 10 FROM archived_folds) AS max_rows,
              CASE WHEN fold NOT BETWEEN 1 AND 10 THEN 'unexpected'
                   WHEN n_rows < (SELECT count(*) // 10 FROM archived_folds) THEN 'under'
                   WHEN n_rows > (SELECT (count(*) + 9) // 10 FROM archived_folds) THEN 'over'
                   ELSE 'ok' END AS status
       FROM sizes FULL JOIN range(1, 11) expected(fold) USING (fold)""",
)


def pair_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug pairs that occur in more than one archived fold."""
    return folds.pair_leakage(_read_archived_folds(spark, data_dir))


PAIR_LEAKAGE_SQL = f"""
    SELECT {sql.PAIR_COLUMNS}, count(DISTINCT fold)::INT AS n_folds,
           list(DISTINCT fold ORDER BY fold) AS folds, count(*) AS n_rows
    FROM archived_folds WHERE drug_a_id IS NOT NULL AND drug_b_id IS NOT NULL
    GROUP BY ALL HAVING n_folds > 1"""


def reconstruction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archived folds against valid experiments, reporting missing or extra rows."""
    valid_df = load_usable_screen(spark, data_dir).combinations
    return folds.reconstruction_diff(valid_df, _read_archived_folds(spark, data_dir))


RECONSTRUCTION_DIFF_SQL = sql.build_query(
    sql.valid_rows_cte(),
    f"""SELECT drug_a_id, drug_b_id, cell_line_id, {sql.SYNERGY_OR_NULL},
               count(*) - count(fold) AS n_input, count(fold) AS n_archived
        FROM (FROM valid UNION ALL BY NAME FROM archived_folds)
        GROUP BY 1, 2, 3, 4 HAVING n_input <> n_archived""",
)


def shuffle_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well adjacent input rows are dispersed across the archived folds."""
    return folds.shuffle_dispersion(_read_archived_folds(spark, data_dir), ROW_NO)


SHUFFLE_DISPERSION_SQL = sql.build_query(
    """gaps AS (SELECT fold, row_no - lag(row_no) OVER (PARTITION BY fold ORDER BY row_no) AS gap
                FROM archived_folds)""",
    """counts AS (SELECT fold, count(gap) AS n_gaps, count(*) FILTER (gap > 1) AS n_apart
                  FROM gaps GROUP BY fold)""",
    """SELECT *, n_apart / nullif(n_gaps, 0) AS dispersion,
              sum(n_apart) OVER so_far / nullif(sum(n_gaps) OVER so_far, 0) AS running_dispersion,
              coalesce(running_dispersion > 0.85, false) AS passed
       FROM counts WINDOW so_far AS (ORDER BY fold)""",
)


def fold_cell_line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell line's row distribution across the ten archived folds."""
    return folds.fold_cell_line_coverage(_read_archived_folds(spark, data_dir), N_FOLDS)


FOLD_CELL_LINE_COVERAGE_SQL = sql.build_query(
    """counts AS (SELECT cell_line_id, fold, count(*) AS n FROM archived_folds
                  WHERE cell_line_id IS NOT NULL AND fold BETWEEN 1 AND 10 GROUP BY ALL)""",
    """grid AS (SELECT cell_line_id, sum(n) AS total, unnest(range(1, 11))::INT AS fold
                FROM counts GROUP BY cell_line_id)""",
    """SELECT cell_line_id, fold, coalesce(n, 0) AS n_rows, n_rows / total AS share
       FROM grid LEFT JOIN counts USING (cell_line_id, fold)""",
)


def approx_fold_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate response quantiles for each archived fold."""
    return sketches.approx_fold_quantiles(
        _read_archived_folds(spark, data_dir), PERCENTILES
    )


def compare_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out rows whose pair is in the training set, for drug-pair and random folds."""
    screen = load_usable_ids(spark, data_dir, ROW_NO)
    return compare_strategies(screen, N_FOLDS, SEED, folds.leaked_rows)


def fold_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the response in each of ten drug-pair folds to compare their distributions."""
    pair_stats_df = folds.response_by_pair(
        load_usable_screen(spark, data_dir).combinations
    )
    return folds.merge_pair_profiles(
        balance_groups(pair_stats_df, PAIR, N_FOLDS, unit="drug pairs").frame
    )


FOLD_RESPONSE_PROFILE_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.pair_folds_cte("valid", 10),
    f"""SELECT fold, count(*) AS n_rows, count(DISTINCT (drug_lo, drug_hi)) AS n_pairs,
               count(y) AS n_labelled, avg(y) AS mean_synergy, stddev_samp(y) AS sd_synergy,
               min(y) AS min_synergy, max(y) AS max_synergy
        FROM (SELECT *, {sql.FINITE_SYNERGY} AS y FROM folded) GROUP BY fold""",
)


def fold_unseen_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per drug-pair fold whose drugs or cell line are absent from the training set."""
    valid_df = load_usable_ids(spark, data_dir).combinations
    return folds.fold_unseen_entities(drug_pair_kfold(valid_df, N_FOLDS))


FOLD_UNSEEN_ENTITIES_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.pair_folds_cte("valid", 10),
    sql.entity_roles_cte("folded"),
    "unseen AS (SELECT kind, entity_id FROM mentions GROUP BY ALL HAVING count(DISTINCT fold) = 1)",
    """per_row AS (
        SELECT row_no, fold, count(unseen.entity_id) FILTER (kind = 'drug') AS n_drugs,
               count(unseen.entity_id) FILTER (kind = 'cell_line') AS n_cell_lines
        FROM mentions LEFT JOIN unseen USING (kind, entity_id) GROUP BY ALL)""",
    """SELECT fold, count(*) AS n_rows, count(*) FILTER (n_drugs = 1) AS n_one_unseen,
              count(*) FILTER (n_drugs = 2) AS n_both_unseen,
              count(*) FILTER (n_cell_lines = 1) AS n_cell_unseen
       FROM per_row GROUP BY fold""",
)
