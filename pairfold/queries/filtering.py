"""Queries for filtering, counting and mirroring experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairfold.functions import pairs
from pairfold.operators import entities, filters, mirroring, ordering
from pairfold.queries import sql_parts as sql
from pairfold.queries.common import IDS, SYNERGY, load_usable_ids, load_usable_screen
from pairfold.roles import FOLD, MIRRORED, PAIR, Roles
from pairfold.sources.tables import ROW_NO, load_screen, read_table

TOP_CELL_LINES_LIMIT = 10


def drop_monotherapies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop experiments that pair a drug with itself."""
    return filters.drop_monotherapies(read_table(spark, data_dir, "combinations"))


DROP_MONOTHERAPIES_SQL = (
    "SELECT * FROM combinations WHERE (drug_a_id = drug_b_id) IS NOT TRUE"
)


def keep_known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return experiments whose two drugs and cell line all exist in the feature tables."""
    return filters.filter_known_entities(load_screen(spark, data_dir))


KEEP_KNOWN_ENTITIES_SQL = """
    SELECT * FROM combinations
    WHERE drug_a_id IN (SELECT smiles FROM drug_features)
      AND drug_b_id IN (SELECT smiles FROM drug_features)
      AND cell_line_id IN (SELECT name FROM cell_line_features)"""


def cell_line_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count experiments per cell line."""
    return filters.cell_line_frequencies(read_table(spark, data_dir, "combinations"))


CELL_LINE_FREQUENCIES_SQL = sql.build_query(
    sql.ranked_cell_lines_cte("combinations"),
    "SELECT cell_line_id, freq FROM ranked_cell_lines",
)


def top_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent cell lines in the unfiltered screen."""
    return filters.top_cell_lines(
        read_table(spark, data_dir, "combinations"), TOP_CELL_LINES_LIMIT
    )


TOP_CELL_LINES_SQL = sql.build_query(
    sql.ranked_cell_lines_cte("combinations"),
    "SELECT * FROM ranked_cell_lines WHERE place <= 10",
)


def keep_top_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter valid experiments to their ten most frequent cell lines."""
    return load_usable_screen(spark, data_dir, TOP_CELL_LINES_LIMIT).combinations


KEEP_TOP_CELL_LINES_SQL = sql.build_query(
    sql.valid_rows_cte(), sql.kept(10), "SELECT * EXCLUDE (drug_lo, drug_hi) FROM kept"
)


def reverse_drug_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap drug A and drug B in every experiment."""
    return mirroring.reverse_drug_pairs(read_table(spark, data_dir, "combinations"))


REVERSE_DRUG_PAIRS_SQL = "SELECT * REPLACE (drug_b_id AS drug_a_id, drug_a_id AS drug_b_id) FROM combinations"


def augment_reversed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the archived folds with a mirrored copy of each row in the same fold."""
    augmented_df = mirroring.augment_reversed_pairs(
        read_table(spark, data_dir, "archived_folds")
    )
    return augmented_df.select(ROW_NO, FOLD, MIRRORED, *IDS, SYNERGY)


AUGMENT_REVERSED_PAIRS_SQL = sql.build_query(
    sql.mirrored_rows_cte("archived_folds"),
    "SELECT row_no, fold, mirrored, drug_a_id, drug_b_id, cell_line_id, synergy FROM both_orders",
)


def canonical_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's drug pair in canonical order, or nulls if either drug ID is null."""
    combinations_df = read_table(spark, data_dir, "combinations")
    return combinations_df.select(ROW_NO, *pairs.canonical_pair(Roles()))


CANONICAL_PAIR_SQL = f"""
    SELECT row_no, drug_lo, drug_hi FROM combinations LEFT JOIN (
        SELECT row_no, {sql.PAIR_COLUMNS} FROM combinations
        WHERE drug_a_id IS NOT NULL AND drug_b_id IS NOT NULL) USING (row_no)"""


def pair_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid experiment's drug pair and a dense integer code for that pair."""
    valid_df = load_usable_ids(spark, data_dir, ROW_NO).combinations
    return ordering.pair_group_codes(valid_df).select(ROW_NO, *PAIR, "pair_code")


PAIR_GROUP_CODES_SQL = sql.build_query(
    sql.valid_rows_cte(),
    """SELECT row_no, drug_lo, drug_hi,
              dense_rank() OVER (ORDER BY drug_lo, drug_hi) - 1 AS pair_code FROM valid""",
)


def distinct_role_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct IDs by role (drug A, drug B, cell line), including IDs without features."""
    screen = load_screen(spark, data_dir)
    return entities.union_dimensions(
        screen, lambda dim: entities.distinct_role_ids(screen, dim)
    )


DISTINCT_ROLE_IDS_SQL = sql.build_query(
    sql.entity_roles_cte("combinations"),
    "SELECT DISTINCT role_name, entity_id FROM mentions WHERE entity_id IS NOT NULL",
)


def used_drug_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs used as drug A or drug B in valid experiments."""
    return entities.used_drug_ids(load_usable_screen(spark, data_dir).combinations)


USED_DRUG_IDS_SQL = sql.build_query(
    sql.valid_rows_cte(),
    "SELECT drug_a_id AS entity_id FROM valid UNION SELECT drug_b_id FROM valid",
)
