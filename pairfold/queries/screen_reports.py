"""Data quality and profiling reports to review before splitting a screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairfold.audits import inputs, limits, mirroring, sketches
from pairfold.queries import sql_parts as sql
from pairfold.queries.common import TOP_CELL_LINES, load_usable_ids, load_usable_screen
from pairfold.roles import N_ROWS
from pairfold.sources.tables import load_screen

HEAVY_HITTER_DENOMINATOR = 1_000


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type across the three input tables."""
    return inputs.validate_inputs(load_screen(spark, data_dir))


def _key_checks_sql(kind: str, table: str, key: str) -> str:
    return f"""(SELECT count(*) - count({key}) FROM {table}) AS null_{kind}_key,
        (SELECT count({key}) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1))
            AS repeated_{kind}_key"""


VALIDATE_INPUTS_SQL = sql.build_query(
    sql.VALIDITY_FLAGS_CTE,
    sql.valid_rows_cte(),
    f"""counts AS (
        SELECT count(*) FILTER (drug_a_id IS NULL OR drug_b_id IS NULL) AS null_drug,
               count(*) FILTER (cell_line_id IS NULL) AS null_cell_line,
               count(*) FILTER (drug_a_id = drug_b_id) AS self_pair,
               count(*) FILTER (drug_a_id IS NOT NULL AND NOT known_a
                                OR drug_b_id IS NOT NULL AND NOT known_b) AS unknown_drug,
               count(cell_line_id) FILTER (NOT known_c) AS unknown_cell_line,
               count(*) FILTER ({sql.nan_as_null("synergy")} IS NULL) AS missing_synergy,
               count(*) FILTER (is_valid) AS valid_rows,
               (SELECT count(DISTINCT (drug_lo, drug_hi)) FROM valid) AS valid_pairs,
               {_key_checks_sql("drug", "drug_features", "smiles")},
               {_key_checks_sql("cell_line", "cell_line_features", "name")}
        FROM flagged)""",
    "SELECT * FROM counts UNPIVOT (n FOR check_name IN (COLUMNS(*)))",
)


def filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, drugs, cell lines and pairs remaining after each filter in the main job."""
    return inputs.filter_attrition(load_screen(spark, data_dir), TOP_CELL_LINES)


def _stage_sql(stage_no: int, table: str, previous_table: str) -> str:
    return f"""
        SELECT {stage_no} AS stage_no, '{inputs.STAGES[stage_no - 1]}' AS stage, count(*) AS n_rows,
               (SELECT count(*) FROM {previous_table}) - count(*) AS n_dropped,
               (SELECT count(DISTINCT drug)
                FROM (SELECT unnest([drug_a_id, drug_b_id]) AS drug FROM {table})) AS n_drugs,
               count(DISTINCT cell_line_id) AS n_cell_lines,
               count(DISTINCT list_sort([drug_a_id, drug_b_id]))
                   FILTER (drug_a_id IS NOT NULL AND drug_b_id IS NOT NULL) AS n_pairs
        FROM {table}"""


FILTER_ATTRITION_SQL = sql.build_query(
    "no_self_pairs AS (SELECT * FROM combinations WHERE (drug_a_id = drug_b_id) IS NOT TRUE)",
    sql.valid_rows_cte(),
    sql.kept(3),
    f"""{_stage_sql(1, "combinations", "combinations")}
        UNION ALL {_stage_sql(2, "no_self_pairs", "combinations")}
        UNION ALL {_stage_sql(3, "valid", "no_self_pairs")}
        UNION ALL {_stage_sql(4, "kept", "valid")}""",
)


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drugs and cell lines without features, and the number of experiments each excludes."""
    return inputs.missing_entities(load_screen(spark, data_dir))


MISSING_ENTITIES_SQL = sql.build_query(
    sql.VALIDITY_FLAGS_CTE,
    sql.vectors(),
    sql.entity_roles_cte(
        "flagged WHERE drug_a_id <> drug_b_id AND cell_line_id IS NOT NULL"
    ),
    """SELECT kind, entity_id, count(*) AS n_rows,
              count(*) FILTER (known_a::INT + known_b::INT + known_c::INT = 2) AS n_recoverable
       FROM mentions ANTI JOIN vectors USING (kind, entity_id) GROUP BY ALL""",
)


def cell_line_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, pairs and drugs retained at each possible cell-line limit."""
    return limits.cell_line_limit_sweep(load_screen(spark, data_dir))


_RANKED_ROWS_CTE = (
    "placed AS (SELECT * FROM valid JOIN ranked_cell_lines USING (cell_line_id))"
)
CELL_LINE_LIMIT_SWEEP_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.ranked_cell_lines_cte(),
    _RANKED_ROWS_CTE,
    "pairs AS (SELECT drug_lo, drug_hi, min(place) AS place FROM placed GROUP BY ALL)",
    """drugs AS (SELECT drug, min(place) AS place
                 FROM (SELECT unnest([drug_lo, drug_hi]) AS drug, place FROM pairs)
                 GROUP BY ALL)""",
    """SELECT place AS max_cell_lines, cell_line_id,
              sum(freq) OVER (ORDER BY place)::BIGINT AS n_rows,
              (SELECT count(*) FROM pairs WHERE pairs.place <= r.place) AS n_pairs,
              (SELECT count(*) FROM drugs WHERE drugs.place <= r.place) AS n_drugs
       FROM ranked_cell_lines r""",
)


def feature_survival_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest cell-line limit at which each feature is included in the matrix."""
    return limits.feature_survival_by_limit(load_screen(spark, data_dir))


FEATURE_SURVIVAL_BY_LIMIT_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.ranked_cell_lines_cte(),
    _RANKED_ROWS_CTE,
    sql.vectors(),
    sql.feature_profile_cte("placed", since="place"),
    sql.FIRST_VARIATION_CTE,
    sql.FEATURE_CATALOG_CTE,
    """SELECT feature, since AS min_limit
       FROM catalog LEFT JOIN first_variation USING (role_name, pos)""",
)


def mirror_feature_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features dropped as constant for one drug role that would vary after mirroring."""
    return mirroring.mirror_feature_loss(load_usable_screen(spark, data_dir))


MIRROR_FEATURE_LOSS_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.vectors(),
    sql.feature_profile_cte("valid"),
    sql.FEATURE_CATALOG_CTE,
    """SELECT feature, min_value AS constant_value, sum(other.n_rows)::BIGINT AS n_rows
       FROM catalog c JOIN profile USING (role_name, pos)
       JOIN role_values other ON other.pos = c.pos AND other.role_name <> c.role_name
       WHERE NOT varies AND 'gene' NOT IN (c.role_name, other.role_name)
         AND other.v IS DISTINCT FROM min_value
       GROUP BY ALL""",
)


def mirror_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug pairs measured in both orders on the same cell line."""
    return mirroring.mirror_collisions(load_usable_screen(spark, data_dir).combinations)


MIRROR_COLLISIONS_SQL = sql.build_query(
    sql.valid_rows_cte(),
    f"""SELECT drug_lo, drug_hi, cell_line_id,
               count(*) FILTER (drug_a_id = drug_lo) AS n_forward,
               count(*) FILTER (drug_a_id = drug_hi) AS n_reverse,
               avg({sql.FINITE_SYNERGY}) FILTER (drug_a_id = drug_lo) AS mean_forward,
               avg({sql.FINITE_SYNERGY}) FILTER (drug_a_id = drug_hi) AS mean_reverse
        FROM valid GROUP BY ALL HAVING n_forward > 0 AND n_reverse > 0""",
)


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pair and drug counts per cell line to show which fold counts are feasible."""
    return sketches.approx_distinct_pairs(
        load_usable_screen(spark, data_dir).combinations
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter drug pairs (at least 0.1% of valid rows), which can skew fold sizes."""
    valid_df = load_usable_ids(spark, data_dir).combinations
    return sketches.heavy_pairs(valid_df, HEAVY_HITTER_DENOMINATOR).withColumnRenamed(
        N_ROWS, "approx_rows"
    )


APPROX_HEAVY_PAIRS_SQL = sql.build_query(
    sql.valid_rows_cte(),
    """SELECT drug_lo, drug_hi, count(*) AS approx_rows FROM valid
       GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM valid)""",
)
