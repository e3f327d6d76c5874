"""Queries for pruning, profiling and joining features."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import literal_array
from pairfold.operators import entities, matrix, variability
from pairfold.queries import sql_parts as sql
from pairfold.queries.common import (
    IDS,
    SYNERGY,
    TOP_CELL_LINES,
    load_usable_ids,
    load_usable_screen,
)
from pairfold.roles import DRUG_A, DRUG_B, FOLD, GENE
from pairfold.runtime.workspace import create_scratch_dir
from pairfold.screen import DRUG_KEY, FeatureTable
from pairfold.sources.tables import ROW_NO, load_screen, read_table

_BIT_REPORT_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "pos": pa.int32(),
        "n_set": pa.int64(),
        "n_null": pa.int64(),
    }
)


def _read_drug_table(
    spark: SparkSession, data_dir: str, name: str = "drug_features"
) -> FeatureTable:
    return FeatureTable(read_table(spark, data_dir, name), DRUG_KEY)


def _non_constant_columns_sql(table: str) -> str:
    return f"""packed AS MATERIALIZED (
        SELECT smiles, {sql.feature_vector_expr("smiles")} AS features FROM {table}),
    staying AS (
        SELECT column_name, pos, count_if(v IS NOT DISTINCT FROM 1)::BIGINT AS n_set,
               count(*) - count(v) AS n_null
        FROM (SELECT generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM packed)
        JOIN ({sql.feature_columns_query(table, "smiles")}) USING (pos)
        GROUP BY ALL HAVING n_null > 0 OR min(v) <> max(v))"""


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drug feature rows with constant features removed."""
    table = variability.drop_constant_features(_read_drug_table(spark, data_dir))
    return table.frame.select(
        DRUG_KEY,
        literal_array(table.names, "string").alias("feature_names"),
        table.packing.numbers_of_columns().alias("features"),
    )


DROP_CONSTANT_FEATURES_SQL = sql.build_query(
    _non_constant_columns_sql("drug_features"),
    """SELECT smiles,
              coalesce((SELECT list(column_name ORDER BY pos) FROM staying), []) AS feature_names,
              list_select(features, coalesce((SELECT list(pos ORDER BY pos) FROM staying), []))
                  AS features
       FROM packed""",
)


def drop_constant_fingerprint_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the non-constant fingerprint bits to Parquet and return their statistics."""

    def count_set_bits(bit: Column) -> Column:
        return F.count_if(bit == 1)

    table = _read_drug_table(spark, data_dir, "drug_fingerprints")
    profile = variability.profile_columns(table, n_set=count_set_bits)
    pruned_table = variability.drop_constant_features(table, profile)
    pruned_table.frame.write.parquet(f"{create_scratch_dir(spark)}/drug_fingerprints")
    report = [
        {
            "feature": bit.column_name,
            "pos": pos,
            "n_set": bit.n_set,
            "n_null": bit.n_missing,
        }
        for pos, bit in enumerate((bit for bit in profile if bit.varies), start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report, _BIT_REPORT_SCHEMA))


DROP_CONSTANT_FINGERPRINT_BITS_SQL = sql.build_query(
    _non_constant_columns_sql("drug_fingerprints"),
    """SELECT column_name AS feature, row_number() OVER (ORDER BY pos)::INT AS pos, n_set, n_null
       FROM staying""",
)


def prune_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors for the drugs and cell lines referenced by valid experiments."""
    return entities.feature_rows_by_group(load_usable_ids(spark, data_dir))


PRUNE_FEATURE_TABLES_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.vectors(),
    sql.entity_roles_cte("valid"),
    "SELECT * FROM vectors SEMI JOIN mentions USING (kind, entity_id)",
)


def prune_drug_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the drug feature table to drugs referenced by valid experiments."""
    screen = load_usable_screen(spark, data_dir)
    return entities.prune_features(screen.drugs, screen.combinations, IDS[:2])


PRUNE_DRUG_FEATURES_SQL = sql.build_query(
    sql.valid_rows_cte(),
    """SELECT DISTINCT * FROM drug_features
       WHERE smiles IN (SELECT unnest([drug_a_id, drug_b_id]) FROM valid)""",
)


def prune_cell_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cell-line feature table to cell lines referenced by valid experiments."""
    screen = load_usable_screen(spark, data_dir)
    return entities.prune_features(screen.cell_lines, screen.combinations, IDS[2:])


PRUNE_CELL_LINE_FEATURES_SQL = sql.build_query(
    sql.valid_rows_cte(),
    "SELECT DISTINCT * FROM cell_line_features WHERE name IN (SELECT cell_line_id FROM valid)",
)


def role_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors by role (drug A, drug B, cell line) for the unfiltered screen."""
    return entities.role_feature_rows(load_screen(spark, data_dir))


ROLE_FEATURE_ROWS_SQL = sql.build_query(
    sql.vectors(),
    sql.entity_roles_cte("combinations"),
    """SELECT role_name, entity_id, features
       FROM (SELECT DISTINCT role_name, kind, entity_id FROM mentions)
       JOIN vectors USING (kind, entity_id)""",
)


def fold_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors for the entities referenced by each archived fold."""
    return entities.feature_rows_by_group(
        load_screen(spark, data_dir, "archived_folds"), by=[FOLD]
    )


FOLD_ENTITY_FEATURES_SQL = sql.build_query(
    sql.vectors(),
    sql.entity_roles_cte("archived_folds"),
    """SELECT * FROM (SELECT DISTINCT fold, kind, entity_id FROM mentions)
       JOIN vectors USING (kind, entity_id)""",
)


def role_feature_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile feature variability by role after filtering to the top cell lines."""
    screen = load_usable_ids(spark, data_dir, max_cell_lines=TOP_CELL_LINES)
    return variability.role_feature_variability(screen)


ROLE_FEATURE_VARIABILITY_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.kept(3),
    sql.vectors(),
    sql.feature_profile_cte("kept"),
    sql.FEATURE_CATALOG_CTE,
    """SELECT role_name, column_name, coalesce(n_entities, 0) AS n_entities,
              coalesce(n_missing, 0) AS n_missing, min_value, max_value,
              coalesce(varies, false) AS varies
       FROM catalog LEFT JOIN profile USING (role_name, pos)""",
)


def non_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted matrix column names of non-constant features in the unfiltered screen."""
    return variability.non_constant_features(load_screen(spark, data_dir))


NON_CONSTANT_FEATURES_SQL = sql.build_query(
    sql.vectors(),
    sql.feature_profile_cte("combinations"),
    sql.FEATURE_CATALOG_CTE,
    """SELECT feature, row_number() OVER (ORDER BY feature)::INT AS pos
       FROM catalog JOIN profile USING (role_name, pos)
       WHERE varies AND EXISTS (FROM drug_features) AND EXISTS (FROM cell_line_features)""",
)


def prefix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the drug A prefix to the drug feature columns and drop the key column."""
    return matrix.prefix_features(_read_drug_table(spark, data_dir), DRUG_A)


def _prefix_columns_sql(table: str, key: str, role: str) -> str:
    return rf"""SELECT {key}, COLUMNS(* EXCLUDE ({key})) AS "{role}_\0" FROM {table}"""


PREFIX_FEATURES_SQL = f"SELECT * EXCLUDE (smiles) FROM ({_prefix_columns_sql('drug_features', 'smiles', DRUG_A)})"


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the drug feature table to features that vary for drug A in valid experiments."""
    screen = load_usable_ids(spark, data_dir)
    varying_features = variability.select_varying_features(screen)[DRUG_A]
    return matrix.project_features(screen.drugs, varying_features).frame


def _attach_role_features(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    screen = load_usable_screen(spark, data_dir)
    features = matrix.FeatureMatrix(screen, {role: screen.table_for(role).names})
    return features.attach_columns(
        screen.combinations.select(ROW_NO, screen.roles.id_column(role))
    )


def _attach_sql(id_column: str, source: Sequence[str]) -> str:
    key = source[1]
    feature_columns = f"COLUMNS(* EXCLUDE ({key}))"
    return sql.build_query(
        sql.valid_rows_cte(),
        f"""features AS (
            SELECT DISTINCT {key} AS {id_column}, {sql.nan_as_null(feature_columns)}
            FROM ({_prefix_columns_sql(*source)}))""",
        f"SELECT row_no, features.* FROM valid JOIN features USING ({id_column})",
    )


def attach_drug_a_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all drug A features to valid experiments as `drug_a_*` columns."""
    return _attach_role_features(spark, data_dir, DRUG_A)


ATTACH_DRUG_A_FEATURES_SQL = _attach_sql(
    "drug_a_id", ("drug_features", "smiles", DRUG_A)
)


def attach_drug_b_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all drug B features to valid experiments as `drug_b_*` columns."""
    return _attach_role_features(spark, data_dir, DRUG_B)


ATTACH_DRUG_B_FEATURES_SQL = _attach_sql(
    "drug_b_id", ("drug_features", "smiles", DRUG_B)
)


def attach_cell_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all cell-line features to valid experiments as `gene_*` columns."""
    return _attach_role_features(spark, data_dir, GENE)


ATTACH_CELL_LINE_FEATURES_SQL = _attach_sql(
    "cell_line_id", ("cell_line_features", "name", GENE)
)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unsplit matrix: `row_no`, one column per non-constant feature, then the response."""
    screen = load_usable_ids(spark, data_dir, ROW_NO, SYNERGY)
    features = matrix.FeatureMatrix.of_varying_features(screen)
    return features.attach_columns(screen.combinations, last=[SYNERGY]).drop(*IDS)
