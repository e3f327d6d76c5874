"""Queries that run the CSV readers and the CLI on raw files archived in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold import cli
from pairfold.functions.columns import literal_array
from pairfold.queries import sql_parts as sql
from pairfold.queries.common import IDS, N_FOLDS, SEED, SYNERGY, TOP_CELL_LINES
from pairfold.roles import ENTITY, FOLD, MIRRORED, Roles
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.workspace import create_scratch_dir
from pairfold.screen import CELL_LINE_KEY, DRUG_KEY
from pairfold.sources.csv_input import (
    infer_csv_kinds,
    read_combinations_csv,
    read_features_csv,
)
from pairfold.sources.line_tables import restore_csv_files
from pairfold.sources.tables import read_table

# Column names in the raw experiment files and their mapping to output column names.
FILE_ROLES = Roles("drug a smiles", "drug b smiles", "cell line name", SYNERGY)
FILE_DOSES = {"dose.a": "dose_a", "dose.b": "dose_b"}
RESULT_NAMES = dict(zip(FILE_ROLES.ids, IDS)) | FILE_DOSES
LINE_TABLES = "combination_lines", "drug_feature_lines", "cell_line_feature_lines"


def _restore_csv_table(
    spark: SparkSession, data_dir: str, folder: str, table: str
) -> str:
    return restore_csv_files(read_table(spark, data_dir, table), f"{folder}/{table}")


def _accepted_lines_sql(table: str, numeric_column_predicate: str) -> str:
    """Build CTEs ending in `<table>_accepted`, with the `header` and `fields` of each valid line."""
    return rf"""{table}_split AS (
        SELECT line_no, [
            if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS raw
        FROM {table} WHERE line_text <> ''),
    {table}_accepted AS MATERIALIZED (
        SELECT * FROM (
            SELECT (SELECT any_value(raw) FROM {table}_split WHERE line_no = 1) AS header,
                   [if(f IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', '#N/A'), NULL, f)
                    FOR f IN raw] AS fields
            FROM {table}_split WHERE line_no > 1)
        WHERE len(fields) <= len(header) AND len([
            f FOR f, i IN fields IF header[i] {numeric_column_predicate}
            AND NOT regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')]) = 0)"""


_EXPERIMENTS_CTE = f"""{_accepted_lines_sql("combination_lines", "IN ('synergy', 'dose.a', 'dose.b')")},
    experiments AS (
        SELECT fields[1] AS drug_a_id, fields[2] AS drug_b_id, fields[3] AS cell_line_id,
               fields[4]::DOUBLE AS synergy, fields[5]::DOUBLE AS dose_a,
               fields[6]::DOUBLE AS dose_b, fields[7] AS note
        FROM combination_lines_accepted)"""


def _features_sql(cte_name: str, table: str, key: str) -> str:
    return f"""{_accepted_lines_sql(table, f"<> '{key}'")},
    {cte_name} AS (
        SELECT * FROM (
            SELECT DISTINCT fields[list_position(header, '{key}')] AS {key},
                   [h FOR h IN header IF h <> '{key}'] AS names,
                   [fields[list_position(header, h)]::DOUBLE FOR h IN names] AS features
            FROM {table}_accepted)
        WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"""


_DRUGS_CTE = _features_sql("drugs", "drug_feature_lines", DRUG_KEY)
_CELL_LINES_CTE = _features_sql("cell_lines", "cell_line_feature_lines", CELL_LINE_KEY)
_LONG_FORMAT_COLUMNS = """generate_subscripts(names, 1)::INT AS pos, unnest(names) AS feature,
    unnest(features) AS feature_value"""


def scan_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiment CSV files into a typed DataFrame, quarantining malformed lines."""
    scratch_dir = create_scratch_dir(spark)
    path = _restore_csv_table(spark, data_dir, scratch_dir, "combination_lines")
    scan = read_combinations_csv(spark, path, FILE_ROLES, list(FILE_DOSES))
    scan.set_aside(f"{scratch_dir}/rejected")
    return scan.records.withColumnsRenamed(RESULT_NAMES)


SCAN_COMBINATIONS_SQL = sql.build_query(_EXPERIMENTS_CTE, "SELECT * FROM experiments")


def _scan_features(
    spark: SparkSession, data_dir: str, line_table: str, key: str
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark)
    scan = read_features_csv(
        spark, _restore_csv_table(spark, data_dir, scratch_dir, line_table), key
    )
    scan.set_aside(f"{scratch_dir}/rejected")
    table = scan.table
    feature_map = F.map_from_arrays(
        literal_array(table.names, "string"), table.packing.numbers()
    )
    exploded_features = F.posexplode(feature_map).alias(
        "pos", "feature", "feature_value"
    )
    long_df = table.packed_rows().select(F.col(ENTITY).alias(key), exploded_features)
    return long_df.withColumn("pos", F.col("pos") + 1)


def scan_drug_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drug feature files into long format, with one row per drug and feature."""
    return _scan_features(spark, data_dir, "drug_feature_lines", DRUG_KEY)


SCAN_DRUG_FEATURES_SQL = sql.build_query(
    _DRUGS_CTE, f"SELECT smiles, {_LONG_FORMAT_COLUMNS} FROM drugs"
)


def scan_cell_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cell-line feature file into long format, with one row per cell line and gene."""
    return _scan_features(spark, data_dir, "cell_line_feature_lines", CELL_LINE_KEY)


SCAN_CELL_LINE_FEATURES_SQL = sql.build_query(
    _CELL_LINES_CTE, f"SELECT name, {_LONG_FORMAT_COLUMNS} FROM cell_lines"
)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the three CSV inputs and count its values by type."""
    scratch_dir = create_scratch_dir(spark)

    def infer_types(table: str) -> DataFrame:
        types_df = infer_csv_kinds(
            spark, _restore_csv_table(spark, data_dir, scratch_dir, table)
        )
        return types_df.select(F.lit(table).alias("source"), "*")

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, *(partial(infer_types, t) for t in LINE_TABLES)),
    )


_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, pos, column_name, fields IS NOT NULL AS found, fields[pos] AS v
        FROM (SELECT DISTINCT generate_subscripts(raw, 1)::INT AS pos, unnest(raw) AS column_name
              FROM {table}_split WHERE line_no = 1)
        LEFT JOIN {table}_accepted ON true"""
    for table in LINE_TABLES
)
INFER_CSV_TYPES_SQL = sql.build_query(
    *(_accepted_lines_sql(table, "IS NULL") for table in LINE_TABLES),
    rf"""kinds AS (
        SELECT source, pos, column_name, CASE
            WHEN NOT found THEN 'none' WHEN v IS NULL THEN 'null'
            WHEN lower(v) IN ('true', 'false') THEN 'boolean'
            WHEN regexp_full_match(v, ' *[+-]?\d+ *') AND try_cast(v AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'decimal'
            ELSE 'text' END AS k
        FROM ({_CELLS_SQL}))""",
    """counts AS (
        SELECT source, pos, column_name, count(*) FILTER (k = 'null') AS n_null,
            count(*) FILTER (k = 'boolean') AS n_boolean,
            count(*) FILTER (k = 'integer') AS n_integer,
            count(*) FILTER (k = 'decimal') AS n_decimal, count(*) FILTER (k = 'text') AS n_text
        FROM kinds GROUP BY ALL)""",
    """SELECT source, pos, column_name, CASE
            WHEN n_boolean + n_integer + n_decimal + n_text = 0 THEN 'decimal'
            WHEN n_integer + n_decimal + n_text = 0 THEN 'boolean'
            WHEN n_boolean + n_decimal + n_text = 0 THEN 'integer'
            WHEN n_boolean + n_text = 0 THEN 'decimal' ELSE 'text' END AS kind,
        n_null, n_boolean, n_integer, n_decimal, n_text
       FROM counts""",
)


def build_folds_from_raw_files(
    spark: SparkSession, paths: Sequence[str], *cli_args: str
) -> DataFrame:
    """Build ten mirrored folds for the top three cell lines from the LINE_TABLES CSV files."""
    combinations_path, drugs_path, cell_lines_path = paths
    prepared_folds = cli.run(
        spark,
        [
            f"--combinations={combinations_path}",
            f"--drug-features={drugs_path}",
            f"--cell-line-features={cell_lines_path}",
            f"--output={create_scratch_dir(spark)}/folds",
            f"--drug-a={FILE_ROLES.drug_a}",
            f"--drug-b={FILE_ROLES.drug_b}",
            f"--cell-line={FILE_ROLES.cell_line}",
            f"--response={FILE_ROLES.response}",
            f"--folds={N_FOLDS}",
            f"--max-cell-lines={TOP_CELL_LINES}",
            f"--seed={SEED}",
            "--mirror",
            *cli_args,
            "--number-columns",
            *FILE_DOSES,
        ],
    )
    vectors_df = prepared_folds.feature_vectors(
        [FOLD, MIRRORED, *FILE_ROLES.names, *FILE_DOSES]
    )
    return vectors_df.withColumnsRenamed(RESULT_NAMES)


def _run_cli_pipeline(spark: SparkSession, data_dir: str, *cli_args: str) -> DataFrame:
    scratch_dir = create_scratch_dir(spark)
    tasks = (
        partial(_restore_csv_table, spark, data_dir, scratch_dir, table)
        for table in LINE_TABLES
    )
    return build_folds_from_raw_files(spark, run_in_parallel(spark, *tasks), *cli_args)


def prepare_folds_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CLI to build ten mirrored drug-pair folds for the top three cell lines."""
    return _run_cli_pipeline(spark, data_dir, "--group=drug_pairs")


PREPARE_FOLDS_FROM_FILES_SQL = sql.build_query(
    _EXPERIMENTS_CTE,
    _DRUGS_CTE,
    _CELL_LINES_CTE,
    sql.valid_rows_cte("experiments", "drugs", "cell_lines"),
    sql.kept(3),
    sql.pair_folds_cte("kept", 10),
    """vectors AS (SELECT 'drug' AS kind, smiles AS entity_id, features FROM drugs
                   UNION ALL SELECT 'cell_line', name, features FROM cell_lines)""",
    sql.feature_profile_cte("kept"),
    sql.mirrored_rows_cte("folded"),
    sql.matrix("both_orders"),
    """SELECT fold, mirrored, drug_a_id, drug_b_id, cell_line_id, synergy, dose_a, dose_b, features
       FROM matrix""",
)


def prepare_random_folds_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CLI without grouping to build ten mirrored random folds for the top three cell lines."""
    return _run_cli_pipeline(spark, data_dir)
