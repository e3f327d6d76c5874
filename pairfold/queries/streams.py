"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import quoted
from pairfold.operators.filters import STATUS, VALID
from pairfold.plans.feed import MESSAGE_ID
from pairfold.queries import sql_parts as sql
from pairfold.queries.common import IDS, N_FOLDS, SEED, SYNERGY
from pairfold.queries.filtering import TOP_CELL_LINES_LIMIT
from pairfold.queries.fold_reports import PAIR_LEAKAGE_SQL
from pairfold.roles import FOLD, MIRRORED, PAIR
from pairfold.runtime.workspace import create_scratch_dir
from pairfold.screen import Screen
from pairfold.sources.stored_table import StoredTable
from pairfold.sources.tables import ROW_NO, load_screen, stream_table
from pairfold.streaming import ingest, monitors


def _load_streaming_screen(spark: SparkSession, data_dir: str) -> Screen:
    return load_screen(spark, data_dir).with_rows(
        stream_table(spark, data_dir, "combinations")
    )


def stream_valid_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed experiments, labelling each as valid or with its rejection reason."""
    path = create_scratch_dir(spark)
    ingest.start_validation_stream(
        _load_streaming_screen(spark, data_dir), path
    ).awaitTermination()
    valid_df, rejected_df = (
        table.read() for table in ingest.get_validation_tables(spark, path)
    )
    status_df = valid_df.withColumn(STATUS, F.lit(VALID)).unionByName(rejected_df)
    return status_df.select(ROW_NO, *IDS, SYNERGY, STATUS)


STREAM_VALID_COMBINATIONS_SQL = sql.build_query(
    sql.VALIDITY_FLAGS_CTE,
    """SELECT row_no, drug_a_id, drug_b_id, cell_line_id, synergy,
              CASE WHEN self_pair THEN 'self_pair'
                   WHEN NOT (known_a AND known_b) THEN 'unknown_drug'
                   WHEN NOT known_c THEN 'unknown_cell_line' ELSE 'valid' END AS status
       FROM flagged""",
)


def stream_top_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top ten cell lines by valid experiment count."""
    streaming_screen = _load_streaming_screen(spark, data_dir)
    path = create_scratch_dir(spark)
    monitors.monitor_top_cell_lines(
        streaming_screen, TOP_CELL_LINES_LIMIT, path
    ).awaitTermination()
    return StoredTable(spark, path).read()


STREAM_TOP_CELL_LINES_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.ranked_cell_lines_cte(),
    "SELECT * FROM ranked_cell_lines WHERE place <= 10",
)


def stream_daily_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of valid and invalid experiments per measurement date."""
    streaming_screen = _load_streaming_screen(spark, data_dir)
    path = create_scratch_dir(spark)
    monitors.monitor_daily_attrition(
        streaming_screen, "measured_at", path
    ).awaitTermination()
    return StoredTable(spark, path).read()


STREAM_DAILY_ATTRITION_SQL = sql.build_query(
    sql.VALIDITY_FLAGS_CTE,
    f"""SELECT measured_at::DATE AS measured_on, count(*) AS n_rows,
              count(*) FILTER (self_pair) AS n_self_pairs, count(*) FILTER (is_valid) AS n_valid,
              count(*) FILTER (is_valid AND {sql.nan_as_null("synergy")} IS NULL) AS n_unlabelled
       FROM flagged WHERE measured_at IS NOT NULL GROUP BY ALL""",
)


def stream_non_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's non-constant features and the row at which each first varies."""
    streaming_screen = _load_streaming_screen(spark, data_dir)
    path = create_scratch_dir(spark)
    monitors.monitor_non_constant_features(
        streaming_screen, ROW_NO, path
    ).awaitTermination()
    return StoredTable(spark, path).read().withColumnRenamed("since", "since_row_no")


STREAM_NON_CONSTANT_FEATURES_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.vectors(),
    sql.feature_profile_cte("valid", since="row_no"),
    sql.FIRST_VARIATION_CTE,
    sql.FEATURE_CATALOG_CTE,
    """SELECT feature, since AS since_row_no
       FROM catalog JOIN first_variation USING (role_name, pos)""",
)


def stream_pair_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed drug pairs that appear in more than one fold."""
    folds_df = stream_table(spark, data_dir, "archived_folds")
    path = create_scratch_dir(spark)
    monitors.monitor_pair_leakage(folds_df, path).awaitTermination()
    return StoredTable(spark, path).read()


STREAM_PAIR_LEAKAGE_SQL = f"""
    SELECT drug_lo, drug_hi, folds[1] AS min_fold, folds[-1] AS max_fold, n_folds
    FROM ({PAIR_LEAKAGE_SQL})"""


def stream_mirrored_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feed messages to mirrored model rows using the existing screen's feature columns."""
    feed_df = stream_table(spark, data_dir, "combination_feed")
    path = create_scratch_dir(spark)
    ingest.featurize_feed(
        load_screen(spark, data_dir), feed_df, path
    ).awaitTermination()
    features_df = StoredTable(spark, path).read()
    feature_cols = [
        quoted(name)
        for name in features_df.columns
        if name not in (*feed_df.columns, MIRRORED)
    ]
    vector = F.expr(f"cast(array({', '.join(feature_cols)}) AS array<double>)").alias(
        "features"
    )
    return features_df.select(MESSAGE_ID, MIRRORED, ROW_NO, SYNERGY, vector)


STREAM_MIRRORED_FEATURE_ROWS_SQL = sql.build_query(
    sql.valid_rows_cte(),
    sql.vectors(),
    sql.feature_profile_cte("valid"),
    sql.valid_rows_cte(sql.DISTINCT_MESSAGES, name="messages"),
    sql.mirrored_rows_cte("messages"),
    sql.matrix("both_orders"),
    f"SELECT message_id, mirrored, row_no, {sql.SYNERGY_OR_NULL}, features FROM matrix",
)


def stream_pair_fold_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route feed messages to the existing screen's ten pair folds."""
    feed_df = stream_table(spark, data_dir, "combination_feed")
    path = create_scratch_dir(spark)
    ingest.route_feed(
        load_screen(spark, data_dir), feed_df, N_FOLDS, SEED, path
    ).awaitTermination()
    return (
        ingest.get_routed_table(spark, path)
        .read()
        .select(MESSAGE_ID, *PAIR, ingest.KNOWN_FOLD, FOLD)
    )
