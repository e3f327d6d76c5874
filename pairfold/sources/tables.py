"""Readers for a data directory with one `<name>.parquet` file or directory per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.storage import StoragePath
from pairfold.screen import CELL_LINE_KEY, DRUG_KEY, FeatureTable, Screen

ROW_NO = "row_no"

_EXPERIMENT_SCHEMA = (
    "row_no bigint, drug_a_id string, drug_b_id string, cell_line_id string, synergy double, "
    "dose_a double, dose_b double, batch_id bigint, measured_at timestamp_ntz, note string"
)
# File streams need an explicit schema, since they may start before the first file arrives.
STREAM_SCHEMAS = {
    "combinations": _EXPERIMENT_SCHEMA,
    "combination_feed": f"message_id bigint, sent_at timestamp_ntz, {_EXPERIMENT_SCHEMA}",
    "archived_folds": (
        "row_no bigint, fold int, drug_a_id string, drug_b_id string, cell_line_id string, "
        "synergy double"
    ),
}


def _table_path(spark: SparkSession, data_dir: str, name: str) -> StoragePath:
    return StoragePath(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_table_path(spark, data_dir, name).path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    location = _table_path(spark, data_dir, name)
    if location.is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        location = _table_path(spark, data_dir, "{" + name + "}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(location.path)


def load_screen(
    spark: SparkSession,
    data_dir: str,
    experiments: str = "combinations",
    drugs: str = "drug_features",
) -> Screen:
    """Load a screen from a data directory using the standard table and column names."""
    table_names = experiments, drugs, "cell_line_features"
    experiments_df, drugs_df, cell_lines_df = run_in_parallel(
        spark, *(partial(read_table, spark, data_dir, name) for name in table_names)
    )
    return Screen(
        experiments_df,
        FeatureTable(drugs_df, DRUG_KEY),
        FeatureTable(cell_lines_df, CELL_LINE_KEY),
        row_key=ROW_NO if experiments == "combinations" else None,
    )
