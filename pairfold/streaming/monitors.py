"""Streaming monitors that maintain small summary tables for an incoming screen or split.

Each job publishes one `StoredTable` at `path`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairfold.audits.folds import folds_per_pair
from pairfold.functions.columns import column, nan_as_null
from pairfold.operators.filters import (
    SELF_PAIR,
    STATUS,
    VALID,
    cell_line_frequencies,
    check_cell_line_limit,
    classify_rows,
    rank_frequencies,
    filter_usable_rows,
)
from pairfold.operators.lookup import Lookup, apply_lookups, semi_join
from pairfold.operators.variability import first_variation
from pairfold.roles import N_ROWS, PAIR, Roles
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.workspace import materialize
from pairfold.screen import Screen
from pairfold.sources.stored_table import StoredTable
from pairfold.streaming.runner import start_streaming_query


def _upsert_counts(
    totals_table: StoredTable, counts_df: DataFrame, batch_id: int
) -> None:
    """Add a batch's counts to the running totals, ignoring replayed batches.

    The first column is the key. The second is its row count, which serves as the upsert version.
    """
    key, *count_cols = counts_df.columns
    if totals_table.exists():
        batch_counts = materialize(counts_df)
        combined_df = batch_counts.frame.unionByName(
            semi_join(totals_table.read(), batch_counts, [key])
        )
        counts_df = combined_df.groupBy(column(key)).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    totals_table.upsert(counts_df, [key], count_cols[:1], batch_id)


def monitor_top_cell_lines(
    screen: Screen, limit: int, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish the top `limit` cell lines by valid experiment count, with `place` and `freq`."""
    check_cell_line_limit(limit)
    spark, roles = screen.spark, screen.roles
    ranking_table = StoredTable(spark, path)
    totals_table = StoredTable(spark, f"{path}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_usable_rows(screen.with_rows(batch_df))
        _upsert_counts(totals_table, cell_line_frequencies(valid_df, roles), batch_id)
        ranking_table.replace(rank_frequencies(totals_table.read(), limit, roles))

    return start_streaming_query(
        screen.narrowed().combinations, process_batch, path, trigger_interval
    )


def monitor_daily_attrition(
    screen: Screen, timestamp_col: str, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish total, self-pair, valid and unlabelled experiment counts per `measured_on` date."""
    daily_table = StoredTable(screen.spark, path)
    response_col = screen.roles.response

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = classify_rows(
            screen.with_rows(batch_df.where(column(timestamp_col).isNotNull()))
        )
        is_valid = F.col(STATUS) == VALID
        counts_df = df.groupBy(
            F.to_date(column(timestamp_col)).alias("measured_on")
        ).agg(
            F.count("*").alias(N_ROWS),
            F.count_if(F.col(STATUS) == SELF_PAIR).alias("n_self_pairs"),
            F.count_if(is_valid).alias("n_valid"),
            F.count_if(is_valid & nan_as_null(df, response_col).isNull()).alias(
                "n_unlabelled"
            ),
        )
        _upsert_counts(daily_table, counts_df, batch_id)

    return start_streaming_query(
        screen.narrowed(timestamp_col, response_col).combinations,
        process_batch,
        path,
        trigger_interval,
    )


def monitor_pair_leakage(
    folds_df: DataFrame,
    path: str,
    roles: Roles = Roles(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish the drug pairs seen in two or more folds, with `min_fold`, `max_fold`, `n_folds`.

    The state is one small set of folds per pair. High pair cardinality requires the RocksDB state
    store, which `build_session` configures.
    """
    leakage_table = StoredTable(folds_df.sparkSession, path)
    pairs_df = folds_per_pair(folds_df, roles).select(
        *PAIR,
        F.array_min("folds").alias("min_fold"),
        F.array_max("folds").alias("max_fold"),
        F.array_size("folds").alias("n_folds"),
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        leakage_table.upsert(updates_df, PAIR, version=["n_folds"])

    return start_streaming_query(
        pairs_df.where(F.col("n_folds") > 1),
        process_batch,
        path,
        trigger_interval,
        "update",
    )


def monitor_non_constant_features(
    screen: Screen, order_col: str, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish each non-constant `feature` and `since`, the `order_col` value where it first varies.

    `order_col` must be unique. The state holds only the earliest valid row and the row where each
    feature first varies. New data cannot make any other existing row relevant, so the state stays
    at one row per feature regardless of how long the stream runs.
    """
    spark = screen.spark
    features_table = StoredTable(spark, path)
    state_table = StoredTable(spark, f"{path}/witnesses")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = filter_usable_rows(screen.with_rows(batch_df))
        if state_table.exists():
            valid_df = valid_df.unionByName(state_table.read())
        candidates = materialize(valid_df, earliest=F.min(column(order_col)))
        varying = materialize(
            first_variation(screen.with_rows(candidates.frame), order_col)
        )
        variation_lookup = Lookup(varying, {"since": column(order_col)}, "left_semi")
        earliest_df = candidates.frame.where(
            column(order_col) == F.lit(candidates.metrics["earliest"])
        )
        run_in_parallel(
            spark,
            lambda: state_table.replace(
                apply_lookups(candidates.frame, variation_lookup)
                .union(earliest_df)
                .distinct()
            ),
            lambda: features_table.replace(varying.frame),
        )

    return start_streaming_query(
        screen.narrowed(order_col).combinations, process_batch, path, trigger_interval
    )
