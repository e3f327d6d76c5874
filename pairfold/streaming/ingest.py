"""Exactly-once ingestion jobs that validate experiments, featurize them or assign them to folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairfold.functions.columns import column, columns
from pairfold.functions.pairs import canonical_pair
from pairfold.operators.filters import (
    STATUS,
    VALID,
    classify_rows,
    prepare_screen_for_reuse,
    filter_usable_rows,
)
from pairfold.operators.group_folds import hashed_fold, pair_folds
from pairfold.operators.lookup import Lookup, apply_lookups, semi_join
from pairfold.operators.matrix import FeatureMatrix
from pairfold.operators.mirroring import augment_reversed_pairs
from pairfold.operators.variability import select_varying_features
from pairfold.plans.feed import MESSAGE_ID
from pairfold.roles import FOLD, PAIR
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.storage import StoragePath
from pairfold.runtime.workspace import materialize
from pairfold.screen import Screen
from pairfold.sources.manifest import commit_manifest, read_latest_manifest
from pairfold.sources.stored_table import StoredTable
from pairfold.streaming.runner import start_streaming_query

KNOWN_FOLD = "known_fold"


def get_validation_tables(
    spark: SparkSession, path: str
) -> tuple[StoredTable, StoredTable]:
    """Return the valid and rejected tables that `start_validation_stream` writes under `path`."""
    return StoredTable(spark, f"{path}/valid"), StoredTable(spark, f"{path}/rejected")


def start_validation_stream(
    screen: Screen, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid experiments to one table and rejected ones, with their `status`, to another."""
    valid_table, rejected_table = get_validation_tables(screen.spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = materialize(classify_rows(screen.with_rows(batch_df))).frame
        is_valid = F.col(STATUS) == VALID
        run_in_parallel(
            screen.spark,
            lambda: valid_table.append(
                classified_df.where(is_valid).drop(STATUS), batch_id
            ),
            lambda: rejected_table.append(classified_df.where(~is_valid), batch_id),
        )

    return start_streaming_query(
        screen.combinations, process_batch, path, trigger_interval
    )


def _get_new_valid_messages(
    screen: Screen, batch_df: DataFrame, output_table: StoredTable
) -> DataFrame:
    """Deduplicate valid messages against the output table to catch redeliveries of any age."""
    return output_table.unseen(filter_usable_rows(screen.with_rows(batch_df)))


def featurize_feed(
    screen: Screen, feed_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each valid message in both drug orders, with one named column per feature.

    Selects the features that vary in the existing `screen` when the job first starts. The
    selection is persisted, so neither new data nor a restart changes it.
    """
    selection_dir = StoragePath(screen.spark, path) / "selection"
    manifest = read_latest_manifest(selection_dir)
    if manifest is None:
        columns_by_role = select_varying_features(
            prepare_screen_for_reuse(screen.narrowed())
        )
        manifest = commit_manifest(selection_dir, None, {"columns": columns_by_role})
    output_table = StoredTable(screen.spark, path, key=MESSAGE_ID)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_messages_df = _get_new_valid_messages(screen, batch_df, output_table)
        matrix = FeatureMatrix(screen.with_rows(new_messages_df), manifest["columns"])
        augmented_df = augment_reversed_pairs(new_messages_df, screen.roles)
        output_table.append(
            matrix.attach_columns(augmented_df, last=[screen.roles.response])
        )

    return start_streaming_query(feed_df, process_batch, path, trigger_interval)


def get_routed_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the message table that `route_feed` writes under `path`, partitioned by fold."""
    return StoredTable(spark, f"{path}/rows", partition_by=[FOLD], key=MESSAGE_ID)


def route_feed(
    screen: Screen,
    feed_df: DataFrame,
    n_folds: int,
    seed: int,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each valid message to the fold assigned to its drug pair.

    The existing `screen` is split when the job first starts, and its pairs keep that `known_fold`.
    Other pairs are assigned a fold by hashing their IDs, which is stateless and independent of
    when their messages arrive.
    """
    spark, roles = screen.spark, screen.roles
    pairs_table = StoredTable(spark, f"{path}/pairs")
    routed_table = get_routed_table(spark, path)
    if not pairs_table.exists():
        pair_folds_df = pair_folds(filter_usable_rows(screen), n_folds, roles).frame
        pairs_table.replace(
            pair_folds_df.select(*PAIR, F.col(FOLD).alias(KNOWN_FOLD)),
            n_folds=n_folds,
            seed=seed,
        )
    if pairs_table.properties != {"n_folds": n_folds, "seed": seed}:
        raise ValueError(
            f"{path} is routed with {pairs_table.properties}; other settings would move pairs"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        df = _get_new_valid_messages(screen, batch_df, routed_table).select(
            "*", *canonical_pair(roles)
        )
        batch_pairs = materialize(df.select(*PAIR).distinct())
        known_folds = batch_pairs.derive(
            semi_join(pairs_table.read(), batch_pairs, PAIR)
        )
        df = apply_lookups(
            df, Lookup(known_folds, {name: column(name) for name in PAIR}, "left")
        )
        fold = F.coalesce(KNOWN_FOLD, hashed_fold(columns(PAIR), n_folds, seed))
        routed_table.append(df.withColumn(FOLD, fold))

    return start_streaming_query(feed_df, process_batch, path, trigger_interval)
