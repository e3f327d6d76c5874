"""Incremental updates to experiments and folds from a change feed.

A feed message contains `message_id`, `sent_at` and a full experiment row. Messages may arrive late,
out of order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import select_named
from pairfold.operators.group_folds import (
    balance_groups,
    group_sizes,
    pair_folds,
    pair_key,
)
from pairfold.operators.lookup import Lookup, anti_join, apply_lookups, semi_join
from pairfold.roles import FOLD, N_ROWS, PAIR, Roles
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.workspace import SizedFrame, materialize
from pairfold.sources.stored_table import StoredTable, get_latest_per_key

MESSAGE_ID = "message_id"
# Ordering columns for deduplication: the message that sorts highest is kept for each experiment.
MESSAGE_ORDER = {"sent_at": "timestamp_ntz", MESSAGE_ID: "bigint"}

EXTENSION = "extension"
NEW_PAIR = "new_pair"


def find_new_experiments(
    feed: DataFrame, combinations: DataFrame, row_key: str
) -> DataFrame:
    """Return the latest feed record for each experiment that is not in `combinations`."""
    latest = get_latest_per_key(feed, [row_key], list(MESSAGE_ORDER)).drop(
        *MESSAGE_ORDER
    )
    return anti_join(combinations, materialize(latest), row_key)


class ExperimentStore:
    """Current state of all experiments, one row per `row_key`, updated from the feed.

    Each row stores the ordering columns of its source message, so the result is independent of
    message arrival order and batching.
    """

    def __init__(self, spark: SparkSession, path: str, row_key: str):
        self.table = StoredTable(spark, path)
        self.row_key = row_key

    def create_if_absent(self, combinations: DataFrame) -> None:
        """Create the table, if absent, from a snapshot that is treated as older than any message."""
        if self.table.exists():
            return
        null_order_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in MESSAGE_ORDER.items()
        }
        self.table.replace(combinations.withColumns(null_order_cols))

    def apply(self, feed: DataFrame) -> None:
        """Upsert messages. Duplicate and stale messages have no effect."""
        self.table.upsert(feed, [self.row_key], list(MESSAGE_ORDER))

    def read(self) -> DataFrame:
        """Return the current experiments, with the columns of the initial snapshot."""
        return self.table.read().drop(*MESSAGE_ORDER)


class PairFoldStore:
    """Drug-pair folds that can be extended without reassigning a row or splitting a pair.

    `pairs` maps each pair to its fold. `rows` holds the experiments with `fold`, the `extension`
    that added them (0 for the initial split) and `new_pair`, true if that extension added the pair.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_key: str, roles: Roles = Roles()
    ):
        self.spark = spark
        self.pairs = StoredTable(spark, f"{path}/pairs")
        self.rows = StoredTable(spark, f"{path}/rows", partition_by=[FOLD], key=row_key)
        self.row_key = row_key
        self.roles = roles

    def create_if_absent(self, usable_rows: DataFrame, n_folds: int) -> None:
        """Split usable experiments by drug pair and store the result, unless both tables exist."""
        if self.pairs.exists() and self.rows.exists():
            return
        assignments = pair_folds(usable_rows, n_folds, self.roles)
        pairs = assignments.derive(
            assignments.frame.select(*PAIR, FOLD, F.lit(0).alias(EXTENSION))
        )
        run_in_parallel(
            self.spark,
            lambda: self.pairs.replace(pairs.frame, n_folds=n_folds),
            lambda: self.rows.replace(self._place(usable_rows, pairs, extension=0)),
        )

    def extend(self, usable_rows: DataFrame) -> None:
        """Append the usable experiments whose `row_key` is not stored yet.

        Rows of existing pairs inherit their pair's fold. New pairs are then balanced across the
        folds, starting from the updated fold sizes. Pairs are written before rows, so a job that
        fails between the two writes produces the same result on retry.
        """
        extension = self.rows.version
        new_rows = self.rows.unseen(usable_rows)
        pair_sizes = materialize(group_sizes(new_rows, pair_key(self.roles)))
        if not pair_sizes.n_rows:
            return
        stored_pairs = pair_sizes.derive(semi_join(self.pairs.read(), pair_sizes, PAIR))
        batch_pairs = materialize(
            pair_sizes.frame.join(stored_pairs.for_join(), list(PAIR), "left")
        )
        matched_pairs = batch_pairs.frame.where(F.col(FOLD).isNotNull())
        unmatched_pairs = batch_pairs.frame.where(F.col(FOLD).isNull()).select(
            *PAIR, N_ROWS
        )
        loads = self._fold_sizes(matched_pairs)
        assignments = balance_groups(
            unmatched_pairs, PAIR, len(loads), start_loads=loads
        )
        new_pairs = assignments.frame.select(
            *PAIR, FOLD, F.lit(extension).alias(EXTENSION)
        )
        if assignments.n_rows:
            self.pairs.append(new_pairs)
        pairs = batch_pairs.derive(
            select_named(matched_pairs, new_pairs.columns).union(new_pairs)
        )
        self.rows.append(self._place(new_rows, pairs, extension))

    def _fold_sizes(self, pending_counts: DataFrame) -> list[int]:
        """Return each fold's stored row count plus its `n_rows` in `pending_counts`."""
        stored_rows = self.rows.read().select(FOLD, F.lit(1).alias(N_ROWS))
        fold_counts = (
            stored_rows.union(pending_counts.select(FOLD, N_ROWS))
            .groupBy(FOLD)
            .sum(N_ROWS)
        )
        sizes = dict(fold_counts.collect())
        return [
            sizes.get(fold + 1, 0) for fold in range(self.pairs.properties["n_folds"])
        ]

    def _place(self, rows: DataFrame, pairs: SizedFrame, extension: int) -> DataFrame:
        with_folds = apply_lookups(rows, Lookup(pairs, pair_key(self.roles)))
        return with_folds.withColumns(
            {NEW_PAIR: F.col(EXTENSION) == extension, EXTENSION: F.lit(extension)}
        )
