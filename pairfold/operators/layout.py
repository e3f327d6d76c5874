"""Partitioning and row order of the output files, computed once for both features and metadata.

Each fold is written as several shard files. A shard covers a range of the shuffle key, so shards
are balanced even when fold sizes are skewed, and reading a fold's files in name order gives the
same row order for any number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pairfold.functions.columns import columns
from pairfold.functions.hashing import content_digest, hash_range
from pairfold.operators.lookup import (
    PARTITION_ID,
    Lookup,
    partition_id_column,
    rekey_lookups_by_code,
    join_colocated,
    apply_lookups,
    route_lookups_to_partitions,
)
from pairfold.operators.ordering import shuffle_key
from pairfold.roles import FOLD, N_ROWS, Roles
from pairfold.runtime.session import task_heap_bytes
from pairfold.runtime.workspace import materialize, materialize_partitioned

_ORDER = "__order"
# Fraction of a task's heap share that Spark guarantees regardless of the executor's other tasks.
_SAFE_HEAP_FRACTION = 0.3


@dataclass(frozen=True)
class FoldLayout:
    """Materialized rows with their `fold` and shuffle key. Each partition is written by one task.

    `digest` changes with any row or its fold, but not with the number of shards. `for_joins` means
    that Spark knows the rows' partitioning, so joining a large table does not shuffle them.
    `n_task_rows` is an approximate upper bound on rows per task, even with skewed fold sizes.
    """

    rows: DataFrame
    roles: Roles
    n_rows: int
    n_tasks: int
    n_task_rows: int
    folds: list[int]
    digest: str
    for_joins: bool

    def only(self, folds: Sequence[int]) -> FoldLayout:
        """Return this layout filtered to the given folds. `n_rows` remains the unfiltered count."""
        return replace(
            self, rows=self.rows.where(F.col(FOLD).isin(*folds)), folds=list(folds)
        )

    def _file_order(self) -> list[Column]:
        """Return the sort key. Tied rows have the same features, so their order is irrelevant."""
        return columns([FOLD, _ORDER, *self.roles.names])

    def in_file_order(self, observation: Observation) -> DataFrame:
        """Return all columns, partitioned and sorted for output. `observation` counts the rows."""
        return _observe_row_count(self.rows, observation).sortWithinPartitions(
            *self._file_order()
        )

    def joined(self, names: Sequence[str], lookups: Sequence[Lookup]) -> DataFrame:
        """Select the named columns and apply the lookups, without shuffling the widened rows."""
        return self._joined(columns(names), lookups, order=[])

    def joined_in_file_order(
        self, lookups: Sequence[Lookup], observation: Observation
    ) -> DataFrame:
        """Return `fold`, the role columns and lookup columns, partitioned and sorted for output."""
        order = self._file_order()
        return _observe_row_count(
            self._joined(order, lookups, order), observation
        ).sortWithinPartitions(*order)

    def _joined(
        self,
        projection: Sequence[Column],
        lookups: Sequence[Lookup],
        order: Sequence[Column],
    ) -> DataFrame:
        """Apply the lookups, routing rows of non-broadcast tables to the partitions that need them.

        Each lookup row is sent at most once per partition, so hot keys need no salting. Both the
        requested keys and the routed rows use hash codes in place of ids.
        """
        large_lookups = rekey_lookups_by_code(
            {
                i: lookup
                for i, lookup in enumerate(lookups)
                if not lookup.table.fits_broadcast()
            }
        )
        rows = self.rows.select(*projection, PARTITION_ID)
        routed_tables = route_lookups_to_partitions(self.rows, large_lookups)
        if large_lookups and not self.for_joins:
            rows = rows.repartitionById(self.n_tasks, PARTITION_ID)
        use_hash_join = self._fits_tasks(large_lookups)
        if use_hash_join:
            rows = _presort(rows, order)
        for i, lookup in large_lookups.items():
            rows = join_colocated(
                rows,
                lookup,
                routed_tables[i],
                "shuffle_hash" if use_hash_join else "merge",
            )
        if not use_hash_join:
            rows = _presort(rows, order)
        return apply_lookups(
            rows.drop(PARTITION_ID),
            *(lookup for i, lookup in enumerate(lookups) if i not in large_lookups),
        )

    def _fits_tasks(self, large_lookups: Mapping[int, Lookup]) -> bool:
        """Return whether the worst-case hash tables, which cannot spill, fit in a task's memory."""
        max_keys = len(large_lookups) * self.n_task_rows
        tables = (lookup.table for lookup in large_lookups.values())
        n_bytes = sum(
            table.n_bytes * min(max_keys / max(table.n_rows, 1), 1) for table in tables
        )
        return n_bytes <= _SAFE_HEAP_FRACTION * task_heap_bytes(self.rows.sparkSession)


def _presort(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort rows before joins widen them. Hash joins preserve order, so Spark skips a later sort.

    Without an observed metric between the two sorts, the optimizer would remove this one instead.
    """
    return (
        _observe_row_count(rows.sortWithinPartitions(*order), "sorted rows")
        if order
        else rows
    )


def _observe_row_count(rows: DataFrame, observation: Observation | str) -> DataFrame:
    return rows.observe(observation, F.count("*").alias(N_ROWS))


def build_fold_layout(
    rows: DataFrame,
    roles: Roles,
    identity: Sequence[str],
    seed: int,
    n_shards: int,
    n_fold_groups: int,
    for_joins: bool = False,
) -> FoldLayout:
    """Shuffle each fold by the hash of the `identity` columns and materialize the result.

    Folds are assigned round-robin to `n_fold_groups` groups, with one task per shard and group.
    With a single group, each task writes its shard of every fold, so the load is balanced even
    when fold sizes are skewed.
    """
    fold_group = F.pmod(F.col(FOLD), F.lit(n_fold_groups))
    n_tasks = n_shards * n_fold_groups
    order = shuffle_key(seed, identity)
    with_partition_id = rows.select(
        "*",
        partition_id_column(
            hash_range(order, n_shards) * n_fold_groups + fold_group, n_tasks
        ),
    )
    # Hashes do not compress, so recomputing them is cheaper than shuffling them.
    partitioned = with_partition_id.repartitionById(n_tasks, PARTITION_ID).withColumn(
        _ORDER, order
    )
    materialize_fn = materialize_partitioned if for_joins else materialize
    materialized = materialize_fn(
        partitioned, folds=F.collect_set(FOLD), digest=content_digest(rows)
    )
    folds = sorted(materialized.metrics["folds"])
    digest = materialized.metrics["digest"]
    sizes = materialized.n_rows, n_tasks, math.ceil(materialized.n_rows / n_shards)
    return FoldLayout(materialized.frame, roles, *sizes, folds, digest, for_joins)
