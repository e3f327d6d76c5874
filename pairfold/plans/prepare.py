"""The main job: build cross-validation folds and their features from a screen.

The result depends on the order of these steps:

1. Drop self-pairs and experiments whose drugs or cell line have no features.
2. Keep the most frequent cell lines, if a limit is set.
3. Select, per role, the features that vary in the remaining rows.
4. Assign folds.
5. Optionally add mirrored copies, each in the same fold as its original.
6. Shuffle each fold and join the features.

`publish` writes the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import (
    require_columns,
    require_free_names,
    select_named,
    without_nan,
)
from pairfold.functions.hashing import seed_or_random
from pairfold.operators.filters import check_cell_line_limit, filter_usable_rows
from pairfold.operators.fold_count import check_fold_count
from pairfold.operators.layout import FoldLayout, build_fold_layout
from pairfold.operators.matrix import FeatureMatrix
from pairfold.operators.mirroring import augment_reversed_pairs
from pairfold.operators.ordering import add_duplicate_index
from pairfold.operators.variability import profile_columns
from pairfold.plans.rules import FoldRule, SplitContext, at_random
from pairfold.roles import FOLD, MIRRORED
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.workspace import SizedFrame, materialize_as_table
from pairfold.screen import Screen

_MIN_SHARDS = 4
_MIN_SHARD_BYTES = 32 << 20
_MAX_SHARD_BYTES = 1 << 30


@dataclass(frozen=True)
class Settings:
    """Configuration for fold preparation.

    If `seed` is None, a random one is generated for the run. A `max_cell_lines` of 0 or None keeps
    all cell lines. `files_per_fold` is derived from the data size unless set explicitly.
    """

    rule: FoldRule = at_random
    n_folds: int = 5
    seed: int | None = None
    max_cell_lines: int | None = None
    mirror: bool = False
    files_per_fold: int | None = None

    def __post_init__(self) -> None:
        check_fold_count(self.n_folds)
        check_cell_line_limit(self.max_cell_lines)
        if self.files_per_fold is not None and self.files_per_fold < 1:
            raise ValueError(
                f"a fold needs at least one file, got {self.files_per_fold}"
            )


@dataclass(frozen=True)
class PreparedFolds:
    """Assigned and shuffled folds, with their selected features.

    After writing, `leftovers` lists stale folders from earlier runs that remain in the output.
    """

    layout: FoldLayout
    matrix: FeatureMatrix
    meta_columns: list[str]
    settings: Settings
    leftovers: tuple[str, ...] = ()

    def rows(self) -> DataFrame:
        """Return all input columns (NaN as null), `fold`, and `mirrored` if mirroring is enabled."""
        added_cols = [FOLD, MIRRORED] if self.settings.mirror else [FOLD]
        return without_nan(
            select_named(self.layout.rows, [*self.meta_columns, *added_cols])
        )

    def feature_matrix(self) -> DataFrame:
        """Return `fold`, one column per feature, and the response."""
        roles = self.matrix.screen.roles
        joined = self.layout.joined([FOLD, *roles.names], self.matrix.column_lookups())
        return self.matrix.unpack(joined, [FOLD], [roles.response])

    def feature_vectors(self, names: Sequence[str]) -> DataFrame:
        """Return the named columns of `rows`, which must include the ids, and `features` as doubles.

        A shard of randomly ordered rows needs nearly one distinct vector per row, so if the vectors
        cannot be broadcast, the rows are first repartitioned by drug pair.
        """
        mirror = self.settings.mirror
        temp_cols = [MIRRORED] if mirror and MIRRORED not in names else []
        rows = select_named(self.layout.rows, [*names, *temp_cols])
        return without_nan(
            self.matrix.attach_vector_by_pair(rows, mirror).drop(*temp_cols)
        )


def prepare_folds(screen: Screen, settings: Settings) -> PreparedFolds:
    """Filter, split, mirror and shuffle a screen, and select its features."""
    screen.require_response()
    require_free_names(screen.combinations, FOLD)
    settings = replace(settings, seed=seed_or_random(settings.seed))

    def materialize_usable_rows() -> SizedFrame:
        usable_rows = filter_usable_rows(screen, settings.max_cell_lines)
        # Materialize as a table so that scans counting ids and pairs read only those columns.
        unique_rows = (
            usable_rows if screen.row_key else add_duplicate_index(usable_rows)
        )
        return materialize_as_table(unique_rows, compression="zstd")

    filtered_rows, _, _ = run_in_parallel(
        screen.spark,
        materialize_usable_rows,
        screen.drugs.entities,
        screen.cell_lines.entities,
    )
    filtered_screen = screen.with_rows(filtered_rows.frame)
    n_shards = settings.files_per_fold or _choose_shard_count(
        screen, filtered_rows, settings.mirror
    )
    needs_shuffle_join = not all(
        dim.table.entities().fits_broadcast() for dim in screen.dimensions
    )
    matrix, layout = run_in_parallel(
        screen.spark,
        lambda: _build_varying_feature_matrix(filtered_screen),
        lambda: _split_and_shuffle(
            filtered_screen, settings, n_shards, needs_shuffle_join
        ),
    )
    return PreparedFolds(layout, matrix, screen.combinations.columns, settings)


def _choose_shard_count(screen: Screen, rows: SizedFrame, mirror: bool) -> int:
    """Choose a shard count that uses the available cores and limits the data per task."""
    tables = (
        screen.drugs.entities(),
        screen.drugs.entities(),
        screen.cell_lines.entities(),
    )
    feature_bytes = sum(table.n_bytes / max(table.n_rows, 1) for table in tables)
    total_bytes = (rows.n_bytes + rows.n_rows * feature_bytes) * (2 if mirror else 1)
    parallelism = min(
        screen.spark.sparkContext.defaultParallelism, total_bytes / _MIN_SHARD_BYTES
    )
    return math.ceil(max(_MIN_SHARDS, parallelism, total_bytes / _MAX_SHARD_BYTES))


def _build_varying_feature_matrix(screen: Screen) -> FeatureMatrix:
    matrix = FeatureMatrix.of_varying_features(screen)
    for dimension in screen.dimensions:
        # A column that varies in any role also varies in the table, so profiling is rarely needed.
        if not any(matrix.selection[role] for role in dimension.roles):
            if not any(column.varies for column in profile_columns(dimension.table)):
                raise ValueError(
                    f"the {dimension.kind} feature table has no varying column"
                )
    return matrix


def _split_and_shuffle(
    screen: Screen, settings: Settings, n_shards: int, needs_shuffle_join: bool
) -> FoldLayout:
    identity = (
        (screen.row_key,) if screen.row_key else tuple(screen.combinations.columns)
    )
    context = SplitContext(
        screen.roles, settings.n_folds, settings.seed, identity, screen.drugs
    )
    with_folds = settings.rule(screen.combinations, context)
    required_cols = [*screen.combinations.columns, FOLD]
    require_columns(with_folds.columns, required_cols, "the result of the fold rule")
    rows = select_named(with_folds, required_cols).withColumn(
        FOLD, F.col(FOLD).cast("int")
    )
    rows = rows.where(F.col(FOLD).isNotNull())
    if settings.mirror:
        rows = augment_reversed_pairs(rows, screen.roles)
        identity = (*identity, MIRRORED)
    n_fold_partitions = settings.n_folds if settings.files_per_fold else 1
    layout = build_fold_layout(
        rows,
        screen.roles,
        identity,
        settings.seed,
        n_shards,
        n_fold_partitions,
        needs_shuffle_join,
    )
    if not layout.folds:
        raise ValueError("the fold rule gave no row a fold")
    return layout
