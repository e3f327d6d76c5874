"""Feature profiling and constant-feature detection.

A feature varies if it has a missing value or two distinct values, with no tolerance applied.
This is computed on the feature rows, one per entity, never on the much larger feature matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pairfold.functions.columns import column, literal_array, select_named
from pairfold.functions.packing import COLUMN_NAME, as_number
from pairfold.operators.entities import (
    explode_role_flags,
    union_dimensions,
    role_entities,
    unpivot_roles,
)
from pairfold.roles import ENTITY, ROLE
from pairfold.screen import Dimension, FeatureTable, Screen

FEATURE = "feature"

# Maps each role to the feature columns included in the matrix, in table order.
Selection = Mapping[str, list[str]]


def prefixed_name() -> Column:
    """Return a profile row's role-prefixed feature name, as used in the feature matrix."""
    return F.concat_ws("_", ROLE, COLUMN_NAME).alias(FEATURE)


def _variability_aggregates(value: Column, data_type: DataType) -> dict[str, Column]:
    n_missing = F.count("*") - F.count(value)
    return {
        "n_entities": F.count("*"),
        "n_missing": n_missing,
        "min_value": as_number(F.min(value), data_type),
        "max_value": as_number(F.max(value), data_type),
        "varies": (n_missing > 0) | (F.min(value) != F.max(value)),
    }


def profile_columns(
    table: FeatureTable, **extra_aggs: Callable[[Column], Column]
) -> list[Row]:
    """Return each column's missing count, min, max, `varies` and `extra_aggs`, in table order.

    Includes duplicate rows and rows with a null key. An empty table yields an empty profile.
    """

    def build_aggregates(value: Column, data_type: DataType) -> dict[str, Column]:
        return _variability_aggregates(value, data_type) | {
            name: agg(value) for name, agg in extra_aggs.items()
        }

    profile = table.packing.aggregate(table.packed_rows(), [], build_aggregates)
    by_name = {row[COLUMN_NAME]: row for row in profile.collect()}
    return [by_name[name] for name in table.names if name in by_name]


def drop_constant_features(
    table: FeatureTable, profile: list[Row] | None = None
) -> FeatureTable:
    """Drop constant columns from the table. The key column is always kept.

    Pass a precomputed `profile_columns` result to avoid an extra table scan.
    """
    profile = profile_columns(table) if profile is None else profile
    constant_cols = {row[COLUMN_NAME] for row in profile if not row.varies}
    retained_cols = [name for name in table.frame.columns if name not in constant_cols]
    return FeatureTable(select_named(table.frame, retained_cols), table.key)


def _role_profile(
    screen: Screen, entities_by_kind: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Profile each feature over each role's entities. Roles with no entities produce no rows."""

    def profile_dimension(dimension: Dimension) -> DataFrame:
        referenced = (entities_by_kind or {}).get(dimension.kind)
        entities = (
            role_entities(screen, dimension)
            if referenced is None
            else explode_role_flags(referenced, dimension)
        )
        return dimension.table.packing.aggregate(
            entities, [ROLE], _variability_aggregates
        )

    return union_dimensions(screen, profile_dimension)


def feature_catalog(screen: Screen) -> DataFrame:
    """Return `role_name` and `column_name` for every candidate feature of the matrix."""
    features = [
        {ROLE: role, COLUMN_NAME: name}
        for dimension in screen.dimensions
        for role in dimension.roles
        for name in dimension.table.names
    ]
    feature_array = literal_array(
        features, f"struct<{ROLE}:string,{COLUMN_NAME}:string>"
    )
    return screen.spark.range(1, numPartitions=1).select(F.inline(feature_array))


def role_feature_variability(screen: Screen) -> DataFrame:
    """Return the entity count, missing count, min, max and `varies` per role and feature column."""
    profile = feature_catalog(screen).join(
        _role_profile(screen), [ROLE, COLUMN_NAME], "left"
    )
    return profile.fillna({"n_entities": 0, "n_missing": 0, "varies": False})


def select_varying_features(
    screen: Screen, entities_by_kind: Mapping[str, DataFrame] | None = None
) -> Selection:
    """Select the columns that vary among the entities of each role.

    A column may be kept for drug B and dropped for drug A. This collects one row per feature to
    the driver, since the result determines the matrix schema. Pass precomputed
    `referenced_entities` results in `entities_by_kind` to avoid a join.
    """
    varying = (
        _role_profile(screen, entities_by_kind)
        .where("varies")
        .select(ROLE, COLUMN_NAME)
    )
    varying_keys = set(map(tuple, varying.collect()))
    return {
        role: [name for name in dimension.table.names if (role, name) in varying_keys]
        for dimension in screen.dimensions
        for role in dimension.roles
    }


def non_constant_features(screen: Screen) -> DataFrame:
    """Return the prefixed names of all varying features, numbered in sorted order as `pos`.

    The result is empty if any of the three input tables is empty.
    """
    varying = _role_profile(screen).where("varies").select(prefixed_name())
    tables = screen.drugs, screen.cell_lines
    if any(not table.entities().n_rows and table.frame.isEmpty() for table in tables):
        varying = varying.limit(0)
    return varying.withColumn("pos", F.row_number().over(Window.orderBy(FEATURE)))


def find_deviating_features(
    entities: DataFrame,
    baselines: DataFrame,
    table: FeatureTable,
    *passthrough_cols: str,
) -> DataFrame:
    """Return one row per entity and feature that is missing or differs from the role's baseline.

    `baselines` has one row per role (at most two), with `role_name` and `anchor`, a struct of blocks.
    """
    deviation_flags = F.posexplode(table.packing.departures(F.col("anchor"))).alias(
        "index", "departs"
    )
    name = F.get(literal_array(table.names, "string"), "index").alias(COLUMN_NAME)
    return (
        entities.join(F.broadcast(baselines), ROLE)
        .select(ROLE, *passthrough_cols, deviation_flags)
        .where("departs")
        .select(ROLE, name, *passthrough_cols)
    )


def first_variation(screen: Screen, order_col: str) -> DataFrame:
    """Find the lowest value of `order_col` at which each varying feature starts to vary.

    A feature starts to vary at the earliest entity whose value is missing or differs from the
    role's first entity, so two aggregations replace a sort. Returns `feature` and `since`.
    """

    def find_first_deviations(dimension: Dimension) -> DataFrame:
        table = dimension.table
        first_seen = (
            unpivot_roles(screen, dimension, order_col)
            .groupBy(ROLE, ENTITY)
            .agg(F.min(column(order_col)).alias("since"))
        )
        entities = table.features_of(first_seen)
        baseline = F.min_by(F.struct(*table.packing.blocks), "since").alias("anchor")
        return (
            find_deviating_features(
                entities, entities.groupBy(ROLE).agg(baseline), table, "since"
            )
            .groupBy(ROLE, COLUMN_NAME)
            .agg(F.min("since").alias("since"))
        )

    return union_dimensions(screen, find_first_deviations).select(
        prefixed_name(), "since"
    )
