"""Extract the drugs and cell lines referenced by a set of experiments, and their feature rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column, columns
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.roles import ENTITY, ROLE, Roles
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.workspace import materialize
from pairfold.screen import Dimension, FeatureTable, Screen


def distinct_ids(
    df: DataFrame, id_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null values of the id columns as `entity_id`, per `by` group."""
    ids_df = df.select(
        *columns(by), F.explode(F.array(*columns(id_columns))).alias(ENTITY)
    )
    return ids_df.where(F.col(ENTITY).isNotNull()).distinct()


def used_drug_ids(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the distinct drug ids across both drug columns."""
    return distinct_ids(df, [roles.drug_a, roles.drug_b])


def unpivot_roles(
    screen: Screen, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Unpivot the dimension's id columns to one row per experiment and role, dropping null ids.

    The result has `role_name`, `entity_id` and the given `extra_columns`.
    """
    role_structs = [
        F.struct(
            F.lit(role).alias(ROLE), column(screen.roles.id_column(role)).alias(ENTITY)
        )
        for role in dimension.roles
    ]
    unpivoted_df = screen.combinations.select(
        F.inline(F.array(*role_structs)), *columns(extra_columns)
    )
    return unpivoted_df.where(F.col(ENTITY).isNotNull())


def distinct_role_ids(screen: Screen, dimension: Dimension) -> DataFrame:
    """Return the distinct ids for each role of the dimension."""
    return unpivot_roles(screen, dimension).distinct()


def role_entities(screen: Screen, dimension: Dimension) -> DataFrame:
    """Return the packed feature row for each distinct role and id. Unknown ids are dropped."""
    return dimension.table.features_of(distinct_role_ids(screen, dimension))


def referenced_entities(screen: Screen, dimension: Dimension) -> DataFrame:
    """Return the packed feature row for each referenced id, with flags for the roles it has."""
    role_flags = (
        F.bool_or(F.col(ROLE) == role).alias(role) for role in dimension.roles
    )
    return dimension.table.features_of(
        unpivot_roles(screen, dimension).groupBy(ENTITY).agg(*role_flags)
    )


def explode_role_flags(entities_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Explode the role flags from `referenced_entities` into the rows of `role_entities`."""
    roles = F.array_compact(
        F.array(*(F.when(F.col(role), role) for role in dimension.roles))
    )
    return entities_df.withColumn(ROLE, F.explode(roles)).drop(*dimension.roles)


def prune_features(
    table: FeatureTable, df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Filter the feature table to the entities referenced in `df`, preserving its schema."""
    id_filter = Lookup(
        materialize(distinct_ids(df, id_columns)),
        {ENTITY: column(table.key)},
        "left_semi",
    )
    return apply_lookups(table.frame, id_filter).distinct()


def union_dimensions(
    screen: Screen, build_fn: Callable[[Dimension], DataFrame]
) -> DataFrame:
    """Apply `build_fn` to the drug and cell line dimensions and union the results."""
    dimension_dfs = run_in_parallel(
        screen.spark, *(partial(build_fn, d) for d in screen.dimensions)
    )
    return reduce(DataFrame.unionByName, dimension_dfs)


def role_feature_rows(screen: Screen) -> DataFrame:
    """Return `role_name`, `entity_id` and all `features` for every known id in each role."""
    return union_dimensions(
        screen,
        lambda dimension: role_entities(screen, dimension).select(
            ROLE,
            F.col(ENTITY).cast("string"),
            dimension.table.packing.numbers().alias("features"),
        ),
    )


def feature_rows_by_group(screen: Screen, by: Sequence[str] = ()) -> DataFrame:
    """Return `kind`, `entity_id` and all `features` for the entities referenced in each `by` group.

    Ids are deduplicated before the join, so frequent drugs do not cause skew.
    """

    def build_feature_rows(dimension: Dimension) -> DataFrame:
        table = dimension.table
        id_columns = screen.id_columns(dimension)
        return table.features_of(
            distinct_ids(screen.combinations, id_columns, by)
        ).select(
            *columns(by),
            F.lit(dimension.kind).alias("kind"),
            F.col(ENTITY).cast("string"),
            table.packing.numbers().alias("features"),
        )

    return union_dimensions(screen, build_feature_rows)
