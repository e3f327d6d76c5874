"""Side effects of adding mirrored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column, finite, literal_array
from pairfold.functions.packing import COLUMN_NAME
from pairfold.functions.pairs import canonical_pair
from pairfold.operators.entities import unpivot_roles
from pairfold.operators.variability import find_deviating_features, prefixed_name
from pairfold.roles import ENTITY, N_ROWS, ROLE, Roles
from pairfold.runtime.workspace import materialize
from pairfold.screen import Screen


def mirror_collisions(valid_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Find pairs measured in both orders on a cell line, with each order's count and mean response.

    After mirroring, such rows have identical features but different responses.
    """
    is_forward = column(roles.drug_a) < column(roles.drug_b)
    response = finite(column(roles.response))
    return (
        valid_df.groupBy(*canonical_pair(roles), column(roles.cell_line))
        .agg(
            F.count_if(is_forward).alias("n_forward"),
            F.count_if(~is_forward).alias("n_reverse"),
            F.avg(F.when(is_forward, response)).alias("mean_forward"),
            F.avg(F.when(~is_forward, response)).alias("mean_reverse"),
        )
        .where((F.col("n_forward") > 0) & (F.col("n_reverse") > 0))
    )


def mirror_feature_loss(valid_screen: Screen) -> DataFrame:
    """Find drug features dropped as constant on one side of the pair that vary after mirroring.

    Returns the `constant_value` and `n_rows`, the number of rows whose other drug differs from it.
    """
    drugs, _ = valid_screen.dimensions
    table = drugs.table
    drug_counts = (
        unpivot_roles(valid_screen, drugs)
        .groupBy(ROLE, ENTITY)
        .agg(F.count("*").alias(N_ROWS))
    )
    drug_features = table.features_of(drug_counts)
    # If a feature is constant on one side, any drug on that side can supply the reference value.
    reference_drug = F.first(F.struct(*table.packing.blocks)).alias("anchor")
    reference_df = materialize(drug_features.groupBy(ROLE).agg(reference_drug)).frame
    comparison_df = drug_features.withColumnRenamed(ROLE, "side").withColumn(
        ROLE, F.explode(literal_array(drugs.roles, "string"))
    )
    dropped_features = (
        find_deviating_features(comparison_df, reference_df, table, "side", N_ROWS)
        .groupBy(ROLE, COLUMN_NAME)
        .agg(
            F.sum(N_ROWS).alias(N_ROWS),
            F.bool_or(F.col("side") == F.col(ROLE)).alias("varies"),
        )
        .where(~F.col("varies"))
    )
    by_name = F.map_from_arrays(
        literal_array(table.names, "string"), table.packing.numbers()
    )
    constants = reference_df.select(ROLE, "anchor.*").select(
        ROLE, F.explode(by_name).alias(COLUMN_NAME, "constant_value")
    )
    return dropped_features.join(constants, [ROLE, COLUMN_NAME]).select(
        prefixed_name(), "constant_value", N_ROWS
    )
