"""Drug-pair augmentation. Drug order is arbitrary, so models should train on both orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column, require_free_names
from pairfold.roles import MIRRORED, Roles


def reverse_drug_pairs(combinations: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Swap the two drug ids in every row. All other columns, including doses, are unchanged."""
    if not combinations.columns:
        return combinations
    drug_a = column(roles.drug_a)
    drug_b = column(roles.drug_b)
    return combinations.withColumns({roles.drug_a: drug_b, roles.drug_b: drug_a})


def augment_reversed_pairs(rows: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return every row plus a copy with its drug ids swapped, flagged by `mirrored`.

    Call this after assigning folds, so that each copy is in the same fold as its original.
    The input is read once.
    """
    require_free_names(rows, MIRRORED)
    exploded = rows.withColumn(MIRRORED, F.explode(F.array(F.lit(False), F.lit(True))))
    drug_a = column(roles.drug_a)
    drug_b = column(roles.drug_b)
    is_mirrored = F.col(MIRRORED)
    return exploded.withColumns(
        {
            roles.drug_a: F.when(is_mirrored, drug_b).otherwise(drug_a),
            roles.drug_b: F.when(is_mirrored, drug_a).otherwise(drug_b),
        }
    )
