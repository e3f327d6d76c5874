"""Unordered drug pairs: (A, B) and (B, A) are the same combination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column, nan_as_null, quoted
from pairfold.roles import DRUG_HI, DRUG_LO, Roles


def canonical_pair(roles: Roles) -> tuple[Column, Column]:
    """Return the smaller id as `drug_lo` and the larger as `drug_hi` (strings compare bytewise).

    Both are null if either id is null, so an incomplete pair is never mistaken for a self-pair.
    """
    a, b = quoted(roles.drug_a), quoted(roles.drug_b)
    return (
        F.expr(f"CASE WHEN {a} <= {b} THEN {a} WHEN {a} > {b} THEN {b} END").alias(
            DRUG_LO
        ),
        F.expr(f"CASE WHEN {a} <= {b} THEN {b} WHEN {a} > {b} THEN {a} END").alias(
            DRUG_HI
        ),
    )


def is_self_pair(combinations: DataFrame, roles: Roles) -> Column:
    """Return whether both drug ids are present and equal. The result is never null."""
    is_same_drug = nan_as_null(combinations, roles.drug_a) == column(roles.drug_b)
    return F.coalesce(is_same_drug, F.lit(False))
