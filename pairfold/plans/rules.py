"""Rules for assigning experiments to folds.

A rule is any function `(rows, context) -> rows` that adds an integer column `fold`. Rows with
a null fold are dropped. Users can pass a custom rule instead of the built-in ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.operators.analogues import FAMILIES, Analogy, family_pair_kfold
from pairfold.operators.components import COMPONENT, drug_disjoint_kfold
from pairfold.operators.group_folds import attach_folds, drug_pair_kfold, group_kfold
from pairfold.operators.ordering import add_row_index
from pairfold.operators.random_folds import random_kfold
from pairfold.roles import FOLD, Roles
from pairfold.screen import FeatureTable


@dataclass(frozen=True)
class SplitContext:
    """Parameters passed to a fold rule. The `identity` columns form a unique row key."""

    roles: Roles
    n_folds: int
    seed: int
    identity: tuple[str, ...]
    drugs: FeatureTable | None = None


FoldRule = Callable[[DataFrame, SplitContext], DataFrame]


def at_random(rows: DataFrame, context: SplitContext) -> DataFrame:
    """Assign equal-sized random folds. A drug pair usually appears in both train and test sets."""
    return random_kfold(rows, context.n_folds, context.seed, context.identity)


def by_drug_pair(rows: DataFrame, context: SplitContext) -> DataFrame:
    """Assign balanced folds for evaluating a model on unseen drug pairs."""
    return drug_pair_kfold(rows, context.n_folds, context.roles)


def by_connected_drugs(rows: DataFrame, context: SplitContext) -> DataFrame:
    """Assign drug-disjoint folds for evaluating a model on unseen drugs."""
    return drug_disjoint_kfold(rows, context.n_folds, context.roles).drop(COMPONENT)


def by_analogue_families(
    min_similarity: float = Analogy.min_similarity,
    fingerprints: FeatureTable | None = None,
) -> FoldRule:
    """Return a rule for balanced folds that hold out each pair together with its close analogues.

    Drug similarity is computed from `fingerprints`, defaulting to the screen's drug features.
    """
    similarity_config = Analogy(min_similarity)

    def assign_folds(rows: DataFrame, context: SplitContext) -> DataFrame:
        fingerprint_table = fingerprints or context.drugs
        with_folds = family_pair_kfold(
            rows, fingerprint_table, context.n_folds, similarity_config, context.roles
        )
        return with_folds.drop(*FAMILIES)

    return assign_folds


def by_group(*group_cols: Column | str) -> FoldRule:
    """Return a balanced group k-fold rule keyed on the given columns or expressions."""

    def assign_folds(rows: DataFrame, context: SplitContext) -> DataFrame:
        return group_kfold(rows, group_cols, context.n_folds)

    return assign_folds


def by_value(value: Column) -> FoldRule:
    """Return a rule with one fold per distinct non-null value of an expression, in ascending order."""

    def assign_folds(rows: DataFrame, context: SplitContext) -> DataFrame:
        values = (
            rows.select(value.alias("value"))
            .where(F.col("value").isNotNull())
            .distinct()
        )
        indexed = add_row_index(values, [F.col("value")], FOLD)
        folds = indexed.derive(indexed.frame.withColumn(FOLD, F.col(FOLD) + 1))
        return attach_folds(rows, folds, {"value": value}, "left")

    return assign_folds
