"""Reports on the effect of every possible cell-line limit, to help choose one.

Raising the limit only adds rows, so each pair, drug or feature has a minimum limit that retains it.
Finding that minimum takes a single pass over the valid experiments instead of one per limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column
from pairfold.functions.pairs import canonical_pair
from pairfold.operators.filters import (
    cell_line_frequencies,
    frequency_order,
    prepare_screen_for_reuse,
)
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.operators.variability import (
    FEATURE,
    feature_catalog,
    first_variation,
    prefixed_name,
)
from pairfold.roles import N_ROWS, PAIR
from pairfold.runtime.workspace import materialize
from pairfold.screen import Screen

LIMIT = "max_cell_lines"


def _rank_cell_lines(screen: Screen) -> tuple[DataFrame, DataFrame]:
    """Return cell lines with `freq`, and valid rows with the minimum LIMIT that retains each."""
    roles = screen.roles
    valid_df = prepare_screen_for_reuse(screen.narrowed()).combinations
    # This unpartitioned window, like the running totals below, has only one row per cell line.
    rank = F.row_number().over(Window.orderBy(*frequency_order(roles)))
    ranked = materialize(cell_line_frequencies(valid_df, roles).withColumn(LIMIT, rank))
    limits = ranked.select(roles.cell_line, LIMIT)
    return ranked.frame, apply_lookups(
        valid_df, Lookup(limits, {roles.cell_line: column(roles.cell_line)})
    )


def cell_line_limit_sweep(screen: Screen) -> DataFrame:
    """Return the cell line added at each limit, with cumulative row, pair and drug counts."""
    cell_lines, valid_df = _rank_cell_lines(screen)
    min_limit = F.min(LIMIT).alias(LIMIT)
    pairs = valid_df.groupBy(*canonical_pair(screen.roles)).agg(min_limit)
    drugs = (
        pairs.select(F.explode(F.array(*PAIR)).alias("drug"), LIMIT)
        .groupBy("drug")
        .agg(min_limit)
    )
    deltas = cell_lines.withColumnRenamed("freq", N_ROWS)
    for name, entities in (("n_pairs", pairs), ("n_drugs", drugs)):
        deltas = deltas.join(
            entities.groupBy(LIMIT).agg(F.count("*").alias(name)), LIMIT, "left"
        )
    running_totals = [
        F.sum(name).over(Window.orderBy(LIMIT)).alias(name)
        for name in (N_ROWS, "n_pairs", "n_drugs")
    ]
    return deltas.select(LIMIT, column(screen.roles.cell_line), *running_totals)


def feature_survival_by_limit(screen: Screen) -> DataFrame:
    """Return `min_limit`, the smallest limit at which each feature varies, or null if none."""
    _, valid_df = _rank_cell_lines(screen)
    varying_features = first_variation(
        screen.with_rows(valid_df), LIMIT
    ).withColumnRenamed("since", "min_limit")
    return (
        feature_catalog(screen)
        .select(prefixed_name())
        .join(varying_features, FEATURE, "left")
    )
