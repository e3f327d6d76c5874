"""Cross-validation over rows that have a `fold` from 1 to `n_folds`.

Predictions are always out-of-fold: a fold's responses are excluded from every aggregate used to
predict that fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column, finite
from pairfold.functions.pairs import canonical_pair
from pairfold.models.ridge import DEFAULT_PENALTY, Design, Moments, Predictor
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.roles import FOLD, Roles
from pairfold.runtime.workspace import materialize
from pairfold.screen import Screen

# Pseudo-count of zero-residual rows used to shrink each pair's mean residual towards zero.
_PAIR_PRIOR_ROWS = 3

_TUNING_SCHEMA = pa.schema(
    {
        "penalty": pa.float64(),
        FOLD: pa.int32(),
        "n_test": pa.int64(),
        "rmse": pa.float64(),
        "chosen": pa.bool_(),
    }
)


def _out_of_fold_mean(*partition_columns: str) -> Column:
    """Return the mean response of all other folds, given one row per fold with `total` and `n`."""
    fold_window = Window.partitionBy(*partition_columns).orderBy(FOLD)
    other_fold_windows = (
        fold_window.rowsBetween(Window.unboundedPreceding, -1),
        fold_window.rowsBetween(1, Window.unboundedFollowing),
    )
    total, n = (
        sum(
            F.coalesce(F.sum(name).over(window), F.lit(0))
            for window in other_fold_windows
        )
        for name in ("total", "n")
    )
    return F.try_divide(total, n)


def mean_baseline_scores(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute per-fold error metrics for a baseline that predicts the cell line's training mean.

    `n_fallback` counts rows whose cell line has no training rows; they use the overall mean.
    """
    response = finite(column(roles.response))
    cell_line = column(roles.cell_line)
    totals = materialize(
        df.groupBy(cell_line.alias("cell_line"), FOLD).agg(
            F.sum(response).alias("total"), F.count(response).alias("n")
        )
    )
    overall_means_df = (
        totals.frame.groupBy(FOLD)
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select(FOLD, _out_of_fold_mean().alias("__overall"))
    )
    cell_line_means_df = totals.frame.select(
        "cell_line", FOLD, _out_of_fold_mean("cell_line").alias("__own")
    )
    means_lookup = Lookup(
        totals.derive(cell_line_means_df.join(F.broadcast(overall_means_df), FOLD)),
        {"cell_line": cell_line, FOLD: F.col(FOLD)},
    )
    error = response - F.coalesce("__own", "__overall")
    return (
        apply_lookups(df, means_lookup)
        .groupBy(FOLD)
        .agg(
            F.count(response).alias("n_test"),
            F.count_if(error.isNotNull() & F.col("__own").isNull()).alias("n_fallback"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def _fit_held_out_weights(moments: Moments, n_folds: int, penalty: float) -> np.ndarray:
    """Return one row of weights per fold, fitted on the moments of all other folds."""
    train_splits = (
        sorted(moments.by_group.keys() - {fold}) for fold in range(1, n_folds + 1)
    )
    return np.array(
        [moments.solve(train_folds, penalty) for train_folds in train_splits]
    )


def _fit_held_out_predictor(
    screen: Screen, design: Design, n_folds: int, penalty: float
) -> Predictor:
    moments = design.moments(screen, F.col(FOLD))
    return Predictor(design, _fit_held_out_weights(moments, n_folds, penalty), screen)


def held_out_predictions(
    screen: Screen, design: Design, n_folds: int, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return every row, labelled or not, with its out-of-fold prediction in `predicted`."""
    return _fit_held_out_predictor(screen, design, n_folds, penalty).predict(
        F.col(FOLD) - 1
    )


def tune_penalty(
    screen: Screen, design: Design, n_folds: int, penalties: Sequence[float]
) -> DataFrame:
    """Compute the held-out `rmse` for each penalty and fold.

    `chosen` marks the penalty with the lowest mean RMSE. Ties go to the largest penalty.
    """
    moments = design.moments(screen, F.col(FOLD))
    if not moments.by_group:
        raise ValueError("no row has a finite response to tune on")
    rmse_by_penalty = {}
    for penalty in penalties:
        weights = _fit_held_out_weights(moments, n_folds, penalty)
        rmse_by_penalty[penalty] = {
            fold: moments.root_mean_squared_error(fold, weights[fold - 1])
            for fold in moments.by_group
        }
    best_penalty = min(
        penalties,
        key=lambda penalty: (fmean(rmse_by_penalty[penalty].values()), -penalty),
    )
    rows = [
        (penalty, fold, moments.n_rows(fold), rmse, penalty == best_penalty)
        for penalty in penalties
        for fold, rmse in rmse_by_penalty[penalty].items()
    ]
    return screen.spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=_TUNING_SCHEMA)
    )


def score_with_pair_residuals(
    screen: Screen, design: Design, n_folds: int, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute per-fold `n_test` and `rmse` after correcting for each pair's mean training residual.

    Flexible models memorize the pairs they were trained on. This model does so explicitly, which
    helps on random folds but has no effect on drug-pair folds. The gap quantifies the leakage.
    """
    predictor = _fit_held_out_predictor(screen, design, n_folds, penalty)
    response = finite(column(screen.roles.response))

    def aggregate_fold_errors(fold: int) -> Column:
        """Aggregate the row count and sum of squared errors for one pair in this fold."""
        error = response - predictor.prediction(F.lit(fold - 1))
        test_error = F.when(F.col(FOLD) == fold, error)
        train_error = F.when(F.col(FOLD) != fold, error)
        bias = F.coalesce(F.sum(train_error), F.lit(0.0)) / (
            F.count(train_error) + _PAIR_PRIOR_ROWS
        )
        sse = (
            F.sum(test_error * test_error)
            - 2 * bias * F.sum(test_error)
            + F.count(test_error) * bias * bias
        )
        return F.struct(
            F.lit(fold).alias(FOLD),
            F.count(test_error).alias("n"),
            sse.alias("squared"),
        )

    scores_df = (
        predictor.rows.groupBy(*canonical_pair(screen.roles))
        .agg(
            F.array(*map(aggregate_fold_errors, range(1, n_folds + 1))).alias(
                "per_fold"
            )
        )
        .select(F.inline("per_fold"))
        .groupBy(FOLD)
        .agg(
            F.sum("n").alias("n_test"),
            F.sqrt(F.try_divide(F.abs(F.sum("squared")), F.sum("n"))).alias("rmse"),
        )
    )
    # Materialize: if a plan references the same joined rows twice, Spark shuffles the second copy.
    return materialize(scores_df).frame
