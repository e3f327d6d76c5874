"""Compare drug-pair folds and random folds by running the same report on both."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.operators.group_folds import drug_pair_kfold
from pairfold.operators.random_folds import random_kfold
from pairfold.runtime.parallel import run_in_parallel
from pairfold.screen import Screen


def compare_strategies(
    valid_screen: Screen,
    n_folds: int,
    seed: int,
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `report` on drug-pair and random splits and union the results, tagged by `strategy`."""
    df = valid_screen.combinations
    key_cols = [valid_screen.row_key] if valid_screen.row_key else []

    def run_report(strategy: str, folded: DataFrame) -> DataFrame:
        return report(folded).select(F.lit(strategy).alias("strategy"), "*")

    pair_report, random_report = run_in_parallel(
        valid_screen.spark,
        lambda: run_report(
            "drug_pairs", drug_pair_kfold(df, n_folds, valid_screen.roles)
        ),
        lambda: run_report("random", random_kfold(df, n_folds, seed, key_cols)),
    )
    return pair_report.union(random_report)
