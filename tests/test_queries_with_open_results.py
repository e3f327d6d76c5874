"""Invariant tests for built-in queries with random, approximate or model-fitted results."""

from collections import Counter

import numpy as np
import pytest

from pairfold.queries import (
    features,
    files,
    sql_parts,
    streams,
)
from tests.support import query_valid_rows


def count_rows_per_pair(data_dir):
    pair_counts = query_valid_rows(
        data_dir, "SELECT drug_lo, drug_hi, count(*) FROM valid GROUP BY ALL"
    )
    return {(lo, hi): n for lo, hi, n in pair_counts}


def normalized_rmse(predictions):
    assert np.isfinite(predictions.predicted).all()
    labelled = predictions.dropna()
    return (
        np.sqrt(((labelled.predicted - labelled.synergy) ** 2).mean())
        / labelled.synergy.std()
    )


@pytest.fixture(scope="module")
def labels(medium_data):
    """Return the count and standard deviation of finite synergy values in valid rows."""
    finite_expr = sql_parts.FINITE_SYNERGY
    return query_valid_rows(
        medium_data, f"SELECT count({finite_expr}), stddev({finite_expr}) FROM valid"
    )[0]


def test_new_pairs_are_approximately_balanced_across_folds(spark, large_data):
    new_pairs_df = streams.stream_pair_fold_routing(spark, large_data).where(
        "known_fold IS NULL"
    )
    fold_counts = Counter(
        row.fold for row in new_pairs_df.drop("message_id").distinct().collect()
    )
    assert fold_counts.total() >= 1_000
    assert all(
        0.05 <= fold_counts[fold] / fold_counts.total() <= 0.15 for fold in range(1, 11)
    )
