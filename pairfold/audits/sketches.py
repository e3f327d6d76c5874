"""Sketch-based screen profiling: each task shuffles a fixed-size summary instead of its keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column, finite, literal_array
from pairfold.functions.hashing import key_bucket
from pairfold.functions.pairs import canonical_pair
from pairfold.roles import FOLD, N_ROWS, Roles

# 2**14 registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14
_BUCKETS_PER_HEAVY_PAIR = 16
_QUANTILE_ACCURACY = 1_000


def approx_distinct_pairs(valid_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return each cell line's exact row count and HyperLogLog distinct pair and drug counts."""

    def build_sketch(*key_cols: Column) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*key_cols), _SKETCH_BITS)

    drug_sketch = F.hll_union(
        build_sketch(column(roles.drug_a)), build_sketch(column(roles.drug_b))
    )
    return valid_df.groupBy(column(roles.cell_line)).agg(
        F.count("*").alias(N_ROWS),
        F.hll_sketch_estimate(build_sketch(*canonical_pair(roles))).alias(
            "approx_pairs"
        ),
        F.hll_sketch_estimate(drug_sketch).alias("approx_drugs"),
    )


def heavy_pairs(valid_df: DataFrame, one_in: int, roles: Roles = Roles()) -> DataFrame:
    """Return heavy-hitter drug pairs (at least 1/`one_in` of all rows) with their `n_rows`.

    The first pass counts rows per hash bucket. A heavy hitter's bucket must also meet the
    threshold, so the second pass counts only the pairs in those few buckets. This gives an exact
    result without shuffling the long tail.
    """
    pair = canonical_pair(roles)
    n_buckets = one_in * _BUCKETS_PER_HEAVY_PAIR
    bucket = key_bucket(pair, n_buckets)
    counts = valid_df.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    total = sum(counts["count"])
    heavy_buckets = {
        i for i, n in zip(counts["bucket"], counts["count"]) if n * one_in >= total
    }
    is_heavy = literal_array((i in heavy_buckets for i in range(n_buckets)), "boolean")
    candidates = (
        valid_df.where(F.get(is_heavy, bucket))
        .groupBy(*pair)
        .agg(F.count("*").alias(N_ROWS))
    )
    return candidates.where(F.col(N_ROWS) * one_in >= total)


def approx_fold_quantiles(
    folded: DataFrame, percentiles: Sequence[int], roles: Roles = Roles()
) -> DataFrame:
    """Estimate finite response percentiles per fold and `pct`, within 0.1 percent rank error."""
    response = finite(column(roles.response))
    fractions = [percentile / 100 for percentile in percentiles]
    per_fold = (
        folded.where(response.isNotNull())
        .groupBy(FOLD)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(response, fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    by_percentile = F.map_from_arrays(literal_array(percentiles, "int"), "quantiles")
    value_col = f"approx_{roles.response}"
    return per_fold.select(
        "*", F.explode(by_percentile).alias("pct", value_col)
    ).select(FOLD, "pct", "n_values", column(value_col))
