"""Equal-sized random folds, without a full sort or shuffle.

Each row gets a sort hash, a seeded hash of its identity columns. Fold 1 holds the lowest hashes,
fold 2 the next range, and so on. Only the fold boundaries need to be computed: histograms of
the leading bits narrow each boundary down to a bucket, and only those buckets are sorted.
Each row is then assigned a fold by comparing its hash with the boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column, columns, require_free_names
from pairfold.functions.hashing import leading_bits, seed_or_random, seeded_hash
from pairfold.operators.fold_count import check_fold_count
from pairfold.operators.ordering import DUPLICATE_INDEX, add_duplicate_index
from pairfold.roles import FOLD
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.workspace import materialize

_SORT_HASH = "__ticket"
_TIEBREAK = "__tiebreak"
_BITS_PER_PASS = 12
_MAX_SORTED_ROWS = 1_000_000


def random_kfold(
    rows: DataFrame, n_folds: int, seed: int | None = None, identity: Sequence[str] = ()
) -> DataFrame:
    """Add `fold`, from 1 to `n_folds`. Fold sizes differ by at most one, larger folds first.

    The `identity` columns must form a unique key. If omitted, rows are identified by their
    content, and duplicate rows are still assigned independently.
    """
    require_free_names(rows, FOLD)
    if not identity:
        indexed = materialize(add_duplicate_index(rows)).frame
        return random_kfold(indexed, n_folds, seed, indexed.columns).drop(
            DUPLICATE_INDEX
        )
    hash_cols = _sort_hashes(seed_or_random(seed), identity)
    return _with_fold(
        rows, FOLD, hash_cols, _find_fold_boundaries(rows.select(*hash_cols), n_folds)
    )


def repeated_random_kfold(
    rows: DataFrame, n_folds: int, seeds: Sequence[int], identity: Sequence[str]
) -> DataFrame:
    """Return each row once per seed, with `seed` and the `fold` that `random_kfold` assigns."""
    require_free_names(rows, "seed", FOLD)
    hashes_per_seed = [_sort_hashes(seed, identity) for seed in seeds]
    searches = [
        partial(_find_fold_boundaries, rows.select(*hash_cols), n_folds)
        for hash_cols in hashes_per_seed
    ]
    with_folds, fold_structs = rows, []
    for seed, hash_cols, boundaries in zip(
        seeds, hashes_per_seed, run_in_parallel(rows.sparkSession, *searches)
    ):
        name = f"__fold_{seed}"
        with_folds = _with_fold(with_folds, name, hash_cols, boundaries)
        fold_structs.append(
            F.struct(F.lit(seed).alias("seed"), column(name).alias(FOLD))
        )
    return with_folds.select(*columns(rows.columns), F.inline(F.array(*fold_structs)))


def _sort_hashes(seed: int, identity: Sequence[str]) -> tuple[Column, Column]:
    """Return the sort hash and a tiebreaker, as 64-bit hashes can collide over billions of rows."""
    return (
        seeded_hash(seed, "fold", columns(identity)).alias(_SORT_HASH),
        seeded_hash(seed, "fold tie", columns(identity)).alias(_TIEBREAK),
    )


def _with_fold(
    rows: DataFrame,
    name: str,
    hash_cols: Sequence[Column],
    boundaries: Sequence[tuple[int, int]],
) -> DataFrame:
    def build_binary_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        boundary, tiebreak = boundaries[mid - 1]
        is_below = f"{_SORT_HASH} < {boundary} OR {_SORT_HASH} = {boundary} AND {_TIEBREAK} < {tiebreak}"
        return f"if({is_below}, {build_binary_search_sql(low, mid)}, {build_binary_search_sql(mid + 1, high)})"

    fold = F.expr(build_binary_search_sql(1, len(boundaries) + 1))
    return (
        rows.select("*", *hash_cols).withColumn(name, fold).drop(_SORT_HASH, _TIEBREAK)
    )


def _histogram(tickets: DataFrame, n_bits: int) -> tuple[list[int], list[int]]:
    """Return the sorted non-empty hash buckets and their cumulative row counts, from 0 to the total."""
    bucket = leading_bits(column(_SORT_HASH), n_bits).alias("bucket")
    counts = tickets.groupBy(bucket).count().toArrow().sort_by("bucket").to_pydict()
    return counts["bucket"], [0, *accumulate(counts["count"])]


def _find_fold_boundaries(tickets: DataFrame, n_folds: int) -> list[tuple[int, int]]:
    """Return the first (sort hash, tiebreaker) of each fold from 2 to `n_folds`."""
    check_fold_count(n_folds)
    n_bits = _BITS_PER_PASS
    buckets, cum_counts = _histogram(tickets, n_bits)
    check_fold_count(n_folds, cum_counts[-1], "rows")
    fold_size, remainder = divmod(cum_counts[-1], n_folds)
    positions = [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]
    while True:
        bucket_indices = [
            bisect_right(cum_counts, position) - 1 for position in positions
        ]
        targets = [
            (buckets[i], position - cum_counts[i])
            for i, position in zip(bucket_indices, positions)
        ]
        bucket = leading_bits(column(_SORT_HASH), n_bits)
        tickets = tickets.where(bucket.isin([prefix for prefix, _ in targets]))
        max_bucket_size = max(cum_counts[i + 1] - cum_counts[i] for i in bucket_indices)
        if max_bucket_size <= _MAX_SORTED_ROWS or n_bits + _BITS_PER_PASS > 64:
            break
        n_bits += _BITS_PER_PASS
        buckets, cum_counts = _histogram(tickets, n_bits)
        positions = [
            cum_counts[bisect_left(buckets, prefix << _BITS_PER_PASS)] + offset
            for prefix, offset in targets
        ]
    offset_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*tickets.columns)) - 1
    )
    position_key = F.concat_ws(":", bucket, offset_in_bucket).alias("address")
    is_boundary = F.col("address").isin(
        [f"{prefix}:{offset}" for prefix, offset in targets]
    )
    return sorted(
        map(
            tuple,
            tickets.select("*", position_key)
            .where(is_boundary)
            .drop("address")
            .collect(),
        )
    )
