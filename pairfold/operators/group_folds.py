"""Balanced folds that never split a group, such as all experiments of one drug pair.

Groups are sorted by descending size (ties: descending key, nulls last), and each is greedily
assigned to the fold with the fewest rows (ties: lowest fold number). The assignment needs no
seed, and fold sizes differ by at most the size of the largest group.

Spark counts and range-sorts the groups. Only a histogram of their sizes is collected; the `turns`
module converts it into round-robin fold rotations, which are joined back to the sorted groups.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from pairfold.functions.columns import column, columns, require_free_names
from pairfold.functions.hashing import id_code, key_bucket, seeded_hash
from pairfold.functions.pairs import canonical_pair
from pairfold.operators import turns
from pairfold.operators.fold_count import check_fold_count
from pairfold.operators.lookup import PARTITION_ID, Lookup, apply_lookups
from pairfold.operators.ordering import SORT_POSITION, RANGE_ID, range_sort
from pairfold.roles import FOLD, N_ROWS, PAIR, Roles
from pairfold.runtime.workspace import SizedFrame, materialize, materialize_partitioned

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(turns)

_ROTATION_SCHEMA = (
    StructType()
    .add("first_place", LongType())
    .add("end_place", LongType())
    .add("rotation", ArrayType(IntegerType()))
)
_ROTATION_OVERHEAD_BYTES = 128

_GROUPS_PER_BUCKET = 32
_BUCKET = "__bucket"
_CODES = "__codes"
_FOLDS = "__folds"


def pair_key(roles: Roles) -> dict[str, Column]:
    """Return the unordered drug pair as a group key."""
    return dict(zip(PAIR, canonical_pair(roles)))


def group_sizes(rows: DataFrame, key: Mapping[str, Column]) -> DataFrame:
    """Count the rows per group, returning the named key expressions and `n_rows`."""
    key_columns = [expr.alias(name) for name, expr in key.items()]
    return rows.groupBy(*key_columns).agg(F.count("*").alias(N_ROWS))


def balance_groups(
    sizes: DataFrame,
    key: Sequence[str],
    n_folds: int,
    within: Sequence[str] = (),
    start_loads: Sequence[int] | None = None,
    unit: str = "groups",
) -> SizedFrame:
    """Add `fold` to `sizes`, which has one row per group with its `key` columns and `n_rows`.

    Each distinct value of the `within` columns is split independently; a value with fewer groups
    than folds gets null folds. `start_loads` gives the initial row count of each fold. If neither
    is given, having fewer groups than folds raises ValueError.
    """
    check_fold_count(n_folds)
    key_order = [column(name).desc_nulls_last() for name in key]
    sorted_groups = range_sort(sizes, [*columns(within), F.desc(N_ROWS), *key_order])
    if not within and start_loads is None:
        check_fold_count(n_folds, sorted_groups.n_rows, unit)

    run_key = [*within, N_ROWS, RANGE_ID]
    runs = sorted_groups.frame.groupBy(*columns(run_key)).agg(
        F.min(SORT_POSITION).alias("run_start"), F.count("*").alias("n_groups")
    )
    rotations = _plan_rotations(runs, within, n_folds, start_loads)
    join_key = {name: column(name) for name in run_key}
    offset = F.col(SORT_POSITION) - F.col("first_place")
    in_rotation = (offset >= 0) & (F.col(SORT_POSITION) < F.col("end_place"))
    fold = F.get("rotation", (offset % F.array_size("rotation")).cast("int"))
    assignments = (
        apply_lookups(sorted_groups.frame, Lookup(rotations, join_key, "left"))
        .where(in_rotation | F.col("rotation").isNull())
        .select(*columns(sizes.columns), fold.alias(FOLD))
    )
    return sorted_groups.derive(assignments)


def _plan_rotations(
    runs: DataFrame,
    within: Sequence[str],
    n_folds: int,
    start_loads: Sequence[int] | None,
) -> SizedFrame:
    loads = [0] * n_folds if start_loads is None else list(start_loads)
    min_groups = n_folds if start_loads is None else 0
    schema = StructType([*runs.drop("run_start", "n_groups").schema, *_ROTATION_SCHEMA])
    if within:
        return materialize(
            runs.groupBy(*columns(within)).applyInArrow(
                lambda histogram: turns.plan_fold_rotations(
                    histogram, loads, min_groups
                ),
                schema,
            )
        )
    # One run per distinct size and range partition: at most sqrt(2 * rows) + partitions.
    plan = turns.plan_fold_rotations(runs.toArrow(), loads, min_groups)
    n_bytes = plan.nbytes + plan.num_rows * _ROTATION_OVERHEAD_BYTES
    return SizedFrame(
        runs.sparkSession.createDataFrame(plan, schema), plan.num_rows, n_bytes
    )


def attach_folds(
    rows: DataFrame, groups: SizedFrame, key: Mapping[str, Column], how: str = "inner"
) -> DataFrame:
    """Join `groups` on `key` to add each row's `fold`."""
    require_free_names(rows, FOLD)
    return apply_lookups(rows, Lookup(groups.select(*key, FOLD), key, how))


def _attach_by_code(
    rows: DataFrame, groups: SizedFrame, key: Mapping[str, Column]
) -> DataFrame:
    """Add `fold` like `attach_folds`, assuming every row's key is present in `groups`.

    String keys are replaced by hash codes, unless two collide, and packed into per-bucket arrays.
    Each group then takes a few bytes, so far more groups can be broadcast, which avoids shuffling
    the rows.
    """
    if any(groups.frame.schema[name].dataType != StringType() for name in key):
        return attach_folds(rows, groups, key)
    require_free_names(rows, FOLD)
    n_buckets = math.ceil(groups.n_rows / _GROUPS_PER_BUCKET)
    group_code = id_code(F.struct(*columns(key)))
    encoded_groups = groups.frame.select(
        key_bucket([group_code], n_buckets), group_code, FOLD
    )
    bucket_arrays = (
        encoded_groups.toDF(_BUCKET, _CODES, _FOLDS)
        .repartition(_BUCKET)
        .groupBy(_BUCKET)
        .agg(F.collect_list(F.struct(_CODES, _FOLDS)).alias("groups"))
        .select(_BUCKET, f"groups.{_CODES}", f"groups.{_FOLDS}")
    )
    buckets = materialize(
        bucket_arrays, n_codes=F.sum(F.array_size(F.array_distinct(_CODES)))
    )
    if buckets.metrics["n_codes"] < groups.n_rows:
        return attach_folds(rows, groups, key)
    row_code = id_code(F.struct(*key.values()))
    joined = apply_lookups(
        rows, Lookup(buckets, {_BUCKET: key_bucket([row_code], n_buckets)})
    )
    fold = F.get(_FOLDS, (F.array_position(_CODES, row_code) - 1).cast("int"))
    return joined.withColumn(FOLD, fold).drop(_CODES, _FOLDS)


def group_kfold(
    rows: DataFrame, group: Sequence[Column | str], n_folds: int
) -> DataFrame:
    """Add `fold`, assigning rows with equal `group` columns or expressions to the same fold.

    Rows with a null group value form a group like any other.
    """
    group_exprs = [column(expr) if isinstance(expr, str) else expr for expr in group]
    key = {f"group_{i}": expr for i, expr in enumerate(group_exprs)}
    return attach_folds(
        rows, balance_groups(group_sizes(rows, key), list(key), n_folds), key
    )


def pair_folds(rows: DataFrame, n_folds: int, roles: Roles = Roles()) -> SizedFrame:
    """Return one row per unordered drug pair, with `drug_lo`, `drug_hi`, `n_rows` and `fold`."""
    return balance_groups(
        group_sizes(rows, pair_key(roles)), PAIR, n_folds, unit="drug pairs"
    )


def drug_pair_kfold(
    rows: DataFrame, n_folds: int, roles: Roles = Roles(), reusable: bool = False
) -> DataFrame:
    """Add `fold`, so that no drug pair, in either order and on any cell line, spans two folds.

    With `reusable`, the result is materialized if reading it again would repeat a shuffle. The
    same always applies to rows from `colocate_rows`, which keep their partitioning.
    """
    pairs = pair_folds(rows, n_folds, roles)
    join_on_ids = (
        PARTITION_ID in rows.columns or pairs.select(*PAIR, FOLD).fits_broadcast()
    )
    with_folds = (attach_folds if join_on_ids else _attach_by_code)(
        rows, pairs, pair_key(roles)
    )
    if PARTITION_ID in rows.columns and not pairs.fits_broadcast():
        return materialize_partitioned(with_folds).frame
    return (
        materialize(with_folds).frame
        if reusable and not pairs.fits_broadcast()
        else with_folds
    )


def pair_kfold_per_cell_line(
    rows: DataFrame, n_folds: int, roles: Roles = Roles()
) -> DataFrame:
    """Add `fold` by splitting pairs within each cell line; it is null if pairs are too few."""
    key = {"cell_line": column(roles.cell_line), **pair_key(roles)}
    groups = balance_groups(group_sizes(rows, key), PAIR, n_folds, within=["cell_line"])
    return attach_folds(rows, groups, key)


def nested_pair_folds(
    rows: DataFrame, n_outer: int, n_inner: int, roles: Roles = Roles()
) -> DataFrame:
    """Split each outer fold's training set into inner folds, for tuning without leakage.

    Return one row per `outer_fold` and training pair, with `n_rows` and `inner_fold`.
    """
    check_fold_count(n_inner)
    outer = pair_folds(rows, n_outer, roles)
    max_held_out = outer.frame.groupBy(FOLD).count().agg(F.max("count")).collect()[0][0]
    check_fold_count(
        n_inner, outer.n_rows - max_held_out, "drug pairs on a training side"
    )
    training_sets = (
        outer.frame.withColumn(
            "outer_fold", F.explode(F.sequence(F.lit(1), F.lit(n_outer)))
        )
        .where(F.col("outer_fold") != F.col(FOLD))
        .select("outer_fold", *PAIR, N_ROWS)
    )
    inner = balance_groups(training_sets, PAIR, n_inner, within=["outer_fold"])
    return inner.frame.withColumnRenamed(FOLD, "inner_fold")


def hashed_fold(key: Sequence[Column], n_folds: int, seed: int) -> Column:
    """Hash the key and seed to a fold number. Folds are stable but only roughly balanced."""
    check_fold_count(n_folds)
    return (F.pmod(seeded_hash(seed, "group", key), F.lit(n_folds)) + 1).cast("int")


def stable_pair_folds(
    rows: DataFrame, n_folds: int, seed: int, roles: Roles = Roles()
) -> DataFrame:
    """Return one row per pair, with `n_rows` and a `fold` that is stable as the screen grows."""
    sizes = group_sizes(rows, pair_key(roles))
    return sizes.withColumn(FOLD, hashed_fold(columns(PAIR), n_folds, seed))
