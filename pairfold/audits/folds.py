"""Validation checks for any DataFrame with a `fold` column, regardless of how it was split.

A single fold can hold much of the data, so these checks never sort or collect one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import (
    column,
    columns,
    finite,
    select_named,
    without_nan,
)
from pairfold.functions.pairs import canonical_pair
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.roles import DRUG_LO, FOLD, N_ROWS, PAIR, Roles
from pairfold.runtime.workspace import materialize

# A split is well shuffled if its fraction of non-consecutive neighbouring rows exceeds this.
MIN_DISPERSION = 0.85

_POSITIONS_PER_WORD = 63


def fold_balance(folded: DataFrame, n_folds: int) -> DataFrame:
    """Compare each fold's row count with the bounds for an even split.

    `status` is ok, under or over, or unexpected for a fold number outside 1 to `n_folds`.
    """
    fold, n_rows = F.col(FOLD), F.col(N_ROWS)
    expected_folds = folded.sparkSession.range(1, n_folds + 1, numPartitions=1)
    fold_sizes = (
        folded.select(fold, F.lit(1).alias(N_ROWS))
        .union(expected_folds.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy(FOLD)
        .agg(F.sum(N_ROWS).alias(N_ROWS))
        .withColumn("total", F.sum(N_ROWS).over(Window.partitionBy()))
    )
    min_rows = F.expr(f"total div {n_folds}")
    max_rows = F.expr(f"(total + {n_folds - 1}) div {n_folds}")
    status = (
        F.when(~fold.between(1, n_folds), "unexpected")
        .when(n_rows < min_rows, "under")
        .when(n_rows > max_rows, "over")
        .otherwise("ok")
    )
    return fold_sizes.select(
        fold,
        n_rows,
        min_rows.alias("min_rows"),
        max_rows.alias("max_rows"),
        status.alias("status"),
    )


def folds_per_pair(folded: DataFrame, roles: Roles, *extra_aggs: Column) -> DataFrame:
    """Return the sorted, distinct `folds` for each non-null drug pair. Supports streaming input."""
    return (
        folded.select(*canonical_pair(roles), FOLD)
        .where(F.col(DRUG_LO).isNotNull())
        .groupBy(*PAIR)
        .agg(F.sort_array(F.collect_set(FOLD)).alias("folds"), *extra_aggs)
    )


def pair_leakage(folded: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the unordered drug pairs that occur in more than one fold."""
    pairs = folds_per_pair(folded, roles, F.count("*").alias(N_ROWS))
    n_folds = F.array_size("folds").alias("n_folds")
    return pairs.where(n_folds > 1).select(*PAIR, n_folds, "folds", N_ROWS)


def _pair_fold_counts(folded: DataFrame, roles: Roles) -> DataFrame:
    return folded.groupBy(*canonical_pair(roles), FOLD).agg(F.count("*").alias(N_ROWS))


def leaked_rows(folded: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Count each fold's rows and those whose drug pair is also in its training set (`n_leaked`)."""
    # Each window partition has one row per fold containing the pair.
    in_multiple_folds = F.count("*").over(Window.partitionBy(*PAIR)) > 1
    return (
        _pair_fold_counts(folded, roles)
        .withColumn("n_leaked", F.when(in_multiple_folds, F.col(N_ROWS)).otherwise(0))
        .groupBy(FOLD)
        .agg(F.sum(N_ROWS).alias(N_ROWS), F.sum("n_leaked").alias("n_leaked"))
    )


def reconstruction_diff(
    valid_df: DataFrame, folded: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Return experiments whose row counts differ between the input and the folds, if any.

    Experiments are compared by ids and response using null-safe equality. NaN is treated as null.
    """

    def tag_source(df: DataFrame, is_input: bool) -> DataFrame:
        return without_nan(select_named(df, roles.names)).withColumn(
            "__input", F.lit(is_input)
        )

    is_input = F.col("__input")
    return (
        tag_source(valid_df, True)
        .union(tag_source(folded, False))
        .groupBy(*columns(roles.names))
        .agg(
            F.count_if(is_input).alias("n_input"),
            F.count_if(~is_input).alias("n_archived"),
        )
        .where(F.col("n_input") != F.col("n_archived"))
    )


def shuffle_dispersion(folded: DataFrame, position_col: str) -> DataFrame:
    """Measure how often neighbours in a fold, ordered by input position, are non-consecutive.

    Neighbours are non-consecutive only at the boundary between two runs of consecutive positions,
    so counting runs in bitmaps avoids a sort. Bits 1 to 63 of each word mark its positions, and
    bit 0 carries over the last position of the previous word.
    """
    position = column(position_col).cast("long")
    offset = F.pmod(position, F.lit(_POSITIONS_PER_WORD))
    word_index = F.call_function("div", position - offset, F.lit(_POSITIONS_PER_WORD))
    bit_mask = F.call_function("shiftleft", F.lit(2).cast("long"), offset.cast("int"))
    is_last = (offset == _POSITIONS_PER_WORD - 1).cast("int")
    carry, bits = F.col("carry"), F.col("bits")
    bitmap_words = (
        folded.select(
            FOLD,
            column(position_col),
            F.explode(F.sequence(F.lit(0), is_last)).alias("carry"),
        )
        .groupBy(FOLD, word_index + carry)
        .agg(
            F.bit_or(F.when(carry == 1, 1).otherwise(bit_mask)).alias("bits"),
            F.count_if(carry == 0).alias(N_ROWS),
        )
    )
    run_starts = F.shiftrightunsigned(bits, 1).bitwiseAND(F.bitwise_not(bits))
    per_fold = bitmap_words.groupBy(FOLD).agg(
        (F.sum(N_ROWS) - 1).alias("n_gaps"),
        (F.sum(F.bit_count(run_starts)) - 1).alias("n_apart"),
    )
    window = Window.orderBy(FOLD)
    running_dispersion = F.try_divide(
        F.sum("n_apart").over(window), F.sum("n_gaps").over(window)
    )
    return per_fold.select(
        "*",
        F.try_divide("n_apart", "n_gaps").alias("dispersion"),
        running_dispersion.alias("running_dispersion"),
        F.coalesce(running_dispersion > MIN_DISPERSION, F.lit(False)).alias("passed"),
    )


def response_by_pair(
    df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` and finite response statistics, grouped by drug pair and the `by` columns.

    Drug-pair folds can be assigned directly to the result, avoiding a join with the experiments.
    """
    response = finite(column(roles.response))
    return df.groupBy(*canonical_pair(roles), *columns(by)).agg(
        F.count("*").alias(N_ROWS),
        F.count(response).alias("n_labelled"),
        F.avg(response).alias("mean"),
        F.var_pop(response).alias("variance"),
        F.min(response).alias("min"),
        F.max(response).alias("max"),
    )


def merge_pair_profiles(pair_stats: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Roll up `response_by_pair` rows with a `fold` column into a `fold_response_profile`."""
    n, pair_mean, fold_mean = columns(["n_labelled", "mean", "centre"])
    per_fold = pair_stats.groupBy(FOLD).agg(
        F.try_divide(F.sum(n * pair_mean), F.sum(n)).alias("centre")
    )
    sum_of_squares = F.sum(n * (column("variance") + (pair_mean - fold_mean) ** 2))
    return (
        pair_stats.join(F.broadcast(per_fold), FOLD)
        .groupBy(FOLD)
        .agg(
            F.sum(N_ROWS).alias(N_ROWS),
            F.count(DRUG_LO).alias("n_pairs"),
            F.sum(n).alias("n_labelled"),
            F.first(fold_mean).alias(f"mean_{roles.response}"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias(
                f"sd_{roles.response}"
            ),
            F.min("min").alias(f"min_{roles.response}"),
            F.max("max").alias(f"max_{roles.response}"),
        )
    )


def fold_response_profile(folded: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return per-fold row and pair counts, and finite response count, mean, stddev and range."""
    return merge_pair_profiles(
        materialize(response_by_pair(folded, roles, [FOLD])).frame, roles
    )


def fold_cell_line_coverage(
    folded: DataFrame, n_folds: int, roles: Roles = Roles()
) -> DataFrame:
    """Return each cell line's row count and `share` in folds 1 to `n_folds`, including zeros."""
    df = select_named(folded, [roles.cell_line, FOLD]).toDF("cell_line", FOLD)
    per_cell_line = (
        df.where(column("cell_line").isNotNull() & column(FOLD).between(1, n_folds))
        .groupBy("cell_line", FOLD)
        .count()
        .groupBy("cell_line")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(FOLD, "count"))).alias(
                "by_fold"
            ),
            F.sum("count").alias("total"),
        )
    )
    n_rows = F.coalesce(F.try_element_at("by_fold", column(FOLD)), F.lit(0))
    return per_cell_line.withColumn(
        FOLD, F.explode(F.sequence(F.lit(1), F.lit(n_folds)))
    ).select(
        column("cell_line").alias(roles.cell_line),
        FOLD,
        n_rows.alias(N_ROWS),
        (n_rows / column("total")).alias("share"),
    )


def fold_unseen_entities(folded: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Count rows per fold with one drug, both drugs or the cell line found in no other fold."""
    cell_line = column("cell_line")
    pair = columns(PAIR)
    counts = materialize(
        folded.select(
            FOLD, *canonical_pair(roles), column(roles.cell_line).alias("cell_line")
        )
        .groupingSets([[FOLD, *pair], [FOLD, cell_line]], FOLD, *pair, cell_line)
        .agg(F.count("*").alias(N_ROWS), (F.grouping(cell_line) == 1).alias("is_pair"))
    ).frame
    pairs = counts.where("is_pair")
    cell_lines = counts.where("NOT is_pair")
    in_single_fold = (F.min(FOLD) == F.max(FOLD)).alias("confined")

    drug_folds = pairs.select(F.explode(F.array(*PAIR)).alias("drug"), FOLD)
    unseen_drugs = materialize(
        drug_folds.groupBy("drug").agg(in_single_fold).where("confined")
    )
    drug_lookups = [
        Lookup(
            unseen_drugs.named("drug", f"{side}_unseen"), {"drug": column(side)}, "left"
        )
        for side in PAIR
    ]
    n_unseen = sum(column(f"{side}_unseen").isNotNull().cast("int") for side in PAIR)
    by_drugs = apply_lookups(pairs, *drug_lookups).select(
        FOLD,
        N_ROWS,
        F.when(n_unseen == 1, column(N_ROWS)).alias("n_one_unseen"),
        F.when(n_unseen == 2, column(N_ROWS)).alias("n_both_unseen"),
    )
    by_cell_line = (
        cell_lines.groupBy(cell_line)
        .agg(
            in_single_fold,
            F.min(FOLD).alias("only_fold"),
            F.sum(N_ROWS).alias("n_cell_unseen"),
        )
        .where("confined")
        .select(column("only_fold").alias(FOLD), "n_cell_unseen")
    )
    combined = by_drugs.unionByName(by_cell_line, allowMissingColumns=True).fillna(0)
    return combined.groupBy(FOLD).agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
