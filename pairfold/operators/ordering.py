"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column, columns, is_float
from pairfold.functions.hashing import hash_range, seed_or_random, seeded_hash
from pairfold.functions.pairs import canonical_pair
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.roles import PAIR, Roles
from pairfold.runtime.session import get_shuffle_partitions
from pairfold.runtime.workspace import SizedFrame, materialize

RANGE_ID = "__slice"
SORT_POSITION = "__place"
DUPLICATE_INDEX = "__copy"

_SMALL_DUPLICATE_COUNT = 8
_COPIES_PER_PIECE = 10_000


def range_sort(frame: DataFrame, order: Sequence[Column]) -> SizedFrame:
    """Range-sort and materialize a DataFrame, adding RANGE_ID (the partition id) and SORT_POSITION.

    SORT_POSITION increases in sort order and is consecutive within a partition. Materializing
    fixes the sampled range boundaries, so all downstream reads see the same ranges.
    """
    position_cols = F.spark_partition_id().alias(
        RANGE_ID
    ), F.monotonically_increasing_id().alias(SORT_POSITION)
    return materialize(frame.orderBy(*order).select("*", *position_cols))


def _preceding_row_count(within: Sequence[str]) -> Column:
    """Sum `count` over all preceding ranges, given a table with one row per range."""
    window = Window.partitionBy(*columns(within)).orderBy(RANGE_ID)
    return F.sum("count").over(window) - F.col("count")


def add_row_index(frame: DataFrame, order: Sequence[Column], name: str) -> SizedFrame:
    """Add the column `name` with each row's 0-based index in the global sort order."""
    ordered = range_sort(frame, order)
    range_stats = ordered.frame.groupBy(RANGE_ID).agg(
        F.count("*").alias("count"), F.min(SORT_POSITION).alias("at")
    )
    offsets = materialize(
        range_stats.select(
            RANGE_ID, (_preceding_row_count([]) - F.col("at")).alias("__shift")
        )
    )
    with_offsets = apply_lookups(
        ordered.frame, Lookup(offsets, {RANGE_ID: F.col(RANGE_ID)})
    )
    indexed = with_offsets.withColumn(name, F.col(SORT_POSITION) + F.col("__shift"))
    return ordered.derive(indexed.drop(RANGE_ID, SORT_POSITION, "__shift"))


def pair_group_codes(rows: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Add `drug_lo`, `drug_hi` and `pair_code`, the pair's 0-based index in sorted pair order."""
    paired = rows.select("*", *canonical_pair(roles))
    codes = add_row_index(paired.select(*PAIR).distinct(), columns(PAIR), "pair_code")
    return apply_lookups(paired, Lookup(codes, {name: F.col(name) for name in PAIR}))


def shuffle_key(seed: int, identity: Sequence[str]) -> Column:
    """Return a pseudorandom sort key derived from `seed` and the `identity` columns."""
    return seeded_hash(seed, "order", columns(identity))


def seeded_shuffle(
    rows: DataFrame,
    identity: Sequence[str],
    seed: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `pos`, each row's 1-based position in a random ordering of the table or of its group.

    The `identity` columns must form a unique key within each group. Hashes are uniform, so fixed
    hash ranges partition even the largest group evenly, without sampling.
    """
    sort_key = shuffle_key(seed_or_random(seed), identity)
    n_ranges = 8 * get_shuffle_partitions(rows.sparkSession)
    bucketed = rows.withColumns(
        {SORT_POSITION: sort_key, RANGE_ID: hash_range(sort_key, n_ranges)}
    )
    range_key = [*within, RANGE_ID]
    counts = bucketed.groupBy(*columns(range_key)).count()
    offsets = materialize(
        counts.select(
            *columns(range_key), _preceding_row_count(within).alias("__shift")
        )
    )
    range_window = Window.partitionBy(*columns(range_key)).orderBy(
        SORT_POSITION, *columns(identity)
    )
    indexed = bucketed.withColumn("pos", F.row_number().over(range_window))
    with_offsets = apply_lookups(
        indexed, Lookup(offsets, {name: column(name) for name in range_key})
    )
    return with_offsets.withColumn("pos", F.col("pos") + F.col("__shift")).drop(
        RANGE_ID, SORT_POSITION, "__shift"
    )


def add_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add DUPLICATE_INDEX, numbering identical rows from 0 so that every row is unique.

    Duplicates are counted before the shuffle and regenerated in chunks after it, so even a
    record repeated a billion times is spread over many tasks.
    """
    # Group floats as strings, because grouping by value would normalize -0.0 to 0.0.
    group_cols = [
        (
            column(f.name).cast("string").alias(f.name)
            if is_float(f.dataType)
            else column(f.name)
        )
        for f in rows.schema
    ]
    restored_cols = [column(f.name).cast(f.dataType).alias(f.name) for f in rows.schema]
    last_index = F.col("__last")
    chunk_start = F.col("__first")
    chunks = (
        rows.groupBy(*group_cols)
        .agg((F.count("*") - 1).alias("__last"))
        .withColumn(
            "__first",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_PIECE))),
        )
    )
    is_rare = last_index < _SMALL_DUPLICATE_COUNT
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    frequent_chunks = chunks.where(~is_rare).repartition(
        n_partitions, *columns(chunks.columns)
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_PIECE - 1, last_index)
    )
    return (
        chunks.where(is_rare)
        .union(frequent_chunks)
        .select(*restored_cols, F.explode(indices).alias(DUPLICATE_INDEX))
    )
