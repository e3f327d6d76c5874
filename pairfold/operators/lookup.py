"""Many-to-one joins that handle any table size and key skew.

A table is broadcast only if its measured size is under a threshold. Larger tables use a shuffle
join, with every hot key (a standard drug, a control pair, null) salted across several tasks.
Every join in the library whose key may be skewed goes through `apply_lookups`.

Rows joined to several large tables can be partitioned with `colocate_rows` first. They are then
shuffled once, while still narrow, and each partition receives the lookup rows that it needs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pairfold.functions.columns import columns, literal_array, select_named
from pairfold.functions.hashing import id_code, key_bucket
from pairfold.runtime.session import get_shuffle_partitions
from pairfold.runtime.workspace import SizedFrame, materialize, materialize_partitioned

PARTITION_ID = "__home"

_ROWS_PER_PARTITION = 250_000
_N_BUCKETS = 1 << 14
_SLOT = "__slot"
_TABLE_SLOT = "__table_slot"


@dataclass(frozen=True)
class Lookup:
    """A join specification. `on` maps each key column of `table` to an expression on the rows.

    The table's non-key columns are added to the rows. The join is null-safe, so remove null keys
    from the table first if they must not match. `how` is inner, left, left_semi or left_anti.
    """

    table: SizedFrame
    on: Mapping[str, Column]
    how: str = "inner"


def apply_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Apply the lookups in order. Their join keys must be expressions on the original `rows`.

    Detecting hot keys requires counting rows, so streams must be joined one micro-batch at a time.
    """
    large_lookups = {
        i: lookup
        for i, lookup in enumerate(lookups)
        if not lookup.table.fits_broadcast()
    }
    if PARTITION_ID in rows.columns:
        routed_tables = route_lookups_to_partitions(rows, large_lookups)
        for i, lookup in enumerate(lookups):
            rows = (
                join_colocated(rows, lookup, routed_tables[i])
                if i in routed_tables
                else _join(rows, lookup, None)
            )
        return rows
    fanouts = _fanouts(rows, large_lookups) if large_lookups else {}
    for i, lookup in enumerate(lookups):
        rows = _join(rows, lookup, fanouts.get(i))
    return rows


def colocate_rows(
    rows: DataFrame, ids: Sequence[Column], n_copies: int = 1
) -> DataFrame:
    """Materialize the rows partitioned by PARTITION_ID, so `apply_lookups` will not shuffle them.

    The partition key is the minimum hash of the `ids`, so rows with the same ids, in any order,
    share lookup rows within a partition. Hot ids are salted across several partitions.
    `rows` is read three times. Partitions are sized for each row to expand into `n_copies` rows.
    """
    n_rows = rows.count() * n_copies
    n_tasks = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(n_rows / _ROWS_PER_PARTITION),
    )
    key = [F.array_min(F.array(*map(F.xxhash64, ids)))]
    salt = F.pmod(
        F.spark_partition_id(), _fanout(key, _key_fanouts(rows, {0: key}, n_tasks)[0])
    )
    partition_id = partition_id_column(key_bucket([*key, salt], n_tasks), n_tasks)
    return materialize_partitioned(
        rows.select("*", partition_id).repartitionById(n_tasks, PARTITION_ID)
    ).frame


def partition_id_column(task: Column, n_tasks: int) -> Column:
    """Alias `task` as PARTITION_ID, recording the partition count `n_tasks` in its metadata."""
    return task.alias(PARTITION_ID, metadata={"n_tasks": n_tasks})


def has_unique_codes(table: DataFrame, key: str) -> bool:
    """Return whether the unique `key` is a string column with no `id_code` collisions."""
    if table.schema[key].dataType != StringType():
        return False
    return table.groupBy(id_code(F.col(key))).count().where("count > 1").isEmpty()


def rekey_lookups_by_code(lookups: Mapping[int, Lookup]) -> dict[int, Lookup]:
    """Materialize single-key lookups, replacing keys with hash codes if `has_unique_codes` holds.

    Codes are only known to be unique within a table, so every id looked up must exist in it.
    """
    rekeyed = {}
    for table, lookup_indices in _group_lookups_by_table(lookups):
        (key,) = _key_names(lookups[lookup_indices[0]])
        encode_key = id_code if has_unique_codes(table, key) else lambda expr: expr
        materialized = materialize(table.withColumn(key, encode_key(F.col(key))))
        for i in lookup_indices:
            lookup = lookups[i]
            on = {name: encode_key(expr) for name, expr in lookup.on.items()}
            rekeyed[i] = Lookup(
                materialized.named(*on, *_added_names(lookup)), on, lookup.how
            )
    return rekeyed


def semi_join(
    table: DataFrame, filter_keys: SizedFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` whose key is in `filter_keys`. Neither side may have hot keys.

    If the filter keys can be broadcast, a table of any size is only scanned, not shuffled.
    """
    return table.join(filter_keys.select(*key).for_join(), list(key), "left_semi")


def anti_join(table: DataFrame, rows: SizedFrame, key: str) -> DataFrame:
    """Return the `rows` whose key is null or not in `table`. Neither side may have hot keys."""
    existing_keys = select_named(table, [key])
    if rows.select(key).fits_broadcast():
        existing_keys = F.broadcast(semi_join(existing_keys, rows, [key]).distinct())
    else:
        existing_keys = existing_keys.hint("merge")
    return select_named(
        rows.frame.join(existing_keys, key, "left_anti"), rows.frame.columns
    )


def _fanouts(rows: DataFrame, lookups: Mapping[int, Lookup]) -> dict[int, list[int]]:
    keys = {i: list(lookup.on.values()) for i, lookup in lookups.items()}
    return _key_fanouts(rows, keys, get_shuffle_partitions(rows.sparkSession))


def _key_fanouts(
    rows: DataFrame, keys: Mapping[int, list[Column]], n_tasks: int
) -> dict[int, list[int]]:
    """Compute the fanout (number of salt values) for each hash bucket of each key.

    Counting buckets instead of keys takes one scan and a minimal shuffle, with a fixed-size result.
    """
    buckets = [key_bucket(key, _N_BUCKETS) + i * _N_BUCKETS for i, key in keys.items()]
    bucket_counts = (
        rows.select(F.explode(F.array(*buckets)).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    counts = bucket_counts.toArrow().to_pydict()
    n_splits = min(8 * n_tasks, _N_BUCKETS // 2)
    rows_per_split = max(1.0, sum(counts["count"]) / len(keys) / n_splits)
    fanouts = {i: [1] * _N_BUCKETS for i in keys}
    for bucket, count in zip(counts["bucket"], counts["count"]):
        fanouts[bucket // _N_BUCKETS][bucket % _N_BUCKETS] = math.ceil(
            count / rows_per_split
        )
    return fanouts


def _fanout(key: Sequence[Column], fanouts: Sequence[int]) -> Column:
    return F.get(literal_array(fanouts, "int"), key_bucket(key, len(fanouts)))


def _key_names(lookup: Lookup) -> list[str]:
    return [f"__key_{i}" for i in range(len(lookup.on))]


def _added_names(lookup: Lookup) -> list[str]:
    return [name for name in lookup.table.frame.columns if name not in lookup.on]


def _group_lookups_by_table(
    lookups: Mapping[int, Lookup],
) -> list[tuple[DataFrame, list[int]]]:
    """Return each distinct table (keys first, column names normalized) with its lookup indices."""
    tables: list[tuple[DataFrame, list[int]]] = []
    for i, lookup in lookups.items():
        table = select_named(
            lookup.table.frame, [*lookup.on, *_added_names(lookup)]
        ).toDF(
            *_key_names(lookup),
            *(f"__added_{j}" for j in range(len(_added_names(lookup)))),
        )
        for seen_table, lookup_indices in tables:
            if seen_table.columns == table.columns and seen_table.sameSemantics(table):
                lookup_indices.append(i)
                break
        else:
            tables.append((table, [i]))
    return tables


def route_lookups_to_partitions(
    rows: DataFrame, lookups: Mapping[int, Lookup]
) -> dict[int, DataFrame]:
    """Route each lookup table's rows to the partitions of `rows` that reference them.

    Each result holds the partition id, the join key, then the remaining columns. Lookups on the
    same table, such as those for the two drugs, share one routed DataFrame.
    """
    routed_tables = {}
    for table, lookup_indices in _group_lookups_by_table(lookups):
        key_names = _key_names(lookups[lookup_indices[0]])
        keys = (
            F.struct(
                *(
                    expr.alias(name)
                    for expr, name in zip(lookups[j].on.values(), key_names)
                )
            )
            for j in lookup_indices
        )
        required_keys = rows.select(PARTITION_ID, F.inline(F.array(*keys))).distinct()
        required_keys = required_keys.toDF(
            _TABLE_SLOT, *(f"{name}_needed" for name in key_names)
        )
        conditions = [
            F.col(f"{name}_needed").eqNullSafe(F.col(name)) for name in key_names
        ]
        matched_rows = required_keys.join(table.hint("merge"), conditions).select(
            _TABLE_SLOT, *table.columns
        )
        n_tasks = rows.schema[PARTITION_ID].metadata["n_tasks"]
        routed_tables |= dict.fromkeys(
            lookup_indices, matched_rows.repartitionById(n_tasks, _TABLE_SLOT)
        )
    return routed_tables


def join_colocated(
    rows: DataFrame, lookup: Lookup, routed_table: DataFrame, strategy: str = "merge"
) -> DataFrame:
    """Join each partition of `rows` to its lookup rows from `route_lookups_to_partitions`."""
    key_names = _key_names(lookup)
    table = routed_table.toDF(_TABLE_SLOT, *key_names, *_added_names(lookup)).hint(
        strategy
    )
    conditions = [
        expr.eqNullSafe(F.col(name))
        for expr, name in zip(lookup.on.values(), key_names)
    ]
    same_partition = F.col(PARTITION_ID) == F.col(_TABLE_SLOT)
    return rows.join(table, [same_partition, *conditions], lookup.how).drop(
        _TABLE_SLOT, *key_names
    )


def _join(rows: DataFrame, lookup: Lookup, fanouts: Sequence[int] | None) -> DataFrame:
    aliases = dict(zip(lookup.on, _key_names(lookup)))
    table = lookup.table.frame.withColumnsRenamed(aliases)
    row_key = list(lookup.on.values())
    table_key = columns(aliases.values())
    conditions = [left.eqNullSafe(right) for left, right in zip(row_key, table_key)]
    if fanouts is None:
        return rows.join(F.broadcast(table), conditions, lookup.how).drop(
            *aliases.values()
        )

    # Derive the salt from the input partition id, so that even identical rows are spread out.
    # Hashing it with the key gives the sort a cheap leading column in place of long ids.
    row_salt = F.pmod(F.spark_partition_id(), _fanout(row_key, fanouts))
    salted_rows = rows.withColumn(_SLOT, F.xxhash64(*row_key, row_salt))
    salts = F.sequence(F.lit(0), _fanout(table_key, fanouts) - 1)
    salted_table = (
        table.withColumn(_TABLE_SLOT, F.explode(salts))
        .withColumn(_TABLE_SLOT, F.xxhash64(*table_key, _TABLE_SLOT))
        .hint("merge")
    )
    same_salted_key = F.col(_SLOT) == F.col(_TABLE_SLOT)
    joined = salted_rows.join(salted_table, [same_salted_key, *conditions], lookup.how)
    return joined.drop(_SLOT, _TABLE_SLOT, *aliases.values())
