"""Interleave sources in target proportions with Pfair scheduling, using only Spark expressions.

A mix's length is measured in slots, and each source's quota is its exact share of them. In every
prefix of the schedule, each source deviates from its share by less than one block.

Positions are computed on narrow rows holding the source name, two document hashes and the document
size. These rows are joined to their slots before the full documents are shuffled.

Shares and blocks are measured in documents, or in the units of a `size` column such as a token
count. Each document belongs to the block that contains its start offset within its source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column, literal_array
from pairfold.functions.hashing import hash_range, seeded_hash
from pairfold.llm.frames import ROW, div, packed, unpack_rows
from pairfold.llm.mix_weights import (
    BLOCK_SIZE,
    BlockCounts,
    Weights,
    WeightTable,
    size_in_units,
    weights_to_dataframe,
)
from pairfold.llm.pfair import WIDE_INTEGER, Pfair
from pairfold.llm.skew import salted_join
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.operators.ordering import add_row_index
from pairfold.runtime.session import DEFAULT_BROADCAST_BYTES, get_shuffle_partitions
from pairfold.runtime.workspace import materialize, materialize_as_table

# Policies for a source that is exhausted before it fills its quota.
REFUSE, STOP, SKIP, REPEAT = WHEN_DRY = "refuse", "stop", "skip", "repeat"

_IDENTITY_COLUMNS = ["order", "check"]
_SLICE_COLUMNS = ["stream", "member", "slice"]
_SLICES_PER_TASK = 16
_TASKS_PER_CELL = 8
_EPOCHS_PER_STEP = 4_096


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. Each source is shuffled with `seed` and split into blocks of `block_size`.

    `weights` are applied exactly, whatever their ratio. Weights of sources without documents are
    ignored, and the None key covers null and all unlisted sources together. Ties between blocks
    with the same deadline are broken by ascending source weight, then by source name.

    `when_dry` is the policy for a source that cannot fill its share of `n_slots`. It also
    determines the length if `n_slots` is not set:

    - REFUSE raises an error. The length is the total size of the sources, or of the `BlockCounts`.
    - STOP ends the mix at the first slot whose source is exhausted.
    - SKIP leaves its slots empty, so other sources keep their quotas. All documents are scheduled.
    - REPEAT cycles through the source until every source has completed one epoch.

    If `size` is set, the weights, `block_size` and positions use that column's units, such as
    tokens. Documents are never split, so a source can overrun its blocks by less than one document.
    A size that is null, non-numeric or below 1 counts as 1.
    """

    weights: Weights
    when_dry: str = REFUSE
    n_slots: int | None = None
    block_size: int = BLOCK_SIZE
    seed: int = 0
    source: str = "source"
    size: str | None = None

    def __post_init__(self):
        if self.block_size < 1 or (self.n_slots or 0) < 0:
            raise ValueError(
                "block_size must be positive, and n_slots must not be negative"
            )
        if self.when_dry not in WHEN_DRY:
            raise ValueError(f"when_dry must be one of {WHEN_DRY}")


def _with_mix_keys(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Pack each row and add its source `name`, `units` and the two _IDENTITY_COLUMNS hashes."""
    name = column(mix.source).cast("string")
    if not isinstance(mix.weights, WeightTable):
        name = F.when(
            F.array_contains(literal_array(mix.weights, "string"), name), name
        )
    row_json = F.to_json(ROW)
    hashes = seeded_hash(mix.seed, "order", [F.xxhash64(row_json)]), F.hash(row_json)
    rows = packed(docs, name=name, units=size_in_units(mix.size))
    return rows.withColumns(dict(zip(_IDENTITY_COLUMNS, hashes)))


class _Sources:
    """Sources with documents and a positive weight, grouped into streams of equal weight.

    `by_name` maps each name to its source's `stream`, index in that stream (`member`) and `size`.
    Only one row per stream is collected: n blocks yield at most sqrt(2 * n) distinct block counts.
    """

    def __init__(self, keys: DataFrame, mix: MixConfig):
        weights_df = weights_to_dataframe(keys.sparkSession, mix.weights).withColumn(
            "source", F.col("name")
        )
        default_weight = (
            weights_df.where(F.col("name").isNull()).agg(F.max("weight")).first()[0]
        )
        sizes = keys.groupBy("name").agg(F.sum("units").alias("size"))
        weighted = sizes.join(weights_df.hint("merge"), "name", "left").withColumn(
            "weight", F.coalesce("weight", F.lit(default_weight).cast(WIDE_INTEGER))
        )
        names = materialize(weighted.where("weight > 0")).frame
        source_sizes = names.groupBy("weight", "source").agg(
            F.sum("size").alias("size")
        )
        sources = add_row_index(
            source_sizes, [F.col("weight"), F.col("source")], "number"
        )

        block_count = div(F.col("size") + mix.block_size - 1, mix.block_size)
        smallest_source = F.min(F.struct(block_count.alias("blocks"), "source"))
        aggregates = (
            F.count("*"),
            smallest_source,
            F.max(block_count),
            F.sum(block_count),
        )
        streams = sorted(sources.frame.groupBy("weight").agg(*aggregates).collect())
        weights, self.widths, self.smallest, self.most, n_blocks = [*zip(*streams)] or [
            ()
        ] * 5
        self.weights = list(map(int, weights))
        self.n_blocks = sum(n_blocks)

        stream = (
            F.array_position(literal_array(self.weights, WIDE_INTEGER), F.col("weight"))
            - 1
        )
        stream_start = F.get(
            literal_array(accumulate(self.widths, initial=0), "bigint"), "stream"
        )
        source_lookup = Lookup(sources, {"source": F.col("source")})
        indexed = apply_lookups(names.select("name", "source"), source_lookup)
        self.by_name = materialize(
            indexed.withColumn("stream", stream.cast("int")).select(
                "name",
                "stream",
                (F.col("number") - stream_start).alias("member"),
                "size",
            )
        )

    @property
    def total_weight(self) -> int:
        return sum(weight * width for weight, width in zip(self.weights, self.widths))

    def deadlines(self, block_counts: list[int]) -> list[int]:
        """Return, per stream, the slot before which each source has that many blocks scheduled."""
        total = self.total_weight
        return [
            -(-count * total // weight)
            for count, weight in zip(block_counts, self.weights)
        ]

    def refuse_if_short(self, n_slots: int) -> None:
        total = self.total_weight
        for weight, (n_blocks, source) in zip(self.weights, self.smallest):
            if n_blocks < (quota := weight * n_slots // total):
                raise ValueError(
                    f"the source {source!r} has {n_blocks} block(s) for a quota of {quota}; "
                    f"lower n_slots, or set when_dry to {STOP!r}, {SKIP!r} or {REPEAT!r}"
                )


class _Schedule:
    """Holds the keyed `rows` and assigns each key its position in a mix of `n_slots` slots."""

    def __init__(self, docs: DataFrame, mix: MixConfig):
        self.mix = mix
        self.spark = docs.sparkSession
        self.rows = _with_mix_keys(docs, mix)
        self.keys = materialize_as_table(self.rows.drop(ROW)).frame
        self.sources = sources = _Sources(self.keys, mix)
        last_deadline = max(sources.deadlines(sources.most), default=0)
        self.n_slots = self._longest(last_deadline)
        horizon = (
            max(sources.deadlines([1] * len(sources.most)), default=0) + self.n_slots
        )
        if max(last_deadline, horizon) * mix.block_size >= 1 << 63:
            raise ValueError(
                "a weight is too small for its source's positions to fit 64 bits"
            )
        divisor = math.gcd(*sources.weights)
        weights = [weight // divisor for weight in sources.weights]
        self.pfair = Pfair(weights, sources.widths, max([self.n_slots, *sources.most]))
        if mix.when_dry == REFUSE:
            sources.refuse_if_short(self.n_slots)
        elif mix.when_dry == STOP:
            ends = sources.by_name.frame.withColumn(
                "place", F.col("size") + mix.block_size - 1
            )
            first_empty_slot = self._timed(ends).agg(F.min("slot")).first()[0]
            self.n_slots = (
                self.n_slots if first_empty_slot is None else first_empty_slot
            )

    def _longest(self, last_deadline: int) -> int:
        """Return the mix length in slots, or an upper bound on it for STOP."""
        mix, sources = self.mix, self.sources
        if mix.when_dry == STOP:
            deadlines = sources.deadlines(
                [source.blocks + 1 for source in sources.smallest]
            )
            return min(
                [*deadlines, *([] if mix.n_slots is None else [mix.n_slots])], default=0
            )
        if mix.n_slots is not None:
            return mix.n_slots
        if mix.when_dry != REFUSE:
            return last_deadline
        return (
            sources.total_weight
            if isinstance(mix.weights, BlockCounts)
            else sources.n_blocks
        )

    def _ranked(self) -> DataFrame:
        """Add `place`, each key's offset in its source, ranking each hash slice separately."""
        n_slices = _SLICES_PER_TASK * get_shuffle_partitions(self.spark)
        units = F.col("units")
        enriched = apply_lookups(
            self.keys, Lookup(self.sources.by_name, {"name": F.col("name")}, "left")
        )
        keys = enriched.withColumn("slice", hash_range(F.col("order"), n_slices))
        offset = (
            F.sum(units).over(Window.partitionBy(*_SLICE_COLUMNS[:2]).orderBy("slice"))
            - units
        )
        slice_sizes = keys.groupBy(*_SLICE_COLUMNS).agg(F.sum(units).alias("units"))
        slices = slice_sizes.select(
            F.struct(*_SLICE_COLUMNS).alias("own"), offset.alias("before")
        )
        sliced = keys.withColumn("own", F.struct(*_SLICE_COLUMNS)).join(
            slices.hint("merge"), "own"
        )
        slice_window = Window.partitionBy("own").orderBy(*_IDENTITY_COLUMNS)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        place = F.col("before") + F.sum(units).over(running_window) - units
        return sliced.withColumn("place", place).drop("own", "slice", "before")

    def _repeated(self, ranked: DataFrame) -> DataFrame:
        """Repeat each key at intervals of its source's size, covering all released blocks."""
        stream = F.get(self.pfair.streams, "stream")
        place = F.col("place")
        size = F.col("size")
        released_units = (
            self.pfair.n_released(F.lit(self.n_slots), stream) * self.mix.block_size
        )
        max_offset = F.greatest(released_units - 1, place)
        step = F.coalesce(size, F.lit(1))
        stride = step * _EPOCHS_PER_STEP
        chunks = ranked.withColumn(
            "place", F.explode(F.sequence(place, max_offset, stride))
        )
        epoch_offsets = F.sequence(place, F.least(place + stride - 1, max_offset), step)
        return chunks.withColumn("place", F.explode(epoch_offsets))

    def _timed(self, df: DataFrame) -> DataFrame:
        """Add the `block` containing each row's `place`, and that block's schedule columns."""
        pfair = self.pfair
        block_size = self.mix.block_size
        stream = F.get(pfair.streams, "stream")
        block = F.col("block")
        place = F.col("place")
        is_released = F.col("release") < self.n_slots
        turn = (block % stream["weight"]).cast("bigint") * stream["width"] + F.col(
            "member"
        )
        # Rows that cannot get a slot use non-matching join keys, spread out to avoid skew.
        join_key = F.struct(
            "stream", F.when(is_released, turn).otherwise(-1 - place).alias("turn")
        )
        blocks = (
            df.withColumn("block", F.when(stream.isNotNull(), div(place, block_size)))
            .withColumn("release", pfair.release(block, stream))
            .withColumns({"deadline": pfair.deadline(block, stream), "key": join_key})
        )
        slots = pfair.first_slots(self.spark, min(self.n_slots, pfair.period))
        offsets = slots.select(F.struct("stream", "turn").alias("key"), "offset")
        slot = div(block, stream["weight"]) * pfair.slots_per_period + F.col("offset")
        return (
            salted_join(blocks, offsets, "key", "left")
            .withColumn("slot", F.when(slot < self.n_slots, slot).cast("bigint"))
            .withColumn(
                "target_share", stream["weight"].cast("double") / float(pfair.period)
            )
            .withColumn("position", F.col("slot") * block_size + place % block_size)
            .withColumn("in_mix", F.col("slot").isNotNull())
        )

    def places(self) -> DataFrame:
        """Return every key with its schedule columns, plus a row per later `epoch` in the mix."""
        ranked = self._ranked()
        expanded = self._repeated(ranked) if self.mix.when_dry == REPEAT else ranked
        scheduled = self._timed(materialize_as_table(expanded).frame)
        with_epoch = scheduled.withColumn("epoch", div(F.col("place"), F.col("size")))
        return with_epoch.where("in_mix OR coalesce(epoch, 0) = 0")

    def mixed_rows(self) -> DataFrame:
        """Return the selected rows in mix order, using a single shuffle.

        Each task gets an equal range of slots, and therefore a hash range of each source. Rows are
        routed by these ranges, as in range partitioning. There is one range per source and task,
        regardless of corpus size. Positions are sent to the same tasks and matched to their rows
        on the identity columns.
        """
        n_tasks = get_shuffle_partitions(self.spark)
        order = F.col("order")
        task = div(
            F.col("slot").cast(WIDE_INTEGER) * n_tasks, max(self.n_slots, 1)
        ).cast("int")
        cell = F.xxhash64(
            "name", hash_range(order, math.ceil(n_tasks / _TASKS_PER_CELL))
        )
        routing_cols = {"task": task, "cell": cell, "is_new": F.col("epoch") == 0}
        selected = self.places().where("in_mix").withColumns(routing_cols)
        positions = materialize_as_table(
            selected.select(*routing_cols, *_IDENTITY_COLUMNS, "position")
        ).frame

        bounds = F.min(order).alias("low"), F.max(order).alias("high")
        ranges = materialize(
            positions.groupBy("cell", "task").agg(
                *bounds, F.count_if("is_new").alias("n_new")
            ),
            has_crowd=F.expr("bool_or(low = high AND n_new > 1)"),
        )
        range_list = F.collect_list(F.struct("task", "low", "high")).alias("ranges")
        routes = materialize(ranges.frame.groupBy("cell").agg(range_list))
        # Deduplicate if copies of a row fill whole ranges, or each would go to all those tasks.
        rows = (
            self.rows.dropDuplicates(_IDENTITY_COLUMNS)
            if ranges.metrics["has_crowd"]
            else self.rows
        )
        if routes.n_bytes <= DEFAULT_BROADCAST_BYTES:
            routed = rows.join(F.broadcast(routes.frame), cell == F.col("cell"))
        else:
            routed = apply_lookups(rows, Lookup(routes, {"cell": cell}))
        tasks = F.filter("ranges", lambda r: order.between(r.low, r.high))["task"]
        task_rows = routed.select(
            F.explode(tasks).alias("task"), *_IDENTITY_COLUMNS, ROW
        )

        unioned = task_rows.unionByName(
            positions.drop("cell", "is_new"), allowMissingColumns=True
        )
        window = Window.partitionBy("task", *_IDENTITY_COLUMNS).orderBy("position")
        filled = unioned.repartitionById(n_tasks, "task").withColumn(
            ROW, F.first(ROW).over(window)
        )
        return filled.dropna(subset="position").sortWithinPartitions("position")


def schedule_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Assign each document its position in the mix.

    Adds the source's `target_share`, the document's `block`, that block's `release`, `deadline` and
    `slot`, a `position` that orders the mix, `in_mix`, and a zero-based `epoch`. Documents beyond
    their source's quota have a null slot and position. With REPEAT, a repeated document has one row
    per epoch. If the source has no positive weight, all added columns except `in_mix` are null.

    Duplicate rows are scheduled separately. The text may be null and is only used to distinguish
    rows. Existing columns with the added names are overwritten. An empty input stays empty.
    """
    cols = (
        "target_share",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
        "epoch",
    )
    schedule = _Schedule(docs, mix)
    deduped = schedule.rows.select(ROW, *_IDENTITY_COLUMNS).dropDuplicates(
        _IDENTITY_COLUMNS
    )
    return unpack_rows(
        deduped.join(schedule.places().hint("merge"), _IDENTITY_COLUMNS), *cols
    )


def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the rows selected by `schedule_sources`, in mix order and with their original columns.

    Only selected rows are shuffled, and only once. A second shuffle is needed only with about a
    million (source, task) pairs, or with a large number of exact duplicate rows.
    """
    return unpack_rows(_Schedule(docs, mix).mixed_rows())


def mix_report(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Summarise the mix per `source`, in documents or in the units of the size column.

    `available` is the sum of `taken` and `lost`; `repeated` is counted separately. `quota` is the
    source's `target_share` of the total length. Sources missing from explicit weights are reported
    under null.
    """
    schedule = _Schedule(docs, mix)
    units = F.col("units")

    def sum_units_if(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), units).otherwise(0))

    share = F.coalesce(F.max("target_share"), F.lit(0.0))
    return (
        schedule.places()
        .groupBy(F.col("name").alias("source"))
        .agg(
            share.alias("target_share"),
            (share * schedule.n_slots * mix.block_size).alias("quota"),
            sum_units_if("coalesce(epoch, 0) = 0").alias("available"),
            sum_units_if("in_mix AND epoch = 0").alias("taken"),
            sum_units_if("NOT in_mix").alias("lost"),
            sum_units_if("epoch > 0").alias("repeated"),
        )
    )


def add_storage_position(docs: DataFrame) -> DataFrame:
    """Add a zero-based `position` in file order to a DataFrame read directly from files.

    Spark does not read files in name order, so use this to recover the order of a stored mix.
    Rows are not shuffled. A DataFrame that is not file-backed is numbered in partition order.
    """
    split = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.spark_partition_id()
    )
    rows = packed(docs, split=split, serial=F.monotonically_increasing_id())
    splits = rows.groupBy("split").agg(
        F.count("*").alias("count"), F.min("serial").alias("first")
    )
    split_start = F.sum("count").over(Window.orderBy("split")) - F.col("count")
    offsets = materialize(
        splits.select("split", (split_start - F.col("first")).alias("shift"))
    )
    joined = apply_lookups(rows, Lookup(offsets, {"split": F.col("split")}))
    return unpack_rows(
        joined.withColumn("position", F.col("serial") + F.col("shift")), "position"
    )
