"""Pfair scheduling of weighted sources, implemented with native Spark expressions.

A source with share w releases its block j (0-based) at slot floor(j / w), and the block must be
scheduled before slot ceil((j + 1) / w). Each slot goes to the released block with the earliest
deadline. No deadline is ever missed, so over the first t slots each source's block count differs
from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996).

The state at any slot can be derived from the preceding backlog, so segments of slots are computed
in parallel. Sources of equal weight share release times and deadlines and are always scheduled
round-robin. They are grouped into one stream, so the cost per slot does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import literal_array
from pairfold.llm.frames import div, let
from pairfold.runtime.session import get_shuffle_partitions

WIDE_INTEGER = "decimal(38, 0)"
WIDE_LIMIT = 10**38

_SEGMENT = 512


@dataclass(frozen=True)
class Pfair:
    """A schedule where stream i has `widths[i]` sources, each with `weights[i]` slots per period.

    Slot and block indices must not exceed `reach`. All arithmetic is exact.
    """

    weights: Sequence[int]
    widths: Sequence[int]
    reach: int

    def __post_init__(self):
        if self._largest_product >= WIDE_LIMIT:
            raise ValueError(
                "the weights have too many digits to be scheduled exactly; round them"
            )

    @cached_property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return max(
            sum(weight * width for weight, width in zip(self.weights, self.widths)), 1
        )

    @property
    def _largest_product(self) -> int:
        return (self.reach + 2) * self.period

    @property
    def _integer(self) -> str:
        return "bigint" if self._largest_product < 1 << 63 else WIDE_INTEGER

    @cached_property
    def slots_per_period(self) -> Column:
        return F.lit(str(self.period)).cast(self._integer)

    @cached_property
    def streams(self) -> Column:
        """An array with the `weight` and `width` of each stream."""
        records = (
            {"weight": n, "width": width} for n, width in zip(self.weights, self.widths)
        )
        return literal_array(records, f"struct<weight {self._integer}, width bigint>")

    def release(self, block: Column, stream: Column) -> Column:
        return div(block * self.slots_per_period, stream["weight"])

    def deadline(self, block: Column, stream: Column) -> Column:
        return div(
            (block + 1) * self.slots_per_period + stream["weight"] - 1, stream["weight"]
        )

    def n_released(self, slot: Column, stream: Column) -> Column:
        """Return the number of blocks each source in the stream releases before `slot`."""
        return div(
            slot * stream["weight"] + self.slots_per_period - 1, self.slots_per_period
        )

    def _latest_blocks(self, starts_df: DataFrame) -> DataFrame:
        """Return the last `block` that each `stream` releases before each segment's `start`.

        The backlog (the number of released but unscheduled blocks) does not depend on scheduling
        order. A block's `room` is the minimum backlog between its release and `start`.
        """
        start = F.col("start")

        def compute_backlog(slot: Column) -> Column:
            def add_released(acc: Column, stream: Column) -> Column:
                return acc + self.n_released(slot, stream) * stream["width"]

            return F.aggregate(self.streams, -slot, add_released)

        def build_blocks(backlogs: Column) -> Column:
            def build_latest_block(stream: Column, index: Column) -> Column:
                block = self.n_released(start, stream) - 1
                elapsed = start - self.release(F.greatest(block, F.lit(0)), stream)
                lookback = F.least(F.greatest(elapsed, F.lit(1)), F.lit(_SEGMENT)).cast(
                    "int"
                )
                return F.struct(
                    index.alias("stream"),
                    block.alias("block"),
                    self.deadline(block, stream).alias("deadline"),
                    F.array_min(F.slice(backlogs, 1, lookback)).alias("room"),
                    stream["width"].alias("width"),
                )

            return F.transform(self.streams, build_latest_block)

        slots_desc = F.sequence(
            start, F.greatest(start - _SEGMENT + 1, F.lit(0)), F.lit(-1)
        )
        latest_df = starts_df.select(
            "start",
            F.inline(let(F.transform(slots_desc, compute_backlog), build_blocks)),
        )
        block_window = Window.partitionBy("stream", "block").orderBy("start")
        return latest_df.withColumn("room", F.min("room").over(block_window))

    def _segments(self, spark: SparkSession, n_slots: int) -> DataFrame:
        """Return each segment's `start` and the per-stream count of blocks `placed` before it.

        Only a source's latest block can still be pending, and at most r blocks with `room` <= r
        can be pending. Earliest deadline first leaves the blocks with the latest deadlines pending,
        so backlog capacity (`seats`) is allocated to them first. The rest are already scheduled.
        """
        n_partitions = min(n_slots // _SEGMENT + 1, get_shuffle_partitions(spark))
        starts_df = spark.range(0, n_slots, _SEGMENT, n_partitions).toDF("start")

        def make_entry(
            stream: Column, min_backlog: Column, capacity: Column, placed: Column
        ) -> Column:
            fields = {
                "stream": stream,
                "room": min_backlog,
                "seats": capacity,
                "placed": placed,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def allocate_backlog(entries: Column, candidate: Column) -> Column:
            def apply_allocation(n: Column) -> Column:
                def update_entry(entry: Column) -> Column:
                    capacity = F.when(
                        entry.room >= candidate.room, entry.seats - n
                    ).otherwise(entry.seats)
                    placed = F.when(
                        entry.stream == candidate.stream, entry.placed - n
                    ).otherwise(entry.placed)
                    return make_entry(entry.stream, entry.room, capacity, placed)

                return F.transform(entries, update_entry)

            capacities = F.transform(
                entries, lambda entry: F.when(entry.room >= candidate.room, entry.seats)
            )
            return let(
                F.least(F.array_min(capacities), candidate.width), apply_allocation
            )

        min_backlog = F.col("room")
        released = (F.col("block") + 1) * F.col("width")
        priority = F.struct("deadline", "stream", "room", "width")
        by_start = (
            self._latest_blocks(starts_df)
            .repartition(n_partitions, "start")
            .groupBy("start")
        )
        initial_entries = F.sort_array(
            F.collect_list(
                make_entry(F.col("stream"), min_backlog, min_backlog, released)
            )
        )
        by_deadline_desc = F.sort_array(F.collect_list(priority), asc=False)
        final_entries = F.aggregate(by_deadline_desc, initial_entries, allocate_backlog)
        return by_start.agg(final_entries["placed"].alias("placed"))

    def first_slots(self, spark: SparkSession, n_slots: int) -> DataFrame:
        """Assign each slot `offset` to the `turn`-th block of a `stream`, earliest deadline first.

        A stream's turns cycle round-robin through its sources. Ties go to the lowest stream index.
        """
        start = F.col("start")

        def make_state(placed: Column, assignments: Column) -> Column:
            return F.struct(placed.alias("placed"), assignments.alias("order"))

        def fill_slot(state: Column, slot: Column) -> Column:
            def get_deadline_if_released(placed: Column, stream: Column) -> Column:
                block = div(placed, stream["width"])
                return F.when(
                    self.release(block, stream) <= slot, self.deadline(block, stream)
                )

            def assign_slot(stream: Column) -> Column:
                placed = F.transform(
                    state.placed, lambda n, i: n + (i == stream).cast("int")
                )
                turn = F.get(state.placed, stream)
                assignment = F.struct(
                    slot.alias("offset"), stream.alias("stream"), turn.alias("turn")
                )
                return make_state(placed, F.array_append(state.order, assignment))

            def argmin(deadlines: Column) -> Column:
                return (
                    F.array_position(deadlines, F.array_min(deadlines)).cast("int") - 1
                )

            return let(
                let(
                    F.zip_with(state.placed, self.streams, get_deadline_if_released),
                    argmin,
                ),
                assign_slot,
            )

        empty_assignments = literal_array(
            [], "struct<offset bigint, stream int, turn bigint>"
        )
        segment = F.sequence(start, F.least(start + _SEGMENT, F.lit(n_slots)) - 1)
        assignments = F.aggregate(
            segment, make_state(F.col("placed"), empty_assignments), fill_slot
        )["order"]
        return self._segments(spark, n_slots).select(F.inline(assignments))
