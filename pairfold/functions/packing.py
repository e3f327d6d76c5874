"""Pack thousands of feature columns into a few array columns.

Query planning slows down and Spark disables whole-stage code generation once a row has over a
hundred fields. Packing features into one array per data type keeps downstream plans the same size
for 40 columns or 20,000, and avoids lossy casts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    NumericType,
    StructField,
)

from pairfold.functions.columns import literal_array, nan_as_null_sql

COLUMN_NAME = "column_name"


class Packing:
    """Maps each feature column to its position in the arrays `block_0`, `block_1`, ..."""

    def __init__(self, fields: Sequence[StructField]):
        by_type: dict[DataType, list[StructField]] = {}
        for field in fields:
            by_type.setdefault(field.dataType, []).append(field)
        self.names = [field.name for field in fields]
        self.types = {field.name: field.dataType for field in fields}
        self._members = list(by_type.values()) or [[]]
        self._block_types = list(by_type) or [DoubleType()]
        self.blocks = [f"block_{i}" for i in range(len(self._members))]
        self._slots = {
            field.name: {"block": block, "index": index}
            for block, block_fields in enumerate(self._members)
            for index, field in enumerate(block_fields)
        }

    def pack(self) -> list[Column]:
        """Pack the feature columns into blocks, replacing NaN with null."""
        if not self.names:
            return [F.array().cast("array<double>").alias(self.blocks[0])]
        return [
            F.expr(f"array({', '.join(map(nan_as_null_sql, block_fields))})").alias(
                block
            )
            for block, block_fields in zip(self.blocks, self._members)
        ]

    def from_arrays(self, arrays: Mapping[DataType, Column]) -> list[Column]:
        """Build blocks from one feature array per type. Each must be in table order with no NaN."""
        return [
            arrays[dtype].alias(block)
            for block, dtype in zip(self.blocks, self._block_types)
        ]

    def _gather(
        self, names: Sequence[str], read: Callable[[int, Column], Column]
    ) -> Column:
        """Build an array of `read(block number, index in the block)` for each named feature."""

        def read_slot(slot: Column) -> Column:
            value = read(0, slot["index"])
            for block in range(1, len(self.blocks)):
                value = F.when(
                    slot["block"] == block, read(block, slot["index"])
                ).otherwise(value)
            return value

        slots = literal_array(
            (self._slots[name] for name in names), "struct<block:int,index:int>"
        )
        return F.transform(slots, read_slot)

    def values(
        self, names: Sequence[str], convert: Callable[[Column, DataType], Column]
    ) -> Column:
        """Return the named features as one array, each converted to a common type."""
        return self._gather(
            names,
            lambda block, i: convert(
                F.get(self.blocks[block], i), self._block_types[block]
            ),
        )

    def numbers(self, names: Sequence[str] | None = None) -> Column:
        """Read the named features (default: all) from materialized blocks as a double array."""
        return self.values(self.names if names is None else names, as_number)

    def numbers_of_columns(self) -> Column:
        """Build the same array as `numbers` directly from the unpacked columns.

        Packing first would let Spark inline the packing expression and re-evaluate it per element.
        """
        fields = (StructField(name, self.types[name]) for name in self.names)
        values = (
            nan_as_null_sql(f) if is_numeric(f.dataType) else "null" for f in fields
        )
        return F.expr(f"array({', '.join(f'double({v})' for v in values)})").cast(
            "array<double>"
        )

    def departures(self, other: Column) -> Column:
        """Flag each feature that is null or differs from `other`, a struct of blocks."""

        def is_null_or_different(block: int, index: Column) -> Column:
            name = self.blocks[block]
            value = F.get(name, index)
            return value.isNull() | ~value.eqNullSafe(F.get(other[name], index))

        return self._gather(self.names, is_null_or_different)

    def unpack_sql(self, struct_col: str, name: str) -> str:
        """Build SQL to extract a feature, in its original type, from the blocks in `struct_col`."""
        slot = self._slots[name]
        return f"{struct_col}.{self.blocks[slot['block']]}[{slot['index']}]"

    def aggregate(
        self,
        packed: DataFrame,
        by: Sequence[str],
        statistics: Callable[[Column, DataType], Mapping[str, Column]],
    ) -> DataFrame:
        """Return one row per group and feature, with `by`, `column_name` and the named statistics.

        `statistics` builds the aggregates for a value of a given type; their result types must not
        depend on that type. All blocks are aggregated together, in one pass and one small shuffle.
        """
        longest = max(
            range(len(self.blocks)), key=lambda block: len(self._members[block])
        )
        index = F.col("index")
        # Drop the arrays before the aggregation, which may sort its input and would copy them.
        exploded = packed.select(
            "*", F.posexplode(self.blocks[longest]).alias("index", "_")
        ).select(
            *by,
            index,
            *(F.get(block, index).alias(f"{block}_value") for block in self.blocks),
        )
        per_block = []
        for block, block_fields, data_type in zip(
            self.blocks, self._members, self._block_types
        ):
            name = F.get(
                literal_array((field.name for field in block_fields), "string"), index
            )
            agg_exprs = statistics(F.col(f"{block}_value"), data_type)
            fields = [aggregate.alias(label) for label, aggregate in agg_exprs.items()]
            per_block.append(F.struct(name.alias(COLUMN_NAME), *fields))
        return (
            exploded.groupBy(*by, "index")
            .agg(F.array(*per_block).alias("per_block"))
            .select(*by, F.inline("per_block"))
            .where(F.col(COLUMN_NAME).isNotNull())
        )


def is_numeric(data_type: DataType) -> bool:
    """Return whether the type can be used in a numeric feature vector, including booleans."""
    return isinstance(data_type, (NumericType, BooleanType))


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast a numeric or boolean value to double; return null for strings, dates and other types."""
    return (value if is_numeric(data_type) else F.lit(None)).cast("double")
