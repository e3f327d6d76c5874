"""In-memory row size estimates: fixed overhead plus variable-length string and array payloads."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    NumericType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pairfold.functions.columns import quoted

# Conservative estimates of the per-row and per-field overhead in a join's hash table.
ROW_BYTES = 32
FIELD_BYTES = 16

_NARROW_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
}
_FIXED_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def _payload_sql(value: str, data_type: DataType) -> str:
    """Build SQL estimating a value's size in bytes, excluding its fixed-width slot in the row."""
    if isinstance(data_type, _FIXED_TYPES):
        return "0"
    if isinstance(data_type, StructType):
        field_sizes = [
            _field_sql(f"{value}.{quoted(f.name)}", f.dataType) for f in data_type
        ]
        return " + ".join(field_sizes) or "0"
    string_size = f"coalesce(octet_length(cast({value} AS string)), 0)"
    if not isinstance(data_type, ArrayType):
        return string_size
    element_type = data_type.elementType
    length = f"coalesce(array_size({value}), 0)"
    if isinstance(element_type, _FIXED_TYPES) and not isinstance(
        element_type, DecimalType
    ):
        return f"{length} * {_NARROW_WIDTHS.get(type(element_type), 8) + 1}L"
    return f"{length} * {2 * FIELD_BYTES}L + {string_size}"


def _field_sql(value: str, data_type: DataType) -> str:
    return f"{FIELD_BYTES}L + {_payload_sql(value, data_type)}"


def payloads_sql(schema: StructType) -> dict[str, str]:
    """Map each variable-length column to a SQL expression estimating its payload size in bytes."""
    payloads = {f.name: _payload_sql(quoted(f.name), f.dataType) for f in schema}
    return {name: sql for name, sql in payloads.items() if sql != "0"}
