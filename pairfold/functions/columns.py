"""Helpers for column names, missing values and literals.

Column names come from user files and may contain spaces, dots or backticks, so they are always
quoted. Long lists are sent to Spark as a single string to avoid one call per element.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, treating special characters literally."""
    return F.expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def select_named(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select any number of columns by exact name in a single call."""
    return df.selectExpr(*map(quoted, names))


def require_columns(
    available: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ValueError, naming `input_name`, if any required column is missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"{input_name} lacks the column(s) {missing}")


def require_free_names(df: DataFrame, *names: str) -> None:
    """Raise ValueError if adding the named columns would overwrite existing ones."""
    conflicts = [name for name in df.columns if name.lower() in names]
    if conflicts:
        raise ValueError(
            f"the column name(s) {conflicts} are needed for the result; rename them"
        )


def is_float(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def nan_as_null_sql(field: StructField) -> str:
    """Build the SQL expression for `nan_as_null`."""
    name = quoted(field.name)
    return f"if(isnan({name}), null, {name})" if is_float(field.dataType) else name


def nan_as_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are unchanged."""
    return F.expr(nan_as_null_sql(df.schema[name])).alias(name)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.selectExpr(
        *(f"{nan_as_null_sql(f)} AS {quoted(f.name)}" for f in df.schema)
    )


def finite(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of any length from one JSON string, avoiding per-element calls."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
