"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import column

ROW = "row"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_text(value: Column) -> Column:
    """Cast a value to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(value.cast("string")), F.lit(""))


def text_of(name: str) -> Column:
    """Apply `valid_text` to the named column."""
    return valid_text(column(name))


def document_key(doc_id: Column, content: Column) -> Column:
    """Build a sort key that orders by `id`, nulls last, and breaks ties by content."""
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), content.alias("content")
    )


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in the ROW struct and add `temp_cols`, avoiding name collisions."""
    return df.select(
        F.struct("*").alias(ROW), *(v.alias(name) for name, v in temp_cols.items())
    )


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo `packed` and append `extra_cols`, replacing original columns of the same name."""
    cols = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in extra_cols
    ]
    return df.select(*(F.col(ROW)[name].alias(name) for name in cols), *extra_cols)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
