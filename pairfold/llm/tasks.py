"""Helpers for running this package's batch functions on executors with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib import resources
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from pairfold.runtime.storage import StoragePath
from pairfold.runtime.workspace import create_scratch_dir

Record = dict[str, Any]
Batches = Iterator[pa.RecordBatch]

CHUNK_SIZE = 2 << 20
_ROW_OVERHEAD = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _iter_source_files(directory: Any, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors so they can cache vocabularies across tasks."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("pairfold"), "pairfold"):
            archive.writestr(name, source)
    scratch_dir = StoragePath(spark, create_scratch_dir(spark))
    scratch_dir.publish_bytes(f"{scratch_dir.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_dir / f"{scratch_dir.name}.zip").uri)


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and set a small Arrow batch size unless the user has configured one.

    Each batch has two off-heap copies in the JVM and a third in Python.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_SIZE * 7 // 8)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def array_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return `chunk_slices` for non-null strings or lists, or structs with such a first field."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return chunk_slices(sizes.to_numpy().astype(np.int64) + _ROW_OVERHEAD)


def apply_arrow_udf(
    function: Callable[..., Any], result_type: str, values: Column
) -> Column:
    """Apply `function` to a column in chunks. It maps an Arrow array to an array or list."""
    _configure_session(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(result: Any) -> pa.Array:
        is_arrow = isinstance(result, pa.Array)
        return result.cast(arrow_type) if is_arrow else pa.array(result, arrow_type)

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        results = [
            cast_result(function(batch[chunk])) for chunk in array_chunk_slices(batch)
        ]
        return pa.concat_arrays(results or [cast_result([])])

    return F.arrow_udf(apply_in_chunks, spark_type)(values)


def records(batches: Batches) -> Iterator[Record]:
    """Yield each row of the Arrow batches as a dict."""
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * CHUNK_SIZE // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()


def rebatch(batches: Batches, n_rows: int) -> Batches:
    """Regroup rows into batches of `n_rows`. The last batch may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= n_rows:
            rows = pa.concat_batches(buffered)
            remainder_start = len(rows) - len(rows) % n_rows
            yield from (
                rows.slice(start, n_rows) for start in range(0, remainder_start, n_rows)
            )
            buffered = [rows.slice(remainder_start)]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition through a function that yields Arrow batches matching `schema`."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_partitions(
    df: DataFrame, function: Callable[[Batches], Iterable[Record]], schema: str
) -> DataFrame:
    """Stream each partition through a function that yields records matching `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_output_batches(batches: Batches) -> Batches:
        buffered, size = [], 0
        for record in function(batches):
            buffered.append(record)
            size += _ROW_OVERHEAD * len(record)
            size += sum(
                len(value) for value in record.values() if hasattr(value, "__len__")
            )
            if size >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(buffered, arrow_schema)
                buffered, size = [], 0
        if buffered:
            yield pa.RecordBatch.from_pylist(buffered, arrow_schema)

    return map_batches(df, iter_output_batches, schema)
