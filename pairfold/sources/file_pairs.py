"""Read feature and metadata CSV files together, pairing records by position without a shuffle."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import zip_longest

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pairfold.roles import FOLD

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUFFIXES = ".csv", ".csv.gz", ".csv.zst"

_BATCH_BYTES = 4 << 20


def _iter_records(uri: str) -> Iterator[bytes]:
    """Yield raw CSV records, which may span multiple lines.

    Embedded quotes are doubled, so a record ends at the first line where its quote count is even.
    """
    file_system, path = FileSystem.from_uri(uri)
    with io.BufferedReader(file_system.open_input_stream(path), _BATCH_BYTES) as reader:
        record_lines, n_quotes = [], 0
        for line in reader:
            record_lines.append(line)
            n_quotes += line.count(b'"')
            if n_quotes % 2 == 0:
                yield b"".join(record_lines).removesuffix(b"\n")
                record_lines.clear()
        yield b"".join(record_lines)


def _iter_data_records(uri: str, names: list[str]) -> Iterator[bytes]:
    records = filter(None, _iter_records(uri))
    header = next(records, b"").decode().replace("\r", " ")
    if next(csv.reader([header])) != [name.replace("\r", " ") for name in names]:
        raise ValueError(f"{uri} does not have the header that it was written with")
    return records


def read_paired_records(
    spark: SparkSession,
    file_pairs: Sequence[tuple[int, str, str]],
    headers: dict[str, list[str]],
) -> DataFrame:
    """For each (fold, URI, URI), return `fold` and both files' raw records, paired by position.

    The keys of `headers` name the two record columns. The shorter file is padded with nulls.
    """
    schema = pa.schema({FOLD: pa.int32(), **dict.fromkeys(headers, pa.string())})

    def build_batch(
        fold: int, records: list[tuple[bytes | None, bytes | None]]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [[fold] * len(records), *map(list, zip(*records))], schema=schema
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, *uris in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            buffer, n_bytes = [], 0
            for left, right in zip_longest(
                *map(_iter_data_records, uris, headers.values())
            ):
                buffer.append((left, right))
                n_bytes += len(left or b"") + len(right or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield build_batch(fold, buffer)
                    buffer, n_bytes = [], 0
            if buffer:
                yield build_batch(fold, buffer)

    pairs_table = pa.table(list(map(list, zip(*file_pairs))), schema=schema)
    tasks_table = pairs_table.append_column(
        "task", pa.array(range(len(file_pairs)), pa.int32())
    )
    partitioned_df = (
        spark.createDataFrame(tasks_table)
        .repartitionById(len(file_pairs), "task")
        .drop("task")
    )
    return partitioned_df.mapInArrow(read_partition, partitioned_df.schema)
