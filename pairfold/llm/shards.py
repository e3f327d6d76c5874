"""Sharded binary datasets, written by parallel tasks and committed with a manifest.

A task writes each file under a temporary name and renames it on completion. Names and contents are
deterministic, so retried and speculative attempts are idempotent. The files are listed in the
Parquet table `_manifest`, and the commit marker `_committed.json` is written last. Readers rely on
the manifest and marker and never list the folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pairfold.llm.tasks import Batches, Record, map_partitions
from pairfold.runtime.storage import StoragePath

MAX_FILE_BYTES = 1 << 30

_MANIFEST = "_manifest"
_COMMIT = "_committed.json"
_BUFFER_BYTES = 1 << 20

Item = TypeVar("Item")


def split_into_files(
    items: Iterable[Item], get_size: Callable[[Item], int], max_bytes: int, suffix: str
) -> Iterator[tuple[str, Iterator[Item]]]:
    """Split a task's items into named files of at most `max_bytes` bytes.

    An oversized item gets its own file. File names sort by partition and then by write order.
    """
    file_index, file_bytes = 0, 0

    def assign_file_index(item: Item) -> int:
        nonlocal file_index, file_bytes
        if file_bytes and file_bytes + get_size(item) > max_bytes:
            file_index, file_bytes = file_index + 1, 0
        file_bytes += get_size(item)
        return file_index

    partition_id = TaskContext.get().partitionId()
    for index, file_items in groupby(items, assign_file_index):
        yield f"shard-{partition_id:07d}-{index:06d}{suffix}", file_items


def write_file_atomically(
    folder_uri: str, name: str, content: Iterable[bytes]
) -> Record:
    """Write a file atomically and return its manifest entry.

    A failed attempt deletes its temporary file. A killed attempt leaves it behind as a hidden file.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    digest, n_bytes = hashlib.sha256(), 0
    try:
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for chunk in content:
                stream.write(chunk)
                digest.update(chunk)
                n_bytes += len(chunk)
        file_system.move(temp_path, f"{folder}/{name}")
    except Exception:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    return {"file": name, "n_bytes": n_bytes, "sha256": digest.hexdigest()}


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


@dataclass(frozen=True)
class ShardedDataset:
    """A committed dataset with its URI, manifest (one row per file) and settings."""

    uri: str
    manifest: DataFrame
    n_files: int
    settings: Record

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ShardedDataset:
        folder = StoragePath(spark, str(path))
        if not (folder / _COMMIT).exists():
            raise FileNotFoundError(f"{path} holds no committed shards")
        commit = json.loads((folder / _COMMIT).read_text())
        manifest = spark.read.parquet((folder / _MANIFEST).path)
        return cls(folder.uri, manifest, commit["n_files"], commit["settings"])

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        write_partition: Callable[[str, Batches], Iterable[Record]],
        entry_fields: str,
        settings: Record,
    ) -> ShardedDataset:
        """Run `write_partition(folder_uri, batches)` on each partition and commit the manifest.

        Raises FileExistsError if the output folder is not empty.
        """
        spark = df.sparkSession
        folder = StoragePath(df.sparkSession, str(path))
        if folder.names():
            raise FileExistsError(f"{path} is not empty")
        uri = folder.uri
        schema = f"file string, n_bytes bigint, sha256 string, {entry_fields}"
        entries = map_partitions(
            df, lambda batches: write_partition(uri, batches), schema
        )
        entries.hint("rebalance").write.parquet((folder / _MANIFEST).path)
        n_files = spark.read.schema(schema).parquet((folder / _MANIFEST).path).count()
        folder.publish_text(
            _COMMIT, json.dumps({"n_files": n_files, "settings": settings})
        )
        return cls.open(spark, path)
