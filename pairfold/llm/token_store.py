"""Store token ids in compressed binary files with random access by document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column, literal_array
from pairfold.llm.frames import document_key, text_of
from pairfold.llm.ranges import Ranges, count_at_most
from pairfold.llm.seekable import Frame, SeekableFile, serialize_frames
from pairfold.llm.shards import (
    MAX_FILE_BYTES,
    ShardedDataset,
    open_file,
    split_into_files,
    write_file_atomically,
)
from pairfold.llm.tasks import (
    Batches,
    Record,
    map_partitions,
    array_chunk_slices,
    records,
)
from pairfold.llm.text_encoder import get_text_encoder
from pairfold.llm.vocabularies import read_vocabulary

_COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class _TokenWriter:
    tokenizer: bytes
    end_id: int
    id_type: str
    max_file_bytes: int

    def __call__(self, folder_uri: str, batches: Batches) -> Iterator[Record]:
        frames = self._frames(batches)
        get_size = attrgetter("stored_bytes")
        for name, file_frames in split_into_files(
            frames, get_size, self.max_file_bytes, ".ids.zst"
        ):
            summary = {"n_documents": 0, "n_tokens": 0}
            yield write_file_atomically(
                folder_uri, name, serialize_frames(self._tally(file_frames, summary))
            ) | summary

    def _frames(self, batches: Batches) -> Iterator[Frame]:
        compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        end_token_bytes = np.array([self.end_id], self.id_type).tobytes()
        for batch in batches:
            for chunk in array_chunk_slices(batch["text"]):
                encoded = get_text_encoder(self.tokenizer).encode(batch["text"][chunk])
                ids = encoded.values.to_numpy().astype(self.id_type)
                bounds = pairwise(encoded.offsets.to_pylist())
                for doc_id, (start, stop) in zip(
                    batch["doc_id"][chunk].to_pylist(), bounds
                ):
                    yield Frame.of(
                        doc_id, ids[start:stop].tobytes() + end_token_bytes, compressor
                    )

    def _tally(self, frames: Iterable[Frame], summary: Record) -> Iterator[Frame]:
        bytes_per_id = np.dtype(self.id_type).itemsize
        for frame in frames:
            summary["n_documents"] += 1
            summary["n_tokens"] += frame.n_bytes // bytes_per_id
            if frame.doc_id is not None:
                summary.setdefault("first_id", frame.doc_id)
                summary["last_id"] = frame.doc_id
            yield frame


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    n_ranges: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids ordered by integer `doc_id`.

    Each document is a separate Zstandard frame, using 16-bit ids if the vocabulary allows and
    32-bit ids otherwise. `n_ranges` is the number of write tasks and defaults to the shuffle
    partition count. Returns the manifest, with one row per file.

    A null or empty text is stored as just `end_id`. Rows with duplicate ids are all written, in a
    deterministic order, and null ids sort last. Empty input produces a store with no data files.
    Other columns are ignored.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id must be a token id, not {end_id}")
    tokenizer = read_vocabulary(tokenizer_file)
    id_type = (
        "<u2"
        if max(get_text_encoder(tokenizer).largest_id, end_id) < 1 << 16
        else "<u4"
    )
    rows = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"), text_of(text).alias("text")
    )
    sort_key = document_key(F.col("doc_id"), F.xxhash64("text"))
    ordered = Ranges.of(rows, sort_key, n_ranges).sort(rows, sort_key)
    return ShardedDataset.write(
        ordered,
        path,
        _TokenWriter(tokenizer, end_id, id_type, max_file_bytes),
        "n_documents bigint, n_tokens bigint, first_id bigint, last_id bigint",
        {"id_type": id_type, "end_id": end_id, "tokenizer": tokenizer_file},
    ).manifest


def _read(
    folder_uri: str, id_type: str, as_bytes: bool, batches: Batches
) -> Iterator[Record]:
    for (name, file_start), requests in groupby(
        records(batches), itemgetter("file", "start")
    ):
        with open_file(folder_uri, name) as source:
            file = SeekableFile(source, name)
            for request in requests:
                frames = (
                    file.frames_of(request["id"])
                    if "id" in request
                    else file.all_frames
                )
                for frame, content in zip(frames, file.contents(frames)):
                    ids = np.frombuffer(content, id_type)
                    yield {
                        "doc_id": file.doc_id(frame),
                        "start": file_start
                        + int(file.content_offsets[frame]) // ids.itemsize,
                        "n_tokens": len(ids),
                        "ids": (
                            ids.astype("<u4").tobytes()
                            if as_bytes
                            else ids.astype(np.int32)
                        ),
                    }


def _match_ids_to_files(files: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Join each requested `id` to the files whose id range contains it."""
    id_ranges = (
        files.select("number", "first_id", "last_id")
        .dropna()
        .orderBy("number")
        .collect()
    )
    first_ids = literal_array([id_range.first_id for id_range in id_ranges], "bigint")
    # Bitwise NOT reverses the sort order and, unlike arithmetic negation, cannot overflow.
    negated_last_ids = literal_array(
        [~id_range.last_id for id_range in reversed(id_ranges)], "bigint"
    )
    first_file = len(id_ranges) - count_at_most(
        negated_last_ids, len(id_ranges), F.bitwise_not("id")
    )
    last_file = count_at_most(first_ids, len(id_ranges), F.col("id")) - 1
    distinct_ids = (
        doc_ids.select(column(doc_ids.columns[0]).cast("bigint").alias("id"))
        .dropna()
        .distinct()
    )
    file_numbers = F.explode(
        F.when(first_file <= last_file, F.sequence(first_file, last_file))
    )
    return distinct_ids.withColumn("number", file_numbers).join(files, "number")


def read_tokens(
    spark: SparkSession,
    path: str,
    doc_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read stored documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    If `doc_ids` is given, only the frames of the documents listed in its first column are fetched
    and decompressed; null or unknown ids produce no rows. `ids` is an array, or packed
    little-endian unsigned 32-bit integers if `as_bytes` is set. Every frame's checksum is
    verified, and corruption fails the job.
    """
    shards = ShardedDataset.open(spark, path)
    file_window = Window.orderBy("file")
    files = shards.manifest.select(
        "file",
        "first_id",
        "last_id",
        (F.row_number().over(file_window) - 1).alias("number"),
        (F.sum("n_tokens").over(file_window) - F.col("n_tokens")).alias("start"),
    )
    requests = files if doc_ids is None else _match_ids_to_files(files, doc_ids)
    requests_by_file = requests.repartitionById(max(shards.n_files, 1), "number")
    ids_type = "binary" if as_bytes else "array<int>"
    return map_partitions(
        requests_by_file,
        partial(_read, shards.uri, shards.settings["id_type"], as_bytes),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )
