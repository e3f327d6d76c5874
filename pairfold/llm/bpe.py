"""Byte-level BPE over overlapping chunks, so that long texts are pre-tokenised in parallel.

A chunk starts at an arbitrary character, so its first pre-tokens may be wrong. However, the split
pattern has no lookbehind: once two scans share a boundary, they agree from there on. Adjacent
chunks therefore overlap and are stitched at their first common boundary. If there is none, such as
inside a very long word, the scan continues through the next chunk.

A scan returns one bit per character. Only these bitmaps are joined back to the text, so token ids
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.llm.bpe_model import load_bpe_model
from pairfold.llm.frames import ROW, packed, unpack_rows, valid_text
from pairfold.llm.tasks import apply_arrow_udf
from pairfold.llm.vocabularies import SPLIT_PATTERN, read_vocabulary
from pairfold.runtime.session import get_shuffle_partitions

# Number of trailing pre-tokens that truncation can change, e.g. when "they're" is cut to "they'r".
_UNSTABLE_PIECES = 2
_RUNS_PER_MERGE = 768


@dataclass(frozen=True)
class Chunking:
    """Chunking settings. Chunk k covers `size + overlap` characters starting at `k * size`.

    The pattern must match every character, must not look behind, and may look ahead by less than
    two pre-tokens.
    """

    size: int = 16_384
    overlap: int = 256
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                "the overlap must be at least 0 and less than the chunk size"
            )

    def split(self, text: str) -> list[str]:
        return regex.findall(self.pattern, text, concurrent=False)

    def cut(self, text: str) -> list[str]:
        starts = range(0, max(len(text) - self.overlap, 1), self.size)
        return [text[start : start + self.size + self.overlap] for start in starts]

    def boundaries(self, chunk: str) -> list[int]:
        """Return the start offset of each pre-token, followed by the end offset of the last."""
        return [0, *accumulate(map(len, self.split(chunk)))]

    def stitch(self, chunks: Iterable[tuple[str, list[int]]]) -> Iterator[list[str]]:
        """Yield the full text's pre-tokens in runs, given its chunks and their `boundaries`."""
        # `text` spans from a confirmed boundary to the end of the latest chunk. `bounds` holds the
        # boundaries found in it so far.
        chunks = iter(chunks)
        text, bounds = next(chunks)
        for chunk, chunk_bounds in chunks:
            offset = len(text) - self.overlap
            stable = bounds[: max(len(bounds) - _UNSTABLE_PIECES, 1)]
            shared = {pos - offset for pos in stable if pos >= offset}.intersection(
                chunk_bounds
            )
            if shared:
                sync_pos = min(shared)
                yield _pieces(text, stable[: stable.index(sync_pos + offset) + 1])
                text, bounds = chunk[sync_pos:], [
                    pos - sync_pos
                    for pos in chunk_bounds[chunk_bounds.index(sync_pos) :]
                ]
                continue
            yield _pieces(text, stable)
            bounds = [pos - stable[-1] for pos in bounds[len(stable) - 1 :]]
            text = text[stable[-1] :] + chunk[self.overlap :]
            # Rescan only once the pending text has doubled, to keep total scan time linear.
            if len(text) >= 2 * bounds[-1]:
                bounds = self.boundaries(text)
        yield _pieces(text, bounds) if bounds[-1] == len(text) else self.split(text)


def _pieces(text: str, bounds: list[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(bounds)]


def _split_into_chunks(chunking: Chunking, texts: pa.Array) -> list[list[str]]:
    return list(map(chunking.cut, texts.to_pylist()))


def _scan_boundaries(chunking: Chunking, chunks: pa.Array) -> Iterator[bytes]:
    """Yield one bitmap per chunk, with a bit set at each pre-token boundary."""
    for chunk in chunks.to_pylist():
        yield np.packbits(np.bincount(chunking.boundaries(chunk)) > 0).tobytes()


def _set_bit_positions(scan: bytes) -> list[int]:
    return np.flatnonzero(np.unpackbits(np.frombuffer(scan, np.uint8))).tolist()


@dataclass(frozen=True)
class _Codec:
    """Encodes each `text` to `ids` using its `scans`, and fills `decoded` if `decodes` is set."""

    ranks: bytes
    chunking: Chunking
    decodes: bool

    def _runs(self, text: str, scans: list[bytes] | None) -> Iterable[list[str]]:
        if scans is None:
            return [self.chunking.split(text)]
        chunks = zip(
            self.chunking.cut(text), map(_set_bit_positions, scans), strict=True
        )
        return self.chunking.stitch(chunks)

    def _ids(self, batch: pa.StructArray) -> pa.LargeListArray:
        """Encode runs in batches to avoid holding all of a long text's pre-tokens in memory."""
        texts = batch.field("text").to_pylist()
        scans = batch.field("scans").to_pylist()
        runs = (
            (i, run)
            for i, text_runs in enumerate(map(self._runs, texts, scans))
            for run in text_runs
        )
        text_indices, encoded = [], []
        while run_batch := list(islice(runs, _RUNS_PER_MERGE)):
            text_indices += (text_idx for text_idx, _ in run_batch)
            encoded.append(
                load_bpe_model(self.ranks).encode(run for _, run in run_batch)
            )
        ids_by_run = pa.concat_arrays(encoded)
        run_offsets = np.searchsorted(text_indices, range(len(texts) + 1))
        return pa.LargeListArray.from_arrays(
            ids_by_run.offsets.take(run_offsets), ids_by_run.values
        )

    def __call__(self, batch: pa.StructArray) -> pa.StructArray:
        ids = self._ids(batch)
        decoded = (
            load_bpe_model(self.ranks).decode(ids)
            if self.decodes
            else pa.nulls(len(ids))
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


def _with_scans(df: DataFrame, text: Column, chunking: Chunking) -> DataFrame:
    """Add a `scans` column with one boundary bitmap per chunk, scanning chunks in parallel."""
    # Salt the key with a hash of the row so that duplicate texts do not skew a single task.
    key = F.concat_ws(" ", F.sha2(text, 256), F.xxhash64(F.to_json(ROW)))
    keyed_df = df.withColumn("key", key)
    chunks = apply_arrow_udf(
        partial(_split_into_chunks, chunking), "array<string>", text
    )
    scans_df = (
        keyed_df.select("key", F.posexplode(chunks).alias("number", "chunk"))
        .repartition(get_shuffle_partitions(df.sparkSession), "key", "number")
        .withColumn(
            "scan",
            apply_arrow_udf(
                partial(_scan_boundaries, chunking), "binary", F.col("chunk")
            ),
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "scan")))["scan"].alias(
                "scans"
            )
        )
    )
    return keyed_df.join(scans_df.hint("merge"), "key").drop("key")


def _encode(docs: DataFrame, codec: _Codec, text_col: str) -> DataFrame:
    packed_df = packed(docs)
    text = valid_text(F.col(ROW)[text_col])
    chunking = codec.chunking
    is_long = F.octet_length(text) > chunking.size + chunking.overlap
    long_df = _with_scans(packed_df.where(is_long), text, chunking)
    scanned_df = long_df.unionByName(
        packed_df.where(~is_long), allowMissingColumns=True
    )
    udf_input = F.struct(text.alias("text"), "scans")
    results = apply_arrow_udf(
        codec, "struct<ids array<int>, decoded binary>", udf_input
    )
    return scanned_df.select(ROW, results.alias("results")).select(ROW, "results.*")


def encode(
    docs: DataFrame, rank_file: str, chunking: Chunking = Chunking(), text: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token ids of each full text, without special tokens.

    The ids match a single scan of the text regardless of chunking. Texts whose byte length fits in
    one chunk are encoded without a shuffle; only longer texts are shuffled. Null or empty texts
    produce an empty array. Rows need no unique key and may be duplicated.
    """
    codec = _Codec(read_vocabulary(rank_file), chunking, decodes=False)
    return unpack_rows(_encode(docs, codec, text), "ids")


def round_trip(
    docs: DataFrame, rank_file: str, chunking: Chunking = Chunking(), text: str = "text"
) -> DataFrame:
    """Add `ids` as in `encode`, plus their `decoded` bytes, computed in the same Python worker."""
    codec = _Codec(read_vocabulary(rank_file), chunking, decodes=True)
    return unpack_rows(_encode(docs, codec, text), "ids", "decoded")


def _decode(ranks: bytes, ids: pa.ListArray) -> pa.Array:
    return load_bpe_model(ranks).decode(ids)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """Decode token ids to concatenated bytes, or null if `ids` is null or contains an unknown id.

    A token may hold a partial character, so only cast to string if the ids encode a complete text.
    """
    non_null_ids = F.coalesce(ids.cast("array<int>"), F.array().cast("array<int>"))
    decoded = apply_arrow_udf(
        partial(_decode, read_vocabulary(rank_file)), "binary", non_null_ids
    )
    return F.when(ids.isNotNull(), decoded)
