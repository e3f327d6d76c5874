"""Helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairfold.llm.tasks import lengths_to_offsets


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of `texts`, which must have no nulls."""
    binary = texts.cast(pa.large_binary())
    single_list = pa.LargeListArray.from_arrays([0, len(binary)], binary)
    content = pc.binary_join(single_list, pa.scalar(b"", pa.large_binary()))[0].as_py()
    return content, lengths_to_offsets(pc.binary_length(binary).to_numpy())


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `concat_utf8`, but return code points and code point offsets."""
    points = np.frombuffer(concat_utf8(texts)[0].decode().encode("utf-32-le"), "<i4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def split_bytes(
    content: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Split `content` into zero-copy slices between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(counts)[:-1])[range_ids],
    )


def differs_from_previous(*arrays: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and wherever any array changes value."""
    is_run_start = np.ones(len(arrays[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in arrays]
    )
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))
