"""Read and write files in the Zstandard seekable format, with one frame per document.

    frame of document 0 | frame of document 1 | ... | skippable frame: ids | seek table

The seek table lists each frame's compressed size, decompressed size and checksum (the low 32 bits
of XXH64). The skippable frame before it holds a checksum followed by every document's id. Any
Zstandard tool can decompress the file to the concatenated document contents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from pairfold.llm.tasks import lengths_to_offsets, chunk_slices

_IDS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM = struct.Struct("<I")
_ID = struct.Struct("<?q")
_ID_TYPE = np.dtype([("named", "?"), ("id", "<i8")])


class Frame(NamedTuple):
    doc_id: int | None
    compressed: bytes
    n_bytes: int
    checksum: int

    @classmethod
    def of(
        cls, doc_id: int | None, content: bytes, compressor: zstandard.ZstdCompressor
    ) -> Frame:
        return cls(
            doc_id, compressor.compress(content), len(content), _checksum(content)
        )

    @property
    def stored_bytes(self) -> int:
        return len(self.compressed) + _ENTRY.size + _ID.size


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def serialize_frames(frames: Iterable[Frame]) -> Iterator[bytes]:
    """Yield the bytes of a seekable file. Frames must be sorted by id, with nulls last."""
    entries, ids = bytearray(), bytearray()
    for frame in frames:
        yield frame.compressed
        entries += _ENTRY.pack(len(frame.compressed), frame.n_bytes, frame.checksum)
        ids += _ID.pack(frame.doc_id is not None, frame.doc_id or 0)
    id_frame = _build_skippable_frame(_IDS_MAGIC, _CHECKSUM.pack(_checksum(ids)) + ids)
    entries += _ENTRY.pack(len(id_frame), 0, _checksum(b""))
    footer = _FOOTER.pack(len(entries) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC)
    yield id_frame
    yield _build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)


class SeekableFile:
    """Random-access reader that loads only the trailer up front. Corruption raises ValueError."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        self._require(table_end > 0, "its footer")
        n_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        table_start = table_end - n_frames * _ENTRY.size
        is_supported = (flags, magic) == (_HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._require(is_supported and 0 < table_start < table_end, "its footer")
        table = np.frombuffer(self._read(table_start, table_end), "<u4").reshape(-1, 3)
        self._frame_offsets = lengths_to_offsets(table[:, 0])
        self._checksums = table[:, 2]
        self.content_offsets = lengths_to_offsets(table[:-1, 1])
        ids_start, ids_end = self._frame_offsets[-2:]
        self._require(ids_end + _SKIPPABLE_HEADER.size == table_start, "its seek table")
        id_frame = self._read(ids_start + _SKIPPABLE_HEADER.size, ids_end)
        ids = id_frame[_CHECKSUM.size :]
        self._require(
            id_frame.startswith(_CHECKSUM.pack(_checksum(ids))), "its list of ids"
        )
        entries = np.frombuffer(ids, _ID_TYPE)
        self._ids = entries["id"][entries["named"]]
        self.all_frames = range(len(entries))

    def _require(self, condition: bool, section: str) -> None:
        if not condition:
            raise ValueError(f"{self._name} is damaged in {section}")

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(int(end - start), int(start))

    def doc_id(self, frame: int) -> int | None:
        return int(self._ids[frame]) if frame < len(self._ids) else None

    def frames_of(self, doc_id: int) -> range:
        return range(
            self._ids.searchsorted(doc_id), self._ids.searchsorted(doc_id, "right")
        )

    def contents(self, frames: range) -> Iterator[bytes]:
        """Read, decompress and verify only the given consecutive frames."""
        offsets = self._frame_offsets
        for chunk_slice in chunk_slices(
            np.diff(offsets[frames.start : frames.stop + 1])
        ):
            chunk = frames[chunk_slice]
            reader = pa.BufferReader(
                self._read(offsets[chunk.start], offsets[chunk.stop])
            )
            for frame in chunk:
                yield self._unpack(
                    frame, reader.read(int(offsets[frame + 1] - offsets[frame]))
                )

    def _unpack(self, frame: int, compressed: bytes) -> bytes:
        n_bytes = self.content_offsets[frame + 1] - self.content_offsets[frame]
        try:
            self._require(
                zstandard.frame_content_size(compressed) == n_bytes, f"frame {frame}"
            )
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise ValueError(f"{self._name} is damaged in frame {frame}") from error
        self._require(_checksum(content) == self._checksums[frame], f"frame {frame}")
        return content
