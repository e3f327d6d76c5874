"""Basic file operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_own_folders: set[str] = set()


@dataclass(frozen=True)
class StoragePath:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        file_system, pattern = self._hadoop()
        return bool(file_system.globStatus(pattern))

    def is_file(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_bytes(self) -> bytes:
        file_system, path = self._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create the file `name` in this directory."""
        file_system, temp_path = (self / f".draft-{uuid.uuid4().hex}")._hadoop()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        _, target_path = (self / name)._hadoop()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{(self / name).path} was written by another job")

    def replace_suffix(self, old: str, new: str) -> None:
        """Rename this directory's direct children, replacing the suffix `old` with `new`."""
        file_system, directory = self._hadoop()
        child_path = partial(self.spark._jvm.org.apache.hadoop.fs.Path, directory)
        for stem in (
            name.removesuffix(old) for name in self.names() if name.endswith(old)
        ):
            if not file_system.rename(child_path(stem + old), child_path(stem + new)):
                raise OSError(f"{(self / stem).path}{old} could not be renamed")

    def new_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory."""
        subdir = self / f"{prefix}{uuid.uuid4().hex[:12]}"
        file_system, path = subdir._hadoop()
        file_system.mkdirs(path)
        _own_folders.add(subdir.path)
        return subdir

    def remove_if_own(self, at_exit: bool = False) -> bool:
        """Delete this directory if `new_folder` created it in this process.

        Returns whether it was deleted or, with `at_exit`, scheduled for deletion.
        """
        if self.path not in _own_folders:
            return False
        file_system, path = self._hadoop()
        return (
            file_system.deleteOnExit(path)
            if at_exit
            else file_system.delete(path, True)
        )


def is_pyarrow_accessible(location: StoragePath) -> bool:
    """Return whether PyArrow supports this file system, so that tasks can open its files."""
    try:
        FileSystem.from_uri(location.uri)
    except (pa.ArrowException, OSError):
        return False
    return True
