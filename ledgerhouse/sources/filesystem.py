"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self.path.rpartition("/")[0])

    def unique_child(self, prefix: str) -> Location:
        """Return a unique child path, named with ``prefix`` and a random UUID."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._filesystem.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._filesystem.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._filesystem.getFileStatus(self._handle).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith("."))

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._filesystem.getFileStatus(self._handle).getModificationTime() / 1000

    def touch(self) -> None:
        """Set the modification time to now."""
        self._filesystem.setTimes(self._handle, int(time.time() * 1000), -1)

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        with closing(self._filesystem.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self) -> str:
        """Read the first line of a UTF-8 file, inferring any compression codec from its extension."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._configuration)
        codec = codec_factory.getCodec(self._handle)
        with closing(self._filesystem.open(self._handle)) as stream:
            decompressed_stream = codec.createInputStream(stream) if codec else stream
            reader = self._java("java.io.InputStreamReader")(
                decompressed_stream, "UTF-8"
            )
            line = self._java("java.io.BufferedReader")(reader).readLine()
        return (line or "").removeprefix("\N{BYTE ORDER MARK}")

    def create(self, text: str = "") -> None:
        """Atomically create a new file. Raises ``FileExistsError`` if the path already exists."""
        temp_file = self.parent.unique_child(".draft")
        with closing(self._filesystem.create(temp_file._handle, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._filesystem.rename(
            temp_file._handle, self._handle
        ):
            raise FileExistsError(self.path)

    def claim(self) -> bool:
        """Create this folder if absent and return whether this call created it. Exactly one concurrent caller succeeds.

        A local rename overwrites an existing file but never a non-empty folder, so this renames a temporary
        folder containing a token file into place.
        """
        token = uuid.uuid4().hex
        temp_folder = self.parent.unique_child(".draft")
        (temp_folder / token).create()
        self._filesystem.rename(temp_folder._handle, self._handle)
        return (self / token).exists()

    def temporary_child(self, prefix: str) -> Location:
        """Create a temporary subfolder. Only that subfolder is deleted when the application exits."""
        child = self.unique_child(prefix)
        self._filesystem.mkdirs(child._handle)
        self._filesystem.deleteOnExit(child._handle)
        return child

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[Location]:
        """Create a temporary subfolder. Only that subfolder is deleted when the ``with`` block exits."""
        child = self.unique_child(prefix)
        self._filesystem.mkdirs(child._handle)
        try:
            yield child
        finally:
            self._filesystem.delete(child._handle, True)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _configuration(self) -> JavaObject:
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _handle(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _filesystem(self) -> JavaObject:
        return self._handle.getFileSystem(self._configuration)
