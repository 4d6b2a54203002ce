"""Directory operations on any Hadoop-compatible file system. All direct JVM calls live here."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._location).depth()

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._file_system.makeQualified(self._location).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        # Fetch all paths as one string, since a Py4J call per entry is slower than the listing.
        stat_to_paths = getattr(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths
        wrap_array = getattr(self.spark._jvm, "scala.Predef").genericWrapArray
        listing = wrap_array(
            stat_to_paths(self._file_system.listStatus(self._location))
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def mark_number(self, prefix: str, number: int) -> None:
        """Encode a number in a marker directory's name, so it can be read from a listing alone."""
        self.child(f"{prefix}{number}").create()

    def marked_number(self, prefix: str) -> int | None:
        suffixes = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return next(map(int, suffixes), None)

    def files(self) -> Iterator[tuple[str, Folder]]:
        """Yield (relative path, file) for each non-empty file at or below the path."""
        for status in self._file_system.listStatus(self._location):
            name, child = status.getPath().getName(), Folder(
                self.spark, status.getPath().toString()
            )
            if status.isDirectory():
                yield from (
                    (f"{name}/{subpath}", file) for subpath, file in child.files()
                )
            elif status.getLen():
                yield name, child

    def head(self, num_bytes: int) -> bytes:
        """Read up to `num_bytes` bytes from the start of a file."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def copy_to(self, target: Folder) -> Folder:
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy_args = (
            self._file_system,
            self._location,
            target._file_system,
            target._location,
        )
        copy(*copy_args, False, self.spark._jsc.hadoopConfiguration())
        return target

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TempFolder(Folder):
    """A randomly named directory created by this run. Only these are ever moved or deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent.child(f"{prefix}-{uuid4().hex}").path)
        self.create()

    def publish_as(self, target: Folder) -> None:
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(
                f"could not publish {target.path}; is another writer at work?"
            )

    def discard(self) -> None:
        self._file_system.delete(self._location, True)


def set_jvm_property(spark: SparkSession, name: str, value: str) -> None:
    getattr(spark._jvm, "java.lang.System").setProperty(name, value)
