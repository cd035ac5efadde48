"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.resolve()[1].getParent().toString())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toString()

    def is_folder(self) -> bool:
        fs, path = self.resolve()
        return fs.getFileStatus(path).isDirectory()

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of a file, or the total size of a directory."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength()

    def children(self, pattern: str) -> Iterator[str]:
        """Return the names of the child files and directories that match the glob ``pattern``."""
        fs, path = (self / pattern).resolve()
        return (status.getPath().getName() for status in fs.globStatus(path) or ())

    def first_child(self, pattern: str) -> str | None:
        return next(self.children(pattern), None)

    def count_children(self, pattern: str) -> int:
        fs, path = (self / pattern).resolve()
        return len(fs.globStatus(path) or ())

    def count_numbered(self, prefix: str, first: int = 0) -> int:
        """Count the children named ``prefix`` plus a sequence number. Numbers must be consecutive from ``first``.

        Uses exponential search instead of listing the directory, so a long log needs only a few existence checks.
        """

        def is_unused(offset: int) -> bool:
            return not (self / f"{prefix}{first + offset}").exists()

        bound = 1
        while not is_unused(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_unused)

    def modified_at(self) -> int:
        fs, path = self.resolve()
        return fs.getFileStatus(path).getModificationTime()

    def move_to(self, destination: "Location") -> bool:
        """Rename to ``destination``, or return False if it exists. Only one concurrent directory move succeeds."""
        fs, path = self.resolve()
        if destination.exists() or not fs.rename(path, destination.resolve()[1]):
            if destination.exists():
                return False
            raise OSError(f"cannot move {self.path} to {destination.path}")
        # If a concurrent writer created the destination first, Hadoop has moved this directory inside it. Roll back.
        if (nested_dir := destination / path.getName()).exists():
            fs.rename(nested_dir.resolve()[1], path)
            return False
        return True

    @contextmanager
    def pending_child(self) -> Iterator["Location"]:
        """Yield a hidden staging directory to write and move into place. It is deleted on exit if not moved."""
        staging_dir = self / f"_pending-{uuid.uuid4()}"
        try:
            yield staging_dir
        finally:
            fs, path = staging_dir.resolve()
            fs.delete(path, True)

    def read_text(self) -> str:
        fs, path = self.resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, content: str | bytes) -> None:
        """Create a file, failing if it exists."""
        fs, path = self.resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
