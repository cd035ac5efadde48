"""Atomic Parquet writes.

Rows are written to a hidden directory, which is then renamed. The rename is atomic on HDFS, hierarchical cloud
stores and shared POSIX file systems, so exactly one of several concurrent writers to the same path succeeds.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from rowferry.errors import Overtaken
from rowferry.files import Location
from rowferry.operators.frames import create_empty_df
from rowferry.session import HIGH_COMPRESSION_CODEC
from rowferry.sources.days import create_partitioned_writer

COMMIT_COLUMN = "commit_id"

# Number of commits compacted into one run, and of runs compacted into one at each higher level.
FAN_IN = 8
# Parts whose combined size reaches this threshold are cheap enough to list and are not compacted.
LARGEST_RUN_BYTES = 2**32

_NUMBERED = f"{COMMIT_COLUMN}=v"
_MERGED = "_merged"


def write_once(writer: DataFrameWriter, destination: Location) -> bool:
    """Atomically write a Parquet directory unless it already exists. Return whether it was written."""
    if destination.exists():
        return False
    with destination.parent.pending_child() as staging_dir:
        writer.parquet(staging_dir.path)
        return staging_dir.move_to(destination)


def iter_run_lengths(boundary: int, longest: int, fan_in: int) -> Iterator[int]:
    """Yield the lengths, ascending up to ``longest``, of compacted runs that can start or end at ``boundary``."""
    length = fan_in
    while length <= longest and boundary % length == 0:
        yield length
        length *= fan_in


class CommitTable:
    """A Parquet table with one ``commit_id=<name>`` directory per append. Unnamed commits are numbered."""

    def __init__(
        self, location: Location, schema: StructType | str | None = None
    ) -> None:
        self.location = location
        self.schema = schema

    def exists(self) -> bool:
        return self.location.count_children(f"{COMMIT_COLUMN}=*") > 0

    def version(self) -> int:
        """Return the table version, which is the count of numbered commits."""
        return self.location.count_numbered(_NUMBERED)

    def append(
        self,
        rows: DataFrame,
        name: int | str | None = None,
        after: int | None = None,
        split_by: Sequence[str] = (),
    ) -> bool:
        """Append rows as a new commit. A commit with a ``name`` is idempotent; replaying it returns ``False``.

        For an unnamed commit, ``after`` is the expected version. Raises ``Overtaken`` if another commit landed first.
        """
        writer = create_partitioned_writer(rows, split_by).option(
            "compression", HIGH_COMPRESSION_CODEC
        )
        if name is not None:
            return write_once(writer, self.location / f"{COMMIT_COLUMN}={name}")
        if after is None or after == self.version():
            with self.location.pending_child() as staging_dir:
                writer.parquet(staging_dir.path)
                commit_numbers = count(self.version()) if after is None else [after]
                if any(
                    staging_dir.move_to(self._numbered(number))
                    for number in commit_numbers
                ):
                    return True
        raise Overtaken(self.location.path)

    def read(self) -> DataFrame:
        """Read all rows. An empty table can only be read if a schema was provided."""
        return self._read([self.location] if not self.schema or self.exists() else [])

    def _numbered(self, number: int) -> Location:
        return self.location / f"{_NUMBERED}{number}"

    def _read(self, locations: Sequence[Location]) -> DataFrame:
        spark = self.location.spark
        if not locations:
            return create_empty_df(spark, self.schema)
        reader = (
            spark.read.schema(self.schema)
            if self.schema
            else spark.read.option("mergeSchema", True)
        )
        return reader.option("recursiveFileLookup", True).parquet(
            *(location.path for location in locations)
        )


class VersionedTable(CommitTable):
    """A table of numbered commits in which older small commits are compacted into runs.

    The number of directories listed per read grows logarithmically with the commit count, and beyond that only with
    table size. Each run is an atomically written copy. The original commits are retained, so in-flight reads survive
    compaction. Runs are hidden from plain Parquet readers, which therefore see each row exactly once.
    """

    def exists(self) -> bool:
        return self._numbered(0).exists()

    def first_folder(self) -> str | None:
        """Return the name of a partition directory in the first commit, or ``None`` if it has none."""
        return self._numbered(0).first_child("*=*")

    def read(self) -> DataFrame:
        return self.read_since(0) if self.exists() else super().read()

    def read_since(self, version: int) -> DataFrame:
        """Read the rows committed after ``version`` without listing the files of earlier commits."""
        return self._read(self._parts(version, self.version()))

    def read_folders(self, pattern: str) -> DataFrame:
        """Read the partitions that match a glob pattern without listing the files of other partitions."""
        return self._read(
            [
                part / pattern
                for part in self._parts(0, self.version())
                if part.count_children(pattern)
            ]
        )

    def compact(self, split_by: Sequence[str] = ()) -> None:
        """Compact the longest run of small parts ending at the latest commit, if there is one.

        Call this before an append, with the same ``split_by``. That way a failure cannot leave rows committed but
        unreported, and the next append retries. If several writers compact the same run, only one succeeds.
        """
        end = self.version()
        for length in sorted(iter_run_lengths(end, end, FAN_IN), reverse=True):
            parts = self._parts(end - length, end)
            if len(parts) == 1:
                return
            if sum(part.size() for part in parts) < LARGEST_RUN_BYTES:
                # Read with schema merging so that the run includes the columns of all its commits.
                df = CommitTable(self.location)._read(parts)
                writer = (
                    create_partitioned_writer(df, split_by)
                    if split_by
                    else df.hint("rebalance").write
                )
                writer = writer.option("compression", HIGH_COMPRESSION_CODEC)
                write_once(
                    writer, self.location / _MERGED / f"{end - length}-{end - 1}"
                )
                return

    def _parts(self, first: int, end: int) -> list[Location]:
        """Return the fewest runs and commits that cover the commit range ``[first, end)``."""
        compacted_runs = (
            set((self.location / _MERGED).children("[0-9]*"))
            if end - first >= FAN_IN
            else set()
        )
        parts = []
        while first < end:
            runs = {
                length: f"{first}-{first + length - 1}"
                for length in iter_run_lengths(first, end - first, FAN_IN)
            }
            length = max(
                (length for length, name in runs.items() if name in compacted_runs),
                default=1,
            )
            parts.append(
                self.location / _MERGED / runs[length]
                if length > 1
                else self._numbered(first)
            )
            first += length
        return parts
