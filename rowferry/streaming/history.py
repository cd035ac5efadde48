"""Append-only storage for micro-batch output, with compaction of older commits."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from rowferry.files import Location
from rowferry.operators.frames import create_empty_df, union_by_name
from rowferry.sources.commits import (
    COMMIT_COLUMN,
    FAN_IN,
    CommitTable,
    iter_run_lengths,
    write_once,
)


class BatchHistory:
    """Stores one commit per batch, numbered from 0, plus compacted runs that supersede older commits.

    Both the number of directories read per batch and the number of rewrites per row grow logarithmically with the
    batch count. Nothing is deleted, so compaction does not break in-flight reads.
    """

    def __init__(
        self, location: Location, schema: StructType | str, fan_in: int = FAN_IN
    ) -> None:
        if fan_in < 2:
            raise ValueError("a compaction must merge at least two commits")
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.location = location
        self.fan_in = fan_in
        self._schema = StructType([*fields, StructField(COMMIT_COLUMN, LongType())])
        self._runs = Location(location.spark, f"{location.path.rstrip('/')}-merged")

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Commit a batch's rows. If the batch is already committed, write nothing and return ``False``."""
        return CommitTable(self.location).append(df, batch_id)

    def compact(
        self,
        batch_id: int,
        sort_by: str,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the run of commits that ends just before ``batch_id``, if any. Call this at the start of a batch.

        ``keep`` selects the rows to retain. They are range-partitioned by ``sort_by`` so that range reads can skip
        files. This is safe because Spark never replays batches older than the current one.
        """
        if batch_id and (
            run_length := max(
                iter_run_lengths(batch_id, batch_id, self.fan_in), default=0
            )
        ):
            retained_df = keep(self._between(batch_id - run_length, batch_id))
            sorted_df = retained_df.repartitionByRange(sort_by).sortWithinPartitions(
                sort_by
            )
            write_once(sorted_df.write, self._run(batch_id - run_length, run_length))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows of all batches, or only of batches with an ID less than ``before``."""
        return self.versions(before).drop(COMMIT_COLUMN)

    def versions(self, before: int | None = None) -> DataFrame:
        """Like ``read``, but include each row's ``commit_id``."""
        if before is None:
            commit_ids = [
                int(name.partition("=")[2])
                for name in self.location.children(f"{COMMIT_COLUMN}=*")
            ]
            before = max(commit_ids, default=-1) + 1
        return self._between(0, before)

    def _between(self, start: int, end: int) -> DataFrame:
        spark = self.location.spark
        run_paths = []
        commit_paths = []
        while start < end:
            run_lengths = iter_run_lengths(start, end - start, self.fan_in)
            compacted_lengths = [
                length for length in run_lengths if self._run(start, length).exists()
            ]
            if compacted_lengths:
                run_paths.append(self._run(start, max(compacted_lengths)).path)
            elif (commit_dir := self.location / f"{COMMIT_COLUMN}={start}").exists():
                commit_paths.append(commit_dir.path)
            start += max(compacted_lengths, default=1)
        dfs = [spark.read.schema(self._schema).parquet(*run_paths)] if run_paths else []
        if commit_paths:
            dfs.append(
                spark.read.schema(self._schema)
                .option("basePath", self.location.path)
                .parquet(*commit_paths)
            )
        return union_by_name(dfs) if dfs else create_empty_df(spark, self._schema)

    def _run(self, start: int, length: int) -> Location:
        return self._runs / f"{start}-{start + length - 1}"
