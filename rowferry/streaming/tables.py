"""Tables maintained by streaming queries. Each table is stored in one directory along with its checkpoint."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowferry.files import Location
from rowferry.functions.columns import Desc
from rowferry.operators.frames import union_by_name
from rowferry.operators.grouping import first_per_key
from rowferry.operators.joins import within_range_of
from rowferry.session import stage
from rowferry.sources.commits import COMMIT_COLUMN, FAN_IN
from rowferry.streaming.batches import for_each_batch
from rowferry.streaming.history import BatchHistory


class MergeOnReadTable:
    """A table with upsert semantics. Each batch appends its changed rows, and reads return the latest row per ``key``.

    Compaction runs every ``fan_in`` batches and drops superseded row versions.
    """

    def __init__(
        self,
        schema: StructType,
        key: Sequence[str],
        folder: Location,
        fan_in: int = FAN_IN,
    ) -> None:
        self.key = key
        self.checkpoint = (folder / "checkpoint").path
        self.changes = BatchHistory(folder / "changes", schema, fan_in)

    def following(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Upsert the output of a streaming aggregation whose groups are held in Spark's state store."""

        def write_batch(updates_df: DataFrame, batch_id: int) -> None:
            self.changes.compact(batch_id, self.key[0], keep=self._newest)
            if not self.changes.append(updates_df, batch_id):
                # Spark commits a batch's state only if the batch is evaluated, so a replayed batch cannot be skipped.
                updates_df.write.format("noop").mode("append").save()

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            write_batch
        )
        return writer.option("checkpointLocation", self.checkpoint)

    def accumulating(
        self,
        stream_df: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        merge_exprs: Sequence[Column],
        dated_by: str,
    ) -> DataStreamWriter:
        """Aggregate each batch by key, then merge it with the current rows using the aggregates in ``merge_exprs``.

        The table itself holds the state, so it can have more groups than would fit on the executors, and
        ``aggregate_batch`` runs as a batch query, whose joins can split skewed keys. Each batch reads only the existing
        rows within its own range of ``dated_by``, which must be part of the key.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.changes.compact(batch_id, dated_by, keep=self._newest)
            batch_agg_df = stage(aggregate_batch(batch_df))
            key_struct = F.struct(*self.key)
            updated_keys_df = batch_agg_df.select(key_struct.alias("_touched"))
            versions = within_range_of(
                self.changes.versions(before=batch_id),
                dated_by,
                batch_agg_df.select(dated_by),
            )
            versions = versions.join(
                updated_keys_df, key_struct == F.col("_touched"), "left_semi"
            )
            merged_df = (
                union_by_name(
                    [self._newest(versions).drop(COMMIT_COLUMN), batch_agg_df]
                )
                .groupBy(*self.key)
                .agg(*merge_exprs)
            )
            self.changes.append(merged_df.sortWithinPartitions(dated_by), batch_id)

        return for_each_batch(stream_df, merge_batch, self.checkpoint)

    def read(self) -> DataFrame:
        return self._newest(self.changes.versions()).drop(COMMIT_COLUMN)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.key, [Desc(COMMIT_COLUMN)])
