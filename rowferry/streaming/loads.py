"""Run any recipe or table sync as a streaming load."""

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry.files import Location
from rowferry.plans.load import load
from rowferry.plans.migration import Migration, Plan
from rowferry.streaming.batches import for_each_batch


def build_streaming_load(
    migration: Migration,
    plan: Plan,
    table: str,
    stream_df: DataFrame,
    checkpoint: Location,
) -> DataStreamWriter:
    """Build a writer that runs ``plan`` on each micro-batch of ``stream_df``, in place of the source ``table``.

    The only state is the set of keys in the target. A duplicate key, whether late or replayed, already exists there,
    so it inserts no row and consumes no sequential ID. Each batch reads only the keys within its own range, and only
    the first batch after startup computes target statistics. Staged data is removed after each batch.

    A load computes statistics on a few source columns before reading the rows, and Spark would otherwise re-read all
    columns of the batch on each pass. The batch is therefore persisted in columnar form on executor disks, not in
    memory, until the load finishes.
    """
    previous_report = None

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal previous_report
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_migration = replace(
            migration.with_source_table(table, batch_df), in_batches=True
        )
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            previous_report = load(
                batch_migration,
                plan,
                attempt_of=f"{query_id}-{batch_id}",
                after=previous_report,
            ).report
        finally:
            batch_df.unpersist()

    return for_each_batch(stream_df, load_batch, checkpoint.path)
