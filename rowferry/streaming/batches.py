"""Run batch code on a stream and clean up its staging tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry.session import Scratch


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its ID, then remove any staged data, even on failure."""

    def run_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(run_with_cleanup).option(
        "checkpointLocation", checkpoint
    )
