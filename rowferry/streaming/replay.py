"""Replay a table as a stream, to backfill a streaming job or catch up in bounded micro-batches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry.files import Location
from rowferry.sources.commits import write_once
from rowferry.sources.stores import ParquetStore

MAX_BATCH_BYTES = 64 * 2**30


def replay_as_stream(
    store: ParquetStore,
    table: str,
    scratch_dir: Location,
    num_batches: int,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream a table's ``columns`` in about ``num_batches`` batches, or more if needed to respect ``MAX_BATCH_BYTES``.

    A table stored as a directory is read in place, and files added later are also picked up. A single-file table is
    first split into smaller files under ``scratch_dir``, which later calls reuse.
    """
    df = store.read(table).select(*columns)
    location = store.location(table)
    if not location.is_folder():
        num_files = max(num_batches, math.ceil(location.size() / MAX_BATCH_BYTES))
        location = scratch_dir / table
        if not location.exists():
            write_once(
                df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)),
                location,
            )
    bytes_per_batch = min(location.size() // num_batches + 1, MAX_BATCH_BYTES)
    return (
        store.spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(location.path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Call ``writer.start()`` instead to run continuously."""
    writer.trigger(availableNow=True).start().awaitTermination()
