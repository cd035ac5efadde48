"""Helpers for running vectorized code on executors in batches of bounded size.

Each ``func`` callback takes Arrow data and returns its output as a mapping from column name to values.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.llm.arrays import bounded_slices
from rowferry.shipping import ship_package

T = TypeVar("T")
Columns = Mapping[str, object]

SLICE_BYTES = 2**19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# State per Python worker: a cache of factory -> (argument, resource), and the factories used by the current task.
_worker_cache: dict[Callable, tuple[object, object]] = {}
_used_cache_keys: set[Callable] = set()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes``, split on row boundaries."""
    arrow_schema = _prepare_session(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(partial(_run_with_cleanup, run), schema)


def stream_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` iterates over a partition's slices. Columns it omits are filled with nulls."""
    arrow_schema = _prepare_session(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _slice_batch(batch, slice_bytes)
        ):
            if num_rows := len(next(iter(columns.values()))):
                null_columns = {
                    field.name: pa.nulls(num_rows, field.type)
                    for field in arrow_schema
                    if field.name not in columns
                }
                yield pa.RecordBatch.from_pydict(
                    {**columns, **null_columns}, arrow_schema
                )

    return df.mapInArrow(partial(_run_with_cleanup, run), schema)


def map_texts(
    df: DataFrame, text: Column, func: Callable[[str | None], tuple], schema: str
) -> Column:
    """Return ``func(text)`` as a struct column. The other columns of ``df`` never leave the JVM."""
    struct_type = pa.struct(_prepare_session(df, schema))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], struct_type)

    return F.arrow_udf(run, StructType.fromDDL(schema))(text)


def map_groups(
    df: DataFrame,
    group_columns: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that groups are of bounded size."""
    arrow_schema = _prepare_session(df, schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*group_columns).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    group_column: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroups two DataFrames. Either side of a group may be empty."""
    arrow_schema = _prepare_session(left, schema)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(left_group, right_group), arrow_schema)

    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    left, right = (
        side.toDF(*side.columns).groupBy(group_column) for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(run, schema)


def map_small_groups(
    df: DataFrame, group_column: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Like ``map_groups``, but optimized for data in which most groups are tiny.

    ``func`` receives many complete groups per call, sorted by ``group_column``, which must be numeric.
    """
    arrow_schema = _prepare_session(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            keys = table[group_column].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending_batches = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield pa.RecordBatch.from_pydict(
                    func(table.slice(0, last_group_start)), arrow_schema
                )
        if pending_batches:
            yield pa.RecordBatch.from_pydict(
                func(pa.Table.from_batches(pending_batches)), arrow_schema
            )

    return (
        df.repartition(group_column)
        .sortWithinPartitions(group_column)
        .mapInArrow(partial(_run_with_cleanup, run), schema)
    )


def sum_counts(
    df: DataFrame, count_func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the arrays of ``size`` counters that ``count_func`` returns per batch. Only the totals reach the driver."""
    schema = "cell bigint, count bigint"
    arrow_schema = _prepare_session(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_func, batches), np.zeros(size, np.int64))
        nonzero_cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cell": nonzero_cells, "count": counts[nonzero_cells]}, arrow_schema
        )

    partial_counts = df.mapInArrow(partial(_run_with_cleanup, run), schema)
    sums = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return total


@contextmanager
def lent(spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a value of bounded size for the jobs run inside the ``with`` block, and unpersist it on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.unpersist()


def get_worker_resource(factory: Callable[..., T], argument: object) -> T:
    """Return ``factory(argument)``, cached in the Python worker until it runs a task that does not use it."""
    cached_argument, resource = _worker_cache.get(factory, (None, None))
    if cached_argument is not argument:
        _worker_cache[factory] = argument, (
            resource if cached_argument == argument else factory(argument)
        )
    _used_cache_keys.add(factory)
    return _worker_cache[factory][1]


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            row_sizes += column.nbytes // max(batch.num_rows, 1)
    return (batch[row_slice] for row_slice in bounded_slices(row_sizes, slice_bytes))


def _prepare_session(df: DataFrame, schema: str) -> pa.Schema:
    """Ship the package to executors, cap the Arrow batch size unless already configured, and return the Arrow schema.

    Each running task holds two copies of a batch off-heap in the JVM and another in Python. At Spark's default of
    64 MB that is several hundred megabytes for a two-core executor, although ``func`` only needs one slice at a time.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema))


def _run_with_cleanup(
    run: Callable[[Iterator], Iterator], batches: Iterator
) -> Iterator:
    """Run a task, then evict the cached resources it did not use and release Arrow's unused memory."""
    _used_cache_keys.clear()
    yield from run(batches)
    for unused_key in _worker_cache.keys() - _used_cache_keys:
        del _worker_cache[unused_key]
    pa.default_memory_pool().release_unused()
