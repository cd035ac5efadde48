"""Gapless sequence numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.functions.columns import ColumnOrName, Order, as_column, sort_nulls_last
from rowferry.functions.numbers import parse_digits, zero_pad
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import attach
from rowferry.session import stage

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID above them.
ROW_BITS = 33
# IDs stored as strings can overflow a bigint.
_TEXT_ID_TYPE = "decimal(37,0)"
# Gaps are detected within blocks of 2**16 numbers, then between those within blocks of 2**40, then between the latter.
_GAP_BLOCK_BITS = (16, 40)


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 in ``order_by`` order, restarting for each group of ``within``.

    The rows are range-partitioned, sorted and staged. A row's number is its index in its partition plus the sizes
    of the preceding partitions; only one count per partition is collected to the driver. Groups can span
    partitions, so a very large group is spread over as many tasks as it needs.
    """
    sort_cols = sort_nulls_last([*within, *order_by])
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    staged_df = stage(sorted_df.withColumn(output_col, F.monotonically_increasing_id()))

    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    row_counts = dict(staged_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    numbered_df = staged_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**ROW_BITS - 1)
    )
    if not within:
        return numbered_df
    numbered_df = with_group_aggregate(numbered_df, within, F.min(output_col), "_first")
    return numbered_df.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop("_first")


def with_group_aggregate(
    df: DataFrame, group_cols: Sequence[str], aggregate: Column, output_col: str
) -> DataFrame:
    """Add a per-group aggregate to every row. Null keys form a group of their own.

    Equivalent to ``aggregate.over(Window.partitionBy(group_cols))``, without moving a whole group into one task.
    """
    df = df.withColumn("_group", F.struct(*group_cols))
    return attach(
        df, df.groupBy("_group").agg(aggregate.alias(output_col)), "_group"
    ).drop("_group")


def get_max_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's maximum ID, or null. String IDs compare numerically and only if all digits."""
    is_string = {
        name: isinstance(df.schema[name].dataType, StringType) for name in columns
    }
    numeric_ids = [
        parse_digits(name, _TEXT_ID_TYPE) if is_string[name] else name
        for name in columns
    ]
    return df.agg(*map(F.max, numeric_ids)).toDF(*columns)


def get_high_water_marks(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the result of ``get_max_ids`` by column name, with 0 for columns that have no ID."""
    if not columns:
        return {}
    (max_ids,) = get_max_ids(df, columns).collect()
    return {name: int(max_id or 0) for name, max_id in zip(columns, max_ids)}


def offset_id(
    position: ColumnOrName, high_water_mark: int, width: int | None = None
) -> Column:
    """Return ``high_water_mark + position`` as a bigint, or as a zero-padded string if ``width`` is given."""
    if width is None:
        return as_column(position) + high_water_mark
    return zero_pad(
        as_column(position) + F.lit(str(high_water_mark)).cast(_TEXT_ID_TYPE), width
    )


def find_gaps(df: DataFrame, group_col: str, number_col: str) -> DataFrame:
    """Return the gaps in each group's number sequence as ``gap_from``, ``gap_to`` and ``gap_size``.

    Adjacent values are compared within blocks of consecutive numbers. Each block is then reduced to its minimum
    and maximum for the next level, so no window partition is larger than a block.
    """
    ranges_df = (
        df.where(F.isnotnull(number_col))
        .select(group_col, F.col(number_col).alias("low"))
        .distinct()
    )
    ranges_df = ranges_df.withColumn("high", F.col("low"))
    level_dfs = []
    for bits in _GAP_BLOCK_BITS:
        ranges_df = ranges_df.withColumn("block", F.shiftright("low", bits))
        level_dfs.append(_with_next_start(ranges_df, [group_col, "block"]))
        ranges_df = ranges_df.groupBy(group_col, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    level_dfs.append(_with_next_start(ranges_df, [group_col]))

    start, end = F.col("high") + 1, F.col("next") - 1
    gaps_df = union_by_name(level_dfs).where(end > F.col("high"))
    return gaps_df.select(
        group_col,
        start.alias("gap_from"),
        end.alias("gap_to"),
        (end - start + 1).alias("gap_size"),
    )


def _with_next_start(ranges_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return ranges_df.withColumn(
        "next", F.lead("low").over(Window.partitionBy(*partition_cols).orderBy("low"))
    )
