"""Select the top rows of each group.

Filtering on ``row_number`` lets Spark apply the group limit within each input partition before the shuffle,
so even a heavily skewed group sends only a few rows per partition to its task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from rowferry.functions.columns import ColumnOrName, Order, as_column, sort_nulls_last


def top_n_per_group(
    df: DataFrame, by: Sequence[ColumnOrName], order: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``. Null keys form their own group."""
    window = Window.partitionBy(*by).orderBy(*sort_nulls_last(order))
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= n
    )


def first_per_key(
    df: DataFrame, key: Sequence[ColumnOrName], order: Order
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``."""
    return top_n_per_group(df, key, order, 1, "_rank").drop("_rank")


def first_value(value: ColumnOrName, *order: ColumnOrName) -> Column:
    """Aggregate function: return ``value`` from the group's first row by ascending ``order``, nulls last."""
    return F.min_by(
        value,
        F.struct(
            *(part for sort_key in order for part in (F.isnull(sort_key), sort_key))
        ),
    )


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key for ``first_value`` that orders wall-clock timestamps from latest to earliest."""
    return F.lit("1970-01-01").cast("timestamp_ntz") - as_column(timestamp)


def get_tiebreak_columns(df: DataFrame) -> list[str]:
    """Return all scalar columns, for breaking ties deterministically regardless of partitioning."""
    return [field.name for field in df.schema if isinstance(field.dataType, AtomicType)]


def join_sorted(values: Column, separator: str = ",") -> Column:
    """Sort an array in ascending order and join it into a string. Return null for an empty array."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), separator))


def collect_smallest_values(
    df: DataFrame, by: Sequence[str], value: str, n: int, output_column: str
) -> DataFrame:
    """Return the ``n`` smallest distinct non-null values of each group as a comma-separated string."""
    distinct_df = df.select(*by, value).where(F.isnotnull(value)).distinct()
    smallest_df = top_n_per_group(distinct_df, by, [value], n, "_rank")
    return smallest_df.groupBy(*by).agg(
        join_sorted(F.collect_list(value)).alias(output_column)
    )
