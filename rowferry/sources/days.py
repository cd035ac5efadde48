"""Parquet tables partitioned by day, with partition pruning for date ranges.

Partition directories are named ``day_of_<column>=<date>``, so the layout is self-describing. Buddhist Era dates are
partitioned as written, and the partitions to read for either calendar are derived from the date range.
"""

from calendar import monthrange
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from rowferry.errors import SetupError
from rowferry.functions.dates import TEMPORAL_TYPES
from rowferry.operators.filters import DateRange

DAY_PARTITION_PREFIX = "day_of_"

_SECONDS_PER_DAY = 86_400


def create_partitioned_writer(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_cols``, the first of which may be a derived ``day_of_<column>``.

    When the day is derived, rows are rebalanced by it to avoid small files. Adaptive execution splits skewed days.
    """
    if (
        partition_cols
        and partition_cols[0].startswith(DAY_PARTITION_PREFIX)
        and partition_cols[0] not in df.columns
    ):
        column = partition_cols[0].removeprefix(DAY_PARTITION_PREFIX)
        if not isinstance(data_type := df.schema[column].dataType, TEMPORAL_TYPES):
            raise SetupError(f"{column} holds no dates to file rows by")
        utc_date = F.date_from_unix_date(
            F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
        )
        day = (
            utc_date
            if isinstance(data_type, TimestampType)
            else F.col(column).cast("date")
        )
        df = df.withColumn(partition_cols[0], day).hint(
            "rebalance", F.col(partition_cols[0])
        )
    return df.write.partitionBy(*partition_cols)


def build_day_partition_glob(
    column: str, data_type: DataType, date_range: DateRange, either_calendar: bool
) -> str:
    """Build a glob matching the partitions that can contain rows in a bounded date range."""
    # Time-zone-aware timestamps are partitioned by UTC date, which is within one day of the reader's local date.
    margin = isinstance(data_type, TimestampType)
    globs = [
        glob
        for start, end in date_range.bounds(either_calendar)
        for glob in _day_patterns(start, end, margin)
    ]
    return f"{DAY_PARTITION_PREFIX}{column}={{{','.join(globs)}}}"


def _day_patterns(start_date: date, end_date: date, margin: int) -> Iterator[str]:
    """Yield globs for an inclusive date range padded by ``margin`` days, using wildcards for full years and months."""
    ordinal = max(start_date.toordinal() - margin, 1)
    end = min(end_date.toordinal() + margin, date.max.toordinal())
    while ordinal <= end:
        day = date.fromordinal(ordinal)
        month_end = ordinal + monthrange(day.year, day.month)[1] - 1
        if (day.month, day.day) == (1, 1) and (
            year_end := date(day.year, 12, 31).toordinal()
        ) <= end:
            yield f"{day.year:04}-*"
            ordinal = year_end + 1
        elif day.day == 1 and month_end <= end:
            yield f"{day.year:04}-{day.month:02}-*"
            ordinal = month_end + 1
        else:
            yield day.isoformat()
            ordinal += 1
