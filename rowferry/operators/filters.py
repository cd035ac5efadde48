"""Range filters that select the rows for a run, and a filter that drops blank rows."""

from calendar import isleap
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import MAXYEAR, date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.errors import SetupError
from rowferry.functions.columns import ColumnOrName, all_of, as_column
from rowferry.functions.dates import BUDDHIST_ERA_OFFSET
from rowferry.functions.numbers import parse_digits
from rowferry.functions.text import has_text


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of whole days. If either bound is missing, it matches every row, including null dates.

    The column is compared without a cast or function call, so the predicate can be pushed down to Parquet
    statistics and database indexes.
    """

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.is_bounded and self.first > self.last:
            raise SetupError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def year(cls, year: int) -> "DateRange":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def is_bounded(self) -> bool:
        return self.first is not None and self.last is not None

    def covers(self, timestamp: ColumnOrName) -> Column:
        return self._covers_after(timestamp, years=0)

    def covers_either_calendar(self, timestamp: ColumnOrName) -> Column:
        """Return the range predicate for a column that mixes Gregorian and Buddhist-era dates."""
        return self.covers(timestamp) | self._covers_after(
            timestamp, years=BUDDHIST_ERA_OFFSET
        )

    def bounds(self, either_calendar: bool = False) -> list[tuple[date, date]]:
        """Return the (first, last) dates of a bounded range, optionally followed by its widest Buddhist-era bounds."""
        if not either_calendar or self.first.year + BUDDHIST_ERA_OFFSET > MAXYEAR:
            return [(self.first, self.last)]
        return [
            (self.first, self.last),
            (_to_buddhist_era(self.first, 28), _to_buddhist_era(self.last, 29)),
        ]

    def _covers_after(self, timestamp: ColumnOrName, years: int) -> Column:
        if not self.is_bounded:
            return F.lit(True)
        # Shift the exclusive end so that adjacent ranges leave no gap around 29 February.
        start = F.add_months(F.lit(self.first), 12 * years)
        end = F.add_months(F.date_add(F.lit(self.last), 1), 12 * years)
        timestamp = as_column(timestamp)
        return (timestamp >= start) & (timestamp < end)


@dataclass(frozen=True)
class NumberRange:
    """An inclusive range of all-digit string ids, compared numerically. If either bound is missing, any id matches."""

    first: int | None = None
    last: int | None = None

    def covers(self, digits: ColumnOrName) -> Column:
        if self.first is None or self.last is None:
            return F.lit(True)
        return parse_digits(digits).between(self.first, self.last)


ValueRange = DateRange | NumberRange

ALL_DATES = DateRange()
ALL_NUMBERS = NumberRange()


def has_content(key: str, required_text_columns: Sequence[str] = ()) -> Column:
    """Return true if ``key`` is neither null nor empty and all ``required_text_columns`` have non-whitespace text."""
    return all_of(
        [F.col(key).cast("string") != "", *map(has_text, required_text_columns)]
    )


def drop_blank(
    df: DataFrame, key: str, required_text_columns: Sequence[str] = ()
) -> DataFrame:
    return df.where(has_content(key, required_text_columns))


def _to_buddhist_era(day: date, end_of_february: int) -> date:
    """Shift a date to the Buddhist era. Leap years differ, so the end of February can map to the 28th or the 29th."""
    if (year := day.year + BUDDHIST_ERA_OFFSET) > MAXYEAR:
        return date.max
    if day.month == 2 and day.day >= 28:
        return date(year, 2, end_of_february if isleap(year) else 28)
    return day.replace(year=year)
