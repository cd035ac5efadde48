"""Small helpers for naming, combining and ordering columns."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


@dataclass(frozen=True)
class Desc:
    """Marks a column name as descending. Unlike a ``Column`` it can be declared without a session."""

    name: str


Order = Sequence[str | Desc]


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sort_nulls_last(order: Order) -> list[Column]:
    """Sort expressions that put nulls last in both directions, so an unknown value never wins."""
    return [
        (
            F.desc_nulls_last(term.name)
            if isinstance(term, Desc)
            else F.asc_nulls_last(term)
        )
        for term in order
    ]


def order_names(order: Order) -> list[str]:
    return [term.name if isinstance(term, Desc) else term for term in order]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """True where none of the named columns is null."""
    return all_of(F.isnotnull(name) for name in names)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """``aliased(total=F.sum("x"))`` is ``[F.sum("x").alias("total")]``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Aggregates: the sum of each named column under the same name, and 0 if it has no values."""
    return [zero_if_null(F.sum(name)).alias(name) for name in names]


def stack_rows(label: str, rows: Mapping[str, Mapping[str, ColumnOrName]]) -> Column:
    """Generator that turns every input row into one row per entry of ``rows``, named in ``label``."""
    records = [
        F.struct(F.lit(name).alias(label), *alias_columns(**fields))
        for name, fields in rows.items()
    ]
    return F.inline(F.array(*records))
