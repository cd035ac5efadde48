"""Functions for selecting entries from arrays of structs, such as child rows nested in their parent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.columns import ColumnOrName


def first_entry(entries: ColumnOrName) -> Column:
    """Return the first entry, or null if the array is null or empty."""
    return F.get(entries, 0)


def find_first_entry(entries: str, field: str, value: str) -> Column:
    """Return the first entry whose ``field`` equals ``value``, or null if there is none."""
    return F.get(
        entries, F.array_position(F.col(entries)[field], value).cast("int") - 1
    )


def filter_entries(entries: ColumnOrName, field: str, value: str) -> Column:
    """Return the entries whose ``field`` equals ``value``, preserving array order."""
    return F.filter(entries, lambda entry: entry[field] == value)


def min_entry_by(entries: ColumnOrName, field: str) -> Column:
    """Return the entry with the lowest ``field``. Nulls sort highest; ties go to the first entry."""
    return F.array_min(_with_sort_keys(entries, field, tie_direction=1))["entry"]


def max_entry_by(entries: ColumnOrName, field: str) -> Column:
    """Return the entry with the highest ``field``. Nulls sort highest; ties go to the first entry."""
    return F.array_max(_with_sort_keys(entries, field, tie_direction=-1))["entry"]


def _with_sort_keys(entries: ColumnOrName, field: str, tie_direction: int) -> Column:
    def add_sort_key(entry: Column, index: Column) -> Column:
        value = entry[field]
        return F.struct(
            F.isnull(value), value, index * tie_direction, entry.alias("entry")
        )

    return F.transform(entries, add_sort_key)
