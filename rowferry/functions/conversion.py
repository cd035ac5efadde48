"""Validation and casting of values to target column types."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

from rowferry.functions.columns import ColumnOrName, as_column
from rowferry.functions.dates import ISO_DATE, ISO_TIME
from rowferry.functions.keys import to_comparable_string
from rowferry.functions.numbers import (
    ANY_DECIMAL,
    parse_integer,
    parse_number,
    extract_unpadded,
)
from rowferry.functions.text import WHITE_SPACE

# Boolean literals that databases accept, matched case-insensitively (ASCII only).
BOOLEAN_LITERALS = ("t", "f", "true", "false", "0", "1", "y", "n", "yes", "no")


class TypeFamily(StrEnum):
    """A group of column types that accept the same string formats."""

    BOOLEAN = "boolean"
    NUMERIC = "numeric"
    DATE = "date"


def is_invalid_for_type(text: ColumnOrName, family: TypeFamily) -> Column:
    """Return true for non-empty text that a column of ``family`` would reject. Never returns null."""
    if family is TypeFamily.BOOLEAN:
        is_valid = (
            extract_unpadded(text, f"(?i:{'|'.join(BOOLEAN_LITERALS)})", WHITE_SPACE)
            != ""
        )
    elif family is TypeFamily.NUMERIC:
        is_valid = parse_number(text).isNotNull()
    else:
        is_valid = (
            extract_unpadded(text, f"{ISO_DATE}(?:[ T]{ISO_TIME})?", WHITE_SPACE)
            .try_cast("date")
            .isNotNull()
        )
    return F.coalesce((as_column(text) != "") & ~is_valid, F.lit(False))


def convert(
    value: ColumnOrName, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, returning null if it cannot be converted."""
    if isinstance(target_type, StringType):
        return to_comparable_string(value, source_type)
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            return parse_integer(value, target_type)
        if isinstance(target_type, DecimalType):
            return extract_unpadded(value, ANY_DECIMAL, WHITE_SPACE).try_cast(
                target_type
            )
        if isinstance(target_type, FractionalType):
            return parse_number(value).try_cast(target_type)
    return as_column(value).try_cast(target_type)
