"""Numeric parsing. Malformed or out-of-range input returns null instead of raising an error.

Spark's built-in casts are too permissive ('NaN', '1d', padding with control characters), so each parser
defines the format it accepts.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowferry.functions.columns import ColumnOrName, as_column
from rowferry.functions.text import WHITE_SPACE

UNSIGNED_DECIMAL = r"[0-9]++(?:\.[0-9]++)?"
PLAIN_DECIMAL = f"-?{UNSIGNED_DECIMAL}"
ANY_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the whole of ``text`` matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def extract_unpadded(text: ColumnOrName, pattern: str, padding: str = " ") -> Column:
    """Return ``text`` without its padding if the rest matches ``pattern``, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A{padding}*+({pattern}){padding}*+\z", 1)


def _finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_number(text: ColumnOrName, padding: str = WHITE_SPACE) -> Column:
    """Parse a finite double leniently: '+7', '.5', '12.' and '1e2' are all accepted."""
    return _finite_double(extract_unpadded(text, ANY_DECIMAL, padding))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double strictly: digits with an optional fraction and an optional minus sign."""
    return _finite_double(extract_unpadded(text, PLAIN_DECIMAL))


def parse_scaled(text: ColumnOrName, decimals: int = 0) -> Column:
    """Parse an unsigned plain decimal, multiply it by ``10 ** decimals`` and truncate to a bigint.

    The decimal point is shifted in the string to avoid floating-point error, so '64.1' kg is exactly 64100 g.
    """
    number = extract_unpadded(text, UNSIGNED_DECIMAL)
    integer_part, fraction = (
        F.split_part(number, F.lit("."), F.lit(part)) for part in (1, 2)
    )
    return F.when(
        number != "",
        F.concat(integer_part, F.rpad(fraction, decimals, "0")).try_cast("bigint"),
    )


def parse_integer(text: ColumnOrName, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, within the range of ``data_type``."""
    return extract_unpadded(text, "[+-]?[0-9]++").try_cast(data_type)


def parse_short_integer(text: ColumnOrName, signed: bool = True) -> Column:
    """Parse one to nine ASCII digits as an int."""
    return extract_unpadded(
        text, "[+-]?[0-9]{1,9}" if signed else "[0-9]{1,9}"
    ).try_cast("int")


def parse_digits(
    text: ColumnOrName, data_type: str = "bigint", max_digits: int | None = None
) -> Column:
    """Parse an identifier made of ASCII digits only, with no sign or padding."""
    return F.when(
        matches_fully(text, f"[0-9]{{1,{max_digits or ''}}}"),
        as_column(text).try_cast(data_type),
    )


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Zero-pad an integer to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    digits = as_column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def exact_sum(amount: ColumnOrName, scale: int = 2) -> Column:
    """Sum as a maximum-precision decimal to avoid overflow, returning 0 if there are no values."""
    sum_type = f"decimal(38,{scale})"
    return F.coalesce(F.sum(as_column(amount).cast(sum_type)), F.lit(0).cast(sum_type))
