"""String cleaning, validation and transformation. Lengths and positions are in code points."""

import re
from collections.abc import Mapping
from enum import Enum
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.columns import ColumnOrName, as_column

# C0 control characters other than tab, line feed and carriage return.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
# Characters in the Thai code page Windows-874, excluding ``CONTROL_CHARS``.
WINDOWS_874_TEXT = (
    r"\t\n\r\x20-\x7F\xA0\x{0E01}-\x{0E3A}\x{0E3F}-\x{0E5B}"
    r"\x{2013}\x{2014}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2026}\x{20AC}"
)
WHITE_SPACE = r"\p{IsWhite_Space}"


class Charset(Enum):
    """A target character set. Each value is a regex matching the unsupported characters."""

    UNICODE = CONTROL_CHARS
    WINDOWS_874 = f"[^{WINDOWS_874_TEXT}]"


def restrict_to_charset(text: ColumnOrName, charset: Charset) -> Column:
    """Remove the characters that ``charset`` does not support and keep the rest of the value."""
    return F.regexp_replace(text, charset.value, "")


def strip_control_chars(text: ColumnOrName) -> Column:
    """Remove the control characters that databases reject, keeping tabs and line breaks."""
    return restrict_to_charset(text, Charset.UNICODE)


def has_control_chars(text: ColumnOrName) -> Column:
    return as_column(text).rlike(CONTROL_CHARS)


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters."""
    return F.substring(text, 1, max_length)


def has_text(text: ColumnOrName) -> Column:
    """Return true if the text contains anything besides Unicode whitespace, or null for null input."""
    return as_column(text).rlike(f"[^{WHITE_SPACE}]")


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def null_if_empty(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(text != "", text)


def first_non_empty(*texts: ColumnOrName) -> Column:
    return F.coalesce(*map(null_if_empty, texts))


def default_if_blank(text: ColumnOrName, default: str) -> Column:
    """Replace null, empty or whitespace-only text with ``default``."""
    return F.when(has_text(text), as_column(text)).otherwise(default)


def concat_non_null(*parts: ColumnOrName) -> Column:
    """Concatenate the non-null parts. Numbers are formatted with their declared scale."""
    return F.concat_ws("", *parts)


def split_field(text: ColumnOrName, separator: str, position: int) -> Column:
    """Return the delimited field at the 1-based ``position``, or null if it is missing or empty."""
    return null_if_empty(F.split_part(text, F.lit(separator), F.lit(position)))


def split_distinct(text: ColumnOrName, separator: str) -> Column:
    """Split a delimited string into distinct, trimmed, non-empty items."""
    delimiter = (
        rf"(?:(?<!{WHITE_SPACE}){WHITE_SPACE}+)?{re.escape(separator)}{WHITE_SPACE}*+"
    )
    return F.array_remove(
        F.array_distinct(F.split(trim_white_space(text), delimiter)), ""
    )


def replace_all(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    text = as_column(text)
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def recode(
    code: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Map codes using a small literal mapping. Unmapped and null codes return ``default``."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, as_column(code)), F.lit(default))


def pad_code(code: ColumnOrName, width: int) -> Column:
    """Trim a code and zero-pad or truncate it to ``width``. Return null if it is empty after trimming."""
    return F.lpad(null_if_empty(F.trim(code)), width, "0")


def strip_leading_zeros(digits: ColumnOrName) -> Column:
    """Strip leading zeros without casting, so any length works. All-zero input returns an empty string."""
    return F.ltrim(digits, F.lit("0"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case A to Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
