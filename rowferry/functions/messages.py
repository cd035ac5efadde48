"""Parsing of database error messages for rejected rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.columns import ColumnOrName, as_column
from rowferry.functions.text import truncate_text, first_non_empty

MAX_REASON_LENGTH = 200

# Patterns for the row-specific parts of a message, mapped to their placeholders. Applied in order.
MASKS = {
    r"\([^)]*\)=\([^)]*\)": "(…)=(…)",
    r"'[^']*'": "'…'",
    r'"[^"]*"': '"…"',
    r"[0-9]+": "N",
}

# Patterns that capture the offending column in MySQL and PostgreSQL errors, in priority order.
FIELD_PATTERNS = (
    r"""(?i)for column ['"`]?([A-Za-z0-9_]+)""",
    r"(?i)Column '([A-Za-z0-9_]+)' cannot be null",
    r"Key \(([^)]+)\)=\([^)]*\)",
)


def mask_message(message: ColumnOrName) -> Column:
    """Mask values, names and numbers so that errors with the same cause have the same message."""
    masked = as_column(message)
    for pattern, placeholder in MASKS.items():
        masked = F.regexp_replace(masked, pattern, placeholder)
    return truncate_text(masked, MAX_REASON_LENGTH)


def extract_error_field(message: ColumnOrName) -> Column:
    """Extract the column or key named in an error message, or null if there is none."""
    return first_non_empty(
        *(F.regexp_extract(message, pattern, 1) for pattern in FIELD_PATTERNS)
    )
