"""Key generation, encoding for cross-system comparison, and formatting for display."""

from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from rowferry.functions.columns import ColumnOrName, as_column

_DASH_POSITIONS = (9, 14, 19, 24)


class GuidStyle(Enum):
    """GUID format: 32 hexadecimal digits, dashed 8-4-4-4-12 groups, or dashed groups in braces."""

    COMPACT = "compact"
    DASHED = "dashed"
    BRACED = "braced"


def new_guid(style: GuidStyle) -> Column:
    """Generate a random upper-case GUID per row. Non-deterministic: write or stage the rows before reusing it."""
    # ``hex`` returns upper case and avoids ``upper``, whose Unicode tables take seconds to load on each executor.
    guid = F.hex(F.unhex(F.replace(F.uuid(), F.lit("-"))))
    if style is GuidStyle.COMPACT:
        return guid
    for position in _DASH_POSITIONS:
        guid = F.overlay(guid, F.lit("-"), position, 0)
    return F.concat(F.lit("{"), guid, F.lit("}")) if style is GuidStyle.BRACED else guid


def to_comparable_string(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a value to a string for comparison across types: 7 equals '7', but not '007'."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    if isinstance(data_type, BinaryType):
        return F.base64(value)
    return as_column(value).cast("string")


def encode_key(schema: StructType, names: Iterable[str]) -> Column:
    """Encode a composite key as one string. Two encodings match exactly when all columns are null-safe equal."""
    parts = (to_comparable_string(name, schema[name].dataType) for name in names)
    length_prefixed = (
        F.concat(F.length(part).cast("string"), F.lit(":"), part) for part in parts
    )
    return F.concat_ws("|", *(F.coalesce(part, F.lit("-")) for part in length_prefixed))


def format_key(schema: StructType, names: Sequence[str]) -> Column:
    """Format a key for display, e.g. 'a=1, b=NULL'."""
    values = (
        F.coalesce(to_comparable_string(name, schema[name].dataType), F.lit("NULL"))
        for name in names
    )
    return F.concat_ws(
        ", ",
        *(F.concat(F.lit(f"{name}="), value) for name, value in zip(names, values)),
    )
