"""Date and time functions, including Buddhist calendar conversion.

Timestamps are wall-clock values (``timestamp_ntz``). ``date_format`` and ``date_trunc`` would convert them
through the session time zone and shift those in a daylight-saving gap, so neither is used here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from rowferry.functions.columns import ColumnOrName, as_column

TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)

BUDDHIST_ERA_OFFSET = 543
# Years at or above this threshold are treated as Buddhist-era years.
FIRST_BUDDHIST_YEAR = 2400

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def date_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_of(moment), "month")


def time_of(moment: ColumnOrName) -> Column:
    """Format the time of day as 'HH:mm:ss'."""
    hours, minutes, seconds = (
        F.lpad(part(moment), 2, "0") for part in (F.hour, F.minute, F.second)
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def whole_seconds(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.make_timestamp_ntz(
        *(part(moment) for part in (F.year, F.month, F.day, F.hour, F.minute, F.second))
    )


def format_timestamp_micros(moment: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    text = as_column(moment).cast("string")
    seconds, fraction = (F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2))
    return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))


def is_buddhist_era(moment: ColumnOrName) -> Column:
    return F.year(moment) >= FIRST_BUDDHIST_YEAR


def to_gregorian(moment: ColumnOrName) -> Column:
    """Subtract 543 years from a Buddhist-era date or timestamp. 29 February may become the 28th."""
    moment = as_column(moment)
    shifted = moment - F.make_ym_interval(F.lit(BUDDHIST_ERA_OFFSET))
    return F.when(is_buddhist_era(moment), shifted).otherwise(moment)


def gregorian_date(moment: ColumnOrName) -> Column:
    return to_gregorian(date_of(moment))


def parse_leading_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD prefix, ignoring leading spaces. Return null if it is missing or invalid."""
    return F.regexp_extract(text, rf"\A *+({ISO_DATE})", 1).try_cast("date")


def parse_clock(text: ColumnOrName) -> Column:
    """Normalise 'H:mm' or 'H:mm:ss' to 'HH:mm:ss'. Return null for an invalid time of day."""
    time_text = F.regexp_extract(
        text, r"\A *+((?:[01]?[0-9]|2[0-3])(?::[0-5][0-9]){1,2}) *+\z", 1
    )
    return F.when(
        time_text != "",
        F.rpad(F.regexp_replace(time_text, r"\A(?=[0-9]:)", "0"), 8, ":00"),
    )
