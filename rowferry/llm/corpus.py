"""Document conventions and helpers shared by the operators.

Each operator first selects the columns it needs under its own aliases, or packs whole rows into a struct,
so input tables can have extra columns without name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import ColumnOrName

# A word is a run of characters other than ASCII whitespace, matching how ``bytes.split`` splits UTF-8.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_column: str) -> Column:
    return F.coalesce(F.col(text_column).cast("string"), F.lit(""))


def select_id_and_text(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the given columns as ``id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )


def deterministic_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Hash ``seed`` and ``columns`` to a pseudorandom number in [0, 1) that is independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2**53
