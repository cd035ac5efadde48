"""Remove unsupported characters from multiple string columns at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import Charset, restrict_to_charset

# Maximum number of columns to clean with one expression per column.
_NARROW_ROW_MAX_COLUMNS = 4


def strip_unsupported_chars(
    df: DataFrame, names: Sequence[str], charset: Charset
) -> DataFrame:
    """Remove the characters that ``charset`` cannot store from each named column.

    Wide rows are scanned once as a concatenated string and rewritten only on a match. One expression per
    column would also make Spark's generated code too large for the JVM to compile, which triples load time.
    """
    if len(names) <= _NARROW_ROW_MAX_COLUMNS:
        return df.withColumns(
            {name: restrict_to_charset(name, charset) for name in names}
        )
    texts = F.array(*names)
    stripped = F.transform(texts, lambda text: restrict_to_charset(text, charset))
    cleaned = F.when(F.concat_ws("", texts).rlike(charset.value), stripped).otherwise(
        texts
    )
    cleaned_columns = {
        name: F.expr(f"_storable[{index}]") for index, name in enumerate(names)
    }
    return (
        df.withColumn("_storable", cleaned)
        .withColumns(cleaned_columns)
        .drop("_storable")
    )
