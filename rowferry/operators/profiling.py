"""Profiling of a table's contents, keys and types, for use before defining its target."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.functions.columns import (
    ColumnOrName,
    alias_columns,
    as_column,
    stack_rows,
    zero_if_null,
)
from rowferry.functions.conversion import TypeFamily, is_invalid_for_type
from rowferry.functions.numbers import PLAIN_DECIMAL, parse_number, extract_unpadded
from rowferry.functions.text import has_control_chars, has_text
from rowferry.operators.frames import fill_missing_labels


def weighted_count(condition: Column, weight_col: str = "count") -> Column:
    """Aggregate function: ``count_if`` over pre-aggregated rows whose counts are in ``weight_col``."""
    return zero_if_null(F.sum(F.when(condition, F.col(weight_col))))


def weighted_mode(value: ColumnOrName, weight_col: str = "count") -> Column:
    """Aggregate function: the non-null value with the highest ``weight_col``. Ties go to the smallest value."""
    value = as_column(value)
    return F.min(
        F.when(F.isnotnull(value), F.struct(-F.col(weight_col), value.alias("value")))
    )["value"]


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per top-level string column, computed in a single scan."""
    names = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    value_map = F.map_from_arrays(F.lit(names), F.array(*names)).cast(
        "map<string, string>"
    )
    counts_df = (
        df.select(F.explode(value_map).alias("column_name", "value"))
        .groupBy("column_name", "value")
        .count()
    )
    metrics = {
        "row_count": F.sum("count"),
        "null_count": weighted_count(F.isnull("value")),
        "blank_count": weighted_count(~has_text("value")),
        "distinct_count": F.count("value"),
        "max_length": F.max(F.length("value")),
        "control_count": weighted_count(has_control_chars("value")),
        "top_value": weighted_mode("value"),
        "top_count": F.max(F.when(F.isnotnull("value"), F.col("count"))),
    }
    profile_df = counts_df.groupBy("column_name").agg(*alias_columns(**metrics))
    return fill_missing_labels(
        profile_df,
        "column_name",
        names,
        [name for name in metrics if name.endswith("_count")],
    )


def profile_candidate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report, for every non-empty subset of ``columns``, what a sync keyed on it would drop.

    ``lost_versions`` counts the dropped rows that are not exact duplicates; a ``usable`` key has none.
    """
    subsets = [
        subset
        for size in range(len(columns))
        for subset in combinations(columns, size + 1)
    ]
    in_key = {name: F.grouping(name) == 0 for name in columns}
    key_metrics = alias_columns(
        key_columns=F.concat_ws(",", *(F.when(in_key[name], name) for name in columns)),
        has_null=F.array_max(
            F.array(*(in_key[name] & F.isnull(name) for name in columns))
        ),
        rows=F.sum("_copies"),
        versions=F.count("*"),
    )
    versions_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    keys_df = (
        versions_df.groupingSets(subsets, *columns).agg(*key_metrics).drop(*columns)
    )
    counts = {
        "distinct_keys": F.count("*"),
        "null_rows": weighted_count(F.col("has_null"), "rows"),
        "dropped_rows": F.sum(F.col("rows") - 1),
        "lost_versions": F.sum(F.col("versions") - 1),
        "largest_group": F.max("rows"),
    }
    profile_df = keys_df.groupBy("key_columns").agg(*alias_columns(**counts))
    profile_df = fill_missing_labels(
        profile_df, "key_columns", map(",".join, subsets), zeros=list(counts)
    )
    return profile_df.withColumn("usable", F.col("lost_versions") == 0)


def type_mismatches(
    df: DataFrame, key_cols: Sequence[str], type_families: Mapping[str, TypeFamily]
) -> DataFrame:
    """Return one row per string value that is invalid for its column's type. ``is_first`` flags each row's first."""
    invalid_flags = F.array(
        *(is_invalid_for_type(name, family) for name, family in type_families.items())
    )
    flagged_df = df.withColumn("_misfits", invalid_flags)
    fields_by_column = {
        name: {
            "family": F.lit(family.value),
            "bad_value": F.when(F.col("_misfits")[index], F.col(name)),
            "is_first": F.array_position("_misfits", True) == index + 1,
        }
        for index, (name, family) in enumerate(type_families.items())
    }
    return flagged_df.select(
        *key_cols, stack_rows("column_name", fields_by_column)
    ).where(F.isnotnull("bad_value"))


def profile_number_parsing(
    df: DataFrame, label_col: str, names: Sequence[str]
) -> DataFrame:
    """Count, per label, the ``text`` values that are blank, plain decimals, other numbers or unparseable."""
    parsed_df = (
        df.groupBy(label_col, "text")
        .count()
        .withColumn("number", parse_number("text", padding=" "))
    )
    is_blank = F.coalesce(F.trim("text"), F.lit("")) == ""
    is_plain_decimal = extract_unpadded("text", PLAIN_DECIMAL) != ""
    counts = {
        "blank_count": weighted_count(is_blank),
        "strict_count": weighted_count(F.isnotnull("number") & is_plain_decimal),
        "lenient_count": weighted_count(F.isnotnull("number") & ~is_plain_decimal),
        "junk_count": weighted_count(F.isnull("number") & ~is_blank),
    }
    profile_df = parsed_df.groupBy(label_col).agg(
        *alias_columns(**counts, min_value=F.min("number"), max_value=F.max("number"))
    )
    return fill_missing_labels(profile_df, label_col, names, zeros=list(counts))
