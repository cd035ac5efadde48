"""Classify and summarise a log of rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.messages import extract_error_field, mask_message
from rowferry.operators.grouping import join_sorted, collect_smallest_values


def add_failure_reason(failures_df: DataFrame) -> DataFrame:
    """Add the masked ``reason`` and the ``field`` extracted from each ``message``. Null messages become empty."""
    filled_df = failures_df.fillna({"message": ""})
    return filled_df.withColumns(
        {"reason": mask_message("message"), "field": extract_error_field("message")}
    )


def group_by_reason(failures_df: DataFrame, samples: int = 5) -> DataFrame:
    """Return the ``failures`` count, ``first_message``, affected ``fields`` and ``sample_keys`` for each reason.

    The input must have the columns ``message``, ``logged_at`` and ``row_key``.
    """
    reasons_df = add_failure_reason(failures_df)
    aggregates = alias_columns(
        failures=F.count("*"),
        first_message=F.min(F.struct("logged_at", "message"))["message"],
        fields=join_sorted(F.collect_set("field")),
    )
    sample_keys_df = collect_smallest_values(
        reasons_df, ["reason"], "row_key", samples, "sample_keys"
    )
    return (
        reasons_df.groupBy("reason")
        .agg(*aggregates)
        .join(sample_keys_df, "reason", "left")
    )
