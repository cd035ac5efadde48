"""Source-to-target reconciliation and referential integrity checks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from rowferry.functions.columns import alias_columns, stack_rows, sum_columns
from rowferry.functions.dates import format_timestamp_micros
from rowferry.functions.keys import to_comparable_string, encode_key
from rowferry.functions.text import recode
from rowferry.operators.frames import (
    fill_missing_labels,
    union_by_name,
    union_with_label,
)
from rowferry.operators.joins import flag_missing

_DIGEST_HASHES = 2


def compute_bucket_digests(
    df: DataFrame, bucket_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each bucket's row count (``rows``) and a ``digest`` of its ``value_cols``.

    Row hashes are summed, so the digest is independent of order and partitioning, duplicate rows do not
    cancel out, and each task shuffles only one partial sum per bucket.
    """
    encoded_df = df.select(
        *bucket_cols, encode_key(df.schema, value_cols).alias("_content")
    )
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "_content").cast("decimal(20,0)"))
        for seed in range(_DIGEST_HASHES)
    ]
    digest = F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)
    return encoded_df.groupBy(*bucket_cols).agg(
        *alias_columns(rows=F.count("*"), digest=digest)
    )


def compare_digests(
    source_df: DataFrame,
    target_df: DataFrame,
    bucket_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per bucket found on either side, with both row counts, ``in_sync`` and both digests."""

    def compute_side_digests(df: DataFrame, side: str) -> DataFrame:
        digests_df = compute_bucket_digests(df, bucket_cols, value_cols)
        return digests_df.withColumnsRenamed(
            {"rows": f"{side}_rows", "digest": f"{side}_digest"}
        )

    metrics = ("source_rows", "target_rows", "source_digest", "target_digest")
    union_df = union_by_name(
        [
            compute_side_digests(source_df, "source"),
            compute_side_digests(target_df, "target"),
        ]
    )
    paired_df = (
        union_df.groupBy(*bucket_cols)
        .agg(*(F.max(name).alias(name) for name in metrics))
        .fillna(0, metrics[:2])
    )
    return paired_df.select(
        *bucket_cols,
        *metrics[:2],
        F.equal_null(*metrics[2:]).alias("in_sync"),
        *metrics[2:],
    )


def find_changed_values(
    source_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Join both sides on the unique ``key_cols`` and return one row per column whose string value differs."""

    def stringify(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *key_cols,
            F.struct(*(_shown(df.schema[name]).alias(name) for name in columns)).alias(
                side
            ),
        )

    value_pairs = {
        name: {"source_value": f"source.{name}", "target_value": f"target.{name}"}
        for name in columns
    }
    return (
        stringify(source_df, "source")
        .join(stringify(target_df, "target"), list(key_cols))
        .where(F.col("source") != F.col("target"))
        .select(*key_cols, stack_rows("column_name", value_pairs))
        .where(~F.equal_null("source_value", "target_value"))
    )


def merge_consecutive_days(
    daily_df: DataFrame, group_col: str, date_col: str, added: Sequence[str]
) -> DataFrame:
    """Merge consecutive days (one row per group and day) into ``date_from``/``date_to`` ranges, summing ``added``."""
    run_key = F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(group_col).orderBy(date_col))
    )
    runs = daily_df.withColumn("_run", run_key).groupBy(group_col, "_run")
    return runs.agg(
        *alias_columns(date_from=F.min(date_col), date_to=F.max(date_col)),
        *sum_columns(*added),
    ).drop("_run")


def count_orphans(
    foreign_keys: Mapping[str, str], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Count blank and orphaned values per foreign key, given as a mapping from child to parent 'table.column'.

    Values are aggregated before the join, so a frequent value is looked up only once.
    """

    def read_ids(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return read_table(table).select(F.col(column).cast("string").alias("id"))

    child_df = (
        union_with_label("link", {child: read_ids(child) for child in foreign_keys})
        .groupBy("link", "id")
        .count()
    )
    parent_df = union_with_label(
        "parent", {parent: read_ids(parent) for parent in foreign_keys.values()}
    )
    flagged_df = flag_missing(
        child_df.withColumn("parent", recode("link", foreign_keys)),
        parent_df,
        ["parent", "id"],
        nulls_match=False,
    )
    is_blank = F.coalesce("id", F.lit("")) == ""
    orphan_id = F.when(F.col("missing") & ~is_blank, F.col("id"))
    counts = {
        "child_rows": F.sum("count"),
        "blank_rows": F.sum(F.when(is_blank, F.col("count"))),
        "orphan_rows": F.sum(F.when(F.isnotnull(orphan_id), F.col("count"))),
        "orphan_values": F.count(orphan_id),
    }
    report_df = flagged_df.groupBy("link").agg(
        *alias_columns(**counts, first_orphan=F.min(orphan_id))
    )
    name_cols = alias_columns(
        child_table=F.substring_index("link", ".", 1),
        child_column=F.substring_index("link", ".", -1),
    )
    return fill_missing_labels(
        report_df, "link", foreign_keys, zeros=list(counts)
    ).select(*name_cols, *counts, "first_orphan")


def _shown(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return format_timestamp_micros(field.name)
    return to_comparable_string(field.name, field.dataType)
