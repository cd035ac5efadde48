"""Skew-tolerant joins that keep each row exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from rowferry.functions.columns import all_of, all_not_null
from rowferry.functions.dates import date_of
from rowferry.functions.keys import to_comparable_string
from rowferry.operators.frames import union_by_name
from rowferry.operators.grouping import get_tiebreak_columns

# One or more column names shared by both sides, or a mapping from left to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]


def attach(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``. Null keys never match.

    Spark broadcasts ``lookup_df`` if it is below the session's broadcast threshold. Otherwise adaptive query
    execution splits skewed partitions, which it can do only when the join reads both sides directly from a
    shuffle and no downstream step relies on its partitioning. Null-safe equality guarantees both: it partitions
    on derived expressions, so the join shares no shuffle with an upstream or downstream aggregation.
    """
    key_pairs = _normalise_join_keys(on)
    key_aliases = {
        right: f"_detail_key{index}" for index, right in enumerate(key_pairs.values())
    }
    lookup_df = lookup_df.where(all_not_null(key_aliases)).withColumnsRenamed(
        key_aliases
    )
    conditions = [
        F.equal_null(left, key_aliases[right]) for left, right in key_pairs.items()
    ]
    if how in ("inner", "left_semi"):
        df = df.where(all_not_null(key_pairs))
    else:
        # Add a salt to the join key: 0 for non-null keys, and an arbitrary value for null keys, which never match.
        salt = F.when(all_not_null(key_pairs), 0).otherwise(null_key_salt(df))
        conditions.append(salt == F.when(all_not_null(key_aliases.values()), 0))
    return df.join(lookup_df, all_of(conditions), how).drop(*key_aliases.values())


def null_key_salt(df: DataFrame) -> Column:
    """Return a salt that distributes rows with null keys, which would otherwise all be shuffled to one task.

    The salt is the hash of the first scalar column, which is usually an id.
    """
    return F.hash(F.lit(0), *get_tiebreak_columns(df)[:1])


def repartition_by_key(parents_df: DataFrame, key: str) -> DataFrame:
    """Repartition ``parents_df`` by ``key`` into the full number of shuffle partitions, regardless of its size.

    When Spark broadcasts the child table, the parent's partition count sets the parallelism for the much larger
    join output. A subsequent plain join on ``key`` reuses this shuffle.
    """
    return parents_df.repartition(
        int(parents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def left_join_children(
    parents_df: DataFrame, children_df: DataFrame, on: str
) -> DataFrame:
    """Left join parents to their children, returning one row per child and one per childless parent.

    Spark cannot split a skewed key on the nullable side of an outer join, so this unions an anti join and an inner join.
    """
    return union_by_name(
        [
            anti_join(parents_df, children_df, on, nulls_match=False),
            attach(children_df, parents_df, on, "inner"),
        ]
    )


def anti_join(
    source: DataFrame,
    target: DataFrame,
    on: JoinKeys,
    nulls_match: bool = True,
    variant: str | None = None,
) -> DataFrame:
    """Return the source rows whose key is not in the target. Source rows with duplicate keys are all kept.

    Key columns of different types are compared as strings. Only the target's distinct keys are shuffled.
    If ``nulls_match`` is false, a key containing a null never matches. A target row with a non-null value in the
    ``variant`` column matches only source rows with the same value.
    """
    keys_df, condition = target_keys(source, target, on, nulls_match, variant)
    return source.join(keys_df.distinct(), condition, "left_anti")


def within_range_of(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is null or between the minimum and maximum of the single-column ``values_df``.

    The bounds are pushed down to Parquet statistics and database indexes. If keys increase over time, a batch
    therefore reads only the part of a large history table that it could match.
    """
    (field,), data_type = values_df.schema, df.schema[column].dataType
    if field.dataType != data_type or not isinstance(
        data_type, (StringType, IntegralType, DateType, TimestampNTZType)
    ):
        return df
    bounds = values_df.agg(
        F.min(field.name).cast("string"), F.max(field.name).cast("string")
    ).first()
    return df.where(
        F.isnull(column)
        | F.col(column).between(*(F.lit(bound).cast(data_type) for bound in bounds))
    )


def flag_missing(
    source: DataFrame,
    target: DataFrame,
    on: JoinKeys,
    flag: str = "missing",
    nulls_match: bool = True,
) -> DataFrame:
    """Return all source rows, with ``flag`` set to true for those that ``anti_join`` would return."""
    keys_df, condition = target_keys(source, target, on, nulls_match)
    joined_df = source.join(
        keys_df.distinct().withColumn("_found", F.lit(True)), condition, "left"
    )
    return joined_df.withColumn(flag, F.isnull("_found")).drop(
        "_found", *keys_df.columns
    )


def asof_join_before_day(
    df: DataFrame, events_df: DataFrame, on: str, asof_time: str, event_time: str
) -> DataFrame:
    """As-of join each row to the latest event with the same ``on`` key from any day before that of ``asof_time``.

    ``events_df`` contains ``on``, ``event_time`` and the payload columns to add. The highest payload values break ties.
    Both sides are first aggregated to one row per key and day, so the size of each window partition is bounded by
    the number of days, regardless of how many rows the key has.
    """
    payload_columns = [
        name for name in events_df.columns if name not in (on, event_time)
    ]
    df = df.withColumn("_day", date_of(asof_time))
    probe_df = df.select(on, "_day", F.lit(True).alias("_asked"))
    shifted_events_df = events_df.select(
        on,
        F.date_add(date_of(event_time), 1).alias("_day"),
        F.struct(event_time, *payload_columns).alias("_event"),
    )
    window = (
        Window.partitionBy(on).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_events_df = (
        union_by_name([probe_df, shifted_events_df])
        .where(all_not_null([on, "_day"]))
        .groupBy(on, "_day")
        .agg(F.max("_asked").alias("_asked"), F.max("_event").alias("_event"))
        .withColumn("_event", F.max("_event").over(window))
        .where("_asked")
        .select(on, "_day", *(f"_event.{name}" for name in payload_columns))
    )
    return attach(df, latest_events_df, [on, "_day"]).drop("_day")


def _normalise_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _is_natively_comparable(left: DataType, right: DataType) -> bool:
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return True
    return left == right and not isinstance(left, MapType)


def target_keys(
    source: DataFrame,
    target: DataFrame,
    on: JoinKeys,
    nulls_match: bool,
    variant: str | None = None,
) -> tuple[DataFrame, Column]:
    """Return the target's keys and the join condition that ``anti_join`` uses to match source rows to them."""
    keys, conditions = [], []
    for index, (left, right) in enumerate(_normalise_join_keys(on).items()):
        left_type = source.schema[left].dataType
        right_type = target.schema[right].dataType
        if _is_natively_comparable(left_type, right_type):
            source_key, target_key = F.col(left), F.col(right)
        else:
            source_key = to_comparable_string(left, left_type)
            target_key = to_comparable_string(right, right_type)
        key_alias = f"_target_key{index}"
        keys.append(target_key.alias(key_alias))
        conditions.append(
            F.equal_null(source_key, key_alias)
            if nulls_match
            else source_key == F.col(key_alias)
        )
    if variant:
        keys.append(F.col(variant).alias("_target_variant"))
        conditions.append(
            F.isnull("_target_variant") | (F.col("_target_variant") == F.col(variant))
        )
    return target.select(*keys), all_of(conditions)
