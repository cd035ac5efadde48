"""Diagnose why missing rows fail to load. Validates every row without writing to the target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.keys import format_key
from rowferry.operators.constraints import build_fault, tag_first_fault
from rowferry.operators.filters import ALL_DATES, ValueRange
from rowferry.operators.grouping import top_n_per_group
from rowferry.operators.joins import flag_missing
from rowferry.operators.uniqueness import deduplicate_in_order, with_conflicting_id
from rowferry.plans.journal import Report, Status
from rowferry.plans.migration import Migration, LoadCandidates, Plan
from rowferry.session import stage

# Reason codes in addition to those reported by constraints.
CONFLICTS_WITH_TARGET = "unique"
CONFLICTS_IN_LOAD = "collides_in_load"
LOADABLE = "loads"
LOADABLE_ALONE = "loads_alone"

_FAILURE_CAUSE = "_fault"


def diagnose(
    migration: Migration,
    plan: Plan,
    date_range: ValueRange = ALL_DATES,
    *,
    alone: bool = False,
    samples: int = 5,
    **aggregations: Column,
) -> DataFrame:
    """Group the missing rows by the first check that each one fails.

    Returns ``reason``, the failing ``field``, ``row_count``, any extra ``aggregations``, the lowest keys as
    ``sample_keys``, and the field's value in the first sampled row as ``sample_value``. With ``alone``,
    conflicts between rows of the same load are ignored. The totals are recorded in the journal as a dry run.
    """
    candidates = plan.offer(migration, date_range)
    summary_df = stage(
        _summarize(
            _with_failure_causes(candidates, alone),
            candidates.spec.key,
            samples,
            alias_columns(**aggregations),
        )
    )
    migration.journal.record(_report(candidates, summary_df))
    return summary_df


def diagnose_each(
    migration: Migration, plan: Plan, date_range: ValueRange = ALL_DATES
) -> DataFrame:
    """Validate each missing row independently of the other rows in the load.

    Returns the row's key, its first failure ``reason``, the failing ``field`` and its ``bad_value``. For a unique key
    conflict, the last two list all of that key's columns, and ``clashes_with`` is the lowest conflicting target key.
    """
    candidates = plan.offer(migration, date_range)
    key_cols = candidates.spec.key
    df = tag_first_fault(
        candidates.missing,
        candidates.fit.constraints(candidates.missing.schema),
        _FAILURE_CAUSE,
    )
    df = candidates.fit.convert(
        df.withColumns(
            {"_key": F.struct(*key_cols), "_clashes_with": F.lit(None).cast("string")}
        )
    )
    target_key = F.struct(
        *key_cols, _format_key(candidates.stored, key_cols).alias("_shown")
    )
    for unique_key in candidates.stored_unique_keys:
        df = with_conflicting_id(
            df, candidates.stored, unique_key, target_key, "_holder"
        )
        has_conflict = F.isnull(_FAILURE_CAUSE) & F.isnotnull("_holder")
        key_values = F.concat_ws(
            ", ", *(F.col(name).cast("string") for name in unique_key.columns)
        )
        df = df.withColumn(
            "_clashes_with",
            F.coalesce("_clashes_with", F.when(has_conflict, F.col("_holder._shown"))),
        )
        df = _assign_cause(
            df,
            has_conflict,
            build_fault(
                CONFLICTS_WITH_TARGET, ", ".join(unique_key.columns), key_values
            ),
        ).drop("_holder")
    detail_cols = alias_columns(
        bad_value=f"{_FAILURE_CAUSE}.value", clashes_with="_clashes_with"
    )
    df = _assign_cause(df, F.lit(True), build_fault(LOADABLE_ALONE))
    return df.select(
        "_key.*", f"{_FAILURE_CAUSE}.reason", f"{_FAILURE_CAUSE}.field", *detail_cols
    )


def _format_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return (
        F.col(key_cols[0]).cast("string")
        if len(key_cols) == 1
        else format_key(df.schema, key_cols)
    )


def _with_failure_causes(candidates: LoadCandidates, alone: bool) -> DataFrame:
    df = tag_first_fault(
        candidates.missing,
        candidates.fit.constraints(candidates.missing.schema),
        _FAILURE_CAUSE,
    )
    df = candidates.fit.convert(df)
    for key in candidates.stored_unique_keys:
        existing_df = key.comparable(candidates.stored.where(key.applies()))
        df = flag_missing(key.comparable(df), existing_df, key.compared, "_free")
        df = _assign_cause(
            df, ~F.col("_free"), build_fault(CONFLICTS_WITH_TARGET)
        ).drop("_free")
    if not alone and candidates.unique_keys:
        df = stage(df.withColumn("_row", F.monotonically_increasing_id()))
        deduped_df = deduplicate_in_order(
            df.where(F.isnull(_FAILURE_CAUSE)), candidates.unique_keys, candidates.order
        )
        keys_label = " or ".join(
            ",".join(key.columns) for key in candidates.unique_keys
        )
        df = flag_missing(df, deduped_df, "_row", "_loses", nulls_match=False)
        df = _assign_cause(
            df, F.col("_loses"), build_fault(CONFLICTS_IN_LOAD, keys_label)
        )
    return _assign_cause(
        df, F.lit(True), build_fault(LOADABLE_ALONE if alone else LOADABLE)
    )


def _assign_cause(df: DataFrame, condition: Column, cause: Column) -> DataFrame:
    return df.withColumn(
        _FAILURE_CAUSE, F.coalesce(_FAILURE_CAUSE, F.when(condition, cause))
    )


def _summarize(
    df: DataFrame, key_cols: Sequence[str], samples: int, aggregations: list[Column]
) -> DataFrame:
    df = df.withColumn("_cause", F.col(_FAILURE_CAUSE).dropFields("value"))
    counts_df = df.groupBy("_cause").agg(F.count("*").alias("row_count"), *aggregations)

    sorted_samples = F.sort_array(
        F.collect_list(
            F.struct(
                "_rank",
                _format_key(df, key_cols).alias("key"),
                f"{_FAILURE_CAUSE}.value",
            )
        )
    )
    samples_df = (
        top_n_per_group(df, ["_cause"], key_cols, samples, "_rank")
        .groupBy("_cause")
        .agg(
            *alias_columns(
                sample_keys=F.array_join(sorted_samples["key"], ",", "NULL"),
                sample_value=sorted_samples[0]["value"],
            )
        )
    )
    return counts_df.join(samples_df, "_cause").select("_cause.*", "*").drop("_cause")


def _report(candidates: LoadCandidates, summary_df: DataFrame) -> Report:
    counts = summary_df.select("reason", "row_count").collect()
    missing_count = sum(count for _, count in counts)
    loadable_count = sum(
        count for reason, count in counts if reason in (LOADABLE, LOADABLE_ALONE)
    )
    conflict_count = sum(
        count
        for reason, count in counts
        if reason in (CONFLICTS_WITH_TARGET, CONFLICTS_IN_LOAD)
    )
    return Report(
        candidates.spec.name,
        Status.DRY_RUN if missing_count else Status.OK,
        missing_rows=missing_count,
        loadable=loadable_count,
        inserted=0,
        skipped=conflict_count,
        failed=missing_count - loadable_count - conflict_count,
    )
