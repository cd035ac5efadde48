"""Dry runs that count the rows a plan would load, without writing to the target."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, sort_nulls_last
from rowferry.functions.keys import format_key
from rowferry.functions.text import null_if_empty
from rowferry.operators.filters import ALL_DATES, ValueRange
from rowferry.operators.frames import union_by_name
from rowferry.plans.journal import Report, Status
from rowferry.plans.migration import Migration, LoadCandidates, Plan


def compare(
    migration: Migration,
    plan: Plan,
    date_range: ValueRange = ALL_DATES,
    samples: int = 10,
) -> DataFrame:
    """Return one row with source, target and missing counts, the lowest missing keys as ``sample_keys``, and ``status``.

    Keys are matched against the target regardless of date, so ``missing_rows`` may differ from source minus target.
    """
    candidates = plan.offer_keys(migration, date_range)
    status = F.when(F.col("missing_rows") > 0, Status.DRY_RUN.value).otherwise(
        Status.OK.value
    )
    return _compute_counts(candidates).select(
        "*",
        *alias_columns(sample_keys=_sample_keys(candidates, samples), status=status)
    )


def compare_plans(
    migration: Migration, plans: Iterable[Plan], date_range: ValueRange = ALL_DATES
) -> DataFrame:
    """Return one row per plan with ``table_name``, ``source_rows``, ``target_rows`` and ``missing_rows``."""
    return union_by_name(
        _compute_counts(plan.offer_keys(migration, date_range)) for plan in plans
    )


def get_first_missing_rows(candidates: LoadCandidates, limit: int) -> DataFrame:
    """Return the first ``limit`` missing rows in key order."""
    return candidates.missing.orderBy(*sort_nulls_last(candidates.spec.key)).limit(
        limit
    )


def build_dry_run_report(candidates: LoadCandidates) -> Report:
    (counts,) = _compute_counts(candidates).collect()
    status = Status.DRY_RUN if counts.missing_rows else Status.OK
    return Report(
        **counts.asDict(), status=status, inserted=0, warnings=candidates.warnings
    )


def _compute_counts(candidates: LoadCandidates) -> DataFrame:
    def count_rows(df: DataFrame | None) -> Column:
        return (
            F.lit(None).cast("bigint") if df is None else df.groupBy().count().scalar()
        )

    summary_cols = alias_columns(
        table_name=F.lit(candidates.spec.name),
        source_rows=count_rows(candidates.source),
        target_rows=count_rows(candidates.stored_in_span()),
        missing_rows=count_rows(candidates.missing),
    )
    return candidates.source.sparkSession.range(1, numPartitions=1).select(
        *summary_cols
    )


def _sample_keys(candidates: LoadCandidates, samples: int) -> Column:
    key_cols = candidates.spec.key
    nulls_last_cols = [
        expr for name in key_cols for expr in (F.isnull(name), F.col(name))
    ]
    sortable_key = F.struct(
        *nulls_last_cols,
        format_key(candidates.missing.schema, key_cols).alias("_shown")
    )
    formatted_keys = F.array_join(
        F.sort_array(F.collect_list(sortable_key))["_shown"], "; "
    )
    return (
        get_first_missing_rows(candidates, samples)
        .agg(null_if_empty(formatted_keys))
        .scalar()
    )
