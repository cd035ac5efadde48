"""Load multiple tables in one run."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import SetupError
from rowferry.functions.columns import sum_columns
from rowferry.operators.filters import ALL_DATES, ALL_NUMBERS, DateRange, NumberRange
from rowferry.operators.frames import union_by_name
from rowferry.plans.journal import Report, Status, reports_to_dataframe
from rowferry.plans.load import load
from rowferry.plans.migration import Migration, Plan
from rowferry.session import Scratch, run_concurrently

log = logging.getLogger(__name__)

TOTAL = "TOTAL"
COUNT_COLUMNS = (
    "source_rows",
    "missing_rows",
    "inserted",
    "skipped",
    "failed",
    "errors",
)


def load_tables(
    migration: Migration,
    plans: Sequence[Plan],
    date_range: DateRange = ALL_DATES,
    number_range: NumberRange = ALL_NUMBERS,
    *,
    dry_run: bool = False,
    max_concurrency: int = 6,
    should_stop: Callable[[], bool] = lambda: False,
) -> list[Report]:
    """Load tables in dependency order, up to ``max_concurrency`` at a time, and return one report per table.

    An error in one table does not stop the run. Only its downstream tables are skipped, because they would
    store null foreign keys that no later run could backfill. To resume a cancelled run, run it again.
    """
    plans_by_table = {plan.target.name: plan for plan in plans}
    if len(plans_by_table) < len(plans):
        raise SetupError("a run may load each table only once")
    dependencies = {
        table: plan.depends_on() & plans_by_table.keys()
        for table, plan in plans_by_table.items()
    }
    reports: dict[str, Report] = {}

    def record_not_loaded(
        table: str, status: Status, error: str | None = None
    ) -> Report:
        report = Report(table, status, error=error)
        migration.journal.record(report)
        return report

    def try_load_table(table: str) -> Report:
        if should_stop() or any(
            reports[upstream].status is Status.CANCELLED
            for upstream in dependencies[table]
        ):
            return record_not_loaded(table, Status.CANCELLED)
        if failed_tables := sorted(
            upstream
            for upstream in dependencies[table]
            if reports[upstream].status is Status.ERROR
        ):
            return record_not_loaded(
                table,
                Status.ERROR,
                f"held back by the error in {', '.join(failed_tables)}",
            )
        plan = plans_by_table[table]
        try:
            with Scratch(migration.spark):
                return load(
                    migration,
                    plan,
                    plan.span_from(date_range, number_range),
                    dry_run=dry_run,
                ).report
        except Exception as error:
            log.debug("%s failed", table, exc_info=True)
            return record_not_loaded(table, Status.ERROR, str(error) or repr(error))

    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        tasks = [partial(try_load_table, table) for table in ready_tables]
        reports.update(
            zip(ready_tables, run_concurrently(migration.spark, tasks, max_concurrency))
        )
        sorter.done(*ready_tables)
    return [reports[table] for table in plans_by_table]


def summarize(migration: Migration, reports: Sequence[Report]) -> DataFrame:
    """Save and return a summary with one row of counts per table, plus a totals row."""
    error_flag = (F.col("status") == Status.ERROR.value).cast("bigint")
    reports_df = reports_to_dataframe(migration.spark, reports).withColumn(
        "errors", error_flag
    )
    totals_df = reports_df.select(
        F.lit(TOTAL).alias("table_name"), *sum_columns(*COUNT_COLUMNS)
    )
    return migration.journal.save(
        "summary",
        union_by_name(
            [
                reports_df.select("table_name", *COUNT_COLUMNS, "status", "error"),
                totals_df,
            ]
        ),
    )
