"""Load one table: validate the missing rows, assign sequential IDs, append them and report the result."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowferry.functions.columns import order_names
from rowferry.operators.constraints import VIOLATIONS_COLUMN, tag_violations
from rowferry.operators.filters import ALL_DATES, ValueRange
from rowferry.operators.numbering import get_high_water_marks, add_row_numbers
from rowferry.operators.observing import RowCounter, stage_with_counts
from rowferry.operators.uniqueness import UniqueKey, deduplicate_in_order
from rowferry.plans.compare import build_dry_run_report
from rowferry.plans.delivery import POSITION, LoadWriter
from rowferry.plans.fitting import ORIGINAL_KEY
from rowferry.plans.journal import Report, Status
from rowferry.plans.migration import IS_MISSING, Migration, Plan
from rowferry.plans.tally import Tally, get_warning_columns
from rowferry.session import Scratch, run_concurrently, stage_as_table
from rowferry.sources.keys import drop_table_conflicts
from rowferry.sources.stores import FAILED, OUTCOME

# Rows rejected by the target itself are quarantined under "<table>.refused".
REJECTED = "refused"

_ROW = "_row"


@dataclass(frozen=True)
class Pacing:
    """Split an append into up to ``commits`` batches, calling ``should_stop(rows_appended)`` before each.

    Batches are written in sequential ID order, so a cancelled load leaves no gaps and the next load produces
    the same rows and IDs as an uninterrupted one.
    """

    commits: int
    should_stop: Callable[[int], bool] = lambda rows_appended: False

    def stretches(self, row_count: int) -> Iterator[tuple[int, int]]:
        """Yield the start and end row offsets of each commit until ``should_stop`` returns true."""
        for start, end in pairwise(
            sorted({row_count * i // self.commits for i in range(self.commits + 1)})
        ):
            if self.should_stop(start):
                return
            yield start, end


SINGLE_COMMIT = Pacing(commits=1)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. The DataFrames are ``None`` after a dry run.

    Attributes:
        appended: The inserted rows, with any source fields used to order them as trailing columns.
        rejected: The rows that violated a declared constraint, with their ``violations``.
        turned_away: The rows that the target itself did not insert, if any. Each has an ``_outcome`` of
            'skipped' or 'failed'; failed rows carry the target's error in ``violations``.
    """

    report: Report
    appended: DataFrame | None = None
    rejected: DataFrame | None = None
    turned_away: DataFrame | None = None


def load(
    migration: Migration,
    plan: Plan,
    span: ValueRange = ALL_DATES,
    *,
    dry_run: bool = False,
    pacing: Pacing = SINGLE_COMMIT,
    attempt_of: str | None = None,
    after: Report | None = None,
) -> LoadResult:
    """Append the rows of ``span`` that the target lacks. Stored rows never change, so a rerun is safe.

    A row that breaks a constraint goes to the journal's quarantine without stopping the others, and takes
    no running id. So does any number of rows that the target itself refuses, though those have used up their ids.
    A row that does not get in keeps no other out. A row that the quarantine holds is not added again; if loads name
    what they are an ``attempt_of``, that name decides. ``after`` is the report of the plan's load just before, and
    saves measuring the target again. Of all that the load stages, only what its result reads is kept.
    """
    if dry_run:
        start_time = time.monotonic()
        return _record_result(
            migration,
            LoadResult(build_dry_run_report(plan.offer_keys(migration, span))),
            start_time,
        )
    with Scratch(migration.spark) as scratch:
        result = PreparedLoad(
            migration, plan, span, attempt_of=attempt_of, after=after
        ).finish(pacing)
        for df in (result.appended, result.rejected, result.turned_away):
            if df is not None:
                scratch.keep(df)
        return result


class PreparedLoad:
    """The first phase of ``load``: find, validate and stage the missing rows without writing to the target.

    The source is evaluated once, and the report's counts are collected in the same pass.
    """

    def __init__(
        self,
        migration: Migration,
        plan: Plan,
        span: ValueRange = ALL_DATES,
        *,
        attempt_of: str | None = None,
        after: Report | None = None,
    ) -> None:
        self._migration = migration
        self._attempt_of = attempt_of
        self._started = time.monotonic()
        version = migration.target.version(plan.target.name)
        self._counter = RowCounter()
        self._offer = candidates = plan.offer(migration, span, self._counter)
        self._values = self._with_order(
            [name for name in candidates.fit.columns if name not in candidates.serials]
        )
        # The first key column, if it is an integer: its sequence in the target must advance past the copied IDs.
        self._copied_ids = [
            name
            for name in candidates.spec.key[:1]
            if isinstance(candidates.fit.types.get(name), IntegralType)
        ]

        after = after if after and after.target_version == version else None
        tasks = [
            self._screen,
            lambda: self._last_ids(after),
            lambda: self._rows_in_target(after),
        ]
        self._tally, self._marks, self._target_rows = run_concurrently(
            migration.spark, tasks
        )
        max_serials = {name: self._marks[name] for name in candidates.serials}
        self._delivery = LoadWriter(
            migration, candidates, version, max_serials, attempt_of
        )

    def finish(self, pacing: Pacing = SINGLE_COMMIT) -> LoadResult:
        """Append the valid rows, quarantine the failed ones and record the report."""
        candidates = self._offer
        tally = self._tally
        writer = self._delivery
        extra_columns = [ORIGINAL_KEY] if tally.altered_keys else []
        valid_df = candidates.fit.convert(
            tally.staged.where(F.isnull(VIOLATIONS_COLUMN)).select(
                *self._values, *extra_columns, _ROW
            )
        )
        invalid_df = tally.staged.where(F.isnotnull(VIOLATIONS_COLUMN)).select(
            *self._values, VIOLATIONS_COLUMN
        )

        tasks = [
            tally.unmatched_codes,
            lambda: self._counter.result(lambda: candidates.source.count()),
        ]
        unmatched_counts, source_count, unsent_count = run_concurrently(
            self._migration.spark,
            [*tasks, lambda: self._deliver(valid_df, invalid_df, pacing)],
        )
        appended_df = writer.landed(valid_df, order_names(candidates.order))
        report = self._report(
            appended_df,
            unsent_count,
            source_rows=source_count,
            unmatched_codes=unmatched_counts,
        )
        return _record_result(
            self._migration,
            LoadResult(report, appended_df, invalid_df, writer.turned_away()),
            self._started,
        )

    def _screen(self) -> Tally:
        candidates = self._offer
        tagged_df = tag_violations(
            candidates.missing,
            candidates.fit.constraints(candidates.missing.schema),
            candidates.missing_like,
        )
        flag_columns = [IS_MISSING] if IS_MISSING in tagged_df.columns else []
        row_id = F.monotonically_increasing_id().alias(_ROW)
        tagged_df = tagged_df.select(
            *self._values,
            VIOLATIONS_COLUMN,
            *get_warning_columns(tagged_df),
            *flag_columns,
            row_id,
        )
        self._counter.start()
        return Tally.of(tagged_df, F.col(IS_MISSING) if flag_columns else F.lit(True))

    def _deliver(
        self, valid_df: DataFrame, invalid_df: DataFrame, pacing: Pacing
    ) -> int:
        """Write valid rows, quarantine failures and return the number of loadable rows left unsent by a cancellation."""
        candidates = self._offer
        writer = self._delivery
        journal = self._migration.journal
        dedup_columns = [
            name
            for name in candidates.fit.columns
            if name not in (*candidates.serials, *candidates.random_columns)
        ]
        candidates.fit.require_values(self._migration.target.fills_defaults)

        def quarantine_invalid_rows() -> None:
            if self._tally.failed:
                journal.set_aside(
                    candidates.spec.name, invalid_df, dedup_columns, self._attempt_of
                )

        def prepare_initial_insert() -> tuple[DataFrame, int]:
            conflict_free_df = drop_table_conflicts(
                self._migration.target,
                candidates.spec.name,
                valid_df,
                candidates.stored_unique_keys,
            )
            return self._admit(conflict_free_df, numbered=pacing.commits > 1)

        (insert_df, count), _ = run_concurrently(
            self._migration.spark, [prepare_initial_insert, quarantine_invalid_rows]
        )
        sent = 0
        for start, sent in pacing.stretches(count):
            batch_df = (
                insert_df
                if sent - start == count
                else insert_df.where(F.col(POSITION).between(start + 1, sent))
            )
            writer.send(batch_df, start, sent)
        if writer.inserted < sent == count < self._tally.rows - self._tally.failed:
            self._offer_again(valid_df, insert_df)
        if writer.failed:
            failed_df = (
                writer.turned_away().where(F.col(OUTCOME) == FAILED).drop(OUTCOME)
            )
            journal.set_aside(
                f"{candidates.spec.name}.{REJECTED}", failed_df, dedup_columns
            )
        return count - sent

    def _admit(self, df: DataFrame, numbered: bool = False) -> tuple[DataFrame, int]:
        """Deduplicate in order and return the rows with their count. Later appends do not affect the result."""
        candidates = self._offer
        count = self._tally.rows - self._tally.failed
        if self._tally.altered_keys:
            # Cleaning may have produced duplicate keys. Prefer the row whose key was unchanged.
            ranked_df = df.withColumn(ORIGINAL_KEY, F.coalesce(ORIGINAL_KEY, F.lit("")))
            df = deduplicate_in_order(
                ranked_df, [UniqueKey(candidates.spec.key)], [ORIGINAL_KEY]
            )
        if candidates.unique_keys or self._tally.altered_keys:
            all_rows = F.lit(True)
            df, counts = stage_with_counts(
                deduplicate_in_order(df, candidates.unique_keys, candidates.order),
                {"n": all_rows},
                all_rows,
            )
            count = counts["n"]
        return (
            add_row_numbers(df, candidates.order, POSITION)
            if count and (numbered or candidates.serials)
            else df
        ), count

    def _offer_again(self, pending_df: DataFrame, insert_df: DataFrame) -> None:
        """Retry rows that were dropped only as duplicates of a row that was not inserted.

        A trial insert runs first, so the number of rounds does not grow with the number of bad rows sharing a key.
        """
        candidates, writer = self._offer, self._delivery
        unique_keys = [candidates.own_key, *candidates.stored_unique_keys]
        while True:
            remaining_df = pending_df.join(
                insert_df.select(_ROW), _ROW, "left_anti"
            ).select(*pending_df.columns)
            pending_df = stage_as_table(
                drop_table_conflicts(
                    self._migration.target,
                    candidates.spec.name,
                    remaining_df,
                    unique_keys,
                )
            )
            if pending_df.isEmpty():
                return
            pending_df = writer.try_out(pending_df)
            inserted_before = writer.inserted
            insert_df, count = self._admit(pending_df)
            writer.send(insert_df, 0, count)
            if writer.inserted == inserted_before + count:
                return

    def _last_ids(self, after: Report | None) -> dict[str, int]:
        candidates = self._offer
        if after:
            return {
                name: after.next_ids[name] - 1
                for name in (*candidates.serials, *self._copied_ids)
            }
        max_copied_ids = (
            get_high_water_marks(candidates.stored_keys(), self._copied_ids)
            if self._copied_ids
            else {}
        )
        return max_copied_ids | candidates.last_serials()

    def _rows_in_target(self, after: Report | None) -> int | None:
        if after:
            return (
                None
                if after.target_rows is None
                else after.target_rows + after.inserted
            )
        return (
            None
            if (in_range_df := self._offer.stored_in_span()) is None
            else in_range_df.count()
        )

    def _report(
        self, appended_df: DataFrame, unsent_count: int, **metrics: object
    ) -> Report:
        candidates = self._offer
        tally = self._tally
        writer = self._delivery
        max_copied_ids = get_high_water_marks(appended_df, self._copied_ids)
        last_ids = writer.marks | {
            name: max(self._marks[name], max_id)
            for name, max_id in max_copied_ids.items()
        }
        failed = tally.failed + writer.failed
        loadable = writer.inserted + unsent_count
        truncation_warnings = [
            f"{count} values of {name} are cut to {candidates.spec.lengths[name]} characters"
            for name, count in tally.cut_values.items()
        ]
        return Report(
            candidates.spec.name,
            status=(
                Status.CANCELLED
                if unsent_count
                else Status.PARTIAL if failed else Status.OK
            ),
            target_rows=self._target_rows,
            missing_rows=tally.rows,
            loadable=loadable,
            inserted=writer.inserted,
            skipped=tally.rows - failed - loadable,
            failed=failed,
            cut_values=tally.cut_values,
            next_ids={name: last_id + 1 for name, last_id in last_ids.items()},
            target_version=None if writer.was_overtaken else writer.version,
            warnings=[*candidates.warnings, *truncation_warnings],
            **metrics,
        )

    def _with_order(self, columns: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*columns, *order_names(self._offer.order)]))


def _record_result(
    migration: Migration, result: LoadResult, start_time: float
) -> LoadResult:
    report = replace(result.report, seconds=round(time.monotonic() - start_time, 3))
    migration.journal.record(report)
    return replace(result, report=report)
