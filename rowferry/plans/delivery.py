"""Write validated rows to a target table, handling rejected rows and concurrent loads.

Concurrent loads never assign the same sequential ID. Versioned tables use optimistic concurrency control: a commit
succeeds only if the table is still at the version its rows were checked against. On a conflict, the load drops the rows
that the other load has written, renumbers the rest after the other load's IDs and retries, so there are no duplicate
keys or ID gaps. For unversioned tables, IDs are first reserved in the journal, which the loads must share.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import Overtaken
from rowferry.operators.constraints import VIOLATIONS_COLUMN
from rowferry.operators.frames import create_empty_df, union_by_name
from rowferry.operators.numbering import (
    offset_id,
    get_high_water_marks,
    add_row_numbers,
)
from rowferry.operators.observing import stage_with_counts
from rowferry.operators.uniqueness import drop_stored_conflicts
from rowferry.plans.migration import Migration, LoadCandidates
from rowferry.sources.stores import (
    FAILED,
    INSERTED,
    OUTCOME,
    SKIPPED,
    Insertion,
    filter_inserted,
)

# Column with the 1-based row number used to assign sequential IDs.
POSITION = "_position"


class LoadWriter:
    """Performs the inserts for a single load and tracks their results.

    Args:
        version: Version of the target table before the load first read it.
        high_water_marks: Maximum value of each sequential ID column at that point.
        holder: Identifies the load across attempts, so that a retry gets the same reserved IDs.

    Attributes:
        inserted, failed: Number of rows inserted, and number rejected by the target.
    """

    def __init__(
        self,
        migration: Migration,
        candidates: LoadCandidates,
        version: int | None,
        high_water_marks: Mapping[str, int],
        holder: str | None,
    ) -> None:
        self._target = migration.target
        self._offer = candidates
        self._holder = holder
        self._ranges = migration.journal.id_ranges(candidates.spec.name)
        self._landed: list[DataFrame] = []
        self._turned_away: list[DataFrame] = []
        self.version = version
        self.marks = dict(high_water_marks)
        self.inserted = self.failed = 0
        # Last version before the first concurrent write. All pending rows were checked against this version.
        self._overtaken_at: int | None = None

    @property
    def was_overtaken(self) -> bool:
        return self._overtaken_at is not None

    def send(self, df: DataFrame, start: int, end: int) -> None:
        """Insert a batch of staged rows. If they need sequential IDs, their positions must cover ``(start, end]``."""
        if self.was_overtaken:
            df, start, end = self._catch_up(df)
        while row_count := end - start:
            if self._offer.serials and self.version is None:
                self.marks = self._ranges.reserve(row_count, self.marks, self._holder)
            insertion = self._insertion(df, start)
            try:
                outcomes_df = self._target.insert(insertion)
            except Overtaken:
                df, start, end = self._catch_up(df)
                continue
            inserted_count = (
                row_count
                if outcomes_df is None
                else row_count - self._note_turned_away(outcomes_df)
            )
            self._landed.append(
                insertion.rows if outcomes_df is None else filter_inserted(outcomes_df)
            )
            self.inserted += inserted_count
            self.marks = {
                name: max_id + row_count for name, max_id in self.marks.items()
            }
            if self.version is not None and inserted_count:
                self.version += 1
            return

    def try_out(self, df: DataFrame) -> DataFrame:
        """Dry-run a row-by-row insert and return the rows the target would accept. The rest are recorded as rejected."""
        numbered_df = (
            add_row_numbers(df, self._offer.order, POSITION)
            if self._offer.serials
            else df
        )
        if (
            outcomes_df := self._target.insert(self._insertion(numbered_df, trial=True))
        ) is None:
            return df
        self._note_turned_away(outcomes_df)
        return filter_inserted(outcomes_df).select(*df.columns)

    def landed(self, template_df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
        """Return the inserted rows as written, plus ``extra_cols``. ``template_df`` supplies the input schema."""
        empty_insertion = self._insertion(
            create_empty_df(template_df.sparkSession, template_df.schema).withColumn(
                POSITION, F.lit(0).cast("bigint")
            )
        )
        columns = list(dict.fromkeys([*empty_insertion.columns, *extra_cols]))
        return union_by_name(
            df.select(*columns) for df in self._landed or [empty_insertion.rows]
        )

    def turned_away(self) -> DataFrame | None:
        """Return the rows the target skipped or rejected, with their ``OUTCOME`` and any ``violations``."""
        if not self._turned_away:
            return None
        return union_by_name(
            df.select(*self._offer.fit.written(df), OUTCOME, VIOLATIONS_COLUMN)
            for df in self._turned_away
        )

    def _insertion(
        self, df: DataFrame, start: int = 0, trial: bool = False
    ) -> Insertion:
        candidates = self._offer
        ids = {
            name: offset_id(POSITION, self.marks[name] - start, width)
            for name, width in candidates.serials.items()
        }
        df = candidates.fit.complete(
            df, ids, leave_unfilled=self._target.fills_defaults
        )
        ordering_kwargs = {"key": candidates.spec.key, "order": candidates.order}
        return Insertion(
            candidates.spec.name,
            df,
            candidates.fit.written(df),
            after=self.version,
            trial=trial,
            **ordering_kwargs,
        )

    def _note_turned_away(self, outcomes_df: DataFrame) -> int:
        conditions = {
            outcome: F.col(OUTCOME) == outcome for outcome in (SKIPPED, FAILED)
        }
        rejected_df, counts = stage_with_counts(
            outcomes_df, conditions, kept=F.col(OUTCOME) != INSERTED
        )
        self.failed += counts[FAILED]
        if rejected_count := sum(counts.values()):
            self._turned_away.append(rejected_df)
        return rejected_count

    def _catch_up(self, df: DataFrame) -> tuple[DataFrame, int, int]:
        """Drop rows that conflict with concurrent inserts and renumber the rest. Reads only the newly added target rows."""
        candidates = self._offer
        if not self.was_overtaken:
            self._overtaken_at = self.version
        self.version = self._target.version(candidates.spec.name)
        added_df = self._target.added_since(candidates.spec.name, self._overtaken_at)
        latest_marks = get_high_water_marks(
            added_df, [name for name in self.marks if name in added_df.columns]
        )
        self.marks = {
            name: max(max_id, latest_marks.get(name, 0))
            for name, max_id in self.marks.items()
        }
        remaining_df = drop_stored_conflicts(
            df,
            added_df,
            [candidates.own_key, *candidates.keys_within(added_df.columns)],
        )
        remaining_df = add_row_numbers(
            remaining_df.drop(POSITION), candidates.order, POSITION
        )
        return remaining_df, 0, remaining_df.count()
