"""Database-style constraint enforcement for file-based tables, independent of what each load declares."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import RowsRefused
from rowferry.files import Location
from rowferry.operators.constraints import VIOLATIONS_COLUMN, Constraint, tag_violations
from rowferry.operators.frames import union_by_name
from rowferry.operators.grouping import get_tiebreak_columns
from rowferry.operators.numbering import get_high_water_marks, add_row_numbers
from rowferry.operators.uniqueness import UniqueKey, deduplicate_in_order
from rowferry.session import stage_as_table
from rowferry.sources.keys import drop_table_conflicts
from rowferry.sources.sequences import IdRangeAllocator
from rowferry.sources.stores import (
    FAILED,
    INSERTED,
    OUTCOME,
    SKIPPED,
    Insertion,
    Store,
    StoreWrapper,
    filter_inserted,
)

_ROW_POSITION = "_place"


@dataclass(frozen=True)
class TableRules:
    """The constraints, unique keys and identity column enforced on a table.

    Attributes:
        constraints: Row constraints. An invalid row fails with the label of the first one it violates.
        unique: Unique keys. A valid row is skipped if it conflicts with a stored or earlier row on any of them.
        identity: An auto-increment bigint column. Explicitly supplied IDs are preserved, and the sequence then
            continues from the largest.
    """

    constraints: Sequence[Constraint] = ()
    unique: Sequence[UniqueKey] = ()
    identity: str | None = None


class EnforcingStore(StoreWrapper):
    """Enforces ``rules`` on a store with no native constraints. Identity column state is persisted in ``folder``.

    Rules are evaluated by the tasks that stage the rows, so the cost does not depend on how many rows are rejected.
    ``describe`` does not report these rules.
    """

    def __init__(
        self, base: Store, rules: Mapping[str, TableRules], folder: str
    ) -> None:
        super().__init__(base)
        self.rules = rules
        self._sequences = Location(base.spark, folder)

    def append(self, table: str, df: DataFrame) -> None:
        result = self.insert(Insertion(table, df, df.columns))
        if result is not None and (
            row := result.where(F.col(OUTCOME) != INSERTED)
            .select(VIOLATIONS_COLUMN)
            .first()
        ):
            raise RowsRefused(
                row[VIOLATIONS_COLUMN] or f"a unique key of {table} is taken"
            )

    def insert(self, insertion: Insertion) -> DataFrame | None:
        if (rules := self.rules.get(insertion.table)) is None:
            return self.base.insert(insertion)
        tagged_df = tag_violations(insertion.rows, rules.constraints)
        tagged_df = tagged_df.withColumn(
            VIOLATIONS_COLUMN, F.substring_index(VIOLATIONS_COLUMN, ",", 1)
        )
        tagged_df = stage_as_table(
            tagged_df.withColumn(_ROW_POSITION, F.monotonically_increasing_id())
        )

        keys = [
            key for key in rules.unique if set(key.columns) <= set(insertion.columns)
        ]
        new_df = drop_table_conflicts(
            self.base,
            insertion.table,
            tagged_df.where(F.isnull(VIOLATIONS_COLUMN)),
            keys,
        )
        valid_df = (
            new_df
            if insertion.trial
            else deduplicate_in_order(new_df, keys, [*insertion.order, _ROW_POSITION])
        )
        joined_df = tagged_df.join(
            valid_df.select(_ROW_POSITION, F.lit(INSERTED).alias(OUTCOME)),
            _ROW_POSITION,
            "left",
        )
        outcome = F.coalesce(
            OUTCOME, F.when(F.isnull(VIOLATIONS_COLUMN), SKIPPED).otherwise(FAILED)
        )
        outcomes_df = stage_as_table(joined_df.withColumn(OUTCOME, outcome))

        accepted = replace(
            insertion,
            rows=filter_inserted(outcomes_df).drop(
                OUTCOME, VIOLATIONS_COLUMN, _ROW_POSITION
            ),
        )
        if rules.identity and not insertion.trial:
            accepted = self._with_identity(accepted, rules.identity)
        if (
            not accepted.rows.isEmpty()
            and (base_outcomes_df := self.base.insert(accepted)) is not None
        ):
            outcomes_df = union_by_name(
                [outcomes_df.where(F.col(OUTCOME) != INSERTED), base_outcomes_df]
            )
        return outcomes_df.select(*insertion.rows.columns, OUTCOME, VIOLATIONS_COLUMN)

    def next_id(self, table: str) -> int:
        """Return the ID that would be assigned to the next row inserted without one."""
        return self._ranges(table).last_ids().get(self.rules[table].identity, 0) + 1

    def _with_identity(self, insertion: Insertion, identity: str) -> Insertion:
        """Assign IDs unless supplied. The sequence advances before the write, so a crash cannot leave it behind."""
        stored_ids_df = self.base.read(insertion.table).select(identity)
        allocator = self._ranges(insertion.table)
        if identity in insertion.columns:
            allocator.reserve(
                0,
                get_high_water_marks(
                    stored_ids_df.union(insertion.rows.select(identity)), [identity]
                ),
            )
            return insertion
        numbered_df = add_row_numbers(
            insertion.rows,
            [*insertion.order, *get_tiebreak_columns(insertion.rows)],
            identity,
        )
        offset = allocator.reserve(
            numbered_df.count(), get_high_water_marks(stored_ids_df, [identity])
        )[identity]
        numbered_df = numbered_df.withColumn(identity, F.col(identity) + offset)
        return replace(
            insertion, rows=numbered_df, columns=[identity, *insertion.columns]
        )

    def _ranges(self, table: str) -> IdRangeAllocator:
        return IdRangeAllocator(self._sequences / table)
