"""The counts that a load reports about its missing rows, taken while those are staged."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.operators.constraints import VIOLATIONS_COLUMN
from rowferry.operators.lookups import UNMATCHED_PREFIX
from rowferry.operators.observing import stage_with_counts
from rowferry.plans.fitting import ORIGINAL_KEY, TRUNCATED_PREFIX

_ROW_COUNT = "_rows"


@dataclass(frozen=True)
class Tally:
    """``staged`` rows, and per column that notes a fault or a loss, how many of them have such a note."""

    staged: DataFrame
    noted: dict[str, int]

    @classmethod
    def of(cls, checked: DataFrame, kept: Column) -> "Tally":
        """Stage those of the ``checked`` rows that are ``kept``."""
        counted = {
            name: F.isnotnull(name)
            for name in (VIOLATIONS_COLUMN, *get_warning_columns(checked))
        }
        return cls(
            *stage_with_counts(checked, {_ROW_COUNT: F.lit(True), **counted}, kept)
        )

    @property
    def rows(self) -> int:
        return self.noted[_ROW_COUNT]

    @property
    def failed(self) -> int:
        return self.noted[VIOLATIONS_COLUMN]

    @property
    def altered_keys(self) -> int:
        return self.noted.get(ORIGINAL_KEY, 0)

    @property
    def cut_values(self) -> dict[str, int]:
        return {
            note.removeprefix(TRUNCATED_PREFIX): self.noted[note]
            for note in self._notes(TRUNCATED_PREFIX)
        }

    def unmatched_codes(self) -> dict[str, int]:
        """Per lookup, its distinct unmatched inputs. That takes a job, over just the staged columns that have any."""
        if not (notes := self._notes(UNMATCHED_PREFIX)):
            return {}
        codes = self.staged.unpivot([], notes, "note", "code").where(
            F.isnotnull("code")
        )
        counts = (
            codes.groupBy(F.substring_index("note", ":", 2))
            .agg(F.count_distinct("code"))
            .collect()
        )
        return {
            note.removeprefix(UNMATCHED_PREFIX): count for note, count in sorted(counts)
        }

    def _notes(self, prefix: str) -> list[str]:
        return sorted(
            note
            for note, count in self.noted.items()
            if count and note.startswith(prefix)
        )


def get_warning_columns(checked: DataFrame) -> list[str]:
    """The text columns that say what a row lost on its way, and are null if it lost nothing. None is stored."""
    return [
        name
        for name in checked.columns
        if name.startswith((UNMATCHED_PREFIX, TRUNCATED_PREFIX, ORIGINAL_KEY))
    ]
