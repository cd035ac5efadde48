"""Sequential ID allocation for concurrent loads, without a coordination service."""

import json
from collections.abc import Mapping

from rowferry.files import Location

_RANGE, _ENTRY = "range-", "ids.json"


class IdRangeAllocator:
    """Allocates ID ranges for one table and records them in a log of numbered directories.

    A writer reserves a range by atomically renaming its entry to the next log number, so only one concurrent writer
    can succeed. The others read that entry and retry with the following range.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def last_ids(self) -> dict[str, int]:
        """Return the highest allocated ID for each column."""
        return self._entry(self._length())["last"]

    def reserve(
        self, count: int, high_water_marks: Mapping[str, int], owner: str | None = None
    ) -> dict[str, int]:
        """Reserve ``count`` IDs per column, above its high-water mark and all previously reserved ranges.

        Returns the ID immediately before each column's range. An ``owner`` that retries gets its own range back
        unless another has been reserved since, so an attempt that failed before writing its rows leaves no gap.
        """
        while True:
            latest = self._entry(log_length := self._length())
            allocated = (
                latest["before"]
                if owner is not None and owner == latest["holder"]
                else latest["last"]
            )
            offsets = {
                column: max(mark, allocated.get(column, 0))
                for column, mark in high_water_marks.items()
            }
            last_ids = latest["last"] | {
                column: offset + count for column, offset in offsets.items()
            }
            with self.folder.pending_child() as staging_dir:
                (staging_dir / _ENTRY).write_new(
                    json.dumps(
                        {
                            "holder": owner,
                            "before": allocated | offsets,
                            "last": last_ids,
                        }
                    )
                )
                if staging_dir.move_to(self.folder / f"{_RANGE}{log_length + 1}"):
                    return offsets

    def _length(self) -> int:
        return self.folder.count_numbered(_RANGE, first=1)

    def _entry(self, entry_number: int) -> dict:
        if entry_number == 0:
            return {"holder": None, "before": {}, "last": {}}
        return json.loads(
            (self.folder / f"{_RANGE}{entry_number}" / _ENTRY).read_text()
        )
