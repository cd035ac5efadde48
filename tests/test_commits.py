"""Tests for commit compaction: merging small commits preserves the rows and reduces the directories read."""

from datetime import date

import pytest

from rowferry import DateRange, OverlayStore
from rowferry.errors import Overtaken
from rowferry.files import Location
from rowferry.session import run_concurrently
from rowferry.sources import commits
from tests.support import to_multiset

NOTE_SCHEMA = "id int, written date"


@pytest.fixture
def opened(migration_of, tmp_path, monkeypatch):
    """Return a factory that reopens the store as a new process would, with a compaction fan-in of 2."""
    monkeypatch.setattr(commits, "FAN_IN", 2)
    base_store = migration_of({}, {"note": (NOTE_SCHEMA, [])}).target
    return lambda **partition_columns: OverlayStore(
        base_store, str(tmp_path / "commits"), partition_columns
    )


def note(number: int) -> tuple:
    return number, date(2024, 3, 1 + number % 3)


def get_commits_read(df) -> set[str]:
    paths = [
        path.partition("/commits/note/")[2].removeprefix("_merged/")
        for path in df.inputFiles()
    ]
    return {path.partition("/")[0].removeprefix("commit_id=") for path in paths if path}


@pytest.mark.parametrize("first", [0, 1])
def test_counts_log_entries_without_directory_listing(spark, tmp_path, first):
    log_dir = Location(spark, str(tmp_path / "log"))
    for entry_count in range(19):
        assert log_dir.count_numbered("entry-", first) == entry_count
        (tmp_path / "log" / f"entry-{first + entry_count}").mkdir(parents=True)


def test_reads_from_any_version_use_compacted_commits(spark, frame, opened, tmp_path):
    notes = [note(number) for number in range(7)]
    for row in notes:
        opened().append("note", frame(NOTE_SCHEMA, [row]))
    store = opened()

    assert (store.version("note"), get_commits_read(store.read("note"))) == (
        7,
        {"0-3", "4-5", "v6"},
    )
    assert get_commits_read(store.added_since("note", 3)) == {"v3", "4-5", "v6"}
    assert all(
        to_multiset(store.added_since("note", version)) == to_multiset(notes[version:])
        for version in range(8)
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "commits" / "note")).drop("commit_id")
    ) == to_multiset(notes)


def test_date_filter_prunes_partitions_of_compacted_commits(frame, opened):
    for number in range(7):
        opened(note="written").append(
            "note", frame(NOTE_SCHEMA, [note(number), (-1, None)])
        )

    day_df = opened().read_dated(
        "note", "written", DateRange(date(2024, 3, 2), date(2024, 3, 2))
    )

    assert (to_multiset(day_df), get_commits_read(day_df)) == (
        to_multiset([note(1), note(4)]),
        {"0-3", "4-5"},
    )
    assert sum("day_of_written=2024-03-02" in path for path in day_df.inputFiles()) == 2
    assert to_multiset(opened().read("note")) == to_multiset(
        [*map(note, range(7)), *[(-1, None)] * 7]
    )


def test_compaction_merges_commit_schemas(frame, opened):
    store = opened()
    for schema, row in [
        ("id int", 1),
        ("id int, author string", (2, "a")),
        ("id int", 3),
    ]:
        store.append("note", frame(schema, [row]))
        store.read("note")

    df = opened().read("note")

    assert (to_multiset(df.select("id", "author")), get_commits_read(df)) == (
        to_multiset([(1, None), (2, "a"), (3, None)]),
        {"0-1", "v2"},
    )


def test_large_commits_are_not_compacted(frame, opened, monkeypatch):
    monkeypatch.setattr(commits, "LARGEST_RUN_BYTES", 100)
    for number in range(3):
        opened().append("note", frame(NOTE_SCHEMA, [note(number)]))

    assert get_commits_read(opened().read("note")) == {"v0", "v1", "v2"}


def test_failed_compaction_commits_nothing_and_is_retried_on_next_append(
    frame, opened, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("the file system is gone")

    for number in range(2):
        opened().append("note", frame(NOTE_SCHEMA, [note(number)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", raise_os_error)
        opened().append("note", frame(NOTE_SCHEMA, [note(2)]))
    rows_before_retry = to_multiset(opened().read("note"))

    opened().append("note", frame(NOTE_SCHEMA, [note(2)]))

    assert rows_before_retry == to_multiset([note(0), note(1)])
    assert (
        to_multiset(opened().read("note")),
        get_commits_read(opened().read("note")),
    ) == (rows_before_retry + to_multiset([note(2)]), {"0-1", "v2"})


def test_concurrent_compaction_does_not_duplicate_rows(spark, frame, opened):
    def try_append_after_version_two(number: int) -> bool:
        try:
            opened().append("note", frame(NOTE_SCHEMA, [note(number)]), after=2)
        except Overtaken:
            return False
        return True

    for number in range(2):
        opened().append("note", frame(NOTE_SCHEMA, [note(number)]))

    committed = run_concurrently(
        spark,
        [
            lambda number=number: try_append_after_version_two(number)
            for number in range(2, 6)
        ],
    )

    assert sum(committed) == 1 and get_commits_read(opened().read("note")) == {
        "0-1",
        "v2",
    }
    assert to_multiset(opened().read("note")) == to_multiset(
        [note(0), note(1), note(2 + committed.index(True))]
    )
