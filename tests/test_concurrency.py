"""Tests that concurrent loads never write duplicate keys or allocate duplicate sequence IDs."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from rowferry import (
    NumberRange,
    OverlayStore,
    Pacing,
    PreparedLoad,
    Recipe,
    Serial,
    TableSpec,
    load,
)
from rowferry.files import Location
from rowferry.hospital.dataset import open_hospital
from rowferry.jobs.shared_targets import concurrent_loads
from rowferry.sources.sequences import IdRangeAllocator
from tests.support import to_multiset, counts, run_sql

TICKET_RECIPE = Recipe(
    TableSpec("t", key=["id"]),
    lambda migration, id_range: migration.source.read("t").where(id_range.covers("id")),
    {"id": "id", "code": "code", "number": Serial()},
    ranged_by=NumberRange,
)

PENDING_HEADERS_SQL = """
    SELECT t_order_id, visit_hn, order_verify_date_time::DATE AS day, order_date_time::DATE::TEXT AS ordered
    FROM t_order JOIN t_visit USING (t_visit_id)
    WHERE f_order_status_id <> '3' AND year(order_date_time) = 2024 AND t_order_id <> '' AND b_item_subgroup_id <> ''
        AND '2' = (
            SELECT min(ret_value) FROM code_map WHERE list_name = 'item_group' AND match_value = b_item_subgroup_id
        )
        AND NOT EXISTS (FROM target_row WHERE target_table = 'lab_head' AND key1 = t_order_id)
    ORDER BY order_verify_date_time NULLS LAST, t_order_id
"""


@pytest.fixture
def tickets(migration_of):
    source_rows = [(str(n), code) for n, code in enumerate("abcdaf", 1)]
    target_table = ("id string, code string, number bigint", [("0", "z", 10)])
    return migration_of(
        {"t": ("id string, code string", source_rows)}, {"t": target_table}
    )


@pytest.fixture
def versioned(tickets, tmp_path):
    return replace(
        tickets, target=OverlayStore(tickets.target, str(tmp_path / "commits"))
    )


def test_concurrent_id_reservations_have_no_overlaps_or_gaps(spark, tmp_path):
    def reserve_ids(count: int) -> range:
        offset = IdRangeAllocator(Location(spark, str(tmp_path))).reserve(
            count, {"id": 100}
        )["id"]
        return range(offset + 1, offset + count + 1)

    with ThreadPoolExecutor(8) as pool:
        reserved_ids = [
            id_ for id_range in pool.map(reserve_ids, range(1, 41)) for id_ in id_range
        ]

    assert sorted(reserved_ids) == list(range(101, 101 + len(reserved_ids)))
    assert not list(tmp_path.rglob("_pending*"))


def test_retry_reuses_id_range_unless_another_reservation_intervenes(spark, tmp_path):
    allocator = IdRangeAllocator(Location(spark, str(tmp_path)))
    owners = ["batch", "batch", None, None, "batch"]
    assert [allocator.reserve(5, {"id": 0}, owner)["id"] for owner in owners] == [
        0,
        0,
        5,
        10,
        15,
    ]


def test_rename_conflict_leaves_source_directory_in_place(spark, tmp_path, monkeypatch):
    destination, source = (
        Location(spark, str(tmp_path / name)) for name in ("winner", "loser")
    )
    for directory in (destination, source):
        (directory / "file").write_new(directory.path)
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: location != destination and original_exists(location),
    )

    assert not source.move_to(destination)
    assert [
        (directory / "file").read_text() for directory in (destination, source)
    ] == [destination.path, source.path]


def test_loads_with_same_high_water_mark_reserve_distinct_ids(tickets):
    first_load, second_load = (
        PreparedLoad(tickets, TICKET_RECIPE, id_range)
        for id_range in (NumberRange(1, 2), NumberRange(3, 4))
    )

    reports = [second_load.finish().report, first_load.finish().report]

    assert to_multiset(tickets.target.read("t").drop("code")) == to_multiset(
        [("0", 10), ("3", 11), ("4", 12), ("1", 13), ("2", 14)]
    )
    assert [report.next_ids for report in reports] == [{"number": 13}, {"number": 15}]


@pytest.mark.parametrize("commits", [1, 2])
def test_write_conflict_skips_already_loaded_rows_without_id_gaps(versioned, commits):
    plan = TICKET_RECIPE.with_target(unique=[["code"]])
    slow_load = PreparedLoad(versioned, plan, NumberRange(2, 6))

    def run_conflicting_load(appended_count: int) -> bool:
        load(versioned, plan, NumberRange(1, 3))
        return False

    result = slow_load.finish(Pacing(commits, run_conflicting_load))

    assert to_multiset(result.appended) == to_multiset([("4", "d", 14), ("6", "f", 15)])
    assert to_multiset(versioned.target.read("t").drop("code")) == to_multiset(
        list(zip("012346", range(10, 16)))
    )
    assert counts(result.report) == dict(
        source_rows=5, missing_rows=5, inserted=2, skipped=3, failed=0
    )


def test_stale_report_is_ignored_after_another_load_writes(versioned):
    stale_report = load(versioned, TICKET_RECIPE, NumberRange(1, 1)).report
    load(versioned, TICKET_RECIPE, NumberRange(2, 2))

    assert to_multiset(
        load(versioned, TICKET_RECIPE, NumberRange(3, 3), after=stale_report).appended
    ) == to_multiset([("3", "c", 13)])


def test_concurrent_loads_write_each_lab_header_exactly_once(
    spark, rough_data, tmp_path
):
    pending_rows = run_sql(rough_data, PENDING_HEADERS_SQL).to_pylist()
    (max_id,) = to_multiset(
        run_sql(
            rough_data,
            "SELECT max(row_id) FROM target_row WHERE target_table = 'lab_head'",
        )
    )

    written_rows = concurrent_loads(
        spark, rough_data, output_dir=str(tmp_path)
    ).collect()

    rows_by_guid = {row.hos_guid: row for row in written_rows}
    expected = [
        (row["t_order_id"], row["visit_hn"], row["day"]) for row in pending_rows
    ]
    assert to_multiset(
        [(row.hos_guid, row.hn, row.order_date) for row in written_rows]
    ) == to_multiset(expected)
    assert sorted(row.lab_order_number for row in written_rows) == list(
        range(max_id + 1, max_id + len(pending_rows) + 1)
    )
    for load_name, lower_bound, upper_bound in [
        ("A", "2024-01", "2024-11"),
        ("B", "2024-09", "2025"),
    ]:
        loaded_rows = [
            row
            for row in pending_rows
            if rows_by_guid[row["t_order_id"]].loaded_by == load_name
        ]
        order_numbers = [
            rows_by_guid[row["t_order_id"]].lab_order_number for row in loaded_rows
        ]
        assert order_numbers == sorted(order_numbers) and all(
            lower_bound < row["ordered"] < upper_bound for row in loaded_rows
        )

    reports = (
        open_hospital(spark, rough_data, str(tmp_path)).journal.history().collect()
    )
    overlap_count = sum("2024-09" < row["ordered"] < "2024-11" for row in pending_rows)
    assert (
        sorted((report.skipped, report.failed) for report in reports)
        == [(0, 0), (overlap_count, 0)]
        and overlap_count > 0
    )
    assert to_multiset(
        concurrent_loads(spark, rough_data, output_dir=str(tmp_path))
    ) == to_multiset(list(map(tuple, written_rows)))
