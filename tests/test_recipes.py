"""Tests for declarative recipes and multi-table loads. The malformed strings are synthetic."""

import re
from dataclasses import replace
from datetime import date

import pytest

from rowferry import (
    Charset,
    Constant,
    DateRange,
    Derive,
    Desc,
    Guid,
    Pacing,
    Recipe,
    Serial,
    SetupError,
    Status,
    TableLookup,
    TableSpec,
    Translate,
    load,
    load_tables,
    sql_source,
)
from rowferry.functions.numbers import parse_number
from tests.support import to_multiset, counts

DAY = date(2024, 6, 1)

HEADER_RECIPE = Recipe(
    TableSpec(
        "header",
        key=["code"],
        required=["weight"],
        lengths={"code": 3},
        charset=Charset.WINDOWS_874,
    ),
    source=sql_source(
        "SELECT * FROM {parcel} WHERE :first IS NULL OR day BETWEEN :first AND :last",
        "parcel",
    ),
    prefer=[Desc("place")],
    number_by=["place"],
    columns={
        "code": "id",
        "number": Serial(),
        "label": Serial(width=3),
        "weight": Derive(parse_number, "weight"),
        "owner": Translate("owner", ("staff", "login")),
        "old_owner": "owner",
        "guid": Guid(),
        "unknown": Constant("N"),
    },
)
LINE_RECIPE = Recipe(
    TableSpec("line", key=["header", "item"]),
    source=lambda migration, date_range: migration.source.read("content"),
    columns={
        "header": Translate("parcel", TableLookup("header", "code", "number")),
        "item": Translate("item", "items"),
        "old_item": "item",
    },
)
NEW_HEADERS = [("b", 11, "100"), ("cde", 12, "101"), ("f", 13, "102")]


@pytest.fixture
def parcels(migration_of):
    parcel_rows = [
        ("a", 0, DAY, "1", "s1"),
        ("b", 1, DAY, "1", "s1"),
        ("b\0é", 2, DAY, " 2.5 ", "s1"),
        ("e", 3, DAY, "heavy", "s1"),
        ("cdefg", 4, DAY, "1e1", "s2"),
        ("f", 5, DAY, "3", "s9"),
        ("", 6, DAY, "1", "s1"),
        (None, 7, DAY, "1", "s1"),
    ]
    content_rows = [
        ("a", "i1"),
        ("b", "i1"),
        ("b", "i2"),
        ("b", "x"),
        ("b", "y"),
        ("b", "y"),
        ("e", "i1"),
        ("z", "i1"),
    ]
    header_schema = "code string, number int, label string, weight double, owner string, old_owner string, guid string"
    return migration_of(
        {
            "parcel": (
                "id string, place int, day date, weight string, owner string",
                parcel_rows,
            ),
            "content": ("parcel string, item string", content_rows),
        },
        {
            "header": (
                header_schema,
                [
                    {"code": "a", "number": 10, "label": "99"},
                    {"code": "old", "label": "TEST"},
                ],
            ),
            "line": (
                "header int, item string, old_item string",
                [(10, "ONE", "i2"), (None, "ONE", "i1")],
            ),
        },
        staff={"s1": "d1", "s2": "d2"},
        login={"d1": "first"},
        items={"i1": "ONE", "i2": "ONE"},
    )


def test_recipe_maps_cleans_and_assigns_ids_to_missing_rows(parcels):
    result = load(parcels, HEADER_RECIPE, DateRange.year(2024))

    inserted_df = parcels.target.read("header").where("number > 10")
    assert to_multiset(inserted_df.drop("guid")) == to_multiset(
        [
            ("b", 11, "100", 2.5, "first", "s1"),
            ("cde", 12, "101", 10.0, None, "s2"),
            ("f", 13, "102", 3.0, None, "s9"),
        ]
    )
    assert to_multiset(result.appended.drop("place")) == to_multiset(inserted_df)
    assert all(
        re.fullmatch(r"\{[0-9A-F-]{36}\}", guid)
        for guid in to_multiset(inserted_df.select("guid"))
    )
    report = result.report
    assert counts(report) == {
        "source_rows": 8,
        "missing_rows": 4,
        "inserted": 3,
        "skipped": 0,
        "failed": 1,
    }
    assert report.unmatched_codes == {"staff": 1, "login": 1}
    assert (report.cut_values, report.next_ids) == (
        {"code": 1},
        {"number": 14, "label": 103},
    )
    assert (
        report.warnings[0]
        == "columns that the target does not take are dropped: unknown"
    )


def test_load_is_idempotent_for_cleaned_or_truncated_keys(parcels):
    assert [load(parcels, HEADER_RECIPE).report.inserted for _ in range(2)] == [3, 0]


def test_date_range_is_passed_to_sql_source(parcels):
    assert (
        load(
            parcels, HEADER_RECIPE, DateRange.year(2023), dry_run=True
        ).report.source_rows
        == 0
    )


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_cancelled_load_resumes_with_same_ids(parcels, stop_after):
    cancelled = load(
        parcels,
        HEADER_RECIPE,
        pacing=Pacing(commits=5, should_stop=lambda appended: appended >= stop_after),
    )

    assert (cancelled.report.status, cancelled.report.inserted) == (
        Status.CANCELLED,
        stop_after,
    )
    assert to_multiset(
        cancelled.appended.select("code", "number", "label")
    ) == to_multiset(NEW_HEADERS[:stop_after])
    assert load(parcels, HEADER_RECIPE).report.inserted == 3 - stop_after
    assert to_multiset(
        parcels.target.read("header")
        .where("number > 10")
        .select("code", "number", "label")
    ) == to_multiset(NEW_HEADERS)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"owner": Translate("owner", "nowhere")}, "no such code lists: nowhere"),
        (
            {"owner": Translate("owner", TableLookup("nowhere", "a", "b"))},
            "lookup tables that the target lacks",
        ),
        ({"code": Serial()}, "needs a key"),
    ],
)
def test_invalid_recipe_fails_before_writing(parcels, change, complaint):
    with pytest.raises(SetupError, match=complaint):
        load(
            parcels, replace(HEADER_RECIPE, columns={**HEADER_RECIPE.columns, **change})
        )
    assert parcels.target.read("header").count() == 2


def test_table_is_not_loaded_when_lookup_dependency_fails(parcels):
    broken_recipe = replace(
        HEADER_RECIPE,
        source=lambda migration, date_range: migration.source.read("absent"),
    )

    line_report, header_report = load_tables(parcels, [LINE_RECIPE, broken_recipe])

    assert (header_report.status, line_report.status, line_report.error) == (
        Status.ERROR,
        Status.ERROR,
        "held back by the error in header",
    )
    assert parcels.target.read("line").count() == 2


def test_cancelled_run_skips_remaining_tables(parcels):
    stop_signals = iter([False, True])

    header_report, line_report = load_tables(
        parcels, [HEADER_RECIPE, LINE_RECIPE], should_stop=lambda: next(stop_signals)
    )

    assert (header_report.inserted, line_report.status) == (3, Status.CANCELLED)
