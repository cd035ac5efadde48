import random
from itertools import groupby, pairwise

import pytest

from rowferry import Desc
from rowferry.operators.numbering import (
    offset_id,
    find_gaps,
    get_high_water_marks,
    add_row_numbers,
)
from tests.support import to_multiset


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_row_numbers_do_not_depend_on_partitioning(
    frame, settings, many_partitions, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(5)
    rows = [
        (rng.choice(["big", "big", "big", "small", None]), rng.choice([1, 2, None]), n)
        for n in range(200)
    ]
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or "",
            row[1] is None,
            -(row[1] or 0),
            row[2],
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]
    df = frame("day string, score int, id int", rows)

    assert to_multiset(
        add_row_numbers(df, ["day", Desc("score"), "id"], "n")
    ) == to_multiset(
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    )
    assert to_multiset(
        add_row_numbers(df, [Desc("score"), "id"], "n", within=["day"])
    ) == to_multiset(
        [
            (*row, row_number)
            for group in groups
            for row_number, row in enumerate(group, 1)
        ]
    )


def test_high_water_marks_compare_string_ids_numerically(frame):
    df = frame(
        "code string, id bigint, unused bigint",
        [("9", 3, None), ("0010", -1, None), ("TEST", None, None)],
    )
    assert get_high_water_marks(df, df.columns) == {"code": 10, "id": 3, "unused": 0}


@pytest.mark.parametrize(
    ("mark", "expected"),
    [(0, "0000001"), (9_999_999, "10000000"), (10**24, str(10**24 + 1))],
)
def test_padded_ids_are_never_truncated(frame, mark, expected):
    assert to_multiset(
        frame("position bigint", [1]).select(offset_id("position", mark, width=7))
    ) == to_multiset([expected])


def test_finds_gaps_within_and_between_blocks(frame, many_partitions):
    boundary_values = [
        -(2**41),
        -3,
        -1,
        0,
        1,
        5,
        2**16 - 1,
        2**16,
        2**17 + 1,
        2**40 - 1,
        2**40,
        2**40 + 2,
        2**62,
    ]
    rows = [("a", number) for number in boundary_values * 2] + [
        ("a", None),
        ("single", 4),
        ("dense", 1),
        ("dense", 2),
    ]

    gaps_df = find_gaps(frame("name string, number bigint", rows), "name", "number")

    gap_bounds = [
        (low, high) for low, high in pairwise(boundary_values) if high > low + 1
    ]
    assert to_multiset(gaps_df) == to_multiset(
        [("a", low + 1, high - 1, high - low - 1) for low, high in gap_bounds]
    )
