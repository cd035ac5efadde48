import random
from datetime import datetime, timedelta

from rowferry.operators.joins import (
    attach,
    asof_join_before_day,
    flag_missing,
    anti_join,
    left_join_children,
)
from tests.support import to_multiset


def test_anti_join_is_null_safe_by_default(frame):
    source_df = frame("a int, b string", [(1, None), (1, ""), (1, "")])
    target_df = frame("a int, b string", [(1, None), (1, None)])

    assert to_multiset(anti_join(source_df, target_df, ["a", "b"])) == to_multiset(
        [(1, ""), (1, "")]
    )
    assert to_multiset(
        anti_join(source_df, target_df, ["a", "b"], nulls_match=False)
    ) == to_multiset(source_df)


def test_join_keys_of_different_types_are_compared_as_strings(frame):
    source_df = frame("code string", ["7", "007", " 7", "x"])
    target_df = frame("number int", [7, 7])

    flagged_df = flag_missing(source_df, target_df, {"code": "number"})

    assert to_multiset(flagged_df) == to_multiset(
        [("7", False), ("007", True), (" 7", True), ("x", True)]
    )


def test_numeric_join_keys_are_compared_by_value(frame):
    assert to_multiset(
        anti_join(frame("id double", [7.0, 7.5]), frame("id bigint", [7]), "id")
    ) == to_multiset([7.5])


def test_anti_join_supports_binary_and_nested_keys(frame):
    schema = "id int, blob binary, tags array<string>, extra map<string, int>"
    existing_row = (1, b"\xff", ["a"], [("k", 1)])
    new_row = (2, b"\xff", ["a"], [("k", 2)])

    missing_df = anti_join(
        frame(schema, [existing_row, new_row]),
        frame(schema, [existing_row]),
        ["blob", "tags", "extra"],
    )

    assert to_multiset(missing_df.select("id")) == to_multiset([2])


def test_attach_never_matches_null_keys(frame):
    df = frame("id int", [1, 2, None])
    details_df = frame("id int, name string", [(1, "a"), (None, "nobody")])

    assert to_multiset(attach(df, details_df, "id")) == to_multiset(
        [(1, "a"), (2, None), (None, None)]
    )
    assert to_multiset(attach(df, details_df, "id", "inner")) == to_multiset([(1, "a")])


def test_left_join_children_keeps_unmatched_parents(frame):
    parents_df = frame("id int", [1, 2])
    children_df = frame("id int, name string", [(1, "a"), (1, "b"), (3, "c")])
    assert to_multiset(
        left_join_children(parents_df, children_df, "id")
    ) == to_multiset([(1, "a"), (1, "b"), (2, None)])


def test_asof_join_matches_brute_force_search(frame, many_partitions):
    rng = random.Random(3)

    def generate_rows(count: int) -> list[tuple]:
        timestamps = [
            None,
            *(datetime(2024, 3, 1) + timedelta(hours=6 * step) for step in range(24)),
        ]
        return [
            (rng.choice(["a", "a", "b", "c", None]), rng.choice(timestamps), row_id)
            for row_id in range(count)
        ]

    def find_latest_event(join_key: str | None, as_of: datetime | None) -> int | None:
        candidates = [
            (ts, event)
            for key, ts, event in events
            if join_key and as_of and key == join_key and ts
        ]
        return max(
            ((ts, event) for ts, event in candidates if ts.date() < as_of.date()),
            default=(None, None),
        )[1]

    left_rows = generate_rows(80)
    events = generate_rows(40)

    joined_df = asof_join_before_day(
        frame("who string, asked_at timestamp_ntz, question int", left_rows),
        frame("who string, at timestamp_ntz, event int", events),
        "who",
        "asked_at",
        "at",
    )

    assert to_multiset(joined_df) == to_multiset(
        [(key, ts, row_id, find_latest_event(key, ts)) for key, ts, row_id in left_rows]
    )
