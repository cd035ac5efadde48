"""Test that insert-if-absent matches the semantics of inserting one row at a time."""

import random

import pytest

from rowferry.operators.uniqueness import (
    UniqueKey,
    deduplicate_in_order,
    with_insert_outcomes,
)
from tests.support import to_multiset

SCHEMA = "id int, a int, b int"


def find_conflicting_ids(
    row: tuple, table: list[tuple], key_indices: list[int]
) -> list[int]:
    return [
        other[0]
        for other in table
        if any(row[i] is not None and row[i] == other[i] for i in key_indices)
    ]


def generate_rows(seed: int, ids: range) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (id_, rng.choice([None, *range(14)]), rng.choice([None, *range(14)]))
        for id_ in ids
    ]


def test_row_rejected_on_one_key_causes_no_conflict_on_another(frame):
    chained_conflicts = [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 2, 3), (5, 3, 3)]

    deduplicated_df = deduplicate_in_order(
        frame(SCHEMA, chained_conflicts), [UniqueKey(["a"]), UniqueKey(["b"])], ["id"]
    )

    assert to_multiset(deduplicated_df.select("id")) == to_multiset([1, 3, 5])


def test_null_keys_conflict_only_when_nulls_match_is_set(frame):
    df = frame(SCHEMA, [(1, None, 1), (2, None, 1)])

    assert deduplicate_in_order(df, [UniqueKey(["a", "b"])], ["id"]).count() == 2
    assert to_multiset(
        deduplicate_in_order(df, [UniqueKey(["a", "b"], nulls_match=True)], ["id"])
    ) == to_multiset([(1, None, 1)])


@pytest.mark.parametrize("unique", [["a"], ["a", "b"]])
def test_outcomes_match_row_by_row_inserts(frame, unique):
    columns = ["id", "a", "b"]
    key_indices = [columns.index(name) for name in unique]
    target_rows = generate_rows(1, range(0, 40, 10))
    batch_rows = generate_rows(2, range(30))
    inserted, expected = [], []
    for row in batch_rows:
        if row[0] in [other[0] for other in target_rows]:
            outcome = ("present", None)
        elif row[2] is None:
            outcome = ("failed", None)
        elif conflicting_ids := find_conflicting_ids(row, target_rows, key_indices):
            outcome = ("clash_target", min(conflicting_ids))
        elif conflicting_ids := find_conflicting_ids(row, inserted, key_indices):
            outcome = ("clash_batch", min(conflicting_ids))
        else:
            outcome = ("inserted", None)
            inserted.append(row)
        expected.append((*row, *outcome))

    outcomes_df = with_insert_outcomes(
        frame(SCHEMA, batch_rows),
        frame(SCHEMA, target_rows),
        "id",
        [[name] for name in unique],
        ["b"],
    )

    assert to_multiset(outcomes_df) == to_multiset(expected)
