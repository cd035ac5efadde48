"""Tests for loading into targets that reject rows based on constraints unknown to the loader."""

from dataclasses import replace

import pytest
from hypothesis import settings

from rowferry import (
    Check,
    EnforcingStore,
    RowsRefused,
    TableRules,
    UniqueKey,
    load,
)
from rowferry.hospital.dataset import open_hospital
from rowferry.jobs.accounts import open_account_store, sync_constrained_table
from rowferry.jobs.shared_targets import load_past_refusals
from tests.support import to_multiset, code_lists, counts, write_hospital_tables

ITEM_SCHEMA = "id int, code string, size int"
ITEM_RULES = TableRules(
    [Check("size", "size >= 0", name="size_known")], [UniqueKey(["code"])]
)
ITEM_DDL = "id INT, code TEXT UNIQUE, size INT CONSTRAINT size_known CHECK (size >= 0)"


def test_file_store_preserves_explicit_ids_and_advances_sequence(
    frame, migration_of, tmp_path
):
    file_store = migration_of({}, {"t": ("id bigint, size int", [(4, 0)])}).target
    store = EnforcingStore(
        file_store,
        {"t": replace(ITEM_RULES, identity="id")},
        str(tmp_path / "sequences"),
    )

    with pytest.raises(RowsRefused, match="size_known"):
        store.append("t", frame("id bigint, size int", [(9, 1), (50, -1)]))
    next_id_after_rejection = store.next_id("t")
    store.append("t", frame("size int", [2]))

    assert (next_id_after_rejection, store.next_id("t")) == (10, 11)
    assert to_multiset(store.read("t")) == to_multiset([(4, 0), (9, 1), (10, 2)])


def test_rejected_account_does_not_reserve_its_login(spark, tmp_path):
    # These accounts are synthetic.
    accounts = [
        (1, "ann", "bad"),
        (2, "Ann", "bad"),
        (3, "ANN", "1"),
        (4, "ann", "bad"),
    ]
    accounts += [(5, "bob", "2"), (9, "cy", "bad")]
    rows = [
        dict(zip(["account_id", "login_name", "phone_number"], row)) for row in accounts
    ]
    data_dir = write_hospital_tables(tmp_path / "data", t_patient_account=rows)
    base_store = open_account_store(open_hospital(spark, data_dir, str(tmp_path)))
    rules = {
        "target_patient_account": TableRules(
            [Check("phone_number", "phone_number != 'bad'", name="phone")]
        )
    }
    enforcing_store = EnforcingStore(base_store, rules, str(tmp_path / "ids"))

    outcomes_df = sync_constrained_table(
        spark, data_dir, str(tmp_path), enforcing_store
    )

    failed_rows = [(account_id, "failed", "phone", None) for account_id in (1, 2, 9)]
    other_rows = [
        (3, "inserted", None, "ANN"),
        (4, "skipped", "login_unique", None),
        (5, "inserted", None, "bob"),
    ]
    assert to_multiset(outcomes_df) == to_multiset(failed_rows + other_rows)
    assert base_store.next_id("target_patient_account") == 6


def test_lab_load_continues_after_rejected_rows_and_is_idempotent(spark, tmp_path):
    lab_results = [
        ("o", "a", ""),
        ("o", "b", "7"),
        ("o", "b", "5"),
        ("o", "c", "1"),
        ("o", "x", "2"),
        ("o", None, "3"),
    ]
    lab_results += [
        ("o", "old", "4"),
        ("lost", "a", "1"),
        ("lost", "b", None),
        ("", "a", "1"),
    ]
    data_dir = write_hospital_tables(
        tmp_path / "data",
        t_result_lab=[
            dict(zip(["t_order_id", "b_item_id", "result_lab_value"], row))
            for row in lab_results
        ],
        code_map=code_lists(lab_items={"a": "T", "b": "T", "c": "T", "old": "U"}),
        target_row=[
            {"target_table": "lab_head", "key1": "o"},
            {"target_table": "lab_order", "key1": "o", "key2": "U"},
        ],
    )

    first, second = (
        to_multiset(
            load_past_refusals(spark, data_dir, str(tmp_path)).drop("update_datetime")
        )
        for _ in range(2)
    )

    failed = [
        ("o", "a", "result_required"),
        ("lost", "a", "header_required"),
        ("lost", "b", "result_required"),
    ]
    failed = [
        (order, item, "T", "failed", reason, None) for order, item, reason in failed
    ]
    inserted = [("b", "T", "5"), ("x", None, "2"), (None, None, "3")]
    inserted = [
        ("o", item, code, "inserted", None, value) for item, code, value in inserted
    ]
    assert (first, second) == (
        to_multiset([*failed, *inserted, ("o", "c", "T", "skipped", None, None)]),
        to_multiset(failed[1:]),
    )
    journal = open_hospital(spark, data_dir, str(tmp_path)).journal
    assert journal.quarantine("lab_order.refused").read().count() == 3
    reports_df = journal.history().select(
        "status", "missing_rows", "inserted", "skipped", "failed"
    )
    assert to_multiset(reports_df) == to_multiset(
        [("partial", 7, 3, 1, 3), ("partial", 2, 0, 0, 2)]
    )
