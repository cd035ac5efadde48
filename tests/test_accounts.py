"""Test the account loads against a reference implementation that inserts one row at a time."""

import pytest

from rowferry.hospital.dataset import open_hospital
from rowferry.jobs.accounts import insert_on_two_unique_keys, sync_constrained_table
from tests.support import to_multiset, write_hospital_tables, run_sql


def read_accounts(data_dir: str, table: str) -> list[dict]:
    return run_sql(data_dir, f"FROM {table} ORDER BY account_id").to_pylist()


def simulate_sequential_inserts(data_dir: str) -> list[tuple]:
    target_rows, outcomes = read_accounts(data_dir, "target_patient_account"), []
    existing_ids = {row["account_id"] for row in target_rows}
    for row in read_accounts(data_dir, "t_patient_account"):
        outcome = ("present", None) if row["account_id"] in existing_ids else None
        for conflict_type, column in (
            ("clash_patient", "t_patient_id"),
            ("clash_phone", "phone_number"),
        ):
            conflicting_ids = [
                existing["account_id"]
                for existing in target_rows
                if row[column] is not None and existing[column] == row[column]
            ]
            outcome = (
                outcome or conflicting_ids and (conflict_type, min(conflicting_ids))
            )
        target_rows += [] if outcome else [row]
        outcomes.append((row["account_id"], *(outcome or ("inserted", None))))
    return outcomes


@pytest.fixture
def long_chain(tmp_path) -> str:
    chained_accounts = [
        {
            "account_id": n,
            "t_patient_id": str(n // 2),
            "phone_number": str((n + 1) // 2),
        }
        for n in range(1500)
    ]
    return write_hospital_tables(tmp_path / "chain", t_patient_account=chained_accounts)


@pytest.mark.parametrize("data", ["rough_data", "long_chain"])
def test_insert_on_two_unique_keys_matches_sequential_inserts(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    expected = simulate_sequential_inserts(data_dir)

    assert to_multiset(
        insert_on_two_unique_keys(spark, data_dir, output_dir=str(tmp_path))
    ) == to_multiset(expected)
    before, after = (
        read_accounts(folder, "target_patient_account")
        for folder in (data_dir, f"{tmp_path}/target")
    )
    inserted_ids = [
        account_id for account_id, outcome, _ in expected if outcome == "inserted"
    ]
    assert [row["account_id"] for row in after if row not in before] == inserted_ids


def simulate_rule_checks(data_dir: str, target_rows: list[dict]) -> list[tuple]:
    """Return the load outcome for each account missing from ``target_rows``, appending inserted rows in place."""
    existing_ids = {row["account_id"] for row in target_rows}
    logins = {row["login_name"].encode().lower() for row in target_rows}
    visit_keys = to_multiset(
        run_sql(data_dir, "SELECT t_visit_id, t_patient_id FROM t_visit")
    )
    outcomes = []
    for row in (
        row
        for row in read_accounts(data_dir, "t_patient_account")
        if row["account_id"] not in existing_ids
    ):
        login = row["login_name"]
        visit_key = (row["t_visit_id"], row["t_patient_id"])
        if login is None:
            outcome = ("failed", "login_required", None)
        elif (
            row["valid_from"]
            and row["valid_to"]
            and row["valid_to"] < row["valid_from"]
        ):
            outcome = ("failed", "period_check", None)
        elif login.encode().lower() in logins:
            outcome = ("skipped", "login_unique", None)
        elif None not in visit_key and visit_key not in visit_keys:
            outcome = ("failed", "visit_of_patient", None)
        else:
            outcome = ("inserted", None, login)
            logins.add(login.encode().lower())
            target_rows.append(row)
        outcomes.append((row["account_id"], *outcome))
    return outcomes


def test_constraints_are_checked_in_order_and_rerun_is_idempotent(
    spark, rough_data, tmp_path
):
    target_rows = read_accounts(rough_data, "target_patient_account")
    expected, expected_rerun = (
        simulate_rule_checks(rough_data, target_rows) for _ in range(2)
    )
    account_ids = [row["account_id"] for row in target_rows]

    first_run, second_run = (
        to_multiset(sync_constrained_table(spark, rough_data, str(tmp_path)))
        for _ in range(2)
    )

    assert (first_run, second_run) == (
        to_multiset(expected),
        to_multiset(expected_rerun),
    )
    assert "inserted" not in {outcome for _, outcome, _, _ in second_run}
    journal = open_hospital(spark, rough_data, str(tmp_path)).journal
    quarantined_df = (
        journal.quarantine("target_patient_account")
        .read()
        .select("account_id", "violations")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(row[0], row[2]) for row in expected if row[1] == "failed"]
    )
    assert to_multiset(journal.history().select("status", "next_ids.account_id")) == {
        ("partial", max(account_ids) + 1): 2
    }
