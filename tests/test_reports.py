"""Test the report and audit jobs on a small hospital dataset against hand-computed results.

The data covers ties, nulls and boundary values for each rule. The corrupted strings are synthetic.
"""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from rowferry.catalogue import discover_jobs
from rowferry.jobs.codes import stale_translations
from tests.support import (
    add_parquet_file,
    to_multiset,
    code_lists,
    write_hospital_tables,
)

FIRST = datetime(2024, 1, 1)
NOON = datetime(2024, 6, 1, 12)
LATER = datetime(2024, 6, 1, 13)
LAST = datetime(2024, 12, 31, 23, 59, 59, 999_999)
BEYOND = datetime(2025, 1, 1)
BUDDHIST = datetime(2567, 6, 1, 12)
DAY, NEXT_DAY = date(2024, 6, 1), date(2024, 6, 2)
NULL_ERROR = "Column '{}' cannot be null"
KEY_ERROR = "row 7: Key (vn)=(24) exists"


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build dicts from space-separated column names and row tuples. Omitted trailing columns default to null."""
    return [dict(zip(columns.split(), row)) for row in rows]


VISITS = make_records(
    "t_visit_id t_patient_id visit_vn f_visit_type_id f_visit_status_id visit_begin_visit_time visit_dx",
    ("v1", "p1", "167000123", "1", "1", NOON, "x" * 100 + "\0é"),
    ("v2", "p1", "167000123", None, "1", NOON, "y" * 101),
    ("v3", "lost", "0167000123/2", "0", "4", LATER, "\xa0"),
    ("v4", "", None, "1", "1", None, None),
)
VISITS[0]["vital_signs"] = make_records(
    "visit_vital_sign_weight",
    *zip([" -7.5 ", "12.", ".5", "1e2", "1e999", "NaN", "1,200", " ", None]),
)
VISITS[0]["symptoms"] = make_records(
    "visit_primary_symptom_current_illness", *zip(["\1a\t\U0001f600", None, "z" * 1001])
)

TABLES = {
    "t_person": make_records(
        "t_person_id t_patient_id patient_hn",
        ("a", "p1", "1"),
        ("b", "p1", "9"),
        ("c", "p2", "2"),
        ("d", "", "3"),
    ),
    "t_visit": VISITS,
    "t_visit_payment": make_records(
        "t_visit_payment_id t_visit_id b_contract_plans_id visit_payment_active visit_payment_priority "
        "visit_payment_card_issue_date",
        ("y1", "v1", "gold", "1", "10", "2024-02-29T23:59:59"),
        ("y2", "v1", "", "1", "2", ""),
        ("y3", "v2", "gold", " YES", " ", "2023-02-29"),
    ),
    "t_order": make_records(
        "t_order_id t_visit_id f_order_status_id order_date_time order_qty order_price b_item_id order_staff_order "
        "b_item_subgroup_id",
        ("1", "v1", "1", NOON, 2, 5, "twice", "s1"),
        ("15", "v1", "1", BUDDHIST, 1, 3, "valueless", "s2", "lab"),
        ("3", "v2", "1", None, None, 7, "new", "s9"),
        ("4", "v2", None, NOON, 1, 100, "new", ""),
    ),
    "t_billing": make_records(
        "t_billing_id billing_kind t_visit_id billing_amount billing_active record_date_time",
        ("b1", "invoice", "v1", Decimal("12.99"), None, NOON),
        ("b2", "invoice", "v2", 50, "0", NOON),
        ("b3", "receipt", "v1", 4, "1", None),
        ("b4", "receipt", "v1", -1, "1", NOON),
    ),
    "t_result_lab": make_records(
        "t_order_id b_item_id result_lab_value result_lab_normal_flag record_date_time",
        ("1", "i", "5.00", "", NOON),
        ("1", "i", "5.0", "", NOON),
        ("1", "i", None, "HH", None),
        *[("gone", "i", "1", "LL", NOON)] * 2,
    ),
    "t_patient_appointment": make_records(
        "t_patient_appointment_id record_date_time t_patient_id patient_appointment_date patient_appointment_clinic "
        "patient_appointment_status patient_appointment",
        ("a1", FIRST, "p1", DAY, None, " +1 ", "é" + "c" * 70),
        ("a2", LAST, "p1", DAY, "eye", "2"),
        ("a3", NOON, None, None, "ear", "x"),
        ("a4", NOON, "", DAY, "ear", "1.0"),
        ("a5", NOON, "p1", DAY, "", None),
        ("a6", NOON, "p1", DAY, None, None),
        ("a7", BEYOND, "p9", DAY),
    ),
    "target_appointment": make_records(
        "t_patient_appointment_id record_date_time t_patient_id patient_appointment_date patient_appointment_clinic "
        "patient_appointment_status patient_appointment",
        ("a1", None, "p1", DAY, "", 1, "c" * 60),
        ("typed", NOON, "p1", DAY, "eye"),
    ),
    "target_row": make_records(
        "target_table key1 row_date amount row_id order_no row_code",
        *[("patient", hn) for hn in ("1", "2", None, None)],
        ("opitemrece", "1", NEXT_DAY, 10),
        ("rcpt_debt", "b1", DAY, Decimal("12.99"), 4),
        ("rcpt_debt", "b1", DAY, 1, 9),
        *[
            ("drugusage", code, None, None, None, None, code)
            for code in ("9", "10", "TEST")
        ],
        ("ipt_order_no", "1, 4,,1,x", None, None, 1, 7),
        ("ipt_order_no", "15", None, None, 2, 8),
        ("lab_head", "1", None, None, 5),
        *[
            ("lab_order_service", "c", None, None, None, number)
            for number in (5, 6, None)
        ],
    ),
    "load_error": make_records(
        "run_id target_table row_key logged_at message",
        ("r1", "oapp", "k2", NOON, NULL_ERROR.format("vn")),
        ("r1", "oapp", "k1", NOON, NULL_ERROR.format("hn")),
        ("r2", "oapp", "k1", LATER, KEY_ERROR),
        ("r2", "oapp", None, LATER, None),
    ),
    "code_map": [
        *code_lists(
            icode={"twice": "B", "valueless": None},
            income={"twice": "01", "valueless": "02", "new": "03"},
        ),
        *code_lists(
            icode={"twice": "A"},
            doctor={"s1": "d1", "s2": "d2"},
            officer={"d1": "one", "d2": None},
        ),
        *code_lists(
            clinic={"eye": None}, pttype={"gold": "G"}, item_group={"lab": "2"}
        ),
    ],
}

MISSING_IDS = "; ".join(f"t_patient_appointment_id=a{number}" for number in range(2, 7))
SAMPLED_KEYS = sorted(
    ["9", "10", "TEST"],
    key=lambda key: hashlib.sha256(f"audit-1:{key}".encode()).hexdigest(),
)

# Maps each job name to a filter predicate followed by the expected rows.
EXPECTED = {
    "compare_tables": ("true", (6, 1, 5, MISSING_IDS, "dry-run")),
    "diagnose_missing": (
        "true",
        ("unique", None, 1, "a2", None),
        ("required", "t_patient_id", 1, "a3", None),
        ("type", "patient_appointment_status", 1, "a4", "1.0"),
        ("foreign_key", "patient_appointment_clinic", 1, "a5", ""),
        ("loads_alone", None, 1, "a6", None),
    ),
    "diagnose_recipe_load": (
        "true",
        ("loads", None, 1, 1, "y1"),
        ("required", "pttype", 1, 1, "y2"),
        ("collides_in_load", "vn,pttype", 1, 1, "y3"),
    ),
    "group_failure_reasons": (
        "true",
        (NULL_ERROR.format("…"), 2, NULL_ERROR.format("hn"), "hn,vn", "k1,k2"),
        ("row N: Key (…)=(…) exists", 1, KEY_ERROR, "vn", "k1"),
        ("", 1, "", None, None),
    ),
    "failure_trend": ("true", ("r1", "oapp", NOON, 2, 0), ("r2", "oapp", LATER, 0, 1)),
    "find_type_mismatches": (
        "true",
        ("y3", "visit_payment_priority", "numeric", " ", True),
        ("y3", "visit_payment_card_issue_date", "date", "2023-02-29", False),
    ),
    "numeric_parse_report": (
        "measure IN ('weight', 'rw')",
        ("weight", 2, 1, 3, 3, -7.5, 100),
        ("rw", 0, 0, 0, 0, None, None),
    ),
    "truncation_report": (
        "column_name IN ('symptom', 'cc')",
        ("symptom", 100, 3, 1, 1, 101),
        ("cc", 120, 0, 0, 0, None),
    ),
    "lost_character_report": (
        "column_name = 'hpi'",
        ("hpi", "U+0001", 1),
        ("hpi", "U+1F600", 1),
    ),
    "restrict_charset": (
        "true",
        ("v1", 1, "a\t", 1, 1, False),
        ("v1", 2, None, 0, 0, False),
        ("v1", 3, "z" * 1000, 0, 0, True),
    ),
    "translate_charge_codes": (
        "true",
        ("1", "A", "01", None, "d1", "one", None),
        ("15", None, "02", None, "d2", None, "icode,staff"),
        ("3", "new", "03", None, None, None, "doctor,staff"),
        ("4", "new", "03", None, None, None, None),
    ),
    "unmatched_lookup_report": (
        "true",
        ("income", 2, 0, 0, None),
        ("depcode", 0, 0, 0, None),
        ("doctor", 2, 1, 1, "s9"),
        ("officer", 1, 1, 1, "d2"),
    ),
    "lookup_table_audit": (
        "true",
        ("icode", "twice", "ambiguous", "A,B", 1, 10),
        ("icode", "valueless", "null_result", None, 1, 3),
        ("icode", "new", "unlisted", None, 1, 0),
        ("doctor", "s9", "unlisted", None, 1, 0),
    ),
    "reconcile_daily_counts": (
        "true",
        (DAY, 2, 0, 1, 3),
        (NEXT_DAY, 0, 1, 0, 0),
        (None, 1, 0, 1, 0),
    ),
    "reconcile_billing_amounts": (
        "true",
        ("invoice", DAY, 2, Decimal("12.99"), 1, 0, Decimal("13.99"), 1, -1),
        ("receipt", None, 1, 4, 1, 4, 0, 0, 0),
    ),
    "changed_rows_report": (
        "true",
        ("a1", "record_date_time", "2024-01-01 00:00:00.000000", None),
        ("a1", "patient_appointment_clinic", None, ""),
    ),
    "retyped_appointments": ("true", ("typed", "p1", DAY, "eye", "a2")),
    "misdated_rows": ("true", ("opitemrece", "1", DAY, NEXT_DAY)),
    "patient_completeness": (
        "true",
        ("p1", True, 1, 1, 4, 4, 3, 2, False),
        ("p2", True, 0, 0, 0, 0, 0, 0, True),
    ),
    "high_water_mark": (
        "target_table IN ('drugusage', 'rcpt_debt')",
        ("drugusage", 3, None, None, 1, 1, "0000011"),
        ("rcpt_debt", 2, 2, DAY, 10, 1, None),
    ),
    "duplicate_target_keys": ("true", ("rcpt_debt", "b1", None, None, 2, 4, 9, 1)),
    "stale_order_batches": ("true", ("1, 4,,1,x", 7, 3, 1, 1, 0)),
    "parentless_target_rows": (
        "child_rows > 0",
        ("lab_order_service", "lab_order_number", 3, 1, 1, 1, "6"),
    ),
    "audit_sample": (
        "target_table IN ('drugusage', 'rcpt_debt')",
        ("rcpt_debt", DAY, "b1", 1, 1),
        *[
            ("drugusage", None, key, rank, 3)
            for rank, key in enumerate(SAMPLED_KEYS, 1)
        ],
    ),
    "orphan_rows_report": (
        "orphan_rows > 0",
        ("t_visit", "t_patient_id", 4, 1, 1, 1, "lost"),
        ("t_patient_appointment", "t_patient_id", 7, 2, 1, 1, "p9"),
        ("t_result_lab", "t_order_id", 5, 0, 2, 1, "gone"),
    ),
    "column_profile": (
        "column_name IN ('visit_dx', 'visit_an')",
        ("visit_dx", 4, 1, 1, 3, 102, 1, VISITS[0]["visit_dx"], 1),
        ("visit_an", 4, 4, 0, 0, None, 0, None, 0),
    ),
    "candidate_key_check": (
        "key_columns IN ('record_date_time', 'b_item_id,result_lab_value')",
        ("record_date_time", 2, 1, 3, 2, 4, False),
        ("b_item_id,result_lab_value", 4, 1, 1, 0, 2, True),
    ),
    "encounter_crosswalk": (
        "true",
        ("v1", "240167000123", "670000123", "670000123", 3, 1, "v1"),
        ("v2", "240167000123", None, "240167000123", 3, 0, "v1"),
        ("v3", "240167000123", None, "240167000123", 3, 0, "v1"),
        ("v4", None, None, None, 0, 0, None),
    ),
    "calendar_mix_report": ("true", (DAY, 2, 1, 1, 1, 3), (None, 1, 0, 0, 0, 0)),
    "plan_choice_conflicts": ("true", ("v1", "", "gold", 2, 2, 13)),
    "conflicting_lab_results": ("true", ("1", "i", 3, 3, "5.0", "5.0", True)),
    "visit_balance_check": ("true", ("v1", 13, Decimal("12.99"), 4, Decimal("0.01"))),
}


@pytest.fixture(scope="module")
def small_hospital(spark, tmp_path_factory) -> str:
    return write_hospital_tables(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, small_hospital, name):
    predicate, *expected_rows = EXPECTED[name]
    assert to_multiset(
        discover_jobs()[name](spark, small_hospital).where(predicate)
    ) == to_multiset(expected_rows)


def test_stale_translations_reports_changed_codes_for_loaded_charges(spark, tmp_path):
    order_lines = [("kept", "a", "s"), ("listed", "b", None), ("unloaded", "b", "s")]
    current_mappings = [
        ("s_drugitems", "a", "A", None),
        ("s_drugitems", "b", None, "9"),
        ("doctor", "s", "D2", None),
    ]
    data_dir = write_hospital_tables(
        tmp_path,
        t_order=[
            dict(zip(["t_order_id", "b_item_id", "order_staff_order"], line))
            for line in order_lines
        ],
        target_row=[
            {"target_table": "opitemrece", "key1": key}
            for key in ("kept", "kept", "listed")
        ],
        code_map=code_lists(
            icode={"a": "A"}, doctor={"s": "D1"}, officer={"D1": "one", "D2": "two"}
        ),
    )
    schema = "origin_table string, ref_id string, value1 string, value2 string"
    add_parquet_file(tmp_path / "normalised_row.parquet", schema, current_mappings)

    assert to_multiset(stale_translations(spark, data_dir)) == to_multiset(
        [
            ("kept", "doctor", "D1", "D2", "changed"),
            ("kept", "staff", "one", None, "lost"),
            ("listed", "icode", "b", None, "lost"),
            ("listed", "income", None, "9", "gained"),
        ]
    )
