"""Tests for every single-step extract against hand-computed results. All people and messages are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from rowferry.catalogue import discover_jobs
from rowferry.extracts import selections
from rowferry.jobs.diagnosis import diagnose_rows
from tests.support import to_multiset, code_lists, write_hospital_tables

EARLY = datetime(2024, 3, 5, 8, 0, 0, 999)
LATE = datetime(2024, 3, 5, 9, 30)
NEXT_DAY = datetime(2024, 3, 6, 1)
NEXT_YEAR = datetime(2025, 1, 1)
BUDDHIST = datetime(2567, 3, 5, 9, 30, 0, 5)
DAY, FULL_ID = date(2024, 4, 1), "1" * 18


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from whitespace-separated column names. Omitted trailing columns are treated as null."""
    return [dict(zip(columns.split(), row)) for row in rows]


SERVICES = table("b_service_point_id assign_date_time", ("ward", LATE), ("door", EARLY))
EXAMS = table(
    "visit_physical_exam_body visit_physical_exam_detail",
    ("leg", "red"),
    ("arm", "ok"),
    ("leg", "hot"),
)
PRESSURES = table("visit_vital_sign_blood_presure", ("120/80",), ("90/",))
SYMPTOMS = table(
    "t_visit_primary_symptom_id visit_primary_symptom_main_symptom visit_primary_symptom_current_illness",
    ("s1", "cough", "it's a&b"),
    ("s2", " \t", "<3"),
    ("", "fever"),
)
DRUGS = table(
    "order_drug_active order_drug_dose b_item_drug_instruction_id b_item_drug_frequency_id",
    ("1", Decimal("0.5"), "i", "f"),
    ("0", Decimal(1), "i", "f"),
)
TABLES = {
    "t_person": table(
        "t_person_id t_patient_id patient_hn person_firstname person_pid father_person_id mother_person_id",
        ("h1", "p1", "007", "Ann", "11", "h2", "gone"),
        ("h2", None, "7x", "Bob", "22"),
        ("h3", "p3", "0", "Cy", "33", None, "h1"),
    ),
    "t_visit": table(
        """t_visit_id t_patient_id visit_hn visit_vn f_visit_type_id f_visit_status_id visit_begin_visit_time visit_dx
        f_visit_ipd_discharge_status_id f_visit_ipd_discharge_type_id services exams vital_signs symptoms""",
        (
            "v1",
            "p1",
            "007",
            "167000123",
            "1",
            "1",
            LATE,
            "a\0b\tc",
            " 1 ",
            " ",
            SERVICES,
            EXAMS,
            PRESSURES,
            SYMPTOMS,
        ),
        ("v2", "p1", "007", "12345678901", "0", "1", EARLY, "ok"),
        ("v3", "p3", "0", None, None, "4", NEXT_YEAR),
    ),
    "t_visit_payment": table(
        """t_visit_payment_id t_visit_id visit_payment_active visit_payment_priority b_contract_plans_id b_contract_id
        visit_payment_card_issue_date visit_payment_card_expire_date""",
        ("m1", "v1", "1", "0", "gold", "k", "2024-04-01 09:00", "2024-02-30"),
        ("m2", "v1", "1", "2", "unlisted"),
        ("m3", "v2", "0", "x"),
    ),
    "t_diag_icd10": table(
        "t_diag_icd10_id diag_icd10_vn diag_icd10_number f_diag_icd10_type_id",
        ("d1", "v1", "A0.1", "1"),
        ("d2", "v1", "A01", "1"),
        ("d3", "v3", "B2", "2"),
    ),
    "t_patient_appointment": table(
        """t_patient_appointment_id t_patient_id visit_id_make_appointment record_date_time patient_appointment_date
        patient_appointment_clinic patient_appointment_status""",
        ("a1", "p1", FULL_ID, LATE, DAY, "eye", " 2"),
        ("a2", "p1", "short", NEXT_DAY, DAY, "eye", "1"),
        ("a3", "p1", " ", LATE, None, None, "1.0"),
    ),
    "target_appointment": table(
        "t_patient_appointment_id t_patient_id patient_appointment_date patient_appointment_clinic confirmed",
        ("a1", "p1", DAY, "eye", "N"),
    ),
    "t_order": table(
        """t_order_id t_visit_id f_order_status_id order_date_time b_item_id b_item_subgroup_id order_qty order_price
        order_staff_order order_service_point drugs""",
        (
            "o2",
            "v1",
            "1",
            LATE,
            "pill",
            "g",
            Decimal("1.5"),
            Decimal(3),
            "z",
            "door",
            DRUGS,
        ),
        ("o1", "v1", "1", LATE, "new", "g", None, Decimal(3), "y"),
        ("o3", "v2", "3", BUDDHIST, "void"),
        ("o4", "v2", None, NEXT_YEAR),
    ),
    "t_result_lab": table(
        """t_order_id t_visit_id b_item_id b_item_lab_result_id result_lab_value result_lab_normal_flag
        record_date_time user_record_id""",
        ("o1", "v1", "salt", "r", " 1e2", "HH", LATE, "u"),
        ("o1", "v1", "salt", "r", " 1e2", "HH", LATE, "u"),
        ("o2", "v2", "salt", None, None, "L"),
    ),
    "t_billing": table(
        "t_billing_id billing_kind t_visit_id billing_receipt_number billing_amount record_date_time user_record_id",
        ("b1", "receipt", "v1", "05", Decimal(1), LATE, "y"),
        ("b2", "receipt", "v1", "05", Decimal(0), EARLY, "z"),
        ("b3", "receipt", "v1", "007", Decimal(1)),
        ("b4", "receipt", "v2", "1", Decimal(-1), LATE),
    ),
    "target_row": table(
        "target_table key1 key2 order_no row_code row_date",
        ("lab_order", "o1", "NA", None, None, DAY),
        ("ipt_order_no", "o3, o1,", None, 8, None, NEXT_YEAR.date()),
        ("ipt_order_no", "o1", None, 5),
        ("rcpt_print", "b1", None, None, "0000041"),
    ),
    "load_error": table(
        "run_id target_table message",
        ("r", "oapp", "Too long for column 'cc' at row 12"),
    ),
    "code_map": code_lists(
        pttype={"gold": "G"},
        contract={"k": "Firm"},
        clinic={"eye": "1"},
        icode={"pill": "P", "void": None},
        depcode={"door": "D"},
        doctor={"y": "Y", "z": "Z"},
        officer={"Y": "yan"},
        item_group={"g": "1"},
        item_name={"salt": "Salt"},
        result_item={"r": "sodium"},
        result_name={"r": ""},
        lab_items={"sodium": "NA"},
        instruction_text={"i": "take"},
        frequency_text={"f": "daily"},
    ),
}

# Extract name -> (columns that exercise its logic, expected rows).
EXPECTED = {
    "order_lines": (
        "t_order_id order_qty",
        [("o1", None), ("o2", 1.5), ("o3", None), ("o4", None)],
    ),
    "diagnoses_by_query": (
        "t_diag_icd10_id vstdate",
        [("d1", LATE.date()), ("d2", LATE.date())],
    ),
    "aligned_appointments": (
        "patient_appointment_status confirmed",
        [(2, "N"), (1, "N"), (None, "N")],
    ),
    "mapped_payments": (
        "pttype pttype_note begin_date",
        [("G", "Firm", DAY), (None, None, None), (None, None, None)],
    ),
    "visits_in_period": ("t_visit_id", ["v1", "v2"]),
    "orders_in_either_calendar": ("t_order_id", ["o1", "o2", "o3"]),
    "persons_by_number": ("t_person_id", ["h1"]),
    "uncancelled_orders": ("t_order_id", ["o1", "o2"]),
    "loadable_complaints": ("t_visit_id entry_no", [("v1", 1)]),
    "first_missing_appointments": ("t_patient_appointment_id", ["a2"]),
    "results_with_unloaded_test": ("t_order_id lab_items_code", [("o2", None)]),
    "results_with_order": (
        "t_order_id ordered_item b_item_id",
        [("o1", "new", "salt")] * 2,
    ),
    "visits_with_active_payments": (
        "t_visit_id t_visit_payment_id",
        [("v1", "m1"), ("v1", "m2"), ("v2", None), ("v3", None)],
    ),
    "persons_with_parents": (
        "t_person_id father_name mother_pid",
        [("h1", "Bob", None), ("h2", None, None), ("h3", None, "11")],
    ),
    "inpatient_diagnoses": ("t_diag_icd10_id", ["d1", "d2"]),
    "visit_choices": (
        "t_diag_icd10_id t_visit_payment_id first_point last_point",
        [("d2", "m2", "door", "ward"), (None,) * 4, (None,) * 4],
    ),
    "appointment_origins": (
        "t_patient_appointment_id t_visit_id",
        [("a1", FULL_ID), ("a2", "v1"), ("a3", None)],
    ),
    "visits_with_a_receipt_number": (
        "t_visit_id receipt_number",
        [("v1", "007"), ("v2", None), ("v3", None)],
    ),
    "translated_plans": (
        "t_visit_payment_id pttype",
        [("m1", "G"), ("m2", None), ("m3", None)],
    ),
    "order_codes_with_fallback": (
        "icode department",
        [("P", "D"), ("new", "999"), (None, "999"), (None, "999")],
    ),
    "bill_logins": (
        "doctor login",
        [("Y", "yan"), ("Z", None), (None, None), (None, None)],
    ),
    "order_batch_numbers": (
        "t_order_id order_no",
        [("o1", 5), ("o2", None), ("o3", 8), ("o4", None)],
    ),
    "loaded_rows_in_period": (
        "target_table target_rows",
        [("lab_order", 1), ("ipt_order_no", 0), ("rcpt_print", None)],
    ),
    "batch_totals": (
        "t_visit_id order_type item_count amount staff_id",
        [("v1", "IRx", 2, 4.5, "y")],
    ),
    "batch_order_lists": ("order_date_time order_ids", [(LATE, "o1,o2")]),
    "lab_report_states": (
        "reported_at reporter reported",
        [(LATE, "u", True), (None, None, False)],
    ),
    "exam_summaries": ("pe", ["arm : ok\rleg : red, hot", None, None]),
    "distinct_results": ("t_order_id", ["o1", "o2"]),
    "first_diagnosis_per_code": (
        "icd10 t_diag_icd10_id",
        [("A01", "d1"), ("B2", "d3")],
    ),
    "top_priority_payments": ("t_visit_id t_visit_payment_id", [("v1", "m1")]),
    "queue_numbers": ("t_visit_id oqueue", [("v2", 1), ("v1", 2)]),
    "bill_positions": (
        "t_billing_id position",
        [("b2", 1), ("b1", 2), ("b4", 3), ("b3", 4)],
    ),
    "receipt_numbers": (
        "t_billing_id rcpno",
        [("b2", "9:1"), ("b1", "9:2"), ("b3", "99;7")],
    ),
    "next_finance_numbers": (
        "t_billing_id finance_number",
        [("b2", "0000042"), ("b3", "0000043")],
    ),
    "clean_visit_notes": (
        "clean_text had_controls",
        [("ab\tc", True), ("ok", False), (None, None)],
    ),
    "cut_visit_notes": (
        "fitted_text full_length",
        [("a\0b", 5), ("ok", 2), (None, None)],
    ),
    "numeric_lab_values": ("number", [100, 100, None]),
    "defaulted_visit_links": ("visit_link", [FULL_ID, "short", "0"]),
    "visit_numbers": ("vn", ["240167000123", "241234567890", None]),
    "admission_numbers": (
        "an encounter_no",
        [("670000123", "670000123"), (None, "241234567890"), (None, None)],
    ),
    "gregorian_order_times": ("gregorian_time", [LATE, LATE, LATE, NEXT_YEAR]),
    "visit_dates_and_times": (
        "vsttime began",
        [
            ("09:30:00", LATE),
            ("08:00:00", datetime(2024, 3, 5, 8)),
            ("00:00:00", NEXT_YEAR),
        ],
    ),
    "parsed_payment_fields": (
        "priority pttype_number begin_date expire_date",
        [(0, 1, DAY, None), (2, 3, None, None), (None, 1, None, None)],
    ),
    "recoded_lab_flags": (
        "lab_result_status abnormal_result critical_result",
        [(5, None, "Y"), (5, None, "Y"), (2, "Y", None)],
    ),
    "blood_pressures": ("systolic diastolic", [("120", "80"), ("90", None)]),
    "spelled_out_histories": (
        "entry_no hpi_text",
        [(1, "it s a and b"), (2, "น้อยกว่า3"), (3, None)],
    ),
    "drug_labels": (
        "t_order_id usage_key label",
        [("o2", "i0.50f", "take 0.50  daily")],
    ),
    "discharge_codes": ("dchstts dchtype", [("01", None), (None, None), (None, None)]),
    "result_tests": (
        "test test_name",
        [("sodium", "Salt"), ("sodium", "Salt"), ("salt", "Salt")],
    ),
    "order_amounts": (
        "sum_price batch_amount",
        [(4.5, 4.5), (None, 0), (None, 0), (None, 0)],
    ),
    "booking_keys": (
        "encoded_key",
        ["2:p1|10:2024-04-01|3:eye", "2:p1|10:2024-04-01|3:eye", "2:p1|-|-"],
    ),
    "masked_failures": ("reason field", [("Too long for column '…' at row N", "cc")]),
}
ARGUMENTS = {
    "first_missing_appointments": {"count": 1},
    "cut_visit_notes": {"limit": 3},
}
EXTRACT_JOBS = {
    name: job for name, job in discover_jobs().items() if ".extracts." in job.__module__
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_hospital_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a future for each extract. Extracts run concurrently because each is too small to saturate Spark."""

    def run_extract(name: str):
        return EXTRACT_JOBS[name](spark, data_dir, **ARGUMENTS.get(name, {})).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_extract, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_extract_returns_expected_rows(results, name):
    columns, expected_rows = EXPECTED[name]
    assert to_multiset(results[name].result().select(columns.split())) == to_multiset(
        expected_rows
    )


def test_visits_are_sorted_latest_first(spark, data_dir):
    assert [
        row.t_visit_id
        for row in selections.visits_latest_first(spark, data_dir).collect()
    ] == ["v3", "v1", "v2"]
    assert EXTRACT_JOBS.keys() - EXPECTED.keys() == {"visits_latest_first"}


def test_diagnose_rows_reports_first_violation_per_missing_appointment(spark, tmp_path):
    columns = """t_patient_appointment_id record_date_time t_patient_id patient_appointment_date
        patient_appointment_clinic patient_appointment_status"""
    source_rows = table(
        columns,
        ("a1", LATE),
        ("later", NEXT_YEAR),
        ("undated", LATE, "p1", None, "ear", "x"),
        ("junk", LATE, "p1", DAY, "ear", "x"),
        ("unlisted", LATE, "p1", DAY, "ear"),
        ("booked", LATE, "p1", DAY, "eye"),
        ("fine", LATE, "p1", DAY),
    )

    violations_df = diagnose_rows(
        spark,
        write_hospital_tables(
            tmp_path, **TABLES | {"t_patient_appointment": source_rows}
        ),
    )

    unique_key = "t_patient_id, patient_appointment_date, patient_appointment_clinic"
    assert to_multiset(violations_df) == to_multiset(
        [
            ("undated", "required", "patient_appointment_date", None, None),
            ("junk", "type", "patient_appointment_status", "x", None),
            ("unlisted", "foreign_key", "patient_appointment_clinic", "ear", None),
            ("booked", "unique", unique_key, "p1, 2024-04-01, eye", "a1"),
            ("fine", "loads_alone", None, None, None),
        ]
    )
