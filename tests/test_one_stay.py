"""Check every column mapping of every recipe for one inpatient stay. All people and records are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from rowferry.hospital.dataset import open_hospital
from rowferry.hospital.recipes import RECIPES
from rowferry.jobs.runs import migrate_all_tables
from tests.support import code_lists, write_hospital_tables

DAY = date(2024, 3, 5)
NEXT_DAY = date(2024, 3, 6)
LAST_DAY = date(2024, 3, 9)
VN, AN, HN = "240167000123", "670000123", "0042"
BRACED_GUID = re.compile(r"\{[0-9A-F-]{36}\}")
COMPACT_GUID = re.compile("[0-9A-F]{32}")


def at(day: date, hour: int, microsecond: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, hour, 1, 2, microsecond)


def prefix_keys(prefix: str, **fields: object) -> dict:
    return {prefix + name: value for name, value in fields.items()}


PERSONS = [
    dict(
        t_person_id="dad",
        **prefix_keys("person_", firstname="Dan", lastname="Elm", pid="111"),
    ),
    dict(
        t_person_id="mum",
        **prefix_keys("person_", firstname="Mia", lastname="Oak", pid="222"),
    ),
    dict(
        t_person_id="me",
        t_patient_id="patient",
        patient_hn=HN,
        **prefix_keys(
            "person_", firstname="Pat", lastname="Ash", pid="333", dob=date(1990, 1, 2)
        ),
        **prefix_keys("f_", sex_id="2", prefix_id="px"),
        **prefix_keys(
            "f_patient_",
            occupation_id="job",
            education_type_id="school",
            nation_id="na",
            religion_id="re",
        ),
        **prefix_keys("f_patient_", blood_group_id="bg", marriage_status_id="ms"),
        father_person_id="dad",
        mother_person_id="mum",
        addresses=[
            dict(house_no="7/1", village_no="4", postal_code="10110")
            | dict(province_id="100000", district_id="102000", sub_district_id="102030")
        ],
        deaths=[dict(death_active="0", death_date_time=at(LAST_DAY, 1))],
    ),
]
VISIT = dict(
    t_visit_id="visit",
    t_patient_id="patient",
    user_record_id="clerk",
    b_visit_ward_id="w",
    **prefix_keys(
        "visit_",
        guid="{OLD}",
        vn="167000123",
        hn=HN,
        an="raw-an",
        dx="fever",
        patient_self_doctor="admitter",
    ),
    **prefix_keys(
        "visit_begin_", visit_time=at(DAY, 9, 500), admit_date_time=at(NEXT_DAY, 10)
    ),
    visit_ipd_discharge_date_time=at(LAST_DAY, 11),
    **prefix_keys(
        "f_visit_",
        type_id="1",
        status_id="3",
        service_type_id="st",
        opd_discharge_status_id="os",
    ),
    **prefix_keys("f_visit_ipd_discharge_", status_id="2", type_id="3"),
    services=[
        dict(b_service_point_id="last", assign_date_time=at(DAY, 12)),
        dict(b_service_point_id="first", assign_date_time=at(DAY, 10)),
    ],
    queues=[
        dict(
            t_visit_queue_map_id="q",
            b_visit_queue_setup_id="queue",
            visit_queue_map_active="1",
        )
    ],
    vital_signs=[
        prefix_keys(
            "visit_vital_sign_",
            blood_presure="120/80",
            weight="64.1",
            height="170.9",
            heart_rate="72",
        )
        | prefix_keys(
            "visit_vital_sign_",
            temperature="38.5",
            respiratory_rate="18",
            bmi="22",
            waistline_inch="31",
        )
        | prefix_keys("visit_vital_sign_", note="pale")
    ],
    symptoms=[
        dict(
            t_visit_primary_symptom_id="symptom",
            user_record_id="nurse",
            record_date_time=at(DAY, 13, 500),
        )
        | prefix_keys(
            "visit_primary_symptom_", main_symptom="cough", current_illness="hot&cold"
        )
    ],
    exams=[prefix_keys("visit_physical_exam_", body="chest", detail="clear")],
    drgs=[
        dict(
            drg="D1",
            mdc="M1",
            rw="1.5",
            wtlos="2.5",
            ot="9",
            adjrw="1.25",
            err="e0",
            warn="w0",
        )
    ],
)
PAYMENT = dict(
    t_visit_payment_id="payment",
    t_visit_id="visit",
    **prefix_keys("b_contract_", id="contract", plans_id="plan"),
    **prefix_keys(
        "visit_payment_",
        active="1",
        priority="2",
        main_hospital="H1",
        sub_hospital="H2",
    ),
    **prefix_keys(
        "visit_payment_card_",
        number="C9",
        issue_date="2023-01-01",
        expire_date="2025-01-01",
    ),
    approvals=[
        dict(
            t_visit_govoffical_plan_id="a",
            govoffical_type="1",
            govoffical_number="OK-7",
        )
    ],
)
DIAGNOSIS = dict(t_diag_icd10_id="diagnosis", f_diag_icd10_type_id="1")
DIAGNOSIS |= prefix_keys(
    "diag_icd10_", vn="visit", number="J18.9", staff_doctor="doctor", active="1"
)
APPOINTMENT = dict(
    t_patient_appointment_id="appointment",
    t_patient_id="patient",
    record_date_time=at(LAST_DAY, 8, 500),
    patient_appointment="check-up",
    order_names=["blood", "x-ray"],
    **prefix_keys(
        "patient_appointment_",
        date=date(2024, 4, 1),
        time="9:30",
        end_time="10:00",
        status="6",
    ),
    **prefix_keys(
        "patient_appointment_",
        clinic="cl",
        servicepoint="last",
        doctor="doctor",
        staff="nurse",
    ),
)
ORDER_FIELDS = dict(
    t_visit_id="visit",
    f_order_status_id="1",
    order_staff_order="doctor",
    order_service_point="last",
)
ORDER_FIELDS |= prefix_keys(
    "order_", verify_date_time=at(NEXT_DAY, 15, 500), qty=Decimal(3), price=Decimal(10)
)
DRUG_ORDER = ORDER_FIELDS | dict(
    t_order_id="drug order",
    b_item_id="pill",
    b_item_subgroup_id="drugs",
    order_date_time=at(NEXT_DAY, 14, 500),
    order_cost=Decimal(4),
    drugs=[
        prefix_keys("order_drug_", active="1", dose=Decimal("0.5"), caution="with food")
        | prefix_keys(
            "b_item_drug_", instruction_id="i", uom_id_use="u", frequency_id="f"
        )
    ],
)
LAB_ORDER = ORDER_FIELDS | dict(
    t_order_id="lab order", b_item_id="panel item", b_item_subgroup_id="labs"
)
LAB_ORDER |= dict(order_date_time=at(NEXT_DAY, 14), lab_numbers=["L2", "L1"])
RESULT = dict(
    t_order_id="lab order",
    t_visit_id="visit",
    b_item_id="sodium",
    b_item_lab_result_id="definition",
)
RESULT |= dict(user_record_id="analyst", record_date_time=at(LAST_DAY, 7, 500))
RESULT |= prefix_keys("result_lab_", value="150", normal_flag="H", active="1")
BILLING_FIELDS = dict(
    t_visit_id="visit",
    billing_active="1",
    user_record_id="clerk",
    record_date_time=at(LAST_DAY, 12, 500),
)
RECEIPT = (
    BILLING_FIELDS
    | dict(t_billing_id="receipt")
    | prefix_keys("billing_", kind="receipt", receipt_number="0034", amount=20)
)
INVOICE = BILLING_FIELDS | dict(
    t_billing_id="invoice",
    t_payment_id="payment",
    billing_kind="invoice",
    billing_amount=60,
)

STAFF = ("clerk", "nurse", "doctor", "admitter", "analyst")
POINTS = ("first", "last", "queue")
CODES = code_lists(
    doctor={staff_id: staff_id.upper() for staff_id in STAFF},
    officer={staff_id.upper(): f"@{staff_id}" for staff_id in STAFF},
    depcode={point: f"dep {point}" for point in POINTS},
    spclty={point: f"spec {point}" for point in POINTS},
    pttype={"plan": "PLAN"},
    clinic={"cl": "CLINIC"},
    ward={"w": "WARD"},
    ovstist={"st": "IN"},
    ovstost={"os": "OUT"},
    icode={"pill": "PILL", "panel": "PANEL ITEM"},
    income={"pill": "03"},
    lab_items={"serum sodium": "NA", "panel": "PANEL"},
    prefix={"px": "Mx"},
    citizenship={"na": "citizen"},
    nationality={"na": "national"},
    blood_group={"bg": "AB"},
    marriage={"ms": "single"},
    religion={"re": "re"},
    contract={"contract": "Employer"},
    item_group={"drugs": "1", "labs": "2"},
    item_name={"panel item": "Electrolytes"},
    item_lab_type={"panel item": "8"},
    lab_set={"panel item": "panel"},
    result_item={"definition": "serum sodium"},
    result_name={"definition": "Sodium"},
    instruction_number={"i": "po"},
    instruction_text={"i": "take"},
    uom_number={"u": "tb"},
    uom_text={"u": "tablet"},
    frequency_number={"f": "od"},
    frequency_text={"f": "daily"},
)

VISIT_START_FIELDS = dict(vstdate=DAY, vsttime="09:01:02")
INSURANCE_CARD_FIELDS = dict(pttype="PLAN", pttypeno="C9", hospmain="H1", hospsub="H2")
COVERAGE_FIELDS = dict(
    hos_guid="payment",
    pttype_note="Employer",
    begin_date=date(2023, 1, 1),
    expire_date=date(2025, 1, 1),
)
DIAGNOSIS_FIELDS = dict(
    hos_guid="diagnosis",
    hn=HN,
    icd10="J189",
    diagtype="1",
    doctor="DOCTOR",
    staff="@doctor",
)

# Expected first row of each table, split into several dicts to keep lines short.
EXPECTED = {
    "patient": [
        dict(
            hn=HN,
            oldcode="patient",
            hos_guid=BRACED_GUID,
            pname="Mx",
            fname="Pat",
            lname="Ash",
            cid="333",
            sex="2",
        ),
        dict(
            birthday=date(1990, 1, 2),
            bloodgrp="AB",
            nationality="national",
            citizenship="citizen",
            religion="re",
        ),
        dict(
            marrystatus="single",
            occupation="job",
            educate="school",
            death="N",
            deathday=LAST_DAY,
        ),
        dict(
            fathername="Dan",
            fatherlname="Elm",
            father_cid="111",
            motherlname="Oak",
            mother_cid="222",
        ),
        dict(
            addrpart="7/1",
            moopart="4",
            chwpart="10",
            amppart="20",
            tmbpart="30",
            po_code="10110",
        ),
        dict(hospital_department_id=1),
    ],
    "ovst": [
        VISIT_START_FIELDS | INSURANCE_CARD_FIELDS,
        dict(
            vn=VN,
            an=AN,
            hn=HN,
            oldcode="visit",
            hos_guid="{OLD}",
            ovst_key=COMPACT_GUID,
            oqueue=1,
            visit_type="1",
        ),
        dict(
            ovstist="IN",
            ovstost="OUT",
            doctor="DOCTOR",
            staff="@clerk",
            pt_subtype=0,
            spclty="spec first",
        ),
        dict(
            main_dep="dep first",
            cur_dep="dep last",
            cur_dep_time="09:01:02",
            cur_dep_busy="N",
        ),
    ],
    "visit_pttype": [INSURANCE_CARD_FIELDS, COVERAGE_FIELDS, dict(vn=VN)],
    "ovstdiag": [VISIT_START_FIELDS, DIAGNOSIS_FIELDS, dict(vn=VN, ovst_diag_id=1)],
    "opdscreen": [
        VISIT_START_FIELDS,
        dict(
            vn=VN,
            hn=HN,
            hos_guid=BRACED_GUID,
            bps=120,
            bpd=80,
            pulse=72,
            hr=72,
            rr=18,
            temperature=38.5,
            bw=64.1,
        ),
        dict(
            height=170.9,
            bmi=22,
            waist=31,
            note="pale",
            cc="cough",
            hpi="hot&cold",
            pe="chest : clear",
        ),
        dict(symptom="fever"),
    ],
    "opdscreen_cc_list": [
        dict(
            hos_guid="symptom",
            opdscreen_cc_list_id=1,
            vn=VN,
            cc="cough",
            staff="@nurse",
            doctor_code="DOCTOR",
        ),
        dict(entry_datetime=at(DAY, 13, 500), update_datetime=at(DAY, 13, 500)),
    ],
    "patient_history_hpi": [
        dict(
            vn=VN,
            patient_history_hpi_id=1,
            entry_date=DAY,
            entry_time="13:01:02",
            hpi_text="hot and cold",
        ),
        dict(doctor_code="DOCTOR", depcode="dep queue"),
    ],
    "oapp": [
        dict(
            hos_guid="appointment",
            oapp_id=1,
            hn=HN,
            vn=VN,
            vstdate=DAY,
            nextdate=date(2024, 4, 1),
            clinic="CLINIC",
        ),
        dict(
            nexttime="09:30:00",
            nexttime_end="10:00:00",
            depcode="dep last",
            spclty="spec first",
            doctor="DOCTOR",
        ),
        dict(
            app_user="@nurse",
            app_cause="check-up",
            note="blood , x-ray",
            oapp_status_id=2,
        ),
        dict(update_datetime=at(LAST_DAY, 8)),
    ],
    "ipt": [
        dict(
            hos_guid="visit",
            oldcode="167000123",
            an=AN,
            vn=VN,
            hn=HN,
            regdate=NEXT_DAY,
            regtime="10:01:02",
        ),
        dict(
            ipt_admit_type_id=1,
            admdoctor="ADMITTER",
            ward="WARD",
            spclty="spec first",
            ipt_spclty="spec first",
        ),
        dict(
            pttype="PLAN",
            prediag="cough",
            provision_dx="fever",
            provision_dx_icd="J189",
            bw=64100,
            body_height=170,
        ),
        dict(
            confirm_discharge="Y",
            dchdate=LAST_DAY,
            dchtime="11:01:02",
            dchstts="02",
            dchtype="03",
        ),
        dict(
            dch_doctor="ADMITTER",
            drg="D1",
            mdc="M1",
            rw=1.5,
            adjrw=1.25,
            wtlos=2.5,
            ot=9,
        ),
        dict(grouper_err="e0", grouper_warn="w0"),
    ],
    "ipt_pttype": [
        INSURANCE_CARD_FIELDS,
        COVERAGE_FIELDS,
        dict(an=AN, ipt_pttype_id=1, pttype_number=3),
    ],
    "iptdiag": [DIAGNOSIS_FIELDS, dict(an=AN, ipt_diag_id=1)],
    "ipt_order_no": [
        dict(
            oldcode="drug order",
            ipt_order_id=1,
            order_no=1,
            hos_guid="visit",
            an=AN,
            order_type="IRx",
            ward="WARD",
        ),
        dict(
            rxdate=NEXT_DAY,
            rxtime="14:01:02",
            update_datetime=at(NEXT_DAY, 14),
            item_count=1,
            amount=30,
        ),
        dict(doctor_code="DOCTOR", entry_staff="@doctor"),
    ],
    "drugusage": [
        dict(
            hos_guid="i0.50uf",
            idrlink="i0.50uf",
            drugusage="0000001",
            code="po0.50tbod",
            common_name="with food",
        ),
        dict(
            name1="take 0.50 tablet",
            name2="daily",
            shortlist="take 0.50 tablet daily",
            opi_dose=0.5,
        ),
        dict(opi_usage_code="po", opi_usage_unit_code="tb", opi_frequency_code="od"),
    ],
    "rcpt_print": [
        dict(
            hos_guid="receipt",
            hos_guid_ext="0034",
            finance_number="0000001",
            rcpno="99;34",
            book_number=99,
        ),
        dict(
            bill_number="34",
            status="OK",
            bill_amount=20,
            total_amount=20,
            remain_money=20,
            bill_staff="@clerk",
        ),
        dict(
            bill_date_time=at(LAST_DAY, 12),
            bill_time="12:01:02",
            hn=HN,
            vn="raw-an",
            pttype="PLAN",
        ),
        dict(hospital_department_id=1),
    ],
    "rcpt_debt": [
        dict(
            hos_guid="invoice",
            debt_id=1,
            finance_number="0000001",
            debt_date=LAST_DAY,
            debt_time="12:01:02",
        ),
        dict(
            status="OK",
            amount=60,
            total_amount=60,
            staff="@clerk",
            pt_type="IPD",
            hn=HN,
            vn=VN,
            pttype="PLAN",
        ),
        dict(sss_approval_code="OK-7"),
    ],
    "opitemrece": [
        VISIT_START_FIELDS,
        dict(
            idr="drug order",
            hos_guid=BRACED_GUID,
            hn=HN,
            vn=None,
            an=AN,
            rxdate=NEXT_DAY,
            rxtime="14:01:02",
        ),
        dict(
            last_modified=at(NEXT_DAY, 14),
            icode="PILL",
            income="03",
            qty=3,
            unitprice=10,
            sum_price=30,
            cost=4,
        ),
        dict(
            order_no=1,
            sp_use="i0.50uf",
            drugusage="0000001",
            pttype="PLAN",
            paidst="PLAN",
            dep_code="dep last",
        ),
        dict(doctor="DOCTOR", staff="@doctor"),
    ],
    "lab_head": [
        dict(
            hos_guid="lab order",
            lab_order_number=1,
            lab_order_number_guid="L1",
            lab_items_group_code="8",
            hn=HN,
        ),
        dict(
            vn=AN,
            form_name="Old Lab",
            ward=None,
            hospital_department_id=1,
            department="dep last",
        ),
        dict(
            doctor_code="DOCTOR",
            order_date=NEXT_DAY,
            order_time="15:01:02",
            order_department="dep last",
        ),
        dict(
            order_staff="@doctor",
            lab_receive="Y",
            confirm_specimen="Y",
            receive_date=NEXT_DAY,
        ),
        dict(
            receive_time="15:01:02",
            receive_staff="@analyst",
            confirm_report="Y",
            lab_perform_status_id=2,
        ),
        dict(
            report_date=LAST_DAY,
            report_time="07:01:02",
            reporter_name="analyst",
            approve_staff="@analyst",
        ),
        dict(entry_datetime=at(NEXT_DAY, 15), update_datetime=at(NEXT_DAY, 15)),
    ],
    "lab_order": [
        dict(
            hos_guid="lab order",
            lab_items_code="NA",
            lab_order_number=1,
            specimen_code="serum sodium",
            hn=HN,
            vn=AN,
        ),
        dict(
            lab_items_name_ref="Sodium",
            lab_items_sub_group_code="panel",
            lab_order_result="150",
            confirm="Y",
        ),
        dict(
            lab_result_status=3,
            abnormal_result="Y",
            critical_result=None,
            hos_guid_ext="1",
            laborder_date=NEXT_DAY,
        ),
        dict(
            entry_datetime=at(NEXT_DAY, 15),
            update_datetime=at(LAST_DAY, 7),
            staff="@analyst",
            order_type="A",
        ),
        dict(check_key=None),
    ],
    "lab_order_service": [
        dict(
            lab_order_number=1,
            lab_code="PANEL",
            lab_order_service_id=1,
            lab_order_type="PROFILE",
            hn=HN,
            vn=AN,
        ),
        dict(
            lab_name="Electrolytes",
            icode="PANEL ITEM",
            price=10,
            department="dep last",
            opi_guid=None,
        ),
    ],
}


@pytest.fixture(scope="module")
def target(spark, tmp_path_factory):
    data_dir = write_hospital_tables(
        tmp_path_factory.mktemp("stay"),
        t_person=PERSONS,
        t_visit=[VISIT],
        t_visit_payment=[PAYMENT],
        t_diag_icd10=[DIAGNOSIS],
        t_patient_appointment=[APPOINTMENT],
        t_order=[DRUG_ORDER, LAB_ORDER],
        t_result_lab=[RESULT],
        t_billing=[RECEIPT, INVOICE],
        code_map=CODES,
    )
    output_dir = str(tmp_path_factory.mktemp("migrated_stay"))
    migrate_all_tables(spark, data_dir, output_dir=output_dir)
    return open_hospital(spark, data_dir, output_dir).target


@pytest.mark.parametrize("table", RECIPES)
def test_recipe_maps_all_columns(target, table):
    expected = {
        name: value for fields in EXPECTED[table] for name, value in fields.items()
    }

    actual = (
        target.additions(table)
        .read()
        .orderBy(*RECIPES[table].target.key)
        .first()
        .asDict()
    )

    for name, value in expected.items():
        if isinstance(value, re.Pattern) and value.fullmatch(actual[name]):
            actual[name] = value
    assert actual == expected
