"""Recipes for visits and their payment plans and diagnoses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.dates import date_of, parse_leading_date, time_of
from rowferry.functions.keys import GuidStyle
from rowferry.hospital import encounters
from rowferry.hospital.code_lists import LOGIN_LOOKUP_CHAIN
from rowferry.hospital.encounters import (
    VISIT_START_COLUMN,
    LATEST_VISIT_ORDER,
    NEWEST_DIAGNOSIS_ORDER,
    NEWEST_PAYMENT_ORDER,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.lookups import Translate
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Constant, Derive, Guid, Serial
from rowferry.sources.spec import TableSpec

OFFICE_HOURS = ("08:00:00", "16:00:00")


def office_hours_type() -> Column:
    """Return '1' if the visit started within office hours, otherwise '2'."""
    return F.when(time_of(VISIT_START_COLUMN).between(*OFFICE_HOURS), "1").otherwise(
        "2"
    )


def _read_uncancelled_visits(hospital: Migration, period: DateRange) -> DataFrame:
    uncancelled_visits = encounters.read_visits(hospital.source, period).where(
        encounters.is_uncancelled_visit()
    )
    return uncancelled_visits.select(
        "t_visit_id",
        "visit_guid",
        "visit_hn",
        "vn",
        "an",
        VISIT_START_COLUMN,
        "user_record_id",
        "f_visit_service_type_id",
        "f_visit_opd_discharge_status_id",
        *alias_columns(
            first_point=encounters.first_service_point(),
            last_point=encounters.last_service_point(),
        ),
    )


def with_doctor_and_plan(visits: DataFrame, hospital: Migration) -> DataFrame:
    """Left join each visit to its latest primary diagnosis and latest active payment."""
    latest_diagnoses = encounters.primary_diagnosis_per_visit(
        hospital.source, NEWEST_DIAGNOSIS_ORDER
    )
    latest_payments = encounters.payment_per_visit(
        hospital.source, NEWEST_PAYMENT_ORDER
    )
    return visits.join(latest_diagnoses, "t_visit_id", "left").join(
        latest_payments, "t_visit_id", "left"
    )


VISITS = Recipe(
    TableSpec("ovst", key=["vn"], date_column="vstdate"),
    source=_read_uncancelled_visits,
    rank=encounters.with_queue_number,
    prefer=LATEST_VISIT_ORDER,
    enrich=with_doctor_and_plan,
    columns={
        "vn": "vn",
        "oldcode": "t_visit_id",
        "hos_guid": "visit_guid",
        "ovst_key": Guid(GuidStyle.COMPACT),
        "hn": "visit_hn",
        "an": "an",
        "vstdate": Derive(date_of, VISIT_START_COLUMN),
        "vsttime": Derive(time_of, VISIT_START_COLUMN),
        "oqueue": "oqueue",
        "visit_type": Derive(office_hours_type),
        "ovstist": Translate("f_visit_service_type_id", "ovstist"),
        "ovstost": Translate("f_visit_opd_discharge_status_id", "ovstost"),
        "doctor": Translate("diag_icd10_staff_doctor", "doctor"),
        "staff": Translate("user_record_id", LOGIN_LOOKUP_CHAIN),
        "pttype": Translate("b_contract_plans_id", "pttype"),
        "pttypeno": "visit_payment_card_number",
        "pt_subtype": Constant(0),
        "hospmain": "visit_payment_main_hospital",
        "hospsub": "visit_payment_sub_hospital",
        "spclty": Translate("first_point", "spclty"),
        "main_dep": Translate("first_point", "depcode"),
        "cur_dep": Translate("last_point", "depcode"),
        "cur_dep_time": Derive(time_of, VISIT_START_COLUMN),
        "cur_dep_busy": Constant("N"),
    },
)

# Payment plan and card column mappings, shared by visits and admissions.
COVERAGE_COLUMNS = {
    "hos_guid": "t_visit_payment_id",
    "pttype": Translate("b_contract_plans_id", "pttype"),
    "pttype_note": Translate("b_contract_id", "contract"),
    "pttypeno": "visit_payment_card_number",
    "hospmain": "visit_payment_main_hospital",
    "hospsub": "visit_payment_sub_hospital",
    "begin_date": Derive(parse_leading_date, "visit_payment_card_issue_date"),
    "expire_date": Derive(parse_leading_date, "visit_payment_card_expire_date"),
}


def _read_visit_payments(hospital: Migration, period: DateRange) -> DataFrame:
    """Read the payments for visits in the period, including inactive payments and those of cancelled visits."""
    payments = hospital.source.read("t_visit_payment")
    return encounters.join_visits(
        payments,
        encounters.read_visits(hospital.source, period).select("t_visit_id", "vn"),
    )


VISIT_COVERAGE = Recipe(
    TableSpec("visit_pttype", key=["hos_guid"], date_column="begin_date"),
    source=_read_visit_payments,
    key_is_unique=True,
    columns={"vn": "vn", **COVERAGE_COLUMNS},
)

# Diagnosis column mappings shared by visits and admissions. The diagnosis code is mapped separately.
DIAGNOSIS_COLUMNS = {
    "hos_guid": "t_diag_icd10_id",
    "hn": "visit_hn",
    "diagtype": "f_diag_icd10_type_id",
    "doctor": Translate("diag_icd10_staff_doctor", "doctor"),
    "staff": Translate("diag_icd10_staff_doctor", LOGIN_LOOKUP_CHAIN),
}


def _read_visit_diagnoses(hospital: Migration, period: DateRange) -> DataFrame:
    visits = encounters.read_visits(hospital.source, period).select(
        "t_visit_id", "vn", "visit_hn", VISIT_START_COLUMN
    )
    return encounters.join_visits(encounters.read_diagnoses(hospital.source), visits)


VISIT_DIAGNOSES = Recipe(
    TableSpec("ovstdiag", key=["vn", "icd10"], date_column="vstdate"),
    source=_read_visit_diagnoses,
    prefer=["t_diag_icd10_id"],
    columns={
        "vn": "vn",
        "icd10": Derive(encounters.undotted, "diag_icd10_number"),
        "ovst_diag_id": Serial(),
        "vstdate": Derive(date_of, VISIT_START_COLUMN),
        "vsttime": Derive(time_of, VISIT_START_COLUMN),
        **DIAGNOSIS_COLUMNS,
    },
)
