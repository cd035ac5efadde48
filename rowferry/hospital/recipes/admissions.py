"""Recipes for inpatient admissions and their payment plans and diagnoses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import zero_if_null
from rowferry.functions.dates import date_of, time_of
from rowferry.functions.entries import first_entry
from rowferry.functions.numbers import (
    parse_plain_decimal,
    parse_scaled,
    parse_short_integer,
)
from rowferry.functions.text import pad_code
from rowferry.hospital import encounters
from rowferry.hospital.encounters import (
    ACTIVE,
    ADMIT_TIME_COLUMN,
    DISCHARGE_TIME_COLUMN,
    OLDEST_DIAGNOSIS_ORDER,
    OLDEST_PAYMENT_ORDER,
)
from rowferry.hospital.recipes.visits import COVERAGE_COLUMNS, DIAGNOSIS_COLUMNS
from rowferry.operators.filters import DateRange
from rowferry.operators.lookups import Translate
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Constant, Derive, Serial
from rowferry.sources.spec import TableSpec

# Number of decimal places to shift when converting kilograms to grams.
GRAM_DECIMALS = 3


def _read_admissions(hospital: Migration, period: DateRange) -> DataFrame:
    return (
        encounters.admissions(hospital.source, period)
        .drop("queues", "exams")
        .withColumns(
            {
                "case_mix": first_entry("drgs"),
                "vitals": first_entry("vital_signs"),
                "complaint": first_entry("symptoms.visit_primary_symptom_main_symptom"),
                "first_point": encounters.first_service_point(),
            }
        )
    )


def _with_first_plan_and_diagnosis(
    admissions: DataFrame, hospital: Migration
) -> DataFrame:
    payments_df = encounters.payment_per_visit(hospital.source, OLDEST_PAYMENT_ORDER)
    diagnoses_df = encounters.primary_diagnosis_per_visit(
        hospital.source, OLDEST_DIAGNOSIS_ORDER
    )
    return admissions.join(payments_df, "t_visit_id", "left").join(
        diagnoses_df, "t_visit_id", "left"
    )


def _discharge_confirmed() -> Column:
    return F.when(F.isnull(DISCHARGE_TIME_COLUMN), "N").otherwise("Y")


ADMISSIONS = Recipe(
    TableSpec("ipt", key=["hos_guid"], date_column="regdate"),
    source=_read_admissions,
    key_is_unique=True,
    enrich=_with_first_plan_and_diagnosis,
    columns={
        "hos_guid": "t_visit_id",
        "oldcode": "visit_vn",
        "an": "an",
        "vn": "vn",
        "hn": "visit_hn",
        "regdate": Derive(date_of, ADMIT_TIME_COLUMN),
        "regtime": Derive(time_of, ADMIT_TIME_COLUMN),
        "ipt_admit_type_id": Constant(1),
        "admdoctor": Translate("visit_patient_self_doctor", "doctor"),
        "ward": Translate("b_visit_ward_id", "ward"),
        "spclty": Translate("first_point", "spclty"),
        "ipt_spclty": Translate("first_point", "spclty"),
        "pttype": Translate("b_contract_plans_id", "pttype"),
        "prediag": "complaint",
        "provision_dx": "visit_dx",
        "provision_dx_icd": Derive(encounters.undotted, "diag_icd10_number"),
        "bw": Derive(parse_scaled, "vitals.visit_vital_sign_weight", GRAM_DECIMALS),
        "body_height": Derive(parse_scaled, "vitals.visit_vital_sign_height"),
        "confirm_discharge": Derive(_discharge_confirmed),
        "dchdate": Derive(date_of, DISCHARGE_TIME_COLUMN),
        "dchtime": Derive(time_of, DISCHARGE_TIME_COLUMN),
        "dchstts": Derive(pad_code, "f_visit_ipd_discharge_status_id", 2),
        "dchtype": Derive(pad_code, "f_visit_ipd_discharge_type_id", 2),
        "dch_doctor": Translate("visit_patient_self_doctor", "doctor"),
        "drg": "case_mix.drg",
        "mdc": "case_mix.mdc",
        "rw": Derive(parse_plain_decimal, "case_mix.rw"),
        "adjrw": Derive(parse_plain_decimal, "case_mix.adjrw"),
        "wtlos": Derive(parse_plain_decimal, "case_mix.wtlos"),
        "ot": Derive(parse_plain_decimal, "case_mix.ot"),
        "grouper_err": "case_mix.err",
        "grouper_warn": "case_mix.warn",
    },
)


def _read_admission_payments(hospital: Migration, period: DateRange) -> DataFrame:
    admissions_df = encounters.admissions(hospital.source, period).select(
        "t_visit_id", "an"
    )
    return encounters.join_visits_selective(
        encounters.read_active_payments(hospital.source), admissions_df
    )


def plan_number() -> Column:
    """Convert the source's 0-based priority to the target's 1-based plan number. Unparseable values default to 1."""
    return zero_if_null(parse_short_integer("visit_payment_priority", signed=False)) + 1


ADMISSION_COVERAGE = Recipe(
    TableSpec("ipt_pttype", key=["hos_guid"]),
    source=_read_admission_payments,
    key_is_unique=True,
    number_by=["t_visit_id", "pttype_number"],
    columns={
        "ipt_pttype_id": Serial(),
        "an": "an",
        "pttype_number": Derive(plan_number),
        **COVERAGE_COLUMNS,
    },
)


def _read_admission_diagnoses(hospital: Migration, period: DateRange) -> DataFrame:
    active_df = encounters.read_diagnoses(hospital.source).where(
        F.col("diag_icd10_active") == ACTIVE
    )
    trimmed_df = active_df.withColumn("diag_icd10_number", F.trim("diag_icd10_number"))
    admissions_df = encounters.admissions(hospital.source, period)
    return encounters.join_visits_selective(
        trimmed_df, admissions_df.select("t_visit_id", "an", "visit_hn")
    )


ADMISSION_DIAGNOSES = Recipe(
    TableSpec("iptdiag", key=["hos_guid"]),
    source=_read_admission_diagnoses,
    key_is_unique=True,
    number_by=["t_visit_id", "f_diag_icd10_type_id"],
    columns={
        "ipt_diag_id": Serial(),
        "an": "an",
        "icd10": Derive(encounters.undotted, "diag_icd10_number"),
        **DIAGNOSIS_COLUMNS,
    },
)
