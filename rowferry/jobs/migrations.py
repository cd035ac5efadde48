"""Jobs that run the migration recipes.

Each job appends the missing rows in its range to its target table with all their columns, records a report
in the journal, and returns the main columns of the appended rows.
"""

from pyspark.sql import DataFrame, SparkSession

from rowferry.hospital import recipes
from rowferry.hospital.dataset import (
    DEFAULT_PATIENT_NUMBERS,
    DEFAULT_PERIOD,
    open_hospital,
)
from rowferry.operators.filters import DateRange, NumberRange, ValueRange
from rowferry.plans.load import load
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe


def migrate_patients(
    spark: SparkSession,
    data_dir: str,
    patient_numbers: NumberRange = DEFAULT_PATIENT_NUMBERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate the patients in a range of patient numbers, with their parent, address and death details."""
    columns = """
        hn oldcode pname fname lname cid birthday sex bloodgrp nationality marrystatus fathername father_cid
        motherlname mother_cid addrpart chwpart amppart tmbpart death deathday
    """
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.PATIENTS,
        patient_numbers,
        columns,
    )


def migrate_visits(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate visits, with their new visit number, daily queue position, doctor, payment plan and departments."""
    columns = "vn oldcode hn an vstdate vsttime oqueue visit_type doctor pttype main_dep cur_dep staff"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.VISITS, period, columns
    )


def migrate_visit_coverage(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate every payment plan of the period's visits, with its card and contract details."""
    columns = "hos_guid vn pttype pttype_note pttypeno hospmain hospsub begin_date expire_date"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.VISIT_COVERAGE,
        period,
        columns,
    )


def migrate_visit_diagnoses(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate diagnoses, deduplicated by visit number and ICD-10 code."""
    columns = "vn icd10 ovst_diag_id hos_guid diagtype hn vstdate vsttime doctor staff"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.VISIT_DIAGNOSES,
        period,
        columns,
    )


def migrate_screenings(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate each visit's first vital signs, parsed as numbers, with its complaint and concatenated exam notes."""
    columns = "vn bps bpd bw pulse rr height temperature bmi cc hpi pe"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.SCREENINGS, period, columns
    )


def migrate_complaints(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate non-blank chief complaints, with the recording staff member and the visit's doctor."""
    columns = "hos_guid opdscreen_cc_list_id vn cc entry_datetime update_datetime staff doctor_code"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.COMPLAINTS, period, columns
    )


def migrate_illness_history(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate one history of present illness per visit, with quotes and comparison signs spelled out."""
    columns = (
        "vn patient_history_hpi_id entry_date entry_time hpi_text doctor_code depcode"
    )
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.ILLNESS_HISTORY,
        period,
        columns,
    )


def migrate_appointments(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate appointments, linking those with no matching visit to the patient's most recent prior visit."""
    columns = (
        "hos_guid oapp_id hn vn vstdate nextdate clinic app_user note oapp_status_id"
    )
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.APPOINTMENTS,
        period,
        columns,
    )


def migrate_admissions(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate admissions, with ward, discharge, case mix and body measurements."""
    columns = """
        hos_guid an hn regdate dchdate confirm_discharge dchstts ward admdoctor pttype provision_dx_icd drg
        adjrw bw body_height
    """
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.ADMISSIONS, period, columns
    )


def migrate_admission_coverage(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate the active payment plans of admissions, numbered by priority."""
    columns = """
        hos_guid ipt_pttype_id an pttype_number pttype pttype_note pttypeno hospmain hospsub begin_date
        expire_date
    """
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.ADMISSION_COVERAGE,
        period,
        columns,
    )


def migrate_admission_diagnoses(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate the active diagnoses of admissions, numbered by visit and type."""
    columns = "hos_guid ipt_diag_id an hn diagtype icd10 doctor staff"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.ADMISSION_DIAGNOSES,
        period,
        columns,
    )


def migrate_order_batches(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate inpatient order lines into numbered batches."""
    columns = """
        oldcode ipt_order_id order_no hos_guid order_type rxdate rxtime item_count amount doctor_code
        entry_staff ward
    """
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.ORDER_BATCHES,
        period,
        columns,
    )


def migrate_drug_usages(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the distinct drug usage instructions from the order lines and assign ids to the new ones."""
    columns = "hos_guid drugusage code name1 name2 shortlist common_name opi_dose"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.DRUG_USAGES, period, columns
    )


def migrate_receipts(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate receipts, renumbering duplicate receipt numbers and setting voided amounts to zero."""
    columns = "hos_guid finance_number rcpno book_number status bill_amount bill_date_time hn pttype bill_staff"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.RECEIPTS, period, columns
    )


def migrate_invoices(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate invoices as debts, with their payment plan and approval code."""
    columns = "hos_guid debt_id finance_number debt_date status amount pt_type hn vn pttype sss_approval_code"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.INVOICES, period, columns
    )


def migrate_charges(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate order lines dated in either calendar as charges, linked to their batch, drug usage and payment plan."""
    columns = "idr hn last_modified sum_price order_no sp_use drugusage icode pttype"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.CHARGES, period, columns
    )


def migrate_lab_headers(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate one numbered header per lab order, with its report status."""
    columns = """
        hos_guid lab_order_number order_date hn doctor_code department lab_items_group_code
        lab_order_number_guid confirm_report lab_perform_status_id report_date report_time approve_staff
    """
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.LAB_HEADERS, period, columns
    )


def migrate_lab_results(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate the earliest result for each lab order and test."""
    columns = """
        hos_guid specimen_code lab_items_code lab_order_number lab_order_result confirm lab_result_status
        critical_result
    """
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir), recipes.LAB_RESULTS, period, columns
    )


def migrate_lab_services(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate one billed service per lab order and test or panel, rejecting those without a header."""
    columns = "t_order_id source_code lab_order_service_id lab_order_number lab_order_type lab_code price"
    return _load_and_select_appended(
        open_hospital(spark, data_dir, output_dir),
        recipes.LAB_SERVICES,
        period,
        columns,
    )


def _load_and_select_appended(
    hospital: Migration, recipe: Recipe, value_range: ValueRange, columns: str
) -> DataFrame:
    return load(hospital, recipe, value_range).appended.select(*columns.split())
