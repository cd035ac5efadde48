"""Extracts for parent and child joins and code lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.hospital import bills, encounters
from rowferry.hospital.code_lists import ORDER_BATCH_LOOKUP, LOGIN_LOOKUP_CHAIN
from rowferry.hospital.dataset import open_hospital_store, open_hospital
from rowferry.hospital.orders import RESULT_JOIN_KEYS, join_lab_results
from rowferry.hospital.recipes.appointments import with_origin_visit
from rowferry.hospital.recipes.labs import with_test
from rowferry.hospital.recipes.patients import with_parents
from rowferry.hospital.recipes.visits import with_doctor_and_plan
from rowferry.hospital.recipes.xrays import XRAY_HEADERS
from rowferry.operators.joins import anti_join, left_join_children
from rowferry.operators.lookups import Translate, translate


def results_with_unloaded_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results with no match in the target on order ID and mapped test code."""
    hospital = open_hospital(spark, data_dir)
    results_df = with_test(hospital.source.read("t_result_lab"), hospital)
    mapped_df = hospital.codes.translate(
        results_df, lab_items_code=Translate("test", "lab_items")
    )
    join_keys = {"t_order_id": "hos_guid", "lab_items_code": "lab_items_code"}
    return anti_join(mapped_df, hospital.target.read("lab_order"), join_keys).select(
        *join_keys, "test", "result_lab_value"
    )


def results_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results that match an order on both order ID and visit ID."""
    source = open_hospital_store(spark, data_dir)
    joined_df = join_lab_results(source.read("t_order"), source)
    return joined_df.select(
        *RESULT_JOIN_KEYS,
        "ordered_item",
        "order_date_time",
        "b_item_id",
        "result_lab_value"
    )


def visits_with_active_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join visits to their active payments, keeping one row with nulls for a visit that has none."""
    source = open_hospital_store(spark, data_dir)
    payments_df = encounters.read_active_payments(source).select(
        "t_visit_id", "t_visit_payment_id", "b_contract_plans_id"
    )
    return left_join_children(
        source.read("t_visit").select("t_visit_id", "visit_hn"),
        payments_df,
        "t_visit_id",
    )


def persons_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with the first name and citizen ID of each known parent."""
    hospital = open_hospital(spark, data_dir)
    parent_columns = alias_columns(
        father_name="father.person_firstname",
        father_pid="father.person_pid",
        mother_name="mother.person_firstname",
        mother_pid="mother.person_pid",
    )
    return with_parents(hospital.source.read("t_person"), hospital).select(
        "t_person_id", *parent_columns
    )


def inpatient_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnoses that belong to an admission."""
    source = open_hospital_store(spark, data_dir)
    inpatient_df = encounters.join_visits(
        encounters.read_diagnoses(source),
        encounters.admissions(source).select("t_visit_id"),
    )
    return inpatient_df.select("t_diag_icd10_id", "t_visit_id", "diag_icd10_number")


def visit_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis, payment, and first and last service points selected for each visit."""
    hospital = open_hospital(spark, data_dir)
    service_point_columns = alias_columns(
        first_point=encounters.first_service_point(),
        last_point=encounters.last_service_point(),
    )
    visits_df = with_doctor_and_plan(
        hospital.source.read("t_visit").select("t_visit_id", *service_point_columns),
        hospital,
    )
    return visits_df.select(
        "t_visit_id",
        "t_diag_icd10_id",
        "t_visit_payment_id",
        "first_point",
        "last_point",
    )


def appointment_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment's recorded visit ID and its resolved origin visit."""
    source = open_hospital_store(spark, data_dir)
    appointments_df = with_origin_visit(source.read("t_patient_appointment"), source)
    return appointments_df.select(
        "t_patient_appointment_id", "visit_id_make_appointment", "t_visit_id"
    )


def visits_with_a_receipt_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its minimum receipt number, or null if it has none."""
    source = open_hospital_store(spark, data_dir)
    min_receipt_df = (
        bills.read_receipts(source)
        .groupBy("t_visit_id")
        .agg(F.min("billing_receipt_number").alias("receipt_number"))
    )
    return (
        source.read("t_visit")
        .select("t_visit_id")
        .join(min_receipt_df, "t_visit_id", "left")
    )


def translated_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's plan and the target code it maps to."""
    hospital = open_hospital(spark, data_dir)
    payments_df = hospital.source.read("t_visit_payment").select(
        "t_visit_payment_id", "b_contract_plans_id"
    )
    return hospital.codes.translate(
        payments_df, pttype=Translate("b_contract_plans_id", "pttype")
    )


def order_codes_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order line's item and department, falling back to the source item and the default department."""
    hospital = open_hospital(spark, data_dir)
    lines_df = hospital.source.read("t_order").select(
        "t_order_id", "b_item_id", "order_service_point"
    )
    return hospital.codes.translate(
        lines_df,
        **{name: XRAY_HEADERS.columns[name] for name in ("icode", "department")}
    )


def bill_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each bill's staff ID to a doctor code, and that code to a login."""
    hospital = open_hospital(spark, data_dir)
    bills_df = hospital.source.read("t_billing").select(
        "t_billing_id", "user_record_id"
    )
    lookups = {
        "doctor": Translate("user_record_id", "doctor"),
        "login": Translate("user_record_id", LOGIN_LOOKUP_CHAIN),
    }
    return hospital.codes.translate(bills_df, **lookups)


def order_batch_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each order line with the number of the loaded batch that contains it, or null.

    The batches' order lists are exploded once into an inverted index, reused by runs with the same ``output_dir``.
    """
    hospital = open_hospital(spark, data_dir, output_dir, indexed=True)
    lines_df = hospital.source.read("t_order").select("t_order_id")
    return translate(
        lines_df,
        {"order_no": Translate("t_order_id", ORDER_BATCH_LOOKUP)},
        hospital.lookup,
    )
