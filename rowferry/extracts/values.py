"""Extracts for cleaning, parsing and transforming column values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import dates, numbers, text
from rowferry.functions.columns import alias_columns, zero_if_null
from rowferry.functions.keys import format_key, encode_key
from rowferry.hospital import encounters, orders
from rowferry.hospital.appointment_copy import APPOINTMENT_ID, BOOKING_KEY
from rowferry.hospital.dataset import open_hospital_store, open_hospital
from rowferry.hospital.encounters import VISIT_START_COLUMN
from rowferry.hospital.free_text import TEXT_LIMITS
from rowferry.hospital.recipes import ADMISSIONS, LAB_RESULTS
from rowferry.hospital.recipes.admissions import plan_number
from rowferry.hospital.recipes.appointments import NO_VISIT_ID
from rowferry.hospital.recipes.charges import read_drug_entries, with_usage_label
from rowferry.hospital.recipes.labs import with_test, with_test_name
from rowferry.hospital.recipes.screenings import (
    DIASTOLIC,
    SYMBOL_REPLACEMENTS,
    SYSTOLIC,
    complaints,
)
from rowferry.operators.failures import add_failure_reason
from rowferry.operators.filters import ALL_DATES
from rowferry.plans.recipe import Recipe


def clean_visit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip control characters from each visit's free-text diagnosis and flag the rows that had any."""
    cleaned_columns = alias_columns(
        clean_text=text.strip_control_chars("visit_dx"),
        had_controls=text.has_control_chars("visit_dx"),
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .select("t_visit_id", *cleaned_columns)
    )


def cut_visit_notes(
    spark: SparkSession, data_dir: str, limit: int = TEXT_LIMITS["symptom"]
) -> DataFrame:
    """Return each visit's free-text diagnosis truncated to fit its target column, with its original length."""
    truncated_columns = alias_columns(
        fitted_text=text.truncate_text("visit_dx", limit),
        full_length=F.length("visit_dx"),
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .select("t_visit_id", *truncated_columns)
    )


def numeric_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw lab value and the number leniently parsed from it."""
    parsed_number = numbers.parse_number("result_lab_value").alias("number")
    return (
        open_hospital_store(spark, data_dir)
        .read("t_result_lab")
        .select("t_order_id", "result_lab_value", parsed_number)
    )


def defaulted_visit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment's visit ID, replacing blanks with the target's placeholder."""
    visit_link = text.default_if_blank("visit_id_make_appointment", NO_VISIT_ID).alias(
        "visit_link"
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_patient_appointment")
        .select(APPOINTMENT_ID, visit_link)
    )


def visit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw number and start time, with the visit number derived from them."""
    return encounters.read_visits(open_hospital_store(spark, data_dir)).select(
        "t_visit_id", "visit_vn", VISIT_START_COLUMN, "vn"
    )


def admission_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw number, its admission number and the encounter number used for its lab work."""
    encounter_no = encounters.encounter_number().alias("encounter_no")
    return encounters.read_visits(open_hospital_store(spark, data_dir)).select(
        "t_visit_id", "visit_vn", "an", encounter_no
    )


def gregorian_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order timestamp and its Gregorian equivalent at second precision."""
    gregorian_time = dates.whole_seconds(dates.to_gregorian("order_date_time")).alias(
        "gregorian_time"
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_order")
        .select("t_order_id", "order_date_time", gregorian_time)
    )


def visit_dates_and_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's start as a date, a time of day and a timestamp at second precision."""
    start_columns = alias_columns(
        vstdate=dates.date_of(VISIT_START_COLUMN),
        vsttime=dates.time_of(VISIT_START_COLUMN),
        began=dates.whole_seconds(VISIT_START_COLUMN),
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .select("t_visit_id", *start_columns)
    )


def parsed_payment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payment's priority and card dates where the text is well-formed."""
    parsed_columns = alias_columns(
        priority=numbers.parse_plain_decimal("visit_payment_priority"),
        pttype_number=plan_number(),
        begin_date=dates.parse_leading_date("visit_payment_card_issue_date"),
        expire_date=dates.parse_leading_date("visit_payment_card_expire_date"),
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_visit_payment")
        .select("t_visit_payment_id", *parsed_columns)
    )


def recoded_lab_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab result's flag and the three target codes it maps to."""
    code_columns = _recipe_columns(
        LAB_RESULTS, "lab_result_status", "abnormal_result", "critical_result"
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_result_lab")
        .select("t_order_id", "result_lab_normal_flag", *code_columns)
    )


def blood_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each blood pressure reading into its systolic and diastolic values."""
    reading = F.explode("vital_signs.visit_vital_sign_blood_presure").alias("reading")
    systolic, diastolic = (
        text.split_field("reading", "/", position) for position in (SYSTOLIC, DIASTOLIC)
    )
    readings_df = (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .select("t_visit_id", reading)
    )
    return readings_df.withColumns({"systolic": systolic, "diastolic": diastolic})


def spelled_out_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace quotes, ampersands and comparison signs in each illness history."""
    hpi_text = text.replace_all(
        "visit_primary_symptom_current_illness", SYMBOL_REPLACEMENTS
    ).alias("hpi_text")
    return complaints(open_hospital(spark, data_dir), ALL_DATES).select(
        "t_visit_id", "entry_no", hpi_text
    )


def drug_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the usage key and label of each active drug entry from its available fields."""
    hospital = open_hospital(spark, data_dir)
    return with_usage_label(read_drug_entries(hospital, ALL_DATES), hospital).select(
        "t_order_id", "usage_key", "label"
    )


def discharge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's discharge status and type, trimmed and padded to the target format."""
    code_columns = _recipe_columns(ADMISSIONS, "dchstts", "dchtype")
    return (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .select("t_visit_id", *code_columns)
    )


def result_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lab result's test and test name from its definition, falling back to its item."""
    hospital = open_hospital(spark, data_dir)
    results_df = with_test_name(
        with_test(hospital.source.read("t_result_lab"), hospital), hospital
    )
    return results_df.select(
        "t_order_id", "b_item_id", "b_item_lab_result_id", "test", "test_name"
    )


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's charge amount and its batch amount, which treats null as zero."""
    amount_columns = alias_columns(
        sum_price=orders.line_amount(), batch_amount=zero_if_null(orders.line_amount())
    )
    return (
        open_hospital_store(spark, data_dir)
        .read("t_order")
        .select("t_order_id", *amount_columns)
    )


def booking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment's composite key (patient, date, clinic) in encoded and human-readable form."""
    appointments_df = open_hospital_store(spark, data_dir).read("t_patient_appointment")
    schema = appointments_df.schema
    key_columns = alias_columns(
        encoded_key=encode_key(schema, BOOKING_KEY),
        key_text=format_key(schema, BOOKING_KEY),
    )
    return appointments_df.select(APPOINTMENT_ID, *key_columns)


def masked_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged failure with its masked error message and the field it refers to."""
    failures_df = add_failure_reason(
        open_hospital_store(spark, data_dir).read("load_error")
    )
    return failures_df.select("run_id", "target_table", "row_key", "reason", "field")


def _recipe_columns(recipe: Recipe, *names: str) -> list[Column]:
    return [recipe.columns[name].column().alias(name) for name in names]
