"""Extracts for the row filters and column projections that a load applies."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.columns import sort_nulls_last
from rowferry.hospital import encounters, orders
from rowferry.hospital.appointment_copy import (
    APPOINTMENT_ID,
    APPOINTMENT_COPY_SPEC,
    resolve_copy_migration,
    build_appointment_sync,
)
from rowferry.hospital.dataset import (
    DEFAULT_PATIENT_NUMBERS,
    DEFAULT_PERIOD,
    open_hospital_store,
    open_hospital,
)
from rowferry.hospital.encounters import VISIT_START_COLUMN, LATEST_VISIT_ORDER
from rowferry.hospital.recipes.screenings import COMPLAINTS, complaints
from rowferry.hospital.recipes.visits import COVERAGE_COLUMNS
from rowferry.operators.filters import ALL_DATES, DateRange, NumberRange, drop_blank
from rowferry.plans.compare import get_first_missing_rows
from rowferry.plans.fitting import SchemaAligner
from rowferry.plans.recipe import sql_source
from rowferry.plans.rules import apply_rules

PERIOD_DIAGNOSES_SQL = """
    SELECT d.t_diag_icd10_id, d.diag_icd10_number, v.t_visit_id, v.visit_hn, date(v.visit_begin_visit_time) AS vstdate
    FROM {t_diag_icd10} d JOIN {t_visit} v ON v.t_visit_id = d.diag_icd10_vn
    WHERE :first IS NULL OR (v.visit_begin_visit_time >= :first AND v.visit_begin_visit_time < date_add(:last, 1))
"""


def order_lines(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return the main order line columns. Column pruning skips the rest when reading the files."""
    lines_df = open_hospital_store(spark, data_dir).read_dated(
        "t_order", "order_date_time", period
    )
    return lines_df.select(
        "t_order_id",
        "t_visit_id",
        "b_item_id",
        "order_date_time",
        "order_qty",
        "order_price",
    )


def diagnoses_by_query(
    spark: SparkSession, data_dir: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return the diagnoses for visits in the period, using a recipe source defined in SQL."""
    return sql_source(PERIOD_DIAGNOSES_SQL, "t_diag_icd10", "t_visit")(
        open_hospital(spark, data_dir), period
    )


def aligned_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align appointments to the schema of the copy table and apply its defaults."""
    source_df = open_hospital_store(spark, data_dir).read("t_patient_appointment")
    aligner = SchemaAligner(APPOINTMENT_COPY_SPEC, source_df.columns)
    aligned_df = aligner.complete(aligner.convert(source_df), ids={})
    return aligned_df.select(*aligner.written(aligned_df))


def mapped_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the column rules shared by the two coverage recipes to each payment."""
    hospital = open_hospital(spark, data_dir)
    payments_df = hospital.source.read("t_visit_payment")
    return apply_rules(payments_df, COVERAGE_COLUMNS, hospital.lookup).select(
        *COVERAGE_COLUMNS
    )


def visits_in_period(
    spark: SparkSession, data_dir: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return the visits whose start date is in the period."""
    return encounters.read_visits(open_hospital_store(spark, data_dir), period).select(
        "t_visit_id", "visit_hn", VISIT_START_COLUMN
    )


def orders_in_either_calendar(
    spark: SparkSession, data_dir: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return the order lines in the period, matching both Gregorian and Buddhist Era dates."""
    lines_df = open_hospital_store(spark, data_dir).read("t_order")
    return lines_df.where(period.covers_either_calendar("order_date_time")).select(
        "t_order_id", "order_date_time"
    )


def persons_by_number(
    spark: SparkSession, data_dir: str, numbers: NumberRange = DEFAULT_PATIENT_NUMBERS
) -> DataFrame:
    """Return the persons whose patient number is all digits and numerically within the range."""
    persons_df = open_hospital_store(spark, data_dir).read("t_person")
    return persons_df.where(numbers.covers("patient_hn")).select(
        "t_person_id", "t_patient_id", "patient_hn"
    )


def uncancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose status is neither null nor 'cancelled'."""
    return orders.read_uncancelled_orders(open_hospital_store(spark, data_dir)).select(
        "t_order_id", "t_visit_id", "f_order_status_id"
    )


def loadable_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints that have both an ID and non-blank text."""
    key_column = "t_visit_primary_symptom_id"
    text_columns = COMPLAINTS.needing_text
    complaints_df = complaints(open_hospital(spark, data_dir), ALL_DATES)
    return drop_blank(complaints_df, key_column, text_columns).select(
        "t_visit_id", "entry_no", key_column, *text_columns
    )


def visits_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits latest first, the order used to resolve duplicate visit numbers."""
    visits_df = encounters.read_visits(open_hospital_store(spark, data_dir))
    return visits_df.select("t_visit_id", "vn", VISIT_START_COLUMN).orderBy(
        *sort_nulls_last(LATEST_VISIT_ORDER)
    )


def first_missing_appointments(
    spark: SparkSession, data_dir: str, count: int = 200
) -> DataFrame:
    """Return the first ``count`` appointments missing from the copy table, ordered by ID."""
    hospital = open_hospital(spark, data_dir)
    candidates = build_appointment_sync(hospital, charset=None).offer(
        resolve_copy_migration(hospital), ALL_DATES
    )
    return get_first_missing_rows(candidates, count).select(
        APPOINTMENT_ID, "t_patient_id", "record_date_time"
    )
