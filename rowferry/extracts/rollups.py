"""Extracts for counting, aggregation, deduplication and row numbering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.hospital import bills, encounters, orders
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital_store, open_hospital
from rowferry.hospital.encounters import VISIT_START_COLUMN, PAYMENT_PRIORITY_ORDER
from rowferry.hospital.recipes import ORDER_BATCHES
from rowferry.hospital.recipes.billing import FINANCE_NUMBER_WIDTH
from rowferry.hospital.recipes.labs import summarise_results
from rowferry.hospital.recipes.screenings import exam_summary
from rowferry.operators.filters import ALL_DATES, DateRange
from rowferry.operators.grouping import first_per_key
from rowferry.operators.joins import anti_join
from rowferry.operators.numbering import offset_id, get_high_water_marks


def loaded_rows_in_period(
    spark: SparkSession, data_dir: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Count each target table's rows in the period. The count is null for a table without dates."""
    period_count = F.when(
        F.count("row_date") > 0, F.count_if(period.covers("row_date"))
    )
    return (
        open_hospital(spark, data_dir)
        .ledger()
        .groupBy("target_table")
        .agg(period_count.alias("target_rows"))
    )


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, total amount and staff ID of each inpatient batch."""
    lines_df = orders.read_batch_lines(open_hospital(spark, data_dir), ALL_DATES)
    return lines_df.groupBy(*orders.BATCH_KEY).agg(*orders.batch_totals())


def batch_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of order IDs that identifies each inpatient batch."""
    return ORDER_BATCHES.source(open_hospital(spark, data_dir), ALL_DATES).select(
        *orders.BATCH_KEY, "order_ids"
    )


def lab_report_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lab results by order and visit: whether any has a value, the report time and the reporter."""
    return summarise_results(open_hospital_store(spark, data_dir))


def exam_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each visit's physical exams into a single string, grouped by body part."""
    return (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .select("t_visit_id", exam_summary().alias("pe"))
    )


def distinct_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results with exact duplicate rows removed."""
    return open_hospital_store(spark, data_dir).read("t_result_lab").distinct()


def first_diagnosis_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest diagnosis for each visit and ICD-10 code, ignoring the dot in the code."""
    diagnoses_df = encounters.read_diagnoses(open_hospital_store(spark, data_dir))
    normalized_df = diagnoses_df.select(
        "t_visit_id",
        encounters.undotted("diag_icd10_number").alias("icd10"),
        "t_diag_icd10_id",
    )
    return first_per_key(
        normalized_df, ["t_visit_id", "icd10"], encounters.OLDEST_DIAGNOSIS_ORDER
    )


def top_priority_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's highest-priority active payment, to which its charges are assigned."""
    payments_df = encounters.payment_per_visit(
        open_hospital_store(spark, data_dir), PAYMENT_PRIORITY_ORDER
    )
    return payments_df.select(
        "t_visit_id",
        "t_visit_payment_id",
        "visit_payment_priority",
        "b_contract_plans_id",
    )


def queue_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily queue number of each uncancelled visit."""
    visits_df = (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .where(encounters.is_uncancelled_visit())
    )
    return encounters.with_queue_number(
        visits_df.select("t_visit_id", VISIT_START_COLUMN)
    )


def bill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's row number in recording order."""
    return bills.with_position(
        open_hospital_store(spark, data_dir)
        .read("t_billing")
        .select(*bills.RECORDING_ORDER)
    )


def receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's source number with the book and receipt numbers that a full load assigns to it."""
    receipts_df = bills.read_receipts(open_hospital_store(spark, data_dir)).select(
        *bills.RECORDING_ORDER, "billing_receipt_number"
    )
    return bills.with_receipt_numbers(receipts_df).select(
        "t_billing_id", "billing_receipt_number", "book_number", "rcpno"
    )


def next_finance_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finance number each unloaded receipt would get, continuing from the target's high-water mark."""
    hospital = open_hospital(spark, data_dir)
    target_df = hospital.target.read("rcpt_print")
    missing_df = anti_join(
        bills.read_receipts(hospital.source),
        target_df,
        {"t_billing_id": "hos_guid"},
        nulls_match=False,
    )
    (high_water_mark,) = get_high_water_marks(target_df, ["finance_number"]).values()
    finance_number = offset_id("position", high_water_mark, FINANCE_NUMBER_WIDTH).alias(
        "finance_number"
    )
    return bills.with_position(missing_df.select(*bills.RECORDING_ORDER)).select(
        "t_billing_id", finance_number
    )
