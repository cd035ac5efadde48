"""Pre-load data quality checks for source rows that would be dropped, merged or mapped inconsistently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, sum_columns, zero_if_null
from rowferry.functions.dates import gregorian_date, is_buddhist_era, month_start
from rowferry.functions.numbers import exact_sum
from rowferry.hospital import bills, encounters, orders
from rowferry.hospital.dataset import open_hospital_store, open_hospital
from rowferry.operators.frames import union_by_name
from rowferry.operators.grouping import first_value, descending_time_key
from rowferry.operators.joins import attach
from rowferry.operators.profiling import profile_text_columns, profile_candidate_keys
from rowferry.operators.reconcile import count_orphans
from rowferry.sources.stores import ParquetStore

# Maps each foreign key column in the source to the parent column it references.
SOURCE_FOREIGN_KEYS = {
    "t_visit_payment.t_visit_id": "t_visit.t_visit_id",
    "t_diag_icd10.diag_icd10_vn": "t_visit.t_visit_id",
    "t_order.t_visit_id": "t_visit.t_visit_id",
    "t_billing.t_visit_id": "t_visit.t_visit_id",
    "t_result_lab.t_order_id": "t_order.t_order_id",
    "t_billing.t_payment_id": "t_visit_payment.t_visit_payment_id",
    "t_visit.t_patient_id": "t_person.t_patient_id",
    "t_patient_appointment.t_patient_id": "t_person.t_patient_id",
}
RESULT_KEY_CANDIDATES = (
    "t_order_id",
    "b_item_id",
    "record_date_time",
    "result_lab_value",
)


def orphan_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and orphaned foreign keys in the source, which make recipes drop rows or leave columns null."""
    return count_orphans(SOURCE_FOREIGN_KEYS, open_hospital_store(spark, data_dir).read)


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "t_visit"
) -> DataFrame:
    """Profile a table's text columns to help choose lengths, required columns and defaults for its target."""
    return profile_text_columns(ParquetStore(spark, data_dir).read(table))


def candidate_key_check(
    spark: SparkSession,
    data_dir: str,
    table: str = "t_result_lab",
    key: Sequence[str] = RESULT_KEY_CANDIDATES,
) -> DataFrame:
    """Evaluate each combination of the ``key`` columns as a candidate sync key for a table that has none."""
    return profile_candidate_keys(ParquetStore(spark, data_dir).read(table), key)


def encounter_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mapping from visit ids to target encounter numbers, showing key collisions and the retained visit."""
    hospital = open_hospital(spark, data_dir, output_dir)
    visits = encounters.read_visits(hospital.source)
    uncancelled_id = F.when(encounters.is_uncancelled_visit(), F.col("t_visit_id"))
    retained_id = first_value(
        uncancelled_id,
        F.isnull(uncancelled_id),
        descending_time_key(encounters.VISIT_START_COLUMN),
        "t_visit_id",
    )
    by_vn = visits.groupBy("vn").agg(
        *alias_columns(vn_visits=F.count("*"), kept_visit_id=retained_id)
    )
    by_an = visits.groupBy("an").agg(F.count("*").alias("an_visits"))
    report_columns = alias_columns(
        encounter_no=encounters.encounter_number(),
        vn_visits=zero_if_null("vn_visits"),
        an_visits=zero_if_null("an_visits"),
    )
    crosswalk = attach(attach(visits, by_vn, "vn"), by_an, "an")
    return hospital.journal.save(
        "crosswalk",
        crosswalk.select("t_visit_id", "vn", "an", *report_columns, "kept_visit_id"),
    )


def calendar_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Buddhist-era orders per month. Date-range loads include their charges but not their batches or lab rows."""
    hospital = open_hospital(spark, data_dir)
    lines = orders.with_item_group(
        orders.read_uncancelled_orders(hospital.source), hospital.codes
    )
    month = month_start(gregorian_date("order_date_time"))
    is_buddhist = is_buddhist_era("order_date_time")
    aggregations = alias_columns(
        order_rows=F.count("*"),
        buddhist_rows=F.count_if(is_buddhist),
        lab_rows=F.count_if(is_buddhist & (F.col("item_group") == orders.LAB_GROUP)),
        buddhist_amount=exact_sum(F.when(is_buddhist, orders.line_amount()), scale=4),
    )
    per_visit = lines.groupBy("t_visit_id", month.alias("order_month")).agg(
        *aggregations
    )
    return (
        per_visit.join(hospital.source.read("t_visit"), "t_visit_id")
        .withColumn(
            "inpatient_rows",
            F.when(encounters.is_inpatient(), F.col("buddhist_rows")).otherwise(0),
        )
        .groupBy("order_month")
        .agg(
            *sum_columns(
                "order_rows",
                "buddhist_rows",
                "inpatient_rows",
                "lab_rows",
                "buddhist_amount",
            )
        )
    )


def plan_choice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List visits whose charge plan (chosen by priority) differs from the visit plan (from the latest payment)."""
    source = open_hospital_store(spark, data_dir)
    plan_aggregations = alias_columns(
        visit_plan=F.max_by("b_contract_plans_id", "t_visit_payment_id"),
        charge_plan=encounters.charge_plan(),
        active_payments=F.count("*"),
    )
    charge_aggregations = alias_columns(
        charge_rows=F.count("*"), charge_amount=orders.order_total()
    )
    return (
        encounters.read_active_payments(source)
        .groupBy("t_visit_id")
        .agg(*plan_aggregations)
        .where(~F.equal_null("visit_plan", "charge_plan"))
        .join(source.read("t_visit").select("t_visit_id"), "t_visit_id")
        .join(
            orders.read_uncancelled_orders(source)
            .groupBy("t_visit_id")
            .agg(*charge_aggregations),
            "t_visit_id",
            "left",
        )
        .fillna({"charge_rows": 0, "charge_amount": 0})
    )


def conflicting_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lab tests with conflicting results, and whether keeping only the earliest drops a critical one."""
    test_key = ["t_order_id", "b_item_id"]
    value_column = "result_lab_value"
    results = (
        open_hospital_store(spark, data_dir)
        .read("t_result_lab")
        .where("t_order_id <> '' AND b_item_id <> ''")
    )
    value_aggregations = alias_columns(
        rows=F.count("*"),
        first_at=F.min("record_date_time"),
        last_at=F.max("record_date_time"),
        critical=F.count(orders.flagged(orders.CRITICAL_FLAGS)) > 0,
    )
    earliest_result = first_value(
        F.struct(value_column, "critical"), "first_at", value_column
    )
    test_aggregations = alias_columns(
        result_rows=F.sum("rows"),
        value_count=F.count("*"),
        kept_value=earliest_result[value_column],
        latest_value=first_value(
            value_column, descending_time_key("last_at"), value_column
        ),
        critical_lost=F.count_if("critical") > earliest_result["critical"].cast("int"),
    )
    return (
        results.groupBy(*test_key, value_column)
        .agg(*value_aggregations)
        .groupBy(*test_key)
        .agg(*test_aggregations)
        .where("value_count > 1")
    )


def visit_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List visits whose charged and invoiced totals do not reconcile in the source."""
    source = open_hospital_store(spark, data_dir)

    def select_visit_amount(df: DataFrame, name: str, amount: Column) -> DataFrame:
        return df.select("t_visit_id", amount.alias(name))

    amounts = [
        select_visit_amount(
            orders.read_uncancelled_orders(source), "charged", orders.line_amount()
        ),
        select_visit_amount(
            bills.read_invoices(source), "invoiced", bills.booked_amount()
        ),
        select_visit_amount(bills.read_receipts(source), "paid", bills.booked_amount()),
    ]
    return (
        union_by_name(amounts)
        .groupBy("t_visit_id")
        .agg(
            *alias_columns(
                charged=exact_sum("charged", scale=4),
                invoiced=exact_sum("invoiced"),
                paid=exact_sum("paid"),
            )
        )
        .withColumn(
            "difference", (F.col("charged") - F.col("invoiced")).cast("decimal(38,4)")
        )
        .where("abs(difference) >= 0.01")
        .join(source.read("t_visit").select("t_visit_id"), "t_visit_id")
    )
