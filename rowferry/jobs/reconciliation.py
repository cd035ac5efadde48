"""Jobs that reconcile the target with the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, sum_columns
from rowferry.functions.dates import date_of, gregorian_date, month_start
from rowferry.functions.numbers import exact_sum
from rowferry.functions.text import recode
from rowferry.hospital import bills, encounters, orders
from rowferry.hospital.appointment_copy import (
    APPOINTMENT_ID,
    BOOKING_KEY,
    APPOINTMENT_COPY_SPEC,
    resolve_copy_migration,
)
from rowferry.hospital.dataset import open_hospital
from rowferry.hospital.schema import APPOINTMENTS
from rowferry.hospital.source_keys import read_dated_keys, flag_missing_keys
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import attach, flag_missing, anti_join
from rowferry.operators.reconcile import (
    find_changed_values,
    compare_digests,
    merge_consecutive_days,
)
from rowferry.plans.fitting import SchemaAligner

# Maps each target table to the type of source record whose id it uses as its key.
SOURCE_KINDS = {
    "opitemrece": "order",
    "lab_head": "order",
    "rcpt_print": "receipt",
    "rcpt_debt": "invoice",
}
RANGED_TABLES = ("ipt", "oapp", "rcpt_print", "rcpt_debt")
DATED_TABLES = ("ipt", "opitemrece", "rcpt_print", "rcpt_debt")
CHECKSUM_COLUMNS = (
    APPOINTMENT_ID,
    "t_patient_id",
    "patient_appointment_date",
    "patient_appointment_doctor",
)


def reconcile_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare daily source and target charge counts, with the count and amount of the charges still missing."""
    hospital = open_hospital(spark, data_dir, output_dir)
    lines = hospital.flag_unloaded(
        orders.read_uncancelled_orders(hospital.source), "t_order_id", "opitemrece"
    )
    aggs = alias_columns(
        source_rows=F.count("*"),
        missing_rows=F.count_if("missing"),
        missing_amount=exact_sum(
            F.when(F.col("missing"), orders.line_amount()), scale=4
        ),
    )
    per_visit = lines.groupBy(
        "t_visit_id", gregorian_date("order_date_time").alias("charge_date")
    ).agg(*aggs)
    source_counts = per_visit.join(
        hospital.source.read("t_visit"), "t_visit_id", "left_semi"
    )
    target_counts = hospital.ledger("opitemrece").select(
        *alias_columns(charge_date="row_date", target_rows=F.lit(1))
    )
    totals = sum_columns("source_rows", "target_rows", "missing_rows", "missing_amount")
    return (
        union_by_name([source_counts, target_counts])
        .groupBy("charge_date")
        .agg(*totals)
    )


def reconcile_billing_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare expected and stored totals per bill type and month, showing how much of the gap is missing rows."""
    hospital = open_hospital(spark, data_dir, output_dir)
    bill_key = alias_columns(
        billing_kind=recode("target_table", SOURCE_KINDS), t_billing_id="key1"
    )
    target_amounts = (
        hospital.ledger("rcpt_print", "rcpt_debt")
        .groupBy(*bill_key)
        .agg(exact_sum("amount").alias("stored"))
    )
    source_bills = union_by_name(
        [bills.read_receipts(hospital.source), bills.read_invoices(hospital.source)]
    )
    joined = source_bills.withColumn("expected", bills.booked_amount()).join(
        target_amounts, ["billing_kind", "t_billing_id"], "left"
    )
    totals = alias_columns(
        source_rows=F.count("*"),
        expected_amount=exact_sum("expected"),
        missing_rows=F.count_if(F.isnull("stored")),
        missing_amount=exact_sum(F.when(F.isnull("stored"), F.col("expected"))),
        stored_amount=exact_sum("stored"),
        differing_rows=F.count_if(F.col("stored") != F.col("expected")),
        unexplained_amount=exact_sum(F.col("expected") - F.col("stored")),
    )
    return joined.groupBy(
        "billing_kind", month_start("record_date_time").alias("bill_month")
    ).agg(*totals)


def reconcile_by_checksum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the appointments with their copy using one checksum per day and clinic, without a row-level join."""
    migration = resolve_copy_migration(open_hospital(spark, data_dir, output_dir))
    group_columns = {
        "record_date": date_of("record_date_time"),
        "clinic": F.col("patient_appointment_clinic"),
    }
    source = migration.source.read(APPOINTMENTS.name).withColumns(group_columns)
    target = migration.target.read(APPOINTMENT_COPY_SPEC.name).withColumns(
        group_columns
    )
    return compare_digests(source, target, list(group_columns), CHECKSUM_COLUMNS)


def changed_rows_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List appointment values that differ between source and copy, ignoring differences due to schema alignment.

    An insert-only sync never propagates such updates.
    """
    migration = resolve_copy_migration(open_hospital(spark, data_dir, output_dir))
    source = migration.source.read(APPOINTMENTS.name)
    aligner = SchemaAligner(APPOINTMENT_COPY_SPEC, source.columns)
    status_column = "patient_appointment_status"
    source = aligner.clean(source, ["patient_appointment"])
    source = source.withColumn(
        status_column, aligner.stored_key(status_column, source.schema[status_column])
    )
    compare_columns = [name for name in aligner.columns if name != APPOINTMENT_ID]
    return find_changed_values(
        source,
        migration.target.read(APPOINTMENT_COPY_SPEC.name),
        [APPOINTMENT_ID],
        compare_columns,
    )


def retyped_appointments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the appointments found only in the copy, each with the unloaded source id for its booking key, if any.

    A matched row was re-entered manually and permanently blocks the original from being loaded into the copy.
    """
    migration = resolve_copy_migration(open_hospital(spark, data_dir, output_dir))
    source = migration.source.read(APPOINTMENTS.name)
    target = migration.target.read(APPOINTMENT_COPY_SPEC.name)
    source_only = anti_join(source, target, APPOINTMENT_ID, nulls_match=False)
    originals = source_only.groupBy(*BOOKING_KEY).agg(
        F.min(APPOINTMENT_ID).alias("source_id")
    )
    target_only = anti_join(target, source, APPOINTMENT_ID, nulls_match=False)
    return attach(target_only, originals, BOOKING_KEY).select(
        APPOINTMENT_ID, *BOOKING_KEY, "source_id"
    )


def misdated_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rows whose target date differs from their source date, which can cause daily count mismatches."""
    hospital = open_hospital(spark, data_dir, output_dir)
    target_dates = hospital.ledger(*DATED_TABLES).select(
        "target_table", *alias_columns(row_key="key1", stored_date="row_date")
    )
    joined = read_dated_keys(hospital.source, DATED_TABLES).join(
        target_dates.distinct(), ["target_table", "row_key"]
    )
    return joined.where(~F.equal_null("row_date", "stored_date")).withColumnRenamed(
        "row_date", "source_date"
    )


def missing_date_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return, per table, the ranges of consecutive days that have missing rows and still need a backfill."""
    hospital = open_hospital(spark, data_dir, output_dir)
    flagged_keys = flag_missing_keys(
        read_dated_keys(hospital.source, RANGED_TABLES), hospital.ledger(*RANGED_TABLES)
    )
    counts = {"missing_rows": F.count_if("missing"), "source_rows": F.count("*")}
    daily_counts = flagged_keys.groupBy("target_table", "row_date").agg(
        *alias_columns(**counts)
    )
    return merge_consecutive_days(
        daily_counts.where("missing_rows > 0"),
        "target_table",
        "row_date",
        added=list(counts),
    )


def target_only_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List loaded keys that are blank, missing from the source or cancelled there. Loads never delete these rows."""
    hospital = open_hospital(spark, data_dir, output_dir)
    aggs = alias_columns(
        copies=F.count("*"), stored_amount=F.sum("amount").cast("decimal(38,2)")
    )
    target_keys = (
        hospital.ledger(*SOURCE_KINDS).groupBy("target_table", "key1").agg(*aggs)
    )
    order_ids = hospital.source.read("t_order").select(
        F.lit("order"), "t_order_id", orders.is_uncancelled_order_null_safe()
    )
    bill_ids = hospital.source.read("t_billing").select(
        "billing_kind", "t_billing_id", F.lit(True)
    )
    source_ids = order_ids.union(bill_ids).toDF("kind", "key1", "live")

    reason = (
        F.when(F.coalesce("key1", F.lit("")) == "", "no_key")
        .when(F.isnull("live"), "not_in_source")
        .when(~F.col("live"), "cancelled")
    )
    joined = target_keys.withColumn("kind", recode("target_table", SOURCE_KINDS)).join(
        source_ids, ["kind", "key1"], "left"
    )
    report = joined.select(
        "target_table", "key1", reason.alias("reason"), "copies", "stored_amount"
    )
    return report.where(F.isnotnull("reason"))


def patient_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each patient's record, admissions, appointments and charges have all been loaded."""
    hospital = open_hospital(spark, data_dir, output_dir)
    source = hospital.source

    def count_total_and_missing(
        entity: str, df: DataFrame, id_column: str, target_table: str, group_by: str
    ) -> DataFrame:
        flagged = hospital.flag_unloaded(df, id_column, target_table)
        return flagged.groupBy(group_by).agg(
            F.count("*").alias(entity), F.count_if("missing").alias(f"missing_{entity}")
        )

    loaded_patients = hospital.ledger("patient").where(F.col("key1") != "")
    persons = flag_missing(
        source.read("t_person"), loaded_patients, {"patient_hn": "key1"}
    )
    charges = count_total_and_missing(
        "charges",
        orders.read_uncancelled_orders(source),
        "t_order_id",
        "opitemrece",
        group_by="t_visit_id",
    )
    metric_dfs = [
        persons.select("t_patient_id", (~F.col("missing")).alias("registered")),
        count_total_and_missing(
            "admissions",
            encounters.admissions(source),
            "t_visit_id",
            "ipt",
            group_by="t_patient_id",
        ),
        count_total_and_missing(
            "appointments",
            source.read(APPOINTMENTS.name),
            APPOINTMENT_ID,
            "oapp",
            group_by="t_patient_id",
        ),
        charges.join(
            source.read("t_visit").select("t_visit_id", "t_patient_id"), "t_visit_id"
        ).drop("t_visit_id"),
    ]
    count_columns = [
        prefix + entity
        for entity in ("admissions", "appointments", "charges")
        for prefix in ("", "missing_")
    ]
    is_complete = F.expr(
        "registered AND missing_admissions + missing_appointments + missing_charges = 0"
    )
    return (
        union_by_name(metric_dfs)
        .where(F.col("t_patient_id") != "")
        .groupBy("t_patient_id")
        .agg(F.some("registered").alias("registered"), *sum_columns(*count_columns))
        .where(F.isnotnull("registered"))
        .withColumn("complete", is_complete)
    )
