"""Jobs that diagnose load failures and report the data that type conversion or cleaning would lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, stack_rows, zero_if_null
from rowferry.functions.conversion import TypeFamily
from rowferry.functions.text import (
    Charset,
    truncate_text,
    recode,
    restrict_to_charset,
    strip_control_chars,
)
from rowferry.hospital.appointment_copy import (
    resolve_copy_migration,
    build_appointment_sync,
)
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital_store, open_hospital
from rowferry.hospital.free_text import TEXT_LIMITS, read_free_text_values
from rowferry.hospital.recipes import VISIT_COVERAGE
from rowferry.operators.failures import group_by_reason
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import fill_missing_labels
from rowferry.operators.grouping import first_value
from rowferry.operators.numbering import with_group_aggregate
from rowferry.operators.profiling import (
    profile_number_parsing,
    type_mismatches,
    weighted_count,
)
from rowferry.plans.diagnose import diagnose, diagnose_each

# Target types of the payment columns that the source stores as strings.
PAYMENT_COLUMN_TYPES = {
    "visit_payment_active": TypeFamily.BOOLEAN,
    "visit_payment_priority": TypeFamily.NUMERIC,
    "visit_payment_card_issue_date": TypeFamily.DATE,
    "visit_payment_card_expire_date": TypeFamily.DATE,
}

# Clinical measures that the source stores as strings, mapped to their nested field paths in a visit.
MEASURES = {
    "weight": "vital_signs.visit_vital_sign_weight",
    "height": "vital_signs.visit_vital_sign_height",
    "temperature": "vital_signs.visit_vital_sign_temperature",
    "bmi": "vital_signs.visit_vital_sign_bmi",
    "rw": "drgs.rw",
    "wtlos": "drgs.wtlos",
    "ot": "drgs.ot",
    "adjrw": "drgs.adjrw",
}


def diagnose_missing(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Group the appointments missing from the copy by rejection reason, validating each source row on its own, as is."""
    hospital = open_hospital(spark, data_dir, output_dir)
    return diagnose(
        resolve_copy_migration(hospital),
        build_appointment_sync(hospital, charset=None),
        period,
        alone=True,
    )


def diagnose_rows(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the rejection reason and the offending column and value for each appointment missing from the copy."""
    hospital = open_hospital(spark, data_dir, output_dir)
    return diagnose_each(
        resolve_copy_migration(hospital),
        build_appointment_sync(hospital, charset=None),
        period,
    )


def diagnose_recipe_load(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Group the missing payment plans by rejection reason, assuming a unique constraint on visit and plan."""
    constrained_recipe = VISIT_COVERAGE.only("vn", "pttype").with_target(
        required=["vn", "pttype"], unique=[["vn", "pttype"]]
    )
    plan_count = F.count_distinct("b_contract_plans_id")
    return diagnose(
        open_hospital(spark, data_dir, output_dir),
        constrained_recipe,
        period,
        plans=plan_count,
    ).drop("sample_value")


def group_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the load error log by failure reason, with the offending fields and sample keys."""
    return group_by_reason(open_hospital_store(spark, data_dir).read("load_error"))


def failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and repeated row failures per run and table.

    New failures indicate new data quality issues in the source; repeated ones indicate an unresolved root cause.
    """
    key_columns = ["target_table", "row_key"]
    error_log = (
        open_hospital_store(spark, data_dir)
        .read("load_error")
        .where(F.col("row_key") != "")
    )
    attempts = error_log.groupBy(*key_columns, "run_id").agg(
        F.min("logged_at").alias("logged_at")
    )
    attempts = with_group_aggregate(
        attempts, key_columns, first_value("run_id", "logged_at", "run_id"), "first_run"
    )
    is_new = F.col("run_id") == F.col("first_run")
    aggs = alias_columns(
        first_at=F.min("logged_at"),
        new_rows=F.count_if(is_new),
        repeated_rows=F.count_if(~is_new),
    )
    return attempts.groupBy("run_id", "target_table").agg(*aggs)


def find_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment values that cannot be converted to the type of their target column."""
    payments = open_hospital_store(spark, data_dir).read("t_visit_payment")
    return type_mismatches(payments, ["t_visit_payment_id"], PAYMENT_COLUMN_TYPES)


def numeric_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per clinical measure, the values that strict and lenient parsing accept and those that become null."""
    visits = open_hospital_store(spark, data_dir).read("t_visit")
    measure_arrays = visits.select(
        stack_rows(
            "measure", {name: {"texts": path} for name, path in MEASURES.items()}
        )
    )
    return profile_number_parsing(
        measure_arrays.select("measure", F.explode("texts").alias("text")),
        "measure",
        list(MEASURES),
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per free-text column of a Windows-874 target, the values and characters that would be truncated."""
    length = F.length(restrict_to_charset("text", Charset.WINDOWS_874)).alias("length")
    length_counts = (
        read_free_text_values(open_hospital_store(spark, data_dir))
        .groupBy("column_name", length)
        .count()
    )
    max_length = recode("column_name", TEXT_LIMITS)
    excess_chars = F.greatest(F.col("length") - max_length, F.lit(0))
    counts = {
        "value_count": F.sum("count"),
        "cut_count": weighted_count(excess_chars > 0),
        "lost_chars": F.sum(excess_chars * F.col("count")),
    }
    report = length_counts.groupBy("column_name").agg(
        *alias_columns(**counts, longest=F.max("length"))
    )
    report = fill_missing_labels(report, "column_name", TEXT_LIMITS, zeros=list(counts))
    return report.select("column_name", max_length.alias("max_len"), *counts, "longest")


def lost_character_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per free-text column, each character that a Windows-874 target would drop.

    Dropping a micro or degree sign changes a dose or a reading, so consider replacing common ones before loading.
    """
    matches = F.regexp_extract_all("text", F.lit(Charset.WINDOWS_874.value), 0)
    dropped_chars = read_free_text_values(open_hospital_store(spark, data_dir)).select(
        "column_name", F.explode(matches).alias("character")
    )
    counts = dropped_chars.groupBy("column_name", "character").agg(
        F.count("*").alias("occurrences")
    )
    code_point = F.format_string("U+%04X", F.ascii("character")).alias("code_point")
    return counts.select("column_name", code_point, "occurrences")


def restrict_charset(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Sanitise each illness history for a Windows-874 column of ``limit`` characters and report the data lost."""
    entries = F.posexplode("symptoms.visit_primary_symptom_current_illness").alias(
        "index", "raw"
    )
    texts = (
        open_hospital_store(spark, data_dir)
        .read("t_visit")
        .select("t_visit_id", entries)
    )
    texts = texts.withColumns(
        {
            "plain": strip_control_chars("raw"),
            "storable": restrict_to_charset("raw", Charset.WINDOWS_874),
        }
    )
    raw_length, plain_length, storable_length = (
        zero_if_null(F.length(name)) for name in ("raw", "plain", "storable")
    )
    output_columns = alias_columns(
        entry_no=F.col("index") + 1,
        clean_text=truncate_text("storable", limit),
        controls_removed=raw_length - plain_length,
        foreign_removed=plain_length - storable_length,
        was_cut=storable_length > limit,
    )
    return texts.select("t_visit_id", *output_columns)
