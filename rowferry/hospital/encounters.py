"""Business rules for visits: visit numbering and doctor, plan and department assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import ColumnOrName, Desc, Order
from rowferry.functions.dates import date_of
from rowferry.functions.entries import max_entry_by, min_entry_by
from rowferry.functions.text import replace_all
from rowferry.operators.filters import ALL_DATES, DateRange
from rowferry.operators.grouping import first_per_key, first_value
from rowferry.operators.numbering import add_row_numbers
from rowferry.operators.salting import broadcast_or_salted_join, salted_join
from rowferry.operators.sieves import prefilter_by_keys
from rowferry.sources.stores import Store

# Source system codes.
ACTIVE = "1"
VOID = "0"
INPATIENT = "1"
OUTPATIENT = "0"
CANCELLED_VISIT = "4"
PRIMARY_DIAGNOSIS = "1"

VISIT_START_COLUMN = "visit_begin_visit_time"
ADMIT_TIME_COLUMN = "visit_begin_admit_date_time"
DISCHARGE_TIME_COLUMN = "visit_ipd_discharge_date_time"

# Sort orders for selecting one active payment per visit; the choice depends on the target table.
NEWEST_PAYMENT_ORDER = (Desc("t_visit_payment_id"),)
OLDEST_PAYMENT_ORDER = ("t_visit_payment_id",)
PAYMENT_PRIORITY_ORDER = ("visit_payment_priority", "t_visit_payment_id")

# Sort orders for selecting one primary diagnosis per visit.
NEWEST_DIAGNOSIS_ORDER = (Desc("t_diag_icd10_id"),)
OLDEST_DIAGNOSIS_ORDER = ("t_diag_icd10_id",)

# Sort order for deduplicating visits that share a visit number.
LATEST_VISIT_ORDER = (Desc(VISIT_START_COLUMN), "t_visit_id")


def is_inpatient() -> Column:
    return F.col("f_visit_type_id") == INPATIENT


def is_uncancelled_visit() -> Column:
    """Return a predicate for uncancelled visits. A null status is treated as cancelled."""
    return F.col("f_visit_status_id") != CANCELLED_VISIT


def visit_number() -> Column:
    """Build the target ``vn``: the two-digit year plus the source number, zero-padded or truncated to ten characters."""
    year = F.lpad((F.year(VISIT_START_COLUMN) % 100).cast("string"), 2, "0")
    return F.concat(year, F.lpad("visit_vn", 10, "0"))


def admission_number() -> Column:
    """Build the inpatient ``an``: the source number's year plus its suffix, padded or truncated to seven characters."""
    year = F.substring("visit_vn", 2, 2)
    suffix = F.substr("visit_vn", F.lit(4))
    return F.when(is_inpatient(), F.concat(year, F.lpad(suffix, 7, "0")))


def encounter_number() -> Column:
    """Return ``an`` for inpatients and ``vn`` otherwise."""
    return F.when(is_inpatient(), F.col("an")).otherwise(F.col("vn"))


def outpatient_number() -> Column:
    """Return null for inpatients and ``vn`` otherwise."""
    return F.when(is_inpatient(), None).otherwise(F.col("vn"))


def first_service_point() -> Column:
    return min_entry_by("services", "assign_date_time")["b_service_point_id"]


def last_service_point() -> Column:
    return max_entry_by("services", "assign_date_time")["b_service_point_id"]


def charge_plan() -> Column:
    """Aggregate a visit's active payments to the highest-priority plan, which is used for its charges."""
    return first_value("b_contract_plans_id", *PAYMENT_PRIORITY_ORDER).alias(
        "charge_plan"
    )


def undotted(code: ColumnOrName) -> Column:
    """Remove the dots from a diagnosis code to match the target format."""
    return replace_all(code, {".": ""})


def read_visits(source: Store, start_date_range: DateRange = ALL_DATES) -> DataFrame:
    """Read visits of any status and add the target ``vn`` and ``an`` columns."""
    visits_df = source.read_dated("t_visit", VISIT_START_COLUMN, start_date_range)
    return visits_df.withColumns({"vn": visit_number(), "an": admission_number()})


def admissions(source: Store, admit_date_range: DateRange = ALL_DATES) -> DataFrame:
    return read_visits(source).where(
        is_inpatient() & admit_date_range.covers(ADMIT_TIME_COLUMN)
    )


def read_diagnoses(source: Store) -> DataFrame:
    """Read diagnoses, renaming ``diag_icd10_vn`` to ``t_visit_id`` because it actually holds a visit id."""
    return source.read("t_diag_icd10").withColumnRenamed("diag_icd10_vn", "t_visit_id")


def read_active_payments(source: Store) -> DataFrame:
    return source.read("t_visit_payment").where(F.col("visit_payment_active") == ACTIVE)


def payment_per_visit(source: Store, order_by: Order) -> DataFrame:
    """Return the first active payment for each visit, ranked by ``order_by``."""
    return first_per_key(read_active_payments(source), ["t_visit_id"], order_by)


def primary_diagnosis_per_visit(source: Store, order_by: Order) -> DataFrame:
    """Return the first primary diagnosis (active or not) for each visit, ranked by ``order_by``."""
    primary_df = read_diagnoses(source).where(
        F.col("f_diag_icd10_type_id") == PRIMARY_DIAGNOSIS
    )
    return first_per_key(primary_df, ["t_visit_id"], order_by)


def join_visits(rows: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Inner join ``rows`` to ``visits_df`` on the visit id. The first column of ``rows`` must be the row id.

    The join is salted because a catch-all visit, such as the one for counter sales, can cause heavy skew.
    """
    return salted_join(rows, visits_df, ["t_visit_id"], "inner")


def join_visits_selective(rows: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Like ``join_visits``, but prefilter ``rows`` to reduce the shuffle when most have no match in ``visits_df``."""
    return join_visits(prefilter_by_keys(rows, visits_df, "t_visit_id"), visits_df)


def with_queue_number(rows: DataFrame) -> DataFrame:
    """Add ``oqueue``, each visit's row number within its day, ordered by arrival time."""
    with_day_df = rows.withColumn("_day", date_of(VISIT_START_COLUMN))
    numbered_df = add_row_numbers(
        with_day_df, ["_day", VISIT_START_COLUMN, "t_visit_id"], "oqueue"
    )
    # Visits with a null start time form their own queue. There are few days, so the join does not shuffle the visits.
    numbered_df = numbered_df.withColumn(
        "_day", F.coalesce(F.col("_day").cast("string"), F.lit(""))
    )
    day_offsets_df = numbered_df.groupBy("_day").agg(F.min("oqueue").alias("_first"))
    joined_df = broadcast_or_salted_join(
        numbered_df, day_offsets_df, ["_day"], "inner", spread_by="oqueue"
    )
    return joined_df.withColumn("oqueue", F.col("oqueue") - F.col("_first") + 1).drop(
        "_day", "_first"
    )
