"""Business rules for order lines and their lab results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import ColumnOrName, alias_columns
from rowferry.functions.entries import filter_entries, find_first_entry
from rowferry.functions.numbers import exact_sum
from rowferry.functions.text import concat_non_null, recode
from rowferry.hospital.encounters import (
    ACTIVE,
    admissions,
    join_visits_selective,
    join_visits,
    read_visits,
)
from rowferry.operators.filters import ALL_DATES, DateRange
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import anti_join
from rowferry.operators.lookups import CodeBook, Translate
from rowferry.operators.salting import salted_join
from rowferry.operators.sieves import Sieve, exceeds_row_threshold
from rowferry.plans.migration import Migration
from rowferry.session import stage_as_table
from rowferry.sources.stores import Store

CANCELLED_ORDER = "3"
LAB_GROUP = "2"
XRAY_GROUP = "3"

# Inpatient batch type for each item group: prescriptions or other orders.
ORDER_TYPES = {
    "1": "IRx",
    "2": "ATO",
    "3": "ATO",
    "4": "IRx",
    "5": "ATO",
    "6": "ATO",
    "7": "ATO",
}
# A batch groups an inpatient's order lines that share an order type and timestamp.
BATCH_KEY = ("t_visit_id", "order_type", "order_date_time")

# The drug entry fields that together identify a drug usage.
USAGE_PARTS = (
    "b_item_drug_instruction_id",
    "order_drug_dose",
    "b_item_drug_uom_id_use",
    "b_item_drug_frequency_id",
)

# A lab result must match its order on both the order id and the visit id.
RESULT_JOIN_KEYS = ["t_order_id", "t_visit_id"]
ABNORMAL_FLAGS = ("L", "H")
CRITICAL_FLAGS = ("LL", "HH")


def is_uncancelled_order() -> Column:
    """Return a predicate for uncancelled orders. A null status is treated as cancelled."""
    return F.col("f_order_status_id") != CANCELLED_ORDER


def is_uncancelled_order_null_safe() -> Column:
    """Return ``is_uncancelled_order`` with nulls replaced by false, for use as a column value."""
    return F.coalesce(is_uncancelled_order(), F.lit(False))


def line_amount() -> Column:
    """Return quantity times price, or null if either is null."""
    return (F.col("order_qty") * F.col("order_price")).cast("decimal(24,4)")


def order_total() -> Column:
    """Return an aggregate expression that sums the line amounts."""
    return exact_sum(line_amount(), scale=4)


def active_drugs() -> Column:
    return filter_entries("drugs", "order_drug_active", ACTIVE)


def usage_key(drug: Column) -> Column:
    """Build the natural key of a drug usage. Shared by usages and charges, which must format the dose identically."""
    return concat_non_null(*(drug[field] for field in USAGE_PARTS))


def first_usage_key() -> Column:
    """Return the usage key of an order's first active drug entry, or an empty string if it has none."""
    return usage_key(find_first_entry("drugs", "order_drug_active", ACTIVE))


def flagged(flags: tuple[str, ...]) -> Column:
    """Return 'Y' if the lab result's flag is in ``flags``, otherwise null."""
    return F.when(F.col("result_lab_normal_flag").isin(*flags), "Y")


def read_uncancelled_orders(
    source: Store, date_range: DateRange = ALL_DATES, either_calendar: bool = False
) -> DataFrame:
    return source.read_dated(
        "t_order", "order_date_time", date_range, either_calendar
    ).where(is_uncancelled_order())


def read_chargeable_orders(
    source: Store, *visit_columns: ColumnOrName, dated: DateRange = ALL_DATES
) -> DataFrame:
    """Read uncancelled orders that have a matching visit, adding ``visit_columns`` from that visit."""
    return join_visits(
        read_uncancelled_orders(source, dated),
        read_visits(source).select("t_visit_id", *visit_columns),
    )


def read_drug_orders(source: Store, date_range: DateRange) -> DataFrame:
    """Read chargeable orders that have at least one drug entry.

    Nearly all orders have a matching visit, so for a large table only the visit ids are shuffled to find missing visits,
    and only the few orders that may reference one are joined. Live sources skip this optimisation because an orphaned
    order could be inserted between the two steps.
    """
    orders_df = read_uncancelled_orders(source, date_range).where(F.size("drugs") > 0)
    visit_ids_df = read_visits(source).select("t_visit_id")
    if not source.is_live and exceeds_row_threshold(orders_df):
        missing_ids_df = anti_join(
            orders_df.select("t_visit_id").distinct(),
            visit_ids_df,
            "t_visit_id",
            nulls_match=False,
        )
        # A duplicate visit id fans its orders out to one row per match, so those orders must be joined too.
        duplicate_ids_df = (
            visit_ids_df.groupBy("t_visit_id").count().where("count > 1").drop("count")
        )
        if key_filter := Sieve.of(
            stage_as_table(missing_ids_df.union(duplicate_ids_df)), "t_visit_id"
        ):
            return union_by_name(
                [
                    join_visits(
                        key_filter.passing(orders_df, "t_visit_id"), visit_ids_df
                    ),
                    key_filter.stopped(orders_df, "t_visit_id"),
                ]
            )
    return join_visits(orders_df, visit_ids_df)


def join_lab_results(orders_df: DataFrame, source: Store) -> DataFrame:
    """Inner join lab results to ``orders_df``, renaming the order's ``b_item_id`` to ``ordered_item``."""
    renamed_df = orders_df.withColumnRenamed("b_item_id", "ordered_item")
    return salted_join(
        source.read("t_result_lab"),
        renamed_df,
        RESULT_JOIN_KEYS,
        "inner",
        spread_by="record_date_time",
    )


def with_item_group(orders_df: DataFrame, codes: CodeBook) -> DataFrame:
    return codes.translate(
        orders_df, item_group=Translate("b_item_subgroup_id", "item_group")
    )


def filter_by_item_group(
    orders_df: DataFrame, codes: CodeBook, group: str
) -> DataFrame:
    return with_item_group(orders_df, codes).where(F.col("item_group") == group)


def read_inpatient_orders(source: Store, date_range: DateRange) -> DataFrame:
    """Read uncancelled inpatient orders with their admission number, regardless of admission date."""
    return join_visits_selective(
        read_uncancelled_orders(source, date_range),
        admissions(source).select("t_visit_id", "an", "f_visit_type_id"),
    )


def read_batch_lines(migration: Migration, date_range: DateRange) -> DataFrame:
    """Read inpatient orders and add the ``order_type`` of their batch."""
    lines_df = with_item_group(
        read_inpatient_orders(migration.source, date_range), migration.codes
    )
    return lines_df.withColumn("order_type", recode("item_group", ORDER_TYPES))


def batch_totals() -> list[Column]:
    """Return the aggregate expressions computed over each batch's order lines."""
    return alias_columns(
        item_count=F.count("*"),
        amount=order_total(),
        staff_id=F.min("order_staff_order"),
    )
