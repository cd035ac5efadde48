"""Audit jobs that detect data quality issues left in the target by earlier loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, zero_if_null
from rowferry.functions.dates import month_start
from rowferry.functions.numbers import parse_digits, zero_pad
from rowferry.functions.text import split_distinct
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital
from rowferry.hospital.orders import is_uncancelled_order_null_safe
from rowferry.operators.filters import DateRange
from rowferry.operators.joins import attach
from rowferry.operators.numbering import find_gaps
from rowferry.operators.reconcile import count_orphans
from rowferry.operators.sampling import sample_keys_per_stratum

# Tables whose sequence number is a zero-padded string, stored in the ledger's ``row_code`` column.
TEXT_NUMBERED_TABLES = ("drugusage", "rcpt_print")
CODE_WIDTH = 7
MAX_CODE_DIGITS = 18

# Foreign keys between target tables that are visible in the ledger, as child column -> parent column.
TARGET_FOREIGN_KEYS = {
    "ovstdiag.vn": "ovst.vn",
    "opdscreen.vn": "ovst.vn",
    "patient_history_hpi.vn": "ovst.vn",
    "lab_order.hos_guid": "lab_head.hos_guid",
    "lab_order_service.lab_order_number": "lab_head.lab_order_number",
}


def high_water_mark(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each target table's row counts, latest date and the next ids its sequences must be advanced to."""
    aggregations = alias_columns(
        row_count=F.count("*"),
        rows_in_range=F.when(
            F.count("row_date") > 0, F.count_if(period.covers("row_date"))
        ),
        last_date=F.max("row_date"),
        next_row_id=zero_if_null(F.max("row_id")) + 1,
        next_order_no=zero_if_null(F.max("order_no")) + 1,
        next_code=F.when(
            _is_text_numbered(),
            zero_pad(zero_if_null(F.max(_code_number())) + 1, CODE_WIDTH),
        ),
    )
    return (
        open_hospital(spark, data_dir, output_dir)
        .ledger()
        .groupBy("target_table")
        .agg(*aggregations)
    )


def sequence_gap_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the gaps in each target table's id sequence."""
    sequence_number = F.when(_is_text_numbered(), _code_number()).otherwise(
        F.col("row_id")
    )
    ledger_df = open_hospital(spark, data_dir, output_dir).ledger()
    return find_gaps(
        ledger_df.withColumn("number", sequence_number), "target_table", "number"
    )


def duplicate_target_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the keys that were loaded more than once, with the amount overcounted as a result."""
    parent_no = F.when(F.col("target_table") == "lab_order_service", F.col("order_no"))
    ledger_df = (
        open_hospital(spark, data_dir, output_dir)
        .ledger()
        .withColumn("parent_no", parent_no)
    )
    aggregations = alias_columns(
        copies=F.count("*"),
        first_row_id=F.min("row_id"),
        last_row_id=F.max("row_id"),
        excess_amount=(F.sum("amount") - F.max("amount")).cast("decimal(38,2)"),
    )
    keyed_df = ledger_df.where(F.isnotnull("key1") | F.isnotnull("parent_no"))
    return (
        keyed_df.groupBy("target_table", "key1", "key2", "parent_no")
        .agg(*aggregations)
        .where("copies > 1")
    )


def stale_order_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the loaded batches that reference an order that is unknown, cancelled or shared with another batch."""
    hospital = open_hospital(spark, data_dir, output_dir)
    loaded_df = hospital.ledger("ipt_order_no").where(F.isnotnull("key1"))
    batches_df = loaded_df.groupBy(F.col("key1").alias("oldcode")).agg(
        F.min("order_no").alias("order_no")
    )
    # Use a hash of the batch as the join key; repeating the full id list on every item would grow quadratically.
    batches_df = batches_df.withColumns(
        {
            "batch": F.unhex(F.sha2("oldcode", 256)),
            "items": split_distinct("oldcode", ","),
        }
    )
    items_df = batches_df.select("batch", F.explode("items").alias("t_order_id"))

    status_df = hospital.source.read("t_order").select(
        "t_order_id", is_uncancelled_order_null_safe().alias("live")
    )
    order_counts_df = (
        items_df.groupBy("t_order_id").count().join(status_df, "t_order_id", "left")
    )
    invalid_df = order_counts_df.where("count > 1 OR live IS NOT TRUE")
    issue_counts = {
        "unknown_items": F.count_if(F.isnull("live")),
        "cancelled_items": F.count_if(~F.col("live")),
        "shared_items": F.count_if(F.col("count") > 1),
    }
    stale_df = (
        attach(items_df, invalid_df, "t_order_id", "inner")
        .groupBy("batch")
        .agg(*alias_columns(**issue_counts))
    )
    item_count = F.size("items").cast("bigint").alias("item_count")
    return batches_df.join(stale_df, "batch").select(
        "oldcode", "order_no", item_count, *issue_counts
    )


def parentless_target_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the orphan rows in each target table, whose parent visit or lab header was not loaded.

    Tables are loaded independently and only visits are filtered by status, so referential integrity is not enforced.
    """
    return count_orphans(
        TARGET_FOREIGN_KEYS, open_hospital(spark, data_dir, output_dir).target.read
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 20,
    seed: str = "audit-1",
    output_dir: str | None = None,
) -> DataFrame:
    """Draw a deterministic sample of loaded keys, stratified by table and month, to check manually against the source."""
    ledger_df = (
        open_hospital(spark, data_dir, output_dir)
        .ledger()
        .withColumn("row_month", month_start("row_date"))
    )
    return sample_keys_per_stratum(
        ledger_df, ["target_table", "row_month"], "key1", size, seed
    )


def _is_text_numbered() -> Column:
    return F.col("target_table").isin(*TEXT_NUMBERED_TABLES)


def _code_number() -> Column:
    return parse_digits("row_code", max_digits=MAX_CODE_DIGITS)
