"""Structured Streaming jobs that load rows incrementally.

Each job processes the data available in its source folder in micro-batches and returns the resulting table. Rerun
it with the same ``output_dir`` to process only new data or to resume after a stop. Jobs that append to the
target write all of its columns, so they can share that folder with a batch migration.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.dates import date_of
from rowferry.functions.text import null_if_empty
from rowferry.hospital import orders
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital
from rowferry.hospital.recipes import CHARGES, LAB_RESULTS, VISIT_DIAGNOSES
from rowferry.operators.filters import DateRange
from rowferry.operators.lookups import Translate
from rowferry.plans.sync import TableSync
from rowferry.sources.stores import OverlayStore
from rowferry.streaming.loads import build_streaming_load
from rowferry.streaming.pairing import IncrementalJoin
from rowferry.streaming.replay import replay_as_stream, run_available_now
from rowferry.streaming.tables import MergeOnReadTable

NUM_BATCHES = 3

_ORDER_COLUMNS = ("t_order_id", "t_visit_id", "f_order_status_id", "b_item_id")
_PRICED_COLUMNS = (
    *_ORDER_COLUMNS,
    "order_date_time",
    "order_staff_order",
    "order_qty",
    "order_price",
)
_RESULT_COLUMNS = ("t_order_id", "b_item_id", "result_lab_value", "record_date_time")
_FLAGGED_RESULT_COLUMNS = (*_RESULT_COLUMNS, "t_visit_id", "result_lab_normal_flag")


def stream_sync_table(
    spark: SparkSession,
    data_dir: str,
    batches: int = NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the first result to arrive for each lab order and test, quarantining results with an incomplete key.

    These rows lack the order columns. They are written to a separate overlay of the table so that they never
    prevent a batch migration from inserting the complete rows.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    folder = hospital.output / "result_sync"
    hospital = replace(
        hospital, target=OverlayStore(hospital.target, (folder / "target").path)
    )
    result_stream = replay_as_stream(
        hospital.source, "t_result_lab", folder, batches, _RESULT_COLUMNS
    )
    columns = alias_columns(
        hos_guid=null_if_empty("t_order_id"),
        lab_items_code=null_if_empty("code"),
        lab_order_result="result_lab_value",
        update_datetime="record_date_time",
        specimen_code="b_item_id",
    )
    mapped_stream = hospital.codes.translate(
        result_stream, code=Translate("b_item_id", "lab_items")
    ).select(*columns)
    spec = replace(
        LAB_RESULTS.target,
        required=LAB_RESULTS.target.key,
        charset=None,
        date_column="update_datetime",
    )
    plan = TableSync(spec, prefer=["update_datetime"], nulls_match=False)
    run_available_now(
        build_streaming_load(
            hospital, plan, spec.name, mapped_stream, folder / "checkpoint"
        )
    )
    return (
        hospital.target.additions(spec.name, mapped_stream.schema)
        .read()
        .drop("specimen_code")
    )


def stream_assign_ids(
    spark: SparkSession,
    data_dir: str,
    batches: int = NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign a sequential id to each new (visit number, diagnosis code) pair, gapless across batches and restarts."""
    hospital = open_hospital(spark, data_dir, output_dir)
    folder = hospital.output / "diagnosis_ids"
    schema = "vn string, icd10 string, ovst_diag_id bigint, hos_guid string"
    recipe = VISIT_DIAGNOSES.uncleaned("hos_guid")
    diagnosis_stream = replay_as_stream(
        hospital.source, "t_diag_icd10", folder, batches
    )
    run_available_now(
        build_streaming_load(
            hospital, recipe, "t_diag_icd10", diagnosis_stream, folder / "checkpoint"
        )
    )
    return hospital.target.additions(recipe.target.name, schema).read()


def stream_migrate_charges(
    spark: SparkSession,
    data_dir: str,
    batches: int = NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Load streamed order lines as charges enriched with visits and codes, skipping those already in the target."""
    hospital = open_hospital(spark, data_dir, output_dir, indexed=True)
    folder = hospital.output / "charges"
    schema = "idr string, rxdate date, vn string, an string, sum_price decimal(24,4), income string, staff string"
    recipe = CHARGES.uncleaned("vn", "an", "income", "staff")
    order_stream = replay_as_stream(hospital.source, "t_order", folder, batches)
    run_available_now(
        build_streaming_load(
            hospital, recipe, "t_order", order_stream, folder / "checkpoint"
        )
    )
    return hospital.target.additions(recipe.target.name, schema).read()


def stream_order_batches(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    batches: int = NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain running totals per inpatient order batch; late-arriving lines update the existing batch row."""
    hospital = open_hospital(spark, data_dir, output_dir)
    folder = hospital.output / "order_batches"
    order_stream = replay_as_stream(
        hospital.source,
        "t_order",
        folder,
        batches,
        [*_PRICED_COLUMNS, "b_item_subgroup_id"],
    )

    def aggregate_totals(lines: DataFrame) -> DataFrame:
        batch_lines = orders.read_batch_lines(
            hospital.with_source_table("t_order", lines), period
        )
        return batch_lines.groupBy(*orders.BATCH_KEY).agg(*orders.batch_totals())

    merge_aggregations = alias_columns(
        item_count=F.sum("item_count"),
        amount=F.sum("amount"),
        staff_id=F.min("staff_id"),
    )
    table = MergeOnReadTable(
        aggregate_totals(order_stream).schema, orders.BATCH_KEY, folder
    )
    run_available_now(
        table.accumulating(
            order_stream,
            aggregate_totals,
            merge_aggregations,
            dated_by="order_date_time",
        )
    )
    return table.read()


def stream_lab_results(
    spark: SparkSession,
    data_dir: str,
    batches: int = NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the lab result and order streams, buffering each result until its order arrives."""
    hospital = open_hospital(spark, data_dir, output_dir)
    folder = hospital.output / "lab_pairs"
    order_stream = replay_as_stream(
        hospital.source,
        "t_order",
        folder,
        batches,
        [*_ORDER_COLUMNS, "order_verify_date_time"],
    )
    uncancelled_orders = order_stream.where(orders.is_uncancelled_order()).select(
        *orders.RESULT_JOIN_KEYS,
        *alias_columns(
            ordered_item="b_item_id", laborder_date=date_of("order_verify_date_time")
        )
    )
    columns = alias_columns(
        t_order_id="t_order_id",
        ordered_item="ordered_item",
        resulted_item="b_item_id",
        lab_order_result="result_lab_value",
        laborder_date="laborder_date",
        update_datetime="record_date_time",
        abnormal_result=orders.flagged(orders.ABNORMAL_FLAGS),
        critical_result=orders.flagged(orders.CRITICAL_FLAGS),
    )
    result_stream = replay_as_stream(
        hospital.source, "t_result_lab", folder, batches, _FLAGGED_RESULT_COLUMNS
    )
    stream_join = IncrementalJoin(
        result_stream, uncancelled_orders, orders.RESULT_JOIN_KEYS, columns, folder
    )
    run_available_now(stream_join.writer())
    return stream_join.read()


def stream_failure_counts(
    spark: SparkSession,
    data_dir: str,
    batches: int = NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain daily counts of rejected rows per target table, deduplicating redelivered log lines."""
    hospital = open_hospital(spark, data_dir, output_dir)
    folder = hospital.output / "failure_counts"
    failure_stream = replay_as_stream(
        hospital.source, "load_error", folder, batches
    ).dropDuplicates()
    aggregations = alias_columns(
        failures=F.count("*"),
        null_failures=F.count_if(F.col("message").contains("cannot be null")),
        key_failures=F.count_if(F.col("message").contains("Key (")),
        first_at=F.min("logged_at"),
        last_at=F.max("logged_at"),
    )
    daily_counts = failure_stream.groupBy(
        "target_table", date_of("logged_at").alias("log_date")
    ).agg(*aggregations)
    table = MergeOnReadTable(daily_counts.schema, ["target_table", "log_date"], folder)
    run_available_now(table.following(daily_counts))
    return table.read()
