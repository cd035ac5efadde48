"""Jobs that resume interrupted loads, run backfills and identify late-arriving or failed rows."""

from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import Desc, alias_columns
from rowferry.functions.dates import month_start
from rowferry.hospital import bills, recipes
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital
from rowferry.hospital.schema import DATE_PARTITION_COLUMNS, LEDGER, ORDERS
from rowferry.hospital.source_keys import (
    read_source_ids,
    read_dated_keys,
    flag_missing_keys,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import create_literal_df, union_with_label
from rowferry.operators.grouping import first_per_key
from rowferry.operators.joins import attach
from rowferry.operators.numbering import with_group_aggregate
from rowferry.plans.load import LoadResult, Pacing, load
from rowferry.session import Scratch, stage
from rowferry.sources.stores import FiledStore, FrameStore, OverlayStore

DEBT_COLUMNS = ("hos_guid", "debt_id", "debt_date", "amount", "status")
SAMPLE_NIGHTS = DateRange(date(2024, 9, 30), date(2024, 10, 1))
LATE_ROW_TABLES = ("opitemrece", "rcpt_debt", "ipt")


def resume_stopped_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery by stopping an invoice load halfway and rerunning it, then return the written rows.

    The second run relies only on the target's contents, yet assigns the same ids as an uninterrupted load.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    recipe = recipes.INVOICES.uncleaned()
    load(
        hospital,
        recipe,
        pacing=Pacing(commits=2, should_stop=lambda appended_count: appended_count > 0),
    )
    resumed_rows = load(hospital, recipe).appended.select(*DEBT_COLUMNS)
    return hospital.target.additions(recipe.target.name, resumed_rows.schema).read()


def backfill_by_month(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a period's receipts in a single pass, with the same result as one run per month.

    Duplicate receipt numbers are resolved within each month, while the finance number sequence continues across
    months. The monthly counts are saved in the journal.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    recipe = recipes.RECEIPTS.uncleaned("rcpno")
    result = load(hospital, replace(recipe, rank=_with_monthly_receipt_numbers), period)
    hospital.journal.save(
        "backfill_months",
        _monthly_counts(bills.read_receipts(hospital.source, period), result),
    )
    return _with_run_month(result.appended).select(
        "hos_guid", "run_month", "finance_number", "rcpno", "bill_amount"
    )


def backfill_by_night(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = SAMPLE_NIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a period's charges with one run per day, as in a short nightly window, and return each run's counts.

    A run's cost scales with that day's volume, not the full history. Order lines are partitioned by day once, so
    each run reads one partition per calendar system. Loaded charges and the batches' order lists are looked up in
    indexes, from which each run reads only the range covering its own order ids.
    """
    hospital = open_hospital(spark, data_dir, output_dir, indexed=True)
    partitioned_source = FiledStore(
        hospital.source,
        (hospital.output / "filed").path,
        {ORDERS.name: DATE_PARTITION_COLUMNS[ORDERS.name]},
    )
    nightly_migration = replace(hospital, source=partitioned_source, in_batches=True)
    run_reports = []
    for run_date in map(
        date.fromordinal, range(period.first.toordinal(), period.last.toordinal() + 1)
    ):
        with Scratch(spark):
            result = load(
                nightly_migration,
                recipes.CHARGES.uncleaned(),
                DateRange(run_date, run_date),
            )
        run_reports.append({"night": run_date, **asdict(result.report)})
    counts_schema = (
        "source_rows bigint, target_rows bigint, missing_rows bigint, inserted bigint"
    )
    return create_literal_df(spark, run_reports, f"night date, {counts_schema}")


def catch_up_late_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find late-arriving charges, invoices and admissions: rows missing from days that were already loaded.

    Their keys are appended to this job's own overlay of the ledger, so the next run reports only new late rows.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    ledger_store = FrameStore({LEDGER.name: hospital.ledger(*LATE_ROW_TABLES)})
    ledger_overlay = OverlayStore(ledger_store, (hospital.output / "caught_up").path)
    source_keys = read_dated_keys(hospital.source, LATE_ROW_TABLES).where(
        F.col("row_key") != ""
    )
    flagged_keys = flag_missing_keys(source_keys, ledger_overlay.read(LEDGER.name))
    flagged_keys = with_group_aggregate(
        flagged_keys,
        ["target_table", "row_date"],
        F.count_if(~F.col("missing")),
        "loaded_that_day",
    )
    late_rows = stage(
        flagged_keys.where("missing AND loaded_that_day > 0").drop("missing")
    )
    ledger_overlay.append(
        LEDGER.name,
        late_rows.select("target_table", F.col("row_key").alias("key1"), "row_date"),
    )
    return late_rows


def retry_failed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each previously rejected row as 'loaded' (in the target), 'retry' (only in the source) or 'gone'.

    The keys to retry are saved in the journal, partitioned by target table.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    key_columns = ["target_table", "row_key"]
    error_log = hospital.source.read("load_error").where(F.col("row_key") != "")
    run_counts = error_log.groupBy(*key_columns).agg(
        F.count_distinct("run_id").alias("runs")
    )
    failures = run_counts.join(
        first_per_key(error_log, key_columns, [Desc("logged_at"), "message"]),
        key_columns,
    )
    keys_by_flag = {
        "in_target": hospital.ledger().withColumnRenamed("key1", "row_key"),
        "in_source": union_with_label("target_table", read_source_ids(hospital.source)),
    }
    for flag_column, keys in keys_by_flag.items():
        # Few rows ever fail, so semi-join the large side to the failed keys before deduplicating and joining it.
        matched_keys = attach(
            keys.select(*key_columns), run_counts, key_columns, "left_semi"
        ).distinct()
        failures = failures.join(
            matched_keys.withColumn(flag_column, F.lit(True)), key_columns, "left"
        )

    state = (
        F.when(F.col("in_target"), "loaded")
        .when(F.col("in_source"), "retry")
        .otherwise("gone")
    )
    status_columns = alias_columns(
        last_failed_at="logged_at", last_message="message", state=state
    )
    retry_states = stage(failures.select(*key_columns, "runs", *status_columns))
    hospital.journal.save(
        "retry_keys",
        retry_states.where("state = 'retry'").select(*key_columns),
        split_by=["target_table"],
    )
    return retry_states


def _with_run_month(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn("run_month", month_start("record_date_time"))


def _with_monthly_receipt_numbers(receipts: DataFrame) -> DataFrame:
    return bills.with_receipt_numbers(_with_run_month(receipts), within=["run_month"])


def _monthly_counts(source_receipts: DataFrame, result: LoadResult) -> DataFrame:
    dfs_by_kind = {
        "source": source_receipts,
        "inserted": result.appended,
        "failed": result.rejected,
    }
    labelled_rows = union_with_label(
        "kind",
        {
            kind: _with_run_month(df).select("run_month")
            for kind, df in dfs_by_kind.items()
        },
    )
    counts = alias_columns(
        source_rows=F.count_if(F.col("kind") == "source"),
        missing_rows=F.count_if(F.col("kind") != "source"),
        inserted=F.count_if(F.col("kind") == "inserted"),
    )
    return labelled_rows.groupBy("run_month").agg(*counts)
