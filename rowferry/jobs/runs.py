"""Jobs that load or dry-run multiple tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, zero_if_null
from rowferry.hospital import recipes
from rowferry.hospital.code_lists import LAB_HEADER_LOOKUP, ADMISSION_WARD_LOOKUP
from rowferry.hospital.dataset import (
    DEFAULT_PATIENT_NUMBERS,
    DEFAULT_PERIOD,
    open_hospital,
)
from rowferry.hospital.encounters import is_inpatient
from rowferry.hospital.recipes import RECIPES, plan_for
from rowferry.hospital.recipes.charges import (
    charge_lines,
    distinct_usages,
    with_charged_visit,
)
from rowferry.hospital.recipes.labs import lab_orders
from rowferry.operators.filters import ALL_DATES, DateRange, NumberRange
from rowferry.operators.joins import flag_missing
from rowferry.operators.lookups import Translate, translate
from rowferry.plans.compare import compare_plans
from rowferry.plans.load import load
from rowferry.plans.migration import Migration
from rowferry.plans.runs import load_tables, summarize
from rowferry.session import run_concurrently

MAIN_TABLES = ("ovst", "ovstdiag", "ipt", "opitemrece", "lab_head")
FRONT_OFFICE_TABLES = ("visit_pttype", "oapp", "iptoprt", "rcpt_print", "rcpt_debt")
# Required columns of the front-office tables; rows missing any of them are rejected.
REQUIRED_COLUMNS = {
    "visit_pttype": ["vn"],
    "oapp": ["nextdate"],
    "rcpt_print": ["hn"],
    "rcpt_debt": ["hn"],
}


def migrate_all_tables(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    numbers: NumberRange = DEFAULT_PATIENT_NUMBERS,
    output_dir: str | None = None,
    should_stop: Callable[[], bool] = lambda: False,
) -> DataFrame:
    """Run all recipes in dependency order and return the run summary.

    To resume after a stop or failure, rerun with the same ``output_dir``; only missing rows are loaded.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    return summarize(
        hospital,
        load_tables(
            hospital, list(RECIPES.values()), period, numbers, should_stop=should_stop
        ),
    )


def sync_summary(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = FRONT_OFFICE_TABLES,
    period: DateRange = DEFAULT_PERIOD,
    numbers: NumberRange = DEFAULT_PATIENT_NUMBERS,
    dry_run: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load each table by its recipe, falling back to a plain sync, and summarize the results even if some fail."""
    hospital = open_hospital(spark, data_dir, output_dir)
    strict_recipes = {
        table: RECIPES[table].with_target(required=columns)
        for table, columns in REQUIRED_COLUMNS.items()
    }
    plans = [strict_recipes.get(table) or plan_for(table) for table in tables]
    return summarize(
        hospital, load_tables(hospital, plans, period, numbers, dry_run=dry_run)
    ).drop("skipped", "error")


def dry_run_recipes(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = MAIN_TABLES,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the source, target and missing rows of each recipe in a period, comparing uncleaned keys."""
    plans = [
        RECIPES[table].uncleaned() if table in RECIPES else plan_for(table)
        for table in tables
    ]
    return compare_plans(open_hospital(spark, data_dir, output_dir), plans, period)


def migrate_lab_chain(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Load lab headers, then the results and services that reference them.

    Returns each lab order with its header number, whether the header is new, and the number of results added.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    new_headers = load(hospital, recipes.LAB_HEADERS.uncleaned(), period).appended
    detail_recipes = [
        recipe.uncleaned() for recipe in (recipes.LAB_RESULTS, recipes.LAB_SERVICES)
    ]
    results_load, _ = run_concurrently(
        spark, [partial(load, hospital, recipe, period) for recipe in detail_recipes]
    )
    order_ids = (
        lab_orders(hospital, period)
        .select(F.col("t_order_id").alias("hos_guid"))
        .where("hos_guid <> ''")
    )
    return (
        translate(
            order_ids,
            {"lab_order_number": Translate("hos_guid", LAB_HEADER_LOOKUP)},
            hospital.lookup,
        )
        .join(
            new_headers.select("hos_guid", F.lit(True).alias("header_new")),
            "hos_guid",
            "left",
        )
        .join(results_load.appended.groupBy("hos_guid").count(), "hos_guid", "left")
        .select(
            "hos_guid",
            "lab_order_number",
            *alias_columns(
                header_new=F.isnotnull("header_new"),
                results_added=zero_if_null("count"),
            ),
        )
    )


def migrate_inpatient_chain(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Load admissions, their order batches, and then the inpatient charges that reference them.

    Returns each new charge with its batch number, whether that number is new, and its admission's ward.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    load(hospital, recipes.ADMISSIONS.uncleaned("ward"), period)
    batch_report = load(hospital, recipes.ORDER_BATCHES.uncleaned(), period).report
    # Charges do not store the visit id, but the load returns its number_by columns with the appended rows.
    charge_recipe = replace(
        recipes.CHARGES.uncleaned(),
        source=_read_batched_lines,
        link=_filter_inpatient_lines,
        number_by=["t_visit_id"],
    )
    charges = load(hospital, charge_recipe, period).appended

    first_new_number = batch_report.next_ids["order_no"] - batch_report.inserted
    is_new_batch = F.coalesce(F.col("order_no") >= first_new_number, F.lit(False))
    charges_with_ward = translate(
        charges,
        {"ward": Translate("t_visit_id", ADMISSION_WARD_LOOKUP)},
        hospital.lookup,
    )
    return charges_with_ward.select(
        "idr", "order_no", is_new_batch.alias("batch_new"), "ward"
    )


def migrate_drug_chain(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = ALL_DATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert a drug usage for each new usage key, then load the drug charges that reference them.

    Returns each new drug charge with its usage key and number, and whether the usage is new.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    usages_load = load(
        hospital,
        replace(recipes.DRUG_USAGES.uncleaned(), source=distinct_usages),
        period,
    )
    charges_load = load(
        hospital,
        replace(
            recipes.CHARGES.uncleaned("sp_use", "drugusage"), source=_read_drug_lines
        ),
        period,
    )
    flagged_charges = flag_missing(
        charges_load.appended, usages_load.appended, {"sp_use": "hos_guid"}, "usage_old"
    )
    return flagged_charges.select(
        "idr", "sp_use", "drugusage", (~F.col("usage_old")).alias("usage_new")
    )


def _read_batched_lines(hospital: Migration, period: DateRange) -> DataFrame:
    """Read the period's Gregorian-dated charge lines, since order batches do not support Buddhist-era dates."""
    return charge_lines(hospital, period).where(period.covers("order_date_time"))


def _filter_inpatient_lines(
    lines: DataFrame, hospital: Migration, like: DataFrame
) -> DataFrame:
    return with_charged_visit(lines, hospital, like).where(is_inpatient())


def _read_drug_lines(hospital: Migration, period: DateRange) -> DataFrame:
    return charge_lines(hospital, period).where(
        period.covers("order_date_time") & (F.col("usage_key") != "")
    )
