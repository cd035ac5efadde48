"""Jobs that load into a shared target, which enforces its own constraints or has concurrent writers."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.hospital.dataset import Hospital, open_hospital
from rowferry.hospital.recipes import LAB_HEADERS, LAB_RESULTS
from rowferry.operators.constraints import VIOLATIONS_COLUMN, Check, ForeignKey
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import union_by_name
from rowferry.operators.lookups import Translate
from rowferry.operators.uniqueness import UniqueKey
from rowferry.plans.load import PreparedLoad, load
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Constant
from rowferry.session import Scratch, run_concurrently
from rowferry.sources.enforcing import EnforcingStore, TableRules
from rowferry.sources.stores import INSERTED, OUTCOME, OverlayStore

OVERLAPPING_PERIODS = {
    "A": DateRange(date(2024, 1, 1), date(2024, 10, 31)),
    "B": DateRange(date(2024, 9, 1), date(2024, 12, 31)),
}

# Composite key of a lab reading: order, item and timestamp.
LAB_READING_COLUMNS = ("hos_guid", "specimen_code", "update_datetime")

# One row per reading, keeping the minimum value, ordered by time. Key uniqueness is left to the target to enforce.
LAB_READINGS = Recipe(
    replace(LAB_RESULTS.target, charset=None),
    source=lambda hospital, period: hospital.source.read_dated(
        "t_result_lab", "record_date_time", period
    ),
    apart_by=["b_item_id", "record_date_time"],
    prefer=["result_lab_value"],
    number_by=["update_datetime", "specimen_code"],
    columns={
        "hos_guid": "t_order_id",
        "lab_items_code": Translate("b_item_id", "lab_items"),
        "specimen_code": "b_item_id",
        "update_datetime": "record_date_time",
        "lab_order_result": "result_lab_value",
    },
)


def load_past_refusals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing lab readings into a table with constraints unknown to the load, and return each row's outcome.

    The table requires a value and an existing header, and allows one result per order and test. These rows lack the
    order columns, so they are written to a separate overlay of the table.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    table = LAB_READINGS.target.name
    folder = hospital.output / "readings"
    overlay = OverlayStore(hospital.target, (folder / "target").path)
    target = EnforcingStore(
        overlay, {table: lab_result_rules(hospital)}, (folder / "sequences").path
    )
    result = load(replace(hospital, target=target), LAB_READINGS)

    written = overlay.additions(table, result.appended.schema).read()
    stored = written.select(
        *alias_columns(
            reading=F.struct(*LAB_READING_COLUMNS), stored_result="lab_order_result"
        )
    )
    inserted_columns = {
        "reading": F.struct(*LAB_READING_COLUMNS),
        OUTCOME: F.lit(INSERTED),
        VIOLATIONS_COLUMN: F.lit(None).cast("string"),
    }
    inserted = result.appended.withColumns(inserted_columns).join(
        stored, "reading", "left"
    )
    outcomes = (
        inserted
        if result.turned_away is None
        else union_by_name([inserted, result.turned_away])
    )
    return outcomes.select(
        *LAB_READING_COLUMNS,
        "lab_items_code",
        *alias_columns(outcome=OUTCOME, refused_by=VIOLATIONS_COLUMN),
        "stored_result"
    )


def lab_result_rules(hospital: Hospital) -> TableRules:
    """Return the constraints enforced by the target's lab results table."""
    has_value = Check(
        "lab_order_result",
        "coalesce(lab_order_result, '') != ''",
        name="result_required",
    )
    headers = hospital.target.read(LAB_HEADERS.target.name).select("hos_guid")
    has_header = ForeignKey("hos_guid", headers, name="header_required")
    return TableRules(
        [has_value, has_header], unique=[UniqueKey(LAB_RESULTS.target.key)]
    )


def concurrent_loads(
    spark: SparkSession,
    data_dir: str,
    periods: Mapping[str, DateRange] = OVERLAPPING_PERIODS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one lab header load per named period concurrently, and return the rows written.

    The loads share only the output folder, and all compute their missing rows before any of them appends. Each order
    is still stored exactly once, with a unique number and the name of the load that committed it first.
    """
    hospital = open_hospital(spark, data_dir, output_dir)

    def prepare_load(name: str, period: DateRange) -> PreparedLoad:
        header_recipe = replace(
            LAB_HEADERS.uncleaned("hn"),
            columns={**LAB_HEADERS.columns, "loaded_by": Constant(name)},
        )
        return PreparedLoad(
            open_hospital(spark, data_dir, hospital.output.path), header_recipe, period
        )

    with Scratch(spark):
        prepared_loads = run_concurrently(
            spark,
            [partial(prepare_load, name, period) for name, period in periods.items()],
        )
        run_concurrently(spark, [prepared.finish for prepared in prepared_loads])
    schema = "hos_guid string, lab_order_number bigint, loaded_by string, hn string, order_date date"
    return hospital.target.additions(LAB_HEADERS.target.name, schema).read()
