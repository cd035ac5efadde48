"""Jobs that sync, compare or validate a single table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.keys import GuidStyle, format_key, new_guid
from rowferry.hospital.appointment_copy import (
    APPOINTMENT_ID,
    BOOKING_KEY,
    APPOINTMENT_COPY_SPEC,
    resolve_copy_migration,
    build_appointment_sync,
    open_working_copy_migration,
)
from rowferry.hospital.dataset import DEFAULT_PERIOD, Hospital, open_hospital
from rowferry.hospital.recipes.xrays import XRAY_HEADERS
from rowferry.hospital.schema import APPOINTMENTS, ORDERS
from rowferry.operators.constraints import (
    VIOLATIONS_COLUMN,
    Check,
    Constraint,
    ForeignKey,
    Required,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.joins import anti_join
from rowferry.operators.uniqueness import with_insert_outcomes
from rowferry.plans.compare import compare
from rowferry.plans.fitting import SchemaAligner
from rowferry.plans.load import load
from rowferry.plans.recipe import Recipe
from rowferry.plans.sync import TableSync
from rowferry.session import stage
from rowferry.sources.commits import CommitTable
from rowferry.sources.keys import KeyNormalizer, StoredKeys
from rowferry.sources.stores import FrameStore, OverlayStore

GUID_COLUMNS = {
    "row_key": GuidStyle.COMPACT,
    "dashed_guid": GuidStyle.DASHED,
    "hos_guid": GuidStyle.BRACED,
}


def sync_table(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync a period's appointments to the target copy and return the appended rows.

    Text is conformed to the target schema, invalid rows are quarantined, and duplicate bookings are skipped.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    return load(
        open_working_copy_migration(hospital), build_appointment_sync(hospital), period
    ).appended


def compare_tables(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Count a period's source, target and missing appointments, with a sample of the missing ones."""
    hospital = open_hospital(spark, data_dir, output_dir)
    return compare(
        resolve_copy_migration(hospital), build_appointment_sync(hospital), period
    ).drop("table_name")


def missing_rows(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[str] = (
        "t_patient_id",
        "patient_appointment_date",
        "patient_appointment_status",
    ),
    output_dir: str | None = None,
) -> DataFrame:
    """List appointments missing from the target copy by ``key``, whose types may differ between source and target.

    With an ``output_dir``, the target keys are bucketed and stored there so later comparisons avoid shuffling them.
    """
    migration = resolve_copy_migration(open_hospital(spark, data_dir, output_dir))
    appointments = migration.source.read(APPOINTMENTS.name).select(
        *dict.fromkeys([APPOINTMENT_ID, *key])
    )
    missing = StoredKeys(
        migration.target, APPOINTMENT_COPY_SPEC.name, KeyNormalizer(key)
    ).missing(appointments, key, like=appointments)
    return missing.select(
        APPOINTMENT_ID, format_key(missing.schema, key).alias("key_text")
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Try to insert every appointment's uncleaned keys into the target copy, and return each row's outcome."""
    migration = open_working_copy_migration(open_hospital(spark, data_dir, output_dir))
    incoming = migration.source.read(APPOINTMENTS.name).select(
        APPOINTMENT_ID, *BOOKING_KEY
    )
    existing = migration.target.read(APPOINTMENT_COPY_SPEC.name)
    outcomes = stage(
        with_insert_outcomes(
            incoming,
            existing,
            APPOINTMENT_ID,
            APPOINTMENT_COPY_SPEC.unique,
            APPOINTMENT_COPY_SPEC.required,
        )
    )

    aligner = SchemaAligner(APPOINTMENT_COPY_SPEC, incoming.columns)
    inserted = aligner.complete(outcomes.where("outcome = 'inserted'"), ids={})
    migration.target.append(
        APPOINTMENT_COPY_SPEC.name, inserted.select(*aligner.written(inserted))
    )
    return outcomes.select(APPOINTMENT_ID, "outcome", "clashes_with")


def run_recipe(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe = XRAY_HEADERS,
    period: DateRange = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a custom recipe and return the appended rows. Every code list it references must be non-empty."""
    hospital = open_hospital(spark, data_dir, output_dir)
    appended = load(
        replace(hospital, codes=replace(hospital.codes, declared=())), recipe, period
    ).appended
    return appended.select(
        *(name for name in appended.columns if name in recipe.columns)
    )


def order_constraints(hospital: Hospital) -> list[Constraint]:
    """Return the constraints that a valid order line must satisfy."""
    return [
        Required("t_visit_id", name="visit_required"),
        ForeignKey(
            "t_visit_id",
            hospital.source.read("t_visit").select("t_visit_id"),
            name="visit_unknown",
        ),
        Required("b_item_id", name="item_required"),
        ForeignKey(
            "b_item_id", hospital.codes.listed("item_name"), name="item_unknown"
        ),
        Required("order_date_time", name="time_required"),
        Required("order_qty", name="qty_required"),
        Check("order_qty", "order_qty >= 0", name="qty_negative"),
    ]


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    constraints: Sequence[Constraint] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Copy valid order lines to a table, quarantine the rest, and return each rejected line's violations."""
    hospital = open_hospital(spark, data_dir, output_dir)
    empty_store = FrameStore({ORDERS.name: hospital.source.read(ORDERS.name).limit(0)})
    migration = replace(
        hospital, target=OverlayStore(empty_store, (hospital.output / "validated").path)
    )
    spec = replace(
        ORDERS, constraints=constraints or order_constraints(hospital), charset=None
    )
    rejected = load(migration, TableSync(spec)).rejected
    return rejected.select(
        "t_order_id",
        VIOLATIONS_COLUMN,
        F.size(F.split(VIOLATIONS_COLUMN, ",")).alias("violation_count"),
    )


def generate_guid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of GUIDs for every order line, in the target's three formats. Existing ids never change."""
    hospital = open_hospital(spark, data_dir, output_dir)
    lines = hospital.source.read(ORDERS.name).select("t_order_id")
    new_guids = {name: new_guid(style) for name, style in GUID_COLUMNS.items()}
    table = CommitTable(
        hospital.output / "order_guids", lines.withColumns(new_guids).schema
    )
    table.append(
        anti_join(lines, table.read(), "t_order_id", nulls_match=False).withColumns(
            new_guids
        )
    )
    return table.read()
