"""Migration directly between the source and target databases, without a data directory.

The source database is normalised, and both databases store their codes in many small lookup tables. This module
exposes them to the recipes with the schema of a data directory, and can export a snapshot in that format.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rowferry.functions.columns import alias_columns
from rowferry.hospital.code_lists import SOURCE_LOOKUPS, TARGET_LOOKUPS
from rowferry.hospital.ledger import LEDGER_COLUMNS, to_ledger_rows
from rowferry.hospital.schema import (
    CODE_MAP,
    DATE_PARTITION_COLUMNS,
    LEDGER,
    SOURCE_TABLES,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import create_empty_df, union_by_name, union_with_label
from rowferry.operators.grouping import first_per_key
from rowferry.operators.joins import attach
from rowferry.operators.lookups import CodeBook
from rowferry.operators.numbering import with_group_aggregate
from rowferry.plans.journal import Journal
from rowferry.plans.migration import Migration
from rowferry.session import run_concurrently
from rowferry.sources.commits import write_once
from rowferry.sources.days import DAY_PARTITION_PREFIX, create_partitioned_writer
from rowferry.sources.spec import TableSpec
from rowferry.sources.stores import ParquetStore, Store


@dataclass(frozen=True)
class ChildTable:
    """A table nested in its parent on the join key ``link``, as an array of structs or of one ``column``'s values."""

    name: str
    link: str
    column: str | None = None


CHILD_TABLES = {
    "addresses": ChildTable("t_person_address", "t_person_id"),
    "deaths": ChildTable("t_death", "t_patient_id"),
    "services": ChildTable("t_visit_service", "t_visit_id"),
    "queues": ChildTable("t_visit_queue_map", "t_visit_id"),
    "vital_signs": ChildTable("t_visit_vital_sign", "t_visit_id"),
    "symptoms": ChildTable("t_visit_primary_symptom", "t_visit_id"),
    "exams": ChildTable("t_visit_physical_exam", "t_visit_id"),
    "drgs": ChildTable("t_diag_tdrg", "t_visit_id"),
    "approvals": ChildTable("t_visit_govoffical_plan", "t_visit_payment_id"),
    "order_names": ChildTable(
        "t_patient_appointment_order",
        "t_patient_appointment_id",
        "patient_appointment_order_common_name",
    ),
    "drugs": ChildTable("t_order_drug", "t_order_id"),
    "lab_numbers": ChildTable("t_lis_order", "t_order_id", "lab_number"),
}

# Optional child table column that records insertion order.
ENTRY_ID_COLUMN = "entry_id"
# The amount column for each bill type.
BILL_AMOUNT_COLUMNS = {
    "receipt": "billing_receipt_paid",
    "invoice": "billing_invoice_total",
}


class NestedSource(Store):
    """Exposes the source tables with the nested schemas the recipes expect. Other tables pass through unchanged.

    Arrays are sorted by insertion order if it is known, otherwise by their struct fields, ID first. Values
    that cannot be cast to their column's type become null.
    """

    def __init__(self, database: Store) -> None:
        self.spark = database.spark
        self.database = database
        self.is_live = database.is_live
        self.specs = {spec.name: spec for spec in SOURCE_TABLES}

    def exists(self, table: str) -> bool:
        return table in self.specs or self.database.exists(table)

    def describe(self, table: str) -> TableSpec:
        return self.specs.get(table) or self.database.describe(table)

    def read(self, table: str) -> DataFrame:
        if table not in self.specs:
            return self.database.read(table)
        df = flat_table(self.database, table)
        types = self.specs[table].writable_types()
        for name in [name for name in types if name in CHILD_TABLES]:
            # Spark prunes this join and the child table scan if the query does not use the array column.
            df = df.join(
                self._lists(name, types[name].elementType),
                CHILD_TABLES[name].link,
                "left",
            )
        if "_unique_id" in df.columns:
            df = df.withColumn("t_person_id", F.col("_unique_id"))
        return df.select(*_cast_columns(types))

    def read_dated(
        self,
        table: str,
        column: str | None,
        span: DateRange,
        either_calendar: bool = False,
    ) -> DataFrame:
        store = super() if table in self.specs else self.database
        return store.read_dated(table, column, span, either_calendar)

    def schema(self, table: str) -> StructType:
        return (
            super().schema(table)
            if table in self.specs
            else self.database.schema(table)
        )

    def _lists(self, name: str, entry_type: DataType) -> DataFrame:
        child = CHILD_TABLES[name]
        child_df = flat_table(self.database, child.name).where(F.isnotnull(child.link))
        entry = F.struct(*_cast_columns(get_entry_field_types(child, entry_type)))
        sort_key = (
            F.col(ENTRY_ID_COLUMN) if ENTRY_ID_COLUMN in child_df.columns else F.lit(0)
        )
        entries = F.sort_array(
            F.collect_list(F.struct(sort_key, entry.alias("entry")))
        )["entry"]
        return child_df.groupBy(child.link).agg(
            (entries[child.column] if child.column else entries).alias(name)
        )


def get_entry_field_types(
    child: ChildTable, entry_type: DataType
) -> dict[str, DataType]:
    return (
        {child.column: entry_type}
        if child.column
        else {field.name: field.dataType for field in entry_type}
    )


def flat_table(database: Store, table: str) -> DataFrame:
    """Read a source or child table without nested arrays. Bills, persons and addresses are denormalised if needed."""
    read = database.read
    if table == "t_billing" and database.exists("t_billing_receipt"):
        return union_with_label(
            "billing_kind",
            {
                kind: _normalise_bills(read(f"t_billing_{kind}"), kind)
                for kind in BILL_AMOUNT_COLUMNS
            },
        )
    if table == "t_person" and database.exists("t_patient"):
        return _join_persons_and_patients(read("t_person"), read("t_patient"))
    if table == "t_person_address":
        links_df = read(table)
        addresses_df = read("t_address")
        if ENTRY_ID_COLUMN in addresses_df.columns:
            addresses_df = first_per_key(
                addresses_df, ["t_address_id"], [ENTRY_ID_COLUMN]
            ).drop(ENTRY_ID_COLUMN)
        link_columns = [
            name
            for name in (ENTRY_ID_COLUMN, "t_person_id", "t_address_id")
            if name in links_df.columns
        ]
        return attach(links_df.select(*link_columns), addresses_df, "t_address_id")
    return read(table)


def between_databases(source: Store, target: Store, journal: Journal) -> Migration:
    """Build a migration from the source database directly into the target tables.

    Missing lookup tables are skipped, so only the recipes that depend on them fail.
    """
    code_lists = {}
    for side, store, lookups in (
        ("source", source, SOURCE_LOOKUPS),
        ("target", target, TARGET_LOOKUPS),
    ):
        for name, lookup in lookups.items():
            if store.exists(lookup.table):
                origin = F.lit(f"{lookup.table}.{lookup.returns}")
                columns = alias_columns(
                    match_value=lookup.match,
                    ret_value=lookup.returns,
                    side=F.lit(side),
                    origin=origin,
                )
                lookup_df = store.read(lookup.table).select(
                    F.lit(name).alias("list_name"), *columns
                )
                code_lists[name] = lookup_df.select(
                    *_cast_columns(CODE_MAP.writable_types())
                )
    codes_df = journal.save(
        "code_lists",
        union_by_name(
            [create_empty_df(source.spark, CODE_MAP.schema), *code_lists.values()]
        ),
    )
    return Migration(
        NestedSource(source), target, journal, CodeBook(codes_df, declared=code_lists)
    )


def write_snapshot(migration: Migration, data_dir: str, by_day: bool = False) -> None:
    """Write the source tables, code lists and ledger to a data directory for the jobs to audit.

    Existing tables are skipped, so an interrupted snapshot can be resumed.
    """
    loaded_tables = [
        table for table in LEDGER_COLUMNS if migration.target.exists(table)
    ]
    ledger_dfs = [
        create_empty_df(migration.spark, LEDGER.schema),
        *(to_ledger_rows(t, migration.target.read(t)) for t in loaded_tables),
    ]
    tables = {spec.name: migration.source.read(spec.name) for spec in SOURCE_TABLES}
    tables |= {
        CODE_MAP.name: migration.codes.table,
        LEDGER.name: union_by_name(ledger_dfs),
    }
    write_tables(tables, ParquetStore(migration.spark, data_dir), by_day, at_once=2)


def write_tables(
    tables: Mapping[str, DataFrame], store: ParquetStore, by_day: bool, at_once: int = 8
) -> None:
    """Write the tables missing from ``store``. ``by_day`` partitions large ones so a load lists only its own dates."""
    partition_columns = {
        table: [DAY_PARTITION_PREFIX + column]
        for table, column in DATE_PARTITION_COLUMNS.items()
        if by_day
    }
    writers = {
        table: create_partitioned_writer(df, partition_columns.get(table, []))
        for table, df in tables.items()
    }
    write_tasks = [
        partial(write_once, writer, store.location(table))
        for table, writer in writers.items()
    ]
    run_concurrently(store.spark, write_tasks, at_once)


def _join_persons_and_patients(
    persons_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Return one row per patient record or non-patient relative, each with its own ``_unique_id``."""
    records_df = patients_df.select("t_person_id", "t_patient_id", "patient_hn")
    records_df = with_group_aggregate(
        records_df, ["t_person_id"], F.min("t_patient_id"), "_first_record"
    )
    id_suffix = F.when(
        F.col("t_patient_id") != F.col("_first_record"), F.col("t_patient_id")
    )
    unique_id = F.concat_ws("/", "t_person_id", id_suffix)
    return persons_df.join(records_df, "t_person_id", "left").withColumn(
        "_unique_id", unique_id
    )


def _normalise_bills(df: DataFrame, kind: str) -> DataFrame:
    renames = {
        f"t_billing_{kind}_id": "t_billing_id",
        f"billing_{kind}_active": "billing_active",
    }
    return df.withColumnsRenamed(
        {**renames, BILL_AMOUNT_COLUMNS[kind]: "billing_amount"}
    )


def _cast_columns(types: dict[str, DataType]) -> list[Column]:
    return [
        F.col(name).try_cast(data_type).alias(name) for name, data_type in types.items()
    ]
