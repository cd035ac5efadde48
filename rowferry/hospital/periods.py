"""Extract the subset of the source database needed to load one period."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from rowferry.hospital.databases import CHILD_TABLES, flat_table
from rowferry.hospital.encounters import ADMIT_TIME_COLUMN, VISIT_START_COLUMN
from rowferry.hospital.recipes.appointments import with_origin_visit
from rowferry.hospital.schema import APPOINTMENTS, ORDERS, PAYMENTS, VISITS
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import union_by_name
from rowferry.operators.salting import salted_join
from rowferry.session import run_concurrently
from rowferry.sources.commits import write_once
from rowferry.sources.stores import ParquetStore, Store

_PARENT_TABLE_BY_KEY = {
    spec.key[0]: spec.name for spec in (VISITS, PAYMENTS, APPOINTMENTS, ORDERS)
}


def write_period_extract(
    database: Store, period: DateRange, output_dir: str
) -> dict[str, DataFrame]:
    """Write the period's rows, the visits they reference and their child rows, and return the extracted tables.

    The tables stay normalised, so a ``NestedSource`` over ``output_dir`` aggregates only the period's child rows into
    arrays. Existing tables are not overwritten, so an interrupted extract can be resumed.
    """
    extract_store = ParquetStore(database.spark, output_dir)
    read_table = partial(flat_table, database)
    extracted_dfs = {}

    def write_table(table: str, df: DataFrame) -> None:
        write_once(df.write, extract_store.location(table))
        extracted_dfs[table] = extract_store.read(table)

    def write_matching_rows(table: str, join_key: str, *key_dfs: DataFrame) -> None:
        keys_df = union_by_name(df.toDF(join_key) for df in key_dfs).distinct()
        write_table(
            table, salted_join(read_table(table), keys_df, [join_key], "left_semi")
        )

    def select_ids(column: str, *tables: str) -> Iterable[DataFrame]:
        return (
            extracted_dfs[table].select(column)
            for table in tables or [_PARENT_TABLE_BY_KEY[column]]
        )

    write_table(
        "t_order",
        read_table("t_order").where(period.covers_either_calendar("order_date_time")),
    )
    for table in ("t_patient_appointment", "t_billing"):
        write_table(table, read_table(table).where(period.covers("record_date_time")))

    period_visit_ids_df = (
        read_table("t_visit")
        .where(period.covers(VISIT_START_COLUMN) | period.covers(ADMIT_TIME_COLUMN))
        .select("t_visit_id")
    )
    origin_visit_ids_df = with_origin_visit(
        extracted_dfs["t_patient_appointment"], database
    ).select("t_visit_id")
    write_matching_rows(
        "t_visit",
        "t_visit_id",
        period_visit_ids_df,
        origin_visit_ids_df,
        *select_ids("t_visit_id", "t_order", "t_billing")
    )

    visit_payments_df = salted_join(
        read_table("t_visit_payment"),
        *select_ids("t_visit_id"),
        ["t_visit_id"],
        "left_semi"
    )
    billed_payment_id_dfs = select_ids("t_payment_id", "t_billing")
    write_matching_rows(
        "t_visit_payment",
        "t_visit_payment_id",
        visit_payments_df.select("t_visit_payment_id"),
        *billed_payment_id_dfs
    )

    child_tables = [
        ("t_diag_icd10", "diag_icd10_vn", "t_visit_id"),
        ("t_result_lab", "t_order_id", "t_order_id"),
    ]
    child_tables += [
        (child.name, child.link, child.link)
        for child in CHILD_TABLES.values()
        if child.link in _PARENT_TABLE_BY_KEY
    ]
    run_concurrently(
        database.spark,
        [
            partial(write_matching_rows, table, foreign_key, *select_ids(parent_key))
            for table, foreign_key, parent_key in child_tables
        ],
    )
    return extracted_dfs
