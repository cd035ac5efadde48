"""Source ids that become target table keys, normalised for reconciliation against the ledger."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.dates import date_of, gregorian_date
from rowferry.hospital import bills, encounters, orders
from rowferry.operators.frames import union_with_label
from rowferry.operators.joins import flag_missing
from rowferry.sources.stores import Store


def read_source_ids(source: Store) -> dict[str, DataFrame]:
    """Return all source ids as ``row_key`` for each target table, regardless of row status or date."""
    ids_by_table = {
        "opitemrece": source.read("t_order").select("t_order_id"),
        "visit_pttype": source.read("t_visit_payment").select("t_visit_payment_id"),
        "oapp": source.read("t_patient_appointment").select("t_patient_appointment_id"),
        "rcpt_debt": bills.read_invoices(source).select("t_billing_id"),
    }
    return {table: df.toDF("row_key") for table, df in ids_by_table.items()}


def read_dated_keys(source: Store, tables: Iterable[str]) -> DataFrame:
    """Return ``target_table``, ``row_key`` and ``row_date`` for the rows expected in ``tables``, excluding null dates."""
    record_date = date_of("record_date_time")
    key_readers = {
        "opitemrece": lambda: orders.read_chargeable_orders(source).select(
            "t_order_id", gregorian_date("order_date_time")
        ),
        "ipt": lambda: encounters.admissions(source).select(
            "t_visit_id", date_of(encounters.ADMIT_TIME_COLUMN)
        ),
        "oapp": lambda: source.read("t_patient_appointment").select(
            "t_patient_appointment_id", record_date
        ),
        "rcpt_print": lambda: bills.read_receipts(source).select(
            "t_billing_id", record_date
        ),
        "rcpt_debt": lambda: bills.read_invoices(source).select(
            "t_billing_id", record_date
        ),
    }
    keys = union_with_label(
        "target_table",
        {table: key_readers[table]().toDF("row_key", "row_date") for table in tables},
    )
    return keys.where(F.isnotnull("row_date"))


def flag_missing_keys(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``missing`` flag that is true when the ledger has no match for ``target_table`` and ``row_key``."""
    return flag_missing(
        keys,
        ledger,
        {"target_table": "target_table", "row_key": "key1"},
        nulls_match=False,
    )
