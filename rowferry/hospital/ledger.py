"""Partial views of the target tables, backed by the ledger of loaded rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.hospital.schema import LEDGER
from rowferry.sources.spec import TableSpec
from rowferry.sources.stores import Store

# Mapping of ledger column to target column for each target table.
LEDGER_COLUMNS = {
    "patient": {"key1": "hn"},
    "ovst": {"key1": "vn", "row_date": "vstdate"},
    "visit_pttype": {"key1": "hos_guid", "row_date": "begin_date"},
    "ovstdiag": {
        "key1": "vn",
        "key2": "icd10",
        "row_id": "ovst_diag_id",
        "row_date": "vstdate",
    },
    "opdscreen": {"key1": "vn", "row_date": "vstdate"},
    "opdscreen_cc_list": {"key1": "hos_guid", "row_id": "opdscreen_cc_list_id"},
    "patient_history_hpi": {
        "key1": "vn",
        "row_id": "patient_history_hpi_id",
        "row_date": "entry_date",
    },
    "oapp": {"key1": "hos_guid", "row_id": "oapp_id"},
    "ipt": {"key1": "hos_guid", "row_code": "ward", "row_date": "regdate"},
    "ipt_pttype": {"key1": "hos_guid", "row_id": "ipt_pttype_id"},
    "iptdiag": {"key1": "hos_guid", "row_id": "ipt_diag_id"},
    "ipt_order_no": {
        "key1": "oldcode",
        "row_id": "ipt_order_id",
        "order_no": "order_no",
        "row_date": "rxdate",
    },
    "drugusage": {"key1": "hos_guid", "row_code": "drugusage"},
    "rcpt_print": {
        "key1": "hos_guid",
        "row_code": "finance_number",
        "row_date": "bill_date_time",
        "amount": "bill_amount",
    },
    "rcpt_debt": {
        "key1": "hos_guid",
        "row_id": "debt_id",
        "row_date": "debt_date",
        "amount": "amount",
    },
    "opitemrece": {"key1": "idr", "row_date": "rxdate", "amount": "sum_price"},
    "lab_head": {
        "key1": "hos_guid",
        "row_id": "lab_order_number",
        "row_date": "order_date",
    },
    "lab_order": {
        "key1": "hos_guid",
        "key2": "lab_items_code",
        "row_date": "laborder_date",
    },
    "lab_order_service": {
        "key1": "lab_code",
        "row_id": "lab_order_service_id",
        "order_no": "lab_order_number",
    },
    "xray_head": {
        "key1": "hos_guid",
        "row_id": "xray_order_number",
        "row_date": "order_date",
    },
}


class LedgerStore(Store):
    """Store that exposes each target table's ledger rows under that table's column names."""

    def __init__(self, tables: Store) -> None:
        self.spark = tables.spark
        self.tables = tables

    def exists(self, table: str) -> bool:
        return table in LEDGER_COLUMNS

    def read(self, table: str) -> DataFrame:
        ledger_df = self.tables.read(LEDGER.name).where(F.col("target_table") == table)
        return ledger_df.selectExpr(
            *(
                f"{ledger_col} AS {target_col}"
                for ledger_col, target_col in LEDGER_COLUMNS[table].items()
            )
        )

    def describe(self, table: str) -> TableSpec:
        """Return a spec with no schema: the ledger stores only a subset of columns, so it cannot identify missing ones."""
        return TableSpec(table)

    def stamp(self, table: str) -> str:
        return self.tables.stamp(LEDGER.name)


def to_ledger_rows(table: str, df: DataFrame) -> DataFrame:
    """Convert rows of a target table to the ledger schema."""
    exprs = {
        ledger_col: F.col(target_col)
        for ledger_col, target_col in LEDGER_COLUMNS[table].items()
        if target_col in df.columns
    }
    exprs["target_table"] = F.lit(table)
    column_types = LEDGER.writable_types()
    return df.select(
        *(
            exprs.get(name, F.lit(None)).try_cast(dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )
