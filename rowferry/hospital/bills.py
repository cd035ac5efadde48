"""Business rules for receipts and invoices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import zero_if_null
from rowferry.functions.text import first_non_empty, strip_leading_zeros
from rowferry.hospital.encounters import VOID
from rowferry.operators.filters import ALL_DATES, DateRange
from rowferry.operators.numbering import add_row_numbers, with_group_aggregate
from rowferry.sources.stores import Store

RECORDING_ORDER = ("record_date_time", "t_billing_id")

# Receipt book numbers, each with the separator used between the book number and the bill number.
RENUMBERED_BOOK, RENUMBERED_MARK = 9, ":"
ORIGINAL_BOOK, ORIGINAL_MARK = 99, ";"


def booked_amount() -> Column:
    """Return the amount to post in the target: 0 if the bill is void or its amount is null."""
    amount = F.when(F.col("billing_active") == VOID, 0).otherwise(
        zero_if_null("billing_amount")
    )
    return amount.cast("decimal(12,2)")


def booked_status() -> Column:
    return F.when(F.col("billing_active") == VOID, "ABORT").otherwise("OK")


def is_receipt() -> Column:
    return F.col("billing_kind") == "receipt"


def read_receipts(source: Store, date_range: DateRange = ALL_DATES) -> DataFrame:
    """Read the receipts recorded in ``date_range``. Refunds (negative amounts) are not migrated."""
    is_payment = is_receipt() & (F.col("billing_amount") >= 0)
    return source.read_dated("t_billing", "record_date_time", date_range).where(
        is_payment
    )


def read_invoices(source: Store, date_range: DateRange = ALL_DATES) -> DataFrame:
    return source.read_dated("t_billing", "record_date_time", date_range).where(
        F.col("billing_kind") == "invoice"
    )


def with_position(bills: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, each bill's row number in recording order."""
    return add_row_numbers(bills, RECORDING_ORDER, "position", within)


def with_receipt_numbers(run: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``book_number``, ``bill_number`` and their concatenation, ``rcpno``.

    Receipts with duplicate numbers move to a separate book and are renumbered by position. Duplicates and
    positions are computed over the input rows only, partitioned by the ``within`` columns if given.
    """
    df = with_position(run, within)
    df = with_group_aggregate(
        df, [*within, "billing_receipt_number"], F.count("*") > 1, "_repeated"
    )

    def if_duplicate(renumbered: object, original: object) -> Column:
        return F.when(F.col("_repeated"), renumbered).otherwise(original)

    original_number = first_non_empty(
        strip_leading_zeros("billing_receipt_number"), F.lit("0")
    )
    book = if_duplicate(RENUMBERED_BOOK, ORIGINAL_BOOK)
    number = if_duplicate(F.col("position").cast("string"), original_number)
    rcpno = F.concat(
        book.cast("string"), if_duplicate(RENUMBERED_MARK, ORIGINAL_MARK), number
    )
    return df.withColumns(
        {"book_number": book, "bill_number": number, "rcpno": rcpno}
    ).drop("_repeated")
