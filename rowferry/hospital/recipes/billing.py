"""Recipes for receipts and invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.dates import date_of, time_of, whole_seconds
from rowferry.functions.entries import filter_entries, max_entry_by
from rowferry.functions.text import recode
from rowferry.hospital import bills
from rowferry.hospital.code_lists import LOGIN_LOOKUP_CHAIN
from rowferry.hospital.encounters import (
    INPATIENT,
    NEWEST_PAYMENT_ORDER,
    payment_per_visit,
    read_visits,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.joins import attach
from rowferry.operators.lookups import Translate
from rowferry.operators.salting import salted_join
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Constant, Derive, Serial
from rowferry.sources.spec import TableSpec

FINANCE_NUMBER_WIDTH = 7
APPROVAL_TYPE = "1"


def _read_visit_plans(hospital: Migration) -> DataFrame:
    return payment_per_visit(hospital.source, NEWEST_PAYMENT_ORDER).select(
        "t_visit_id", "b_contract_plans_id"
    )


def _with_visit_details(
    bills_df: DataFrame, visits_df: DataFrame, hospital: Migration
) -> DataFrame:
    return salted_join(
        bills_df,
        visits_df,
        ["t_visit_id"],
        "left",
        like=hospital.source.read("t_billing"),
    )


def _read_receipts(hospital: Migration, period: DateRange) -> DataFrame:
    unused_columns = (
        "billing_kind",
        "t_patient_id",
        "t_payment_id",
        "transaction_date",
    )
    return bills.read_receipts(hospital.source, period).drop(*unused_columns)


def _with_receipt_visit(receipts: DataFrame, hospital: Migration) -> DataFrame:
    """Add visit details and the payment plan. The plan is matched by visit id even if the visit row is missing."""
    encounter = F.when(F.trim("visit_an") != "", F.col("visit_an")).otherwise(
        F.coalesce("vn", "visit_vn")
    )
    visits_df = read_visits(hospital.source).select(
        "t_visit_id", "visit_hn", encounter.alias("encounter")
    )
    return _with_visit_details(
        receipts,
        visits_df.join(_read_visit_plans(hospital), "t_visit_id", "full"),
        hospital,
    )


RECEIPTS = Recipe(
    TableSpec("rcpt_print", key=["hos_guid"], date_column="bill_date_time"),
    source=_read_receipts,
    rank=bills.with_receipt_numbers,
    key_is_unique=True,
    enrich=_with_receipt_visit,
    number_by=bills.RECORDING_ORDER,
    columns={
        "hos_guid": "t_billing_id",
        "hos_guid_ext": "billing_receipt_number",
        "finance_number": Serial(FINANCE_NUMBER_WIDTH),
        "rcpno": "rcpno",
        "book_number": "book_number",
        "bill_number": "bill_number",
        "status": Derive(bills.booked_status),
        "bill_amount": Derive(bills.booked_amount),
        "total_amount": Derive(bills.booked_amount),
        "remain_money": Derive(bills.booked_amount),
        "bill_date_time": Derive(whole_seconds, "record_date_time"),
        "bill_time": Derive(time_of, "record_date_time"),
        "bill_staff": Translate("user_record_id", LOGIN_LOOKUP_CHAIN),
        "hn": "visit_hn",
        "vn": "encounter",
        "pttype": Translate("b_contract_plans_id", "pttype"),
        "hospital_department_id": Constant(1),
    },
)


def _read_invoices(hospital: Migration, period: DateRange) -> DataFrame:
    unused_columns = (
        "billing_kind",
        "t_patient_id",
        "billing_receipt_number",
        "transaction_date",
    )
    return bills.read_invoices(hospital.source, period).drop(*unused_columns)


def _with_invoice_visit_and_approval(
    invoices: DataFrame, hospital: Migration
) -> DataFrame:
    visits_df = read_visits(hospital.source).select(
        "t_visit_id", "visit_hn", "vn", "f_visit_type_id"
    )
    visits_df = visits_df.join(_read_visit_plans(hospital), "t_visit_id", "left")
    matching_approvals = filter_entries("approvals", "govoffical_type", APPROVAL_TYPE)
    approval_code = max_entry_by(matching_approvals, "t_visit_govoffical_plan_id")[
        "govoffical_number"
    ]
    approved_payments_df = hospital.source.read("t_visit_payment").where(
        F.size("approvals") > 0
    )
    approvals_df = approved_payments_df.select(
        "t_visit_payment_id", approval_code.alias("approval_code")
    )
    return attach(
        _with_visit_details(invoices, visits_df, hospital),
        approvals_df,
        {"t_payment_id": "t_visit_payment_id"},
    )


INVOICES = Recipe(
    TableSpec("rcpt_debt", key=["hos_guid"], date_column="debt_date"),
    source=_read_invoices,
    rank=bills.with_position,
    key_is_unique=True,
    enrich=_with_invoice_visit_and_approval,
    number_by=["position"],
    columns={
        "hos_guid": "t_billing_id",
        "debt_id": Serial(),
        "finance_number": Derive(F.lpad, "position", FINANCE_NUMBER_WIDTH, "0"),
        "debt_date": Derive(date_of, "record_date_time"),
        "debt_time": Derive(time_of, "record_date_time"),
        "status": Derive(bills.booked_status),
        "amount": Derive(bills.booked_amount),
        "total_amount": Derive(bills.booked_amount),
        "staff": Translate("user_record_id", LOGIN_LOOKUP_CHAIN),
        "pt_type": Derive(recode, "f_visit_type_id", {INPATIENT: "IPD"}, "OPD"),
        "hn": "visit_hn",
        "vn": "vn",
        "pttype": Translate("b_contract_plans_id", "pttype"),
        "sss_approval_code": "approval_code",
    },
)
