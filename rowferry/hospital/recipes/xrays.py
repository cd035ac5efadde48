"""Example of a custom recipe, for X-ray orders. It is not part of the standard migration."""

from pyspark.sql import DataFrame

from rowferry.functions.dates import date_of
from rowferry.hospital.code_lists import LOGIN_LOOKUP_CHAIN
from rowferry.hospital.orders import (
    XRAY_GROUP,
    filter_by_item_group,
    read_uncancelled_orders,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.lookups import Translate
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Constant, Derive, Serial
from rowferry.sources.spec import TableSpec


def xray_orders(hospital: Migration, period: DateRange) -> DataFrame:
    hospital.codes.require(["item_group"])
    return filter_by_item_group(
        read_uncancelled_orders(hospital.source, period), hospital.codes, XRAY_GROUP
    )


XRAY_HEADERS = Recipe(
    TableSpec(
        "xray_head",
        schema="""
            hos_guid string, xray_order_number bigint, icode string, department string, order_staff string,
            order_date date, total_price decimal(12,2), confirm_all string
        """,
        key=["hos_guid"],
        date_column="order_date",
    ),
    source=xray_orders,
    needing_text=["b_item_id"],
    key_is_unique=True,
    number_by=["order_date_time"],
    columns={
        "hos_guid": "t_order_id",
        "xray_order_number": Serial(),
        "icode": Translate("b_item_id", "icode", keep_unlisted=True),
        "department": Translate("order_service_point", "depcode", default="999"),
        "order_staff": Translate(
            "order_staff_order", LOGIN_LOOKUP_CHAIN, if_blank="unknown"
        ),
        "order_date": Derive(date_of, "order_date_time"),
        "total_price": "order_price",
        "confirm_all": Constant("N"),
    },
)
