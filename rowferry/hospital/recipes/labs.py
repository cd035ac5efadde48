"""Recipes for lab order headers, lab results, and billed tests or panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.dates import date_of, time_of, whole_seconds
from rowferry.functions.text import first_non_empty, recode
from rowferry.hospital import orders
from rowferry.hospital.code_lists import LAB_HEADER_LOOKUP, LOGIN_LOOKUP_CHAIN
from rowferry.hospital.encounters import (
    OUTPATIENT,
    encounter_number,
    join_visits,
    read_visits,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.lookups import Translate
from rowferry.operators.sieves import prefilter_by_keys
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Constant, Derive, Serial
from rowferry.sources.spec import TableSpec
from rowferry.sources.stores import Store

VERIFY_TIME_COLUMN = "order_verify_date_time"

# Maps result flags to target status codes. Any other flag maps to NORMAL_STATUS.
RESULT_STATUSES = {"L": 2, "H": 3, "LL": 4, "HH": 5}
NORMAL_STATUS = 1
PENDING, PERFORMED = 1, 2


def summarise_results(source: Store) -> DataFrame:
    """Aggregate results per order and visit: latest report time, reporter, and whether any value is non-null."""
    aggregations = alias_columns(
        reported_at=F.max("record_date_time"),
        reporter=F.min("user_record_id"),
        reported=F.count("result_lab_value") > 0,
    )
    return (
        source.read("t_result_lab").groupBy(orders.RESULT_JOIN_KEYS).agg(*aggregations)
    )


def _read_encounters(source: Store) -> DataFrame:
    return read_visits(source).select(
        "t_visit_id",
        "visit_hn",
        "f_visit_type_id",
        encounter_number().alias("encounter"),
    )


def lab_orders(hospital: Migration, period: DateRange) -> DataFrame:
    filtered_orders = orders.filter_by_item_group(
        orders.read_uncancelled_orders(hospital.source, period),
        hospital.codes,
        orders.LAB_GROUP,
    )
    return join_visits(filtered_orders.drop("drugs"), _read_encounters(hospital.source))


def _with_report(headers: DataFrame, hospital: Migration) -> DataFrame:
    ward_visit_id = F.when(F.col("f_visit_type_id") == OUTPATIENT, None).otherwise(
        F.col("t_visit_id")
    )
    headers_with_summary = headers.join(
        summarise_results(hospital.source), orders.RESULT_JOIN_KEYS, "left"
    )
    return headers_with_summary.withColumn("ward_visit_id", ward_visit_id)


def _if_reported(then: object, otherwise: object) -> Column:
    return F.when(F.col("reported"), then).otherwise(otherwise)


LAB_HEADERS = Recipe(
    TableSpec("lab_head", key=["hos_guid"], date_column="order_date"),
    source=lab_orders,
    key_is_unique=True,
    enrich=_with_report,
    number_by=[VERIFY_TIME_COLUMN],
    columns={
        "hos_guid": "t_order_id",
        "lab_order_number": Serial(),
        "lab_order_number_guid": Derive(F.array_min, "lab_numbers"),
        "lab_items_group_code": Translate("b_item_id", "item_lab_type"),
        "form_name": Constant("Old Lab"),
        "hn": "visit_hn",
        "vn": "encounter",
        "ward": Translate("ward_visit_id", "ward"),
        "hospital_department_id": Constant(1),
        "department": Translate("order_service_point", "depcode"),
        "doctor_code": Translate("order_staff_order", "doctor"),
        "order_date": Derive(date_of, VERIFY_TIME_COLUMN),
        "order_time": Derive(time_of, VERIFY_TIME_COLUMN),
        "order_department": Translate("order_service_point", "depcode"),
        "order_staff": Translate("order_staff_order", LOGIN_LOOKUP_CHAIN),
        "lab_receive": Constant("Y"),
        "confirm_specimen": Constant("Y"),
        "receive_date": Derive(date_of, VERIFY_TIME_COLUMN),
        "receive_time": Derive(time_of, VERIFY_TIME_COLUMN),
        "receive_staff": Translate("reporter", LOGIN_LOOKUP_CHAIN),
        "confirm_report": Derive(_if_reported, "Y", "N"),
        "lab_perform_status_id": Derive(_if_reported, PERFORMED, PENDING),
        "report_date": Derive(date_of, "reported_at"),
        "report_time": Derive(time_of, "reported_at"),
        "reporter_name": "reporter",
        "approve_staff": Translate("reporter", LOGIN_LOOKUP_CHAIN),
        "entry_datetime": Derive(whole_seconds, VERIFY_TIME_COLUMN),
        "update_datetime": Derive(whole_seconds, VERIFY_TIME_COLUMN),
    },
)


def _read_results_with_orders(hospital: Migration, period: DateRange) -> DataFrame:
    """Read active and inactive results, joined to their order and the ``panel`` that the ordered item maps to."""
    source_orders = orders.read_uncancelled_orders(hospital.source, period).drop(
        "drugs", "lab_numbers"
    )
    source_orders = prefilter_by_keys(
        source_orders, hospital.source.read("t_result_lab"), "t_order_id"
    )
    # Join orders to visits first, because the results have more rows and are wider.
    results = orders.join_lab_results(
        join_visits(source_orders, _read_encounters(hospital.source)), hospital.source
    )
    return hospital.codes.translate(results, panel=Translate("ordered_item", "lab_set"))


def _result_panel() -> Column:
    """Return the ordered panel, or null if the result is for the ordered item itself."""
    return F.when(F.col("ordered_item") == F.col("b_item_id"), None).otherwise(
        F.col("panel")
    )


def with_test(results: DataFrame, hospital: Migration) -> DataFrame:
    """Add ``test``: the item from the result definition, falling back to the result's own item."""
    results_with_item = hospital.codes.translate(
        results, defined_item=Translate("b_item_lab_result_id", "result_item")
    )
    return results_with_item.withColumn(
        "test", first_non_empty("defined_item", "b_item_id")
    )


def with_test_name(results: DataFrame, hospital: Migration) -> DataFrame:
    """Add ``test_name``: the name from the result definition, falling back to the item name."""
    results_with_names = hospital.codes.translate(
        results,
        defined_name=Translate("b_item_lab_result_id", "result_name"),
        item_name=Translate("b_item_id", "item_name"),
    )
    return results_with_names.withColumn(
        "test_name", first_non_empty("defined_name", "item_name")
    )


def _read_results_with_test(hospital: Migration, period: DateRange) -> DataFrame:
    return with_test(_read_results_with_orders(hospital, period), hospital)


def _value_confirmed() -> Column:
    return F.when(F.col("result_lab_value") != "", "Y").otherwise("N")


LAB_RESULTS = Recipe(
    TableSpec(
        "lab_order", key=["hos_guid", "lab_items_code"], date_column="laborder_date"
    ),
    source=_read_results_with_test,
    # Keep the earliest result when deduplicating. Results have no id, so their content columns break ties.
    prefer=[
        "record_date_time",
        "b_item_id",
        "b_item_lab_result_id",
        "result_lab_value",
        "result_lab_normal_flag",
        "result_lab_active",
        "default_values",
        "user_record_id",
    ],
    enrich=with_test_name,
    columns={
        "hos_guid": "t_order_id",
        "lab_items_code": Translate("test", "lab_items"),
        "lab_order_number": Translate("t_order_id", LAB_HEADER_LOOKUP),
        "specimen_code": "test",
        "lab_items_name_ref": "test_name",
        "lab_items_sub_group_code": Derive(_result_panel),
        "lab_order_result": "result_lab_value",
        "confirm": Derive(_value_confirmed),
        "lab_result_status": Derive(
            recode, "result_lab_normal_flag", RESULT_STATUSES, NORMAL_STATUS
        ),
        "abnormal_result": Derive(orders.flagged, orders.ABNORMAL_FLAGS),
        "critical_result": Derive(orders.flagged, orders.CRITICAL_FLAGS),
        "hos_guid_ext": "result_lab_active",
        "hn": "visit_hn",
        "vn": "encounter",
        "laborder_date": Derive(date_of, VERIFY_TIME_COLUMN),
        "entry_datetime": Derive(whole_seconds, VERIFY_TIME_COLUMN),
        "update_datetime": Derive(whole_seconds, "record_date_time"),
        "staff": Translate("user_record_id", LOGIN_LOOKUP_CHAIN),
        "order_type": Constant("A"),
        "check_key": Constant(None),
    },
)


def _read_billed_services(hospital: Migration, period: DateRange) -> DataFrame:
    """Map each result to a billed service: its panel if it belongs to one, otherwise its own item."""
    in_panel = _result_panel() != ""
    return _read_results_with_orders(hospital, period).withColumns(
        {
            "service_type": F.when(in_panel, "PROFILE").otherwise("ITEM"),
            "source_code": F.when(in_panel, F.col("panel")).otherwise(
                F.col("b_item_id")
            ),
            "named_item": F.when(in_panel, F.col("ordered_item")).otherwise(
                F.col("b_item_id")
            ),
        }
    )


LAB_SERVICES = Recipe(
    TableSpec("lab_order_service", key=["lab_order_number", "lab_code"]),
    source=_read_billed_services,
    apart_by=["t_order_id"],
    prefer=["source_code", "service_type"],
    number_by=["t_visit_id", "t_order_id", "source_code"],
    columns={
        "lab_order_number": Translate("t_order_id", LAB_HEADER_LOOKUP),
        "lab_code": Translate("source_code", "lab_items"),
        "lab_order_service_id": Serial(),
        "lab_order_type": "service_type",
        "lab_name": Translate("named_item", "item_name"),
        "icode": Translate("source_code", "icode"),
        "price": "order_price",
        "hn": "visit_hn",
        "vn": "encounter",
        "department": Translate("order_service_point", "depcode"),
        "opi_guid": Constant(None),
    },
)
