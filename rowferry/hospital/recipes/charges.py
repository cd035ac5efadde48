"""Recipes for order line charges and the two tables they reference: order batches and drug usages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.dates import date_of, time_of, to_gregorian, whole_seconds
from rowferry.functions.text import concat_non_null
from rowferry.hospital import encounters, orders
from rowferry.hospital.code_lists import (
    ORDER_BATCH_LOOKUP,
    LOGIN_LOOKUP_CHAIN,
    USAGE_NUMBER_LOOKUP,
    ADMISSION_WARD_LOOKUP,
)
from rowferry.hospital.encounters import VISIT_START_COLUMN
from rowferry.operators.filters import DateRange
from rowferry.operators.grouping import first_per_key
from rowferry.operators.joins import repartition_by_key
from rowferry.operators.lookups import Translate
from rowferry.operators.salting import salted_join
from rowferry.operators.sieves import sieve_for
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Derive, Guid, Serial
from rowferry.session import stage
from rowferry.sources.spec import TableSpec

USAGE_NUMBER_WIDTH = 7
FIRST_ENTRY_ORDER = ("t_order_id", "entry_index")

# Order line columns no longer needed by the time of the visit join. Dropped explicitly so they are not staged.
_COLUMNS_TO_DROP = (
    "drugs",
    "b_item_subgroup_id",
    "f_order_status_id",
    "order_date_time",
    "order_verify_date_time",
)


def _build_order_batches(hospital: Migration, period: DateRange) -> DataFrame:
    order_ids = F.sort_array(F.collect_list("t_order_id"))
    order_id_aggs = alias_columns(
        order_ids=F.array_join(order_ids, ","), first_order_id=order_ids[0]
    )
    return (
        orders.read_batch_lines(hospital, period)
        .groupBy(*orders.BATCH_KEY, "an")
        .agg(*orders.batch_totals(), *order_id_aggs)
    )


# A batch is keyed by its list of order ids, so adding or removing a line causes it to be loaded again.
ORDER_BATCHES = Recipe(
    TableSpec("ipt_order_no", key=["oldcode"], date_column="rxdate"),
    source=_build_order_batches,
    key_is_unique=True,
    number_by=["first_order_id"],
    columns={
        "oldcode": "order_ids",
        "ipt_order_id": Serial(),
        "order_no": Serial(),
        "hos_guid": "t_visit_id",
        "an": "an",
        "order_type": "order_type",
        "rxdate": Derive(date_of, "order_date_time"),
        "rxtime": Derive(time_of, "order_date_time"),
        "update_datetime": Derive(whole_seconds, "order_date_time"),
        "item_count": "item_count",
        "amount": "amount",
        "doctor_code": Translate("staff_id", "doctor"),
        "entry_staff": Translate("staff_id", LOGIN_LOOKUP_CHAIN),
        "ward": Translate("t_visit_id", ADMISSION_WARD_LOOKUP),
    },
)


def read_drug_entries(hospital: Migration, period: DateRange) -> DataFrame:
    """Explode chargeable orders into one row per active drug entry and add its ``usage_key``."""
    exploded_drugs = F.posexplode(orders.active_drugs()).alias("entry_index", "drug")
    entries_df = orders.read_drug_orders(hospital.source, period).select(
        "t_order_id", exploded_drugs
    )
    return entries_df.select(
        "t_order_id",
        "entry_index",
        "drug.*",
        orders.usage_key(F.col("drug")).alias("usage_key"),
    )


def distinct_usages(hospital: Migration, period: DateRange) -> DataFrame:
    """Deduplicate drug entries on ``USAGE_PARTS``, keeping the first. The result is small and staged to avoid recomputation."""
    usages_df = hospital.codes.translate(
        stage(
            first_per_key(
                read_drug_entries(hospital, period),
                orders.USAGE_PARTS,
                FIRST_ENTRY_ORDER,
            )
        ),
        instruction_number=Translate(
            "b_item_drug_instruction_id", "instruction_number"
        ),
        unit_number=Translate("b_item_drug_uom_id_use", "uom_number"),
        frequency_number=Translate("b_item_drug_frequency_id", "frequency_number"),
    )
    usage_code = concat_non_null(
        "instruction_number", "order_drug_dose", "unit_number", "frequency_number"
    )
    return usages_df.withColumn("usage_code", usage_code)


def _read_coded_usages(hospital: Migration, period: DateRange) -> DataFrame:
    return distinct_usages(hospital, period).where(F.col("usage_code") != "")


def with_usage_label(entries: DataFrame, hospital: Migration) -> DataFrame:
    """Add the drug label text columns: ``dosage``, ``frequency`` and their concatenation, ``label``."""
    with_text_df = hospital.codes.translate(
        entries,
        instruction=Translate("b_item_drug_instruction_id", "instruction_text"),
        unit=Translate("b_item_drug_uom_id_use", "uom_text"),
        frequency=Translate("b_item_drug_frequency_id", "frequency_text"),
    )
    space = F.lit(" ")
    dosage = concat_non_null("instruction", space, "order_drug_dose", space, "unit")
    return with_text_df.withColumns(
        {"dosage": dosage, "label": concat_non_null(dosage, space, "frequency")}
    )


DRUG_USAGES = Recipe(
    TableSpec("drugusage", key=["hos_guid"]),
    source=_read_coded_usages,
    prefer=FIRST_ENTRY_ORDER,
    enrich=with_usage_label,
    columns={
        "hos_guid": "usage_key",
        "idrlink": "usage_key",
        "drugusage": Serial(USAGE_NUMBER_WIDTH),
        "code": "usage_code",
        "name1": "dosage",
        "name2": "frequency",
        "shortlist": "label",
        "common_name": "order_drug_caution",
        "opi_dose": "order_drug_dose",
        "opi_usage_code": "instruction_number",
        "opi_usage_unit_code": "unit_number",
        "opi_frequency_code": "frequency_number",
    },
)


def charge_lines(hospital: Migration, period: DateRange) -> DataFrame:
    lines_df = orders.read_uncancelled_orders(
        hospital.source, period, either_calendar=True
    ).drop("lab_numbers")
    return lines_df.withColumns(
        {
            "usage_key": orders.first_usage_key(),
            "ordered_at": to_gregorian("order_date_time"),
        }
    )


def with_charged_visit(
    lines: DataFrame, hospital: Migration, like: DataFrame
) -> DataFrame:
    """Inner join order lines to their visits. All visit-level columns are computed first, so the lines are joined only once."""
    visits_df = encounters.read_visits(hospital.source)
    payments_df = encounters.read_active_payments(hospital.source)
    if hospital.in_batches and (
        key_filter := sieve_for(visits_df, "t_visit_id", like, "t_visit_id")
    ):
        # Prefilter to avoid shuffling all visits and payments in every batch.
        visits_df = key_filter.passing(visits_df, "t_visit_id")
        payments_df = key_filter.passing(payments_df, "t_visit_id")
    plans_df = payments_df.groupBy("t_visit_id").agg(encounters.charge_plan())
    visits_df = repartition_by_key(visits_df, "t_visit_id").join(
        plans_df, "t_visit_id", "left"
    )
    derived_columns = alias_columns(
        vstdate=date_of(VISIT_START_COLUMN),
        vsttime=time_of(VISIT_START_COLUMN),
        vn=encounters.outpatient_number(),
    )
    visits_df = visits_df.select(
        "t_visit_id",
        "f_visit_type_id",
        "visit_hn",
        "an",
        "charge_plan",
        *derived_columns,
    )
    joined_df = salted_join(
        lines.drop(*_COLUMNS_TO_DROP), visits_df, ["t_visit_id"], "inner", like=like
    )
    # Only inpatient lines belong to an order batch.
    return joined_df.withColumn(
        "batched_order_id", F.when(encounters.is_inpatient(), F.col("t_order_id"))
    )


CHARGES = Recipe(
    TableSpec("opitemrece", key=["idr"], date_column="rxdate"),
    source=charge_lines,
    link=with_charged_visit,
    link_fields=["t_order_id", "t_visit_id"],
    sparse_lookups=True,
    key_is_unique=True,
    columns={
        "idr": "t_order_id",
        "hos_guid": Guid(),
        "hn": "visit_hn",
        "vn": "vn",
        "an": "an",
        "vstdate": "vstdate",
        "vsttime": "vsttime",
        "rxdate": Derive(date_of, "ordered_at"),
        "rxtime": Derive(time_of, "ordered_at"),
        "last_modified": Derive(whole_seconds, "ordered_at"),
        "icode": Translate("b_item_id", "icode", keep_unlisted=True),
        "income": Translate("b_item_id", "income"),
        "qty": "order_qty",
        "unitprice": "order_price",
        "sum_price": Derive(orders.line_amount),
        "cost": "order_cost",
        "order_no": Translate("batched_order_id", ORDER_BATCH_LOOKUP),
        "sp_use": "usage_key",
        "drugusage": Translate("usage_key", USAGE_NUMBER_LOOKUP),
        "pttype": Translate("charge_plan", "pttype"),
        "paidst": Translate("charge_plan", "pttype"),
        "dep_code": Translate("order_service_point", "depcode"),
        "doctor": Translate("order_staff_order", "doctor"),
        "staff": Translate("order_staff_order", LOGIN_LOOKUP_CHAIN),
    },
)
