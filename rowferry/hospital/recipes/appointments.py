"""Recipe for appointments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.dates import date_of, parse_clock, whole_seconds
from rowferry.functions.text import default_if_blank, recode
from rowferry.hospital.code_lists import LOGIN_LOOKUP_CHAIN
from rowferry.hospital.encounters import (
    VISIT_START_COLUMN,
    first_service_point,
    read_visits,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import attach, asof_join_before_day
from rowferry.operators.lookups import Translate
from rowferry.operators.salting import salted_join
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Derive, Serial
from rowferry.session import HIGH_COMPRESSION_CODEC, stage_as_table
from rowferry.sources.spec import TableSpec
from rowferry.sources.stores import Store

VISIT_ID_LENGTH = 18
UNKNOWN_CLINIC = "999"
NO_VISIT_ID = "0"

# Mapping of source status to target status id; unmapped statuses default to waiting.
STATUS_IDS = {"2": 3, "3": 4, "5": 3, "6": 2}
WAITING_STATUS_ID = 1


def order_note() -> Column:
    """Concatenate the names of the orders booked with an appointment, or return null if there are none."""
    return F.when(
        F.isnotnull(F.array_min("order_names")), F.array_join("order_names", " , ")
    )


def _linked_visit_id() -> Column:
    return F.when(
        F.length("visit_id_make_appointment") >= VISIT_ID_LENGTH,
        F.col("visit_id_make_appointment"),
    )


def with_origin_visit(appointments: DataFrame, source: Store) -> DataFrame:
    """Add ``t_visit_id``, the visit at which the appointment was made.

    If that reference is missing or invalid, fall back to the patient's latest visit before the day the appointment
    was recorded.
    """
    linked_visit_id = _linked_visit_id()
    marked_df = appointments.withColumn(
        "_unlinked_at", F.when(F.isnull(linked_visit_id), F.col("record_date_time"))
    )
    patient_ids_df = (
        marked_df.where(F.isnotnull("_unlinked_at")).select("t_patient_id").distinct()
    )
    history_df = source.read("t_visit").select(
        "t_patient_id", VISIT_START_COLUMN, "t_visit_id"
    )
    history_df = attach(history_df, patient_ids_df, "t_patient_id", "left_semi")
    joined_df = asof_join_before_day(
        marked_df, history_df, "t_patient_id", "_unlinked_at", VISIT_START_COLUMN
    )
    return joined_df.withColumn(
        "t_visit_id", F.coalesce(linked_visit_id, "t_visit_id")
    ).drop("_unlinked_at")


def _read_appointments(hospital: Migration, period: DateRange) -> DataFrame:
    return hospital.source.read_dated(
        "t_patient_appointment", "record_date_time", period
    )


def _with_visit(appointments: DataFrame, hospital: Migration) -> DataFrame:
    first_point = first_service_point().alias("first_point")
    visits_df = read_visits(hospital.source).select(
        "t_visit_id", "visit_hn", "vn", VISIT_START_COLUMN, first_point
    )
    linked_df = appointments.withColumn("t_visit_id", _linked_visit_id()).where(
        F.isnotnull("t_visit_id")
    )
    backfilled_df = with_origin_visit(
        appointments.where(F.isnull(_linked_visit_id())), hospital.source
    )
    # Backfilling visit ids can itself introduce skew, so hot keys are detected afterwards.
    staged_df = stage_as_table(
        union_by_name([backfilled_df, linked_df]), HIGH_COMPRESSION_CODEC
    )
    return salted_join(
        staged_df,
        visits_df,
        ["t_visit_id"],
        "left",
        spread_by="t_patient_appointment_id",
    )


APPOINTMENTS = Recipe(
    TableSpec("oapp", key=["hos_guid"]),
    source=_read_appointments,
    key_is_unique=True,
    enrich=_with_visit,
    enrich_rereads=True,
    columns={
        "hos_guid": "t_patient_appointment_id",
        "oapp_id": Serial(),
        "hn": "visit_hn",
        "vn": Derive(default_if_blank, "vn", NO_VISIT_ID),
        "vstdate": Derive(date_of, VISIT_START_COLUMN),
        "nextdate": "patient_appointment_date",
        "nexttime": Derive(parse_clock, "patient_appointment_time"),
        "nexttime_end": Derive(parse_clock, "patient_appointment_end_time"),
        "clinic": Translate(
            "patient_appointment_clinic", "clinic", default=UNKNOWN_CLINIC
        ),
        "depcode": Translate("patient_appointment_servicepoint", "depcode"),
        "spclty": Translate("first_point", "spclty"),
        "doctor": Translate("patient_appointment_doctor", "doctor"),
        "app_user": Translate("patient_appointment_staff", LOGIN_LOOKUP_CHAIN),
        "app_cause": "patient_appointment",
        "note": Derive(order_note),
        "oapp_status_id": Derive(
            recode, "patient_appointment_status", STATUS_IDS, WAITING_STATUS_ID
        ),
        "update_datetime": Derive(whole_seconds, "record_date_time"),
    },
)
