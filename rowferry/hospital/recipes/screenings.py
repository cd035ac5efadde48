"""Recipes for visit screenings: vital signs, chief complaints and history of present illness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.dates import date_of, time_of
from rowferry.functions.entries import filter_entries, first_entry, max_entry_by
from rowferry.functions.numbers import parse_number
from rowferry.functions.text import concat_non_null, replace_all, split_field
from rowferry.hospital.code_lists import LOGIN_LOOKUP_CHAIN
from rowferry.hospital.encounters import (
    ACTIVE,
    VISIT_START_COLUMN,
    NEWEST_DIAGNOSIS_ORDER,
    primary_diagnosis_per_visit,
    read_visits,
)
from rowferry.operators.filters import DateRange
from rowferry.operators.joins import attach
from rowferry.operators.lookups import Translate
from rowferry.operators.salting import salted_join
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Derive, Guid, Serial
from rowferry.sources.spec import TableSpec

SYSTOLIC, DIASTOLIC = 1, 2

# Replacements for characters that are not allowed in the target's history text. "<" and ">" become
# "less than" and "more than" in Thai.
SYMBOL_REPLACEMENTS = {
    "'": " ",
    '"': " ",
    "&": " and ",
    "<": "น้อยกว่า",
    ">": "มากกว่า",
}


def exam_summary() -> Column:
    """Format a visit's exams as one 'body part : finding, finding' line per body part, sorted by name."""

    def format_line(part: Column) -> Column:
        exams = F.filter(
            "exams", lambda exam: exam["visit_physical_exam_body"].eqNullSafe(part)
        )
        return concat_non_null(
            part, F.lit(" : "), F.array_join(exams["visit_physical_exam_detail"], ", ")
        )

    body_parts = F.array_sort(F.array_distinct("exams.visit_physical_exam_body"))
    return F.when(
        F.size("exams") > 0, F.array_join(F.transform(body_parts, format_line), "\r")
    )


def _parse_blood_pressure(part: int) -> Column:
    return parse_number(split_field("vitals.visit_vital_sign_blood_presure", "/", part))


def _read_screened_visits(hospital: Migration, period: DateRange) -> DataFrame:
    screened_visits = (
        read_visits(hospital.source, period)
        .drop("services", "queues", "drgs")
        .where(F.size("vital_signs") > 0)
    )
    return screened_visits.withColumns(
        {"vitals": first_entry("vital_signs"), "complaint": first_entry("symptoms")}
    )


SCREENINGS = Recipe(
    TableSpec("opdscreen", key=["vn"], date_column="vstdate"),
    source=_read_screened_visits,
    prefer=["t_visit_id"],
    columns={
        "vn": "vn",
        "hos_guid": Guid(),
        "hn": "visit_hn",
        "vstdate": Derive(date_of, VISIT_START_COLUMN),
        "vsttime": Derive(time_of, VISIT_START_COLUMN),
        "bps": Derive(_parse_blood_pressure, SYSTOLIC),
        "bpd": Derive(_parse_blood_pressure, DIASTOLIC),
        "pulse": Derive(parse_number, "vitals.visit_vital_sign_heart_rate"),
        "hr": Derive(parse_number, "vitals.visit_vital_sign_heart_rate"),
        "rr": Derive(parse_number, "vitals.visit_vital_sign_respiratory_rate"),
        "temperature": Derive(parse_number, "vitals.visit_vital_sign_temperature"),
        "bw": Derive(parse_number, "vitals.visit_vital_sign_weight"),
        "height": Derive(parse_number, "vitals.visit_vital_sign_height"),
        "bmi": Derive(parse_number, "vitals.visit_vital_sign_bmi"),
        "waist": Derive(parse_number, "vitals.visit_vital_sign_waistline_inch"),
        "note": "vitals.visit_vital_sign_note",
        "cc": "complaint.visit_primary_symptom_main_symptom",
        "hpi": "complaint.visit_primary_symptom_current_illness",
        "pe": Derive(exam_summary),
        "symptom": "visit_dx",
    },
)


def _with_doctor(rows: DataFrame, hospital: Migration) -> DataFrame:
    return attach(
        rows,
        primary_diagnosis_per_visit(hospital.source, NEWEST_DIAGNOSIS_ORDER),
        "t_visit_id",
    )


def _complaints_with_doctor(rows: DataFrame, hospital: Migration) -> DataFrame:
    """Join each complaint to its visit's primary diagnosis, salting the join because a catch-all visit can skew it."""
    primary_diagnoses = primary_diagnosis_per_visit(
        hospital.source, NEWEST_DIAGNOSIS_ORDER
    )
    return salted_join(
        rows, primary_diagnoses, ["t_visit_id"], "left", spread_by="entry_no"
    )


def complaints(hospital: Migration, period: DateRange) -> DataFrame:
    """Explode each visit's ``symptoms`` array into one row per complaint."""
    symptom_entries = F.posexplode("symptoms").alias("entry_index", "complaint")
    exploded = read_visits(hospital.source, period).select(
        "t_visit_id", "vn", symptom_entries
    )
    return exploded.select(
        "t_visit_id", "vn", (F.col("entry_index") + 1).alias("entry_no"), "complaint.*"
    )


COMPLAINTS = Recipe(
    TableSpec("opdscreen_cc_list", key=["hos_guid"]),
    source=complaints,
    needing_text=["visit_primary_symptom_main_symptom"],
    prefer=["t_visit_id", "entry_no"],
    enrich=_complaints_with_doctor,
    enrich_rereads=True,
    columns={
        "hos_guid": "t_visit_primary_symptom_id",
        "opdscreen_cc_list_id": Serial(),
        "vn": "vn",
        "cc": "visit_primary_symptom_main_symptom",
        "entry_datetime": "record_date_time",
        "update_datetime": "record_date_time",
        "staff": Translate("user_record_id", LOGIN_LOOKUP_CHAIN),
        "doctor_code": Translate("diag_icd10_staff_doctor", "doctor"),
    },
)


def _read_visits_with_history(hospital: Migration, period: DateRange) -> DataFrame:
    latest_queue = max_entry_by(
        filter_entries("queues", "visit_queue_map_active", ACTIVE),
        "t_visit_queue_map_id",
    )
    visits = read_visits(hospital.source, period).select(
        "t_visit_id", "vn", "queues", "symptoms"
    )
    visits = visits.where(F.size("symptoms") > 0)
    return visits.withColumns(
        {
            "history": first_entry("symptoms"),
            "queue": latest_queue["b_visit_queue_setup_id"],
        }
    )


ILLNESS_HISTORY = Recipe(
    TableSpec("patient_history_hpi", key=["vn"], date_column="entry_date"),
    source=_read_visits_with_history,
    prefer=["t_visit_id"],
    enrich=_with_doctor,
    columns={
        "vn": "vn",
        "patient_history_hpi_id": Serial(),
        "entry_date": Derive(date_of, "history.record_date_time"),
        "entry_time": Derive(time_of, "history.record_date_time"),
        "hpi_text": Derive(
            replace_all,
            "history.visit_primary_symptom_current_illness",
            SYMBOL_REPLACEMENTS,
        ),
        "doctor_code": Translate("diag_icd10_staff_doctor", "doctor"),
        "depcode": Translate("queue", "depcode"),
    },
)
