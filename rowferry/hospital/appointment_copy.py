"""Sync for the target's copy of the appointments, the only table with the same schema in source and target."""

from dataclasses import replace

from rowferry.functions.numbers import parse_short_integer
from rowferry.functions.text import Charset
from rowferry.hospital.dataset import Hospital
from rowferry.hospital.schema import APPOINTMENT_COPY, APPOINTMENTS, TABLES
from rowferry.operators.constraints import ForeignKey
from rowferry.plans.migration import Migration
from rowferry.plans.sync import TableSync
from rowferry.sources.commits import write_once
from rowferry.sources.stores import ParquetStore

APPOINTMENT_ID = "t_patient_appointment_id"
# A patient has at most one appointment per day and clinic.
BOOKING_KEY = ("t_patient_id", "patient_appointment_date", "patient_appointment_clinic")

APPOINTMENT_COPY_SPEC = replace(
    APPOINTMENT_COPY,
    unique=[BOOKING_KEY],
    required=["t_patient_id", "patient_appointment_date"],
    lengths={"patient_appointment": 60},
    defaults={"confirmed": "N"},
    parsers={"patient_appointment_status": parse_short_integer},
    charset=Charset.WINDOWS_874,
    date_column="record_date_time",
)


def build_appointment_sync(hospital: Hospital, **overrides: object) -> TableSync:
    """Build the table sync with a foreign key on clinic. ``overrides`` replace fields of ``APPOINTMENT_COPY_SPEC``."""
    clinic_fk = ForeignKey(
        "patient_appointment_clinic", hospital.codes.listed("clinic")
    )
    return TableSync(
        replace(APPOINTMENT_COPY_SPEC, constraints=[clinic_fk], **overrides),
        APPOINTMENTS.name,
    )


def resolve_copy_migration(hospital: Hospital) -> Migration:
    """Return a migration that targets the working copy if it exists, otherwise the table in the data directory."""
    working_store = _working_copy_store(hospital)
    target = (
        working_store
        if working_store.exists(APPOINTMENT_COPY.name)
        else hospital.source
    )
    return Migration(
        hospital.source,
        hospital.indexed(target, "copy"),
        hospital.journal,
        hospital.codes,
    )


def open_working_copy_migration(hospital: Hospital) -> Migration:
    """Return a migration that targets a working copy of the table, created in the output directory on first use."""
    table = APPOINTMENT_COPY.name
    write_once(
        hospital.source.read(table).write, _working_copy_store(hospital).location(table)
    )
    return resolve_copy_migration(hospital)


def _working_copy_store(hospital: Hospital) -> ParquetStore:
    return ParquetStore(hospital.spark, (hospital.output / "target").path, TABLES)
