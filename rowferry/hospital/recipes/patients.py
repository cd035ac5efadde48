"""Recipe for the patient register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.dates import date_of
from rowferry.functions.entries import first_entry
from rowferry.functions.text import recode
from rowferry.hospital.encounters import ACTIVE
from rowferry.operators.filters import NumberRange
from rowferry.operators.joins import attach
from rowferry.operators.lookups import Translate
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe
from rowferry.plans.rules import Constant, Derive, Guid
from rowferry.sources.spec import TableSpec

PARENT_ROLES = ("father", "mother")


def registered_patients(hospital: Migration, numbers: NumberRange) -> DataFrame:
    """Read persons with a patient record in the given number range. Persons without a record are only relatives."""
    return hospital.source.read("t_person").where(
        F.isnotnull("t_patient_id") & numbers.covers("patient_hn")
    )


def with_parents(persons: DataFrame, hospital: Migration) -> DataFrame:
    """Add the ``father`` and ``mother`` struct columns, which are null when the parent is unknown."""
    parent_struct = F.struct("person_firstname", "person_lastname", "person_pid")
    for role in PARENT_ROLES:
        parents = hospital.source.read("t_person").select(
            "t_person_id", parent_struct.alias(role)
        )
        persons = attach(persons, parents, {f"{role}_person_id": "t_person_id"})
    return persons


def _with_household(patients: DataFrame, hospital: Migration) -> DataFrame:
    first_entries = {
        "address": first_entry("addresses"),
        "death": first_entry("deaths"),
    }
    return with_parents(patients.withColumns(first_entries), hospital)


PATIENTS = Recipe(
    TableSpec("patient", key=["hn"]),
    source=registered_patients,
    ranged_by=NumberRange,
    prefer=["t_patient_id", "t_person_id"],
    enrich=_with_household,
    columns={
        "hn": "patient_hn",
        "oldcode": "t_patient_id",
        "hos_guid": Guid(),
        "pname": Translate("f_prefix_id", "prefix"),
        "fname": "person_firstname",
        "lname": "person_lastname",
        "cid": "person_pid",
        "birthday": "person_dob",
        "sex": "f_sex_id",
        "bloodgrp": Translate("f_patient_blood_group_id", "blood_group"),
        "nationality": Translate("f_patient_nation_id", "nationality"),
        "citizenship": Translate("f_patient_nation_id", "citizenship"),
        "marrystatus": Translate("f_patient_marriage_status_id", "marriage"),
        "religion": Translate("f_patient_religion_id", "religion"),
        "occupation": "f_patient_occupation_id",
        "educate": "f_patient_education_type_id",
        "fathername": "father.person_firstname",
        "fatherlname": "father.person_lastname",
        "father_cid": "father.person_pid",
        "motherlname": "mother.person_lastname",
        "mother_cid": "mother.person_pid",
        "addrpart": "address.house_no",
        "moopart": "address.village_no",
        "chwpart": Derive(F.substring, "address.province_id", 1, 2),
        "amppart": Derive(F.substring, "address.district_id", 3, 2),
        "tmbpart": Derive(F.substring, "address.sub_district_id", 5, 2),
        "po_code": "address.postal_code",
        "death": Derive(recode, "death.death_active", {ACTIVE: "Y"}, "N"),
        "deathday": Derive(date_of, "death.death_date_time"),
        "hospital_department_id": Constant(1),
    },
)
