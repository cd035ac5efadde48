"""Jobs that detect duplicate patients in the person table and compute a parent-first load order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.numbers import matches_fully
from rowferry.functions.text import ascii_lower, null_if_empty, strip_leading_zeros
from rowferry.hospital.dataset import open_hospital_store
from rowferry.operators.graphs import cluster_by_shared_keys, assign_load_waves
from rowferry.operators.similarity import find_similar_pairs

# Thirteen digits, excluding the all-zero placeholder for an unknown id.
CITIZEN_ID_PATTERN = "(?!0{13})[0-9]{13}"


def similar_patient_pairs(
    spark: SparkSession, data_dir: str, edits: int = 2
) -> DataFrame:
    """List all pairs of patients with the same date of birth and a name edit distance of at most ``edits``."""
    first_name, last_name = _normalised_names()
    patients = _read_patients(spark, data_dir).select(
        "t_person_id",
        "person_dob",
        *alias_columns(
            name=F.concat(first_name, F.lit(" "), last_name),
            pid=null_if_empty("person_pid"),
        )
    )
    pairs = find_similar_pairs(patients, "t_person_id", "person_dob", "name", edits)
    same_pid = F.coalesce(F.col("a.pid") == F.col("b.pid"), F.lit(False))
    id_columns = alias_columns(person_a="a.t_person_id", person_b="b.t_person_id")
    return pairs.select(*id_columns, "distance", same_pid.alias("same_pid"))


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient records that are linked by patient number, citizen id, or name and date of birth."""
    first_name, last_name = _normalised_names()
    match_keys = [
        F.when(
            matches_fully("patient_hn", "[0-9]+"), strip_leading_zeros("patient_hn")
        ),
        F.when(matches_fully("person_pid", CITIZEN_ID_PATTERN), F.col("person_pid")),
        # The names are lowercased, so uppercase letters are safe to use as delimiters.
        F.concat(
            F.col("person_dob").cast("string"),
            F.lit("F"),
            first_name,
            F.lit("L"),
            last_name,
        ),
    ]
    return cluster_by_shared_keys(
        _read_patients(spark, data_dir), "t_person_id", match_keys
    )


def family_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort persons into load waves, parents first; those in or downstream of a cycle are ``blocked``."""
    persons = open_hospital_store(spark, data_dir).read("t_person")
    waves = assign_load_waves(
        persons, "t_person_id", ["father_person_id", "mother_person_id"]
    )
    return waves.withColumn("blocked", F.isnull("wave"))


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        open_hospital_store(spark, data_dir)
        .read("t_person")
        .where(F.isnotnull("t_patient_id"))
    )


def _normalised_names() -> list[Column]:
    """Return the first and last name, trimmed and lowercased for matching, or null if blank."""
    return [
        ascii_lower(null_if_empty(F.trim(name)))
        for name in ("person_firstname", "person_lastname")
    ]
