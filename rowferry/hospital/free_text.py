"""Free-text source values, labelled by target column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.frames import union_with_label
from rowferry.sources.stores import Store

# Maximum length of each target column, in characters.
TEXT_LIMITS = {
    "symptom": 100,
    "cc": 120,
    "hpi": 250,
    "app_cause": 60,
    "lab_order_result": 50,
}


def read_free_text_values(source: Store) -> DataFrame:
    """Return one (``column_name``, ``text``) row per non-null free-text value."""
    visits_df = source.read("t_visit")
    dfs_by_column = {
        "symptom": visits_df.select("visit_dx"),
        "cc": visits_df.select(
            F.explode("symptoms.visit_primary_symptom_main_symptom")
        ),
        "hpi": visits_df.select(
            F.explode("symptoms.visit_primary_symptom_current_illness")
        ),
        "app_cause": source.read("t_patient_appointment").select("patient_appointment"),
        "lab_order_result": source.read("t_result_lab").select("result_lab_value"),
    }
    text_df = union_with_label(
        "column_name", {name: df.toDF("text") for name, df in dfs_by_column.items()}
    )
    return text_df.where(F.isnotnull("text"))
