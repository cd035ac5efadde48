"""Jobs that suggest values for missing data. Suggestions are saved to the journal for review, not applied."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.numbers import matches_fully
from rowferry.functions.text import ascii_lower
from rowferry.hospital.dataset import Hospital, open_hospital
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import attach
from rowferry.operators.learning import (
    VALUE_TYPE,
    accuracy,
    learn_thresholds,
    level_from_thresholds,
    classify_naive_bayes,
)
from rowferry.operators.lookups import Translate
from rowferry.operators.profiling import weighted_mode
from rowferry.session import stage

# Mapped items whose id matches this pattern are held out as the test set.
HOLDOUT_ITEM_PATTERN = r"[05]\z"

# Lab result flags from lowest to highest; the empty string means normal.
FLAG_LEVELS = ("LL", "L", "", "H", "HH")
NORMAL_FLAG = ""
FLAG_COLUMN = "result_lab_normal_flag"
MEASUREMENT_PATTERN = r"[0-9]{1,9}(?:\.[0-9]{1,9})?"
# How far outside its reference range a value is assumed to be abnormal, as a fraction of the bound.
RANGE_MARGIN = 0.001


def suggest_income_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest an income group for every ordered item, so that unmapped items need not load as null.

    Trains a naive Bayes classifier on the mapped items' most frequent subgroup, name tokens, price and quantity.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    items = stage(_build_item_features(hospital))
    labelled_items = items.withColumn(
        "label", F.when(F.col("split") == "train", F.col("known_income"))
    )
    predictions = items.join(
        classify_naive_bayes(labelled_items, "b_item_id", "features", "label"),
        "b_item_id",
        "left",
    )
    columns = (
        "b_item_id",
        "split",
        "known_income",
        F.col("suggestion").alias("suggested_income"),
        "confidence",
    )
    saved = hospital.journal.save("income_suggestions", predictions.select(*columns))
    _report(
        hospital,
        "income_accuracy",
        accuracy(saved.where("split = 'test'"), "known_income", "suggested_income"),
    )
    return saved


def impute_lab_flags(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(2024, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Suggest flags for numeric lab results, so that unassessed results need not migrate as normal.

    Each test's thresholds are learned from labelled results recorded before ``learn_before`` and from their
    reference ranges. Later labelled results also get a suggestion and are used to evaluate accuracy.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    results = hospital.source.read("t_result_lab")
    numeric_results = results.where(
        (F.col("b_item_id") != "")
        & matches_fully("result_lab_value", MEASUREMENT_PATTERN)
    )
    numeric_results = numeric_results.withColumn(
        "value", F.col("result_lab_value").try_cast(VALUE_TYPE)
    )
    is_labelled = F.col(FLAG_COLUMN).isin(*FLAG_LEVELS)
    is_training = F.coalesce(
        is_labelled & (F.col("record_date_time") < learn_before), F.lit(False)
    )

    training_df = numeric_results.where(is_training)
    thresholds = learn_thresholds(
        union_by_name([training_df, _build_boundary_examples(training_df)]),
        "b_item_id",
        "value",
        FLAG_COLUMN,
        FLAG_LEVELS,
    )
    suggested_flag = F.coalesce(
        level_from_thresholds("value", "limits", FLAG_LEVELS), F.lit(NORMAL_FLAG)
    )
    columns = (
        "t_order_id",
        "b_item_id",
        "result_lab_value",
        FLAG_COLUMN,
        suggested_flag.alias("suggested_flag"),
    )
    predictions = attach(
        numeric_results.where(~is_training), thresholds, "b_item_id"
    ).select(*columns)
    saved = hospital.journal.save("flag_suggestions", predictions)
    _report(
        hospital,
        "flag_accuracy",
        accuracy(saved.where(is_labelled), FLAG_COLUMN, "suggested_flag"),
    )
    return saved


def _build_item_features(hospital: Hospital) -> DataFrame:
    """Return one row per ordered item with its ``known_income``, ``split`` and ``features``."""
    lines = hospital.source.read("t_order").where(F.col("b_item_id") != "")
    max_aggregations = [
        F.max(name).alias(name) for name in ("order_price", "order_qty")
    ]
    by_subgroup = lines.groupBy("b_item_id", "b_item_subgroup_id").agg(
        F.count("*").alias("count"), *max_aggregations
    )
    items = hospital.codes.translate(
        by_subgroup.groupBy("b_item_id").agg(
            weighted_mode("b_item_subgroup_id").alias("subgroup"), *max_aggregations
        ),
        known_income=Translate("b_item_id", "income"),
        name=Translate("b_item_id", "item_name"),
    )
    categorical_features = F.array(
        F.concat(F.lit("subgroup:"), "subgroup"),
        F.concat(
            F.lit("scale:"),
            _order_of_magnitude("order_price"),
            F.lit("x"),
            _order_of_magnitude("order_qty"),
        ),
    )
    name_tokens = F.regexp_extract_all(
        ascii_lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    is_holdout = F.col("b_item_id").rlike(HOLDOUT_ITEM_PATTERN)
    split = (
        F.when(F.isnull("known_income"), "unmapped")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    features = F.concat(F.array_compact(categorical_features), name_tokens)
    return items.select(
        "b_item_id", "known_income", *alias_columns(split=split, features=features)
    )


def _order_of_magnitude(column: str) -> Column:
    return F.floor(F.log10(column)).cast("string")


def _build_boundary_examples(results: DataFrame) -> DataFrame:
    """Build four training examples per 'low-high' reference range: normal at each bound, abnormal just outside it."""
    results_with_range = results.where(
        matches_fully("default_values", f"{MEASUREMENT_PATTERN}-{MEASUREMENT_PATTERN}")
    )
    low, high = (
        F.substring_index("default_values", "-", side).try_cast("double")
        for side in (1, -1)
    )
    boundary_points = [
        (low * (1 - RANGE_MARGIN), "L"),
        (low, NORMAL_FLAG),
        (high, NORMAL_FLAG),
        (high * (1 + RANGE_MARGIN), "H"),
    ]
    examples = [
        F.struct(value.cast(VALUE_TYPE).alias("value"), F.lit(flag).alias(FLAG_COLUMN))
        for value, flag in boundary_points
    ]
    ranges = (
        results_with_range.select("b_item_id", "default_values")
        .distinct()
        .where(low < high)
    )
    return ranges.select("b_item_id", F.inline(F.array(*examples)))


def _report(hospital: Hospital, name: str, metrics_df: DataFrame) -> None:
    (metrics,) = metrics_df.collect()
    hospital.journal.note(name, metrics.asDict())
