"""Two simple models for imputing missing values in coded data. Both train by aggregation, without iterating."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, sum_columns
from rowferry.operators.joins import attach
from rowferry.session import stage

# Values are cast to this exact decimal type. The upper bound is a sentinel threshold that no value can reach.
VALUE_TYPE = "decimal(27,12)"
_VALUE_UPPER_BOUND = 10**15


def classify_naive_bayes(
    examples_df: DataFrame,
    id_column: str,
    features: str,
    label: str,
    smoothing: float = 1.0,
) -> DataFrame:
    """Predict a ``suggestion`` and its ``confidence`` for each example from its array of string ``features``.

    Trains only on examples with a non-null ``label``; if there are none, the result is empty. Each feature's
    label distribution is smoothed towards the class priors with a pseudo-count of ``smoothing``, so rare
    features carry little weight.
    """
    # Every example gets the empty-string feature, which acts as the bias term and carries the class priors.
    features_df = examples_df.select(
        id_column,
        label,
        F.explode(F.array_union(features, F.lit([""]))).alias("feature"),
    )
    counts_df = features_df.where(F.isnotnull(label)).groupBy("feature", label).count()
    labelled_count = examples_df.agg(F.count(label)).scalar()
    priors_df = counts_df.where("feature = ''").select(
        label, (F.col("count") / labelled_count).alias("share")
    )
    feature_weight = F.log1p(F.col("count") / (F.col("share") * smoothing))
    # Decimal sums are order-independent, so ties never depend on partitioning.
    weight = (
        F.when(F.col("feature") == "", F.log("share"))
        .otherwise(feature_weight)
        .cast("decimal(8,6)")
    )
    model_df = attach(counts_df, priors_df, label, "inner").select(
        "feature", label, weight.alias("weight")
    )

    scores_df = (
        attach(features_df.drop(label), model_df, "feature", "inner")
        .groupBy(id_column, label)
        .sum("weight")
    )
    ranking = F.sort_array(
        F.collect_list(F.struct((-F.col("sum(weight)")).alias("cost"), label))
    )
    best = F.col("ranking")[0]
    softmax_denominator = F.aggregate(
        "ranking", F.lit(0.0), lambda acc, x: acc + F.exp(best["cost"] - x["cost"])
    )
    ranked_df = scores_df.groupBy(id_column).agg(ranking.alias("ranking"))
    return ranked_df.select(
        id_column,
        *alias_columns(suggestion=best[label], confidence=1 / softmax_denominator),
    )


def learn_thresholds(
    observations_df: DataFrame, by: str, value: str, label: str, levels: Sequence[str]
) -> DataFrame:
    """Learn per-group thresholds (``limits``) between consecutive ``levels`` that minimise misclassifications.

    A threshold is the midpoint of two observed values, or lies outside all values if they all belong on one side.
    The cumulative vote sum is computed within range partitions and then offset across them, so a high-cardinality
    group is spread over multiple tasks.
    """
    level = F.array_position(F.lit(list(levels)), F.col(label))
    vote_columns = [f"border{index}" for index in range(1, len(levels))]
    votes = [
        F.sum(F.when(level <= index, 1).otherwise(-1)).alias(name)
        for index, name in enumerate(vote_columns, 1)
    ]
    points_df = observations_df.groupBy(
        by, F.col(value).cast(VALUE_TYPE).alias("point")
    ).agg(*votes)
    points_df = stage(
        points_df.repartitionByRange(by, "point").withColumn(
            "range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(by).orderBy("range")
    ranges_df = points_df.groupBy(by, "range").agg(
        F.min("point").alias("point"), *sum_columns(*vote_columns)
    )
    offsets = [
        (F.sum(name).over(group_window) - F.col(name)).alias(f"before_{name}")
        for name in vote_columns
    ]
    ranges_df = ranges_df.select(
        by, "range", F.lead("point").over(group_window).alias("next_range"), *offsets
    )

    range_window = Window.partitionBy(by, "range").orderBy("point")
    midpoint = (
        F.col("point") + F.coalesce(F.lead("point").over(range_window), "next_range")
    ) * F.lit(Decimal("0.5"))
    running_totals = [
        (F.sum(name).over(range_window) + F.col(f"before_{name}")).alias(name)
        for name in vote_columns
    ]
    threshold = F.coalesce(midpoint, F.lit(_VALUE_UPPER_BOUND)).alias("cut")
    candidates_df = points_df.join(ranges_df, [by, "range"]).select(
        by, threshold, *running_totals
    )
    best_thresholds = [
        F.when(F.max(name) > 0, F.max(F.struct(name, "cut"))["cut"]).otherwise(
            -_VALUE_UPPER_BOUND
        )
        for name in vote_columns
    ]
    return candidates_df.groupBy(by).agg(F.array(*best_thresholds).alias("limits"))


def level_from_thresholds(value: str, thresholds: str, levels: Sequence[str]) -> Column:
    """Bucket ``value`` into one of ``levels``. Return null if ``thresholds`` is null."""
    return F.get(
        F.lit(list(levels)),
        F.array_size(F.filter(thresholds, lambda threshold: F.col(value) > threshold)),
    )


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return a single row with the count of ``rows`` that have a non-null ``label`` and the ``accuracy`` on them."""
    is_correct = F.equal_null(label, prediction).cast("double")
    return df.where(F.isnotnull(label)).agg(
        *alias_columns(rows=F.count("*"), accuracy=F.avg(is_correct))
    )
