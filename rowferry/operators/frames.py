"""Helpers for building and combining report DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.columns import zero_if_null


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames like ``union_by_name``, adding each one's name as a leading ``label`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal records. Unlike ``createDataFrame``, this starts no Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps({"rows": records}, default=str)),
        f"rows array<struct<{schema}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed["rows"]))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("record"))
        .select("record.*")
        .limit(0)
    )


def fill_missing_labels(
    report_df: DataFrame, label: str, names: Iterable[str], zeros: Sequence[str]
) -> DataFrame:
    """Return a report row for each of ``names``. Missing labels get 0 in the ``zeros`` columns and null elsewhere."""
    labels_df = create_literal_df(
        report_df.sparkSession, [{label: name} for name in names], f"{label} string"
    )
    return labels_df.join(report_df, label, "left").withColumns(
        {name: zero_if_null(name) for name in zeros}
    )
