"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.grouping import top_n_per_group


def sample_keys_per_stratum(
    df: DataFrame, strata: Sequence[str], key: str, sample_size: int, seed: str
) -> DataFrame:
    """Sample up to ``sample_size`` distinct keys per stratum, with their ``sample_no`` and the ``stratum_keys`` count.

    Keys are selected in order of their salted SHA-256 hash. The same data and ``seed`` always produce the
    same sample, and a key drops out only when displaced by a new key with a lower hash.
    """
    population_df = (
        df.where(F.isnotnull(key))
        .select(F.struct(*strata).alias("_stratum"), key)
        .distinct()
    )
    hashed_df = population_df.withColumn(
        "_lot", F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    )
    key_counts_df = population_df.groupBy("_stratum").agg(
        F.count("*").alias("stratum_keys")
    )
    sample_df = top_n_per_group(
        hashed_df, ["_stratum"], ["_lot"], sample_size, "sample_no"
    )
    return sample_df.join(key_counts_df, "_stratum").select(
        "_stratum.*", key, "sample_no", "stratum_keys"
    )
