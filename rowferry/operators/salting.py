"""Salted joins from a large table to its parent tables, for skew where one key may hold a third of the rows.

Adaptive execution splits a skewed partition only if it is both very large and several times the median, and each
split then reads the whole matching partition of the other side. Detecting hot keys up front costs one scan of the
key column, and distributes them evenly regardless of the table's size or source.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import recode
from rowferry.operators.joins import attach, null_key_salt
from rowferry.operators.sketches import find_frequent_values

# A key is hot if it accounts for this fraction of the rows, so there are at most a few hundred hot keys.
HOT_KEY_THRESHOLD = 0.01
# Broadcast threshold for ``broadcast_or_salted_join``, in bytes of the rows serialized as JSON.
BROADCAST_BYTES = 16 * 2**20

_SAMPLE_FRACTION = 0.05
# Hot keys share this many salt values per shuffle partition, which limits the replication of their lookup rows.
_SALTS_PER_PARTITION = 16


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``attach``, salting the hot keys of the first join column.

    Rows with a hot key are salted by ``spread_by``, or by their first column by default, and only that key's rows
    in ``lookup_df`` are replicated for each salt. A stream cannot be sampled, so pass its micro-batches to salt them.
    If ``df`` is expensive to compute, pass a similarly distributed table as ``like`` to sample instead.
    """
    hot_keys = (
        None if df.isStreaming else hot_values(df if like is None else like, on[0])
    )
    if not hot_keys:
        return attach(df, lookup_df, on, how)
    total_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salts_per_key = {
        key: math.ceil(total_salts * count / hot_keys.total())
        for key, count in hot_keys.items()
    }
    num_salts = recode(F.col(on[0]).cast("string"), salts_per_key, default=1)
    salted_df = df.withColumn(
        "_lane",
        F.pmod(F.hash(spread_by) if spread_by else null_key_salt(df), num_salts),
    )
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return attach(salted_df, replicated_df, [*on, "_lane"], how).drop("_lane")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, and ``salted_join`` otherwise.

    ``lookup_df`` is read twice, once to measure its size, so it should be a table or staged.
    """
    (size_bytes,) = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return attach(df, F.broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how, spread_by)


def hot_values(df: DataFrame, column: str) -> Counter[str]:
    """Count the hot keys in a sample of one column, as strings. They affect only partitioning, never the result."""
    sample_df = df.select(column).sample(_SAMPLE_FRACTION, seed=0)
    return Counter(
        {
            key: count
            for _, key, count in find_frequent_values(
                sample_df, [column], HOT_KEY_THRESHOLD
            ).collect()
        }
    )
