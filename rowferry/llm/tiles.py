"""Split the pairwise comparisons within a bucket into tiles of bounded size, without dropping any pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.operators.salting import broadcast_or_salted_join
from rowferry.session import stage_as_table

TILE_COLUMNS = ["bucket", "member_lane", "probe_lane"]


def assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Add the ``TILE_COLUMNS`` to entries that have ``bucket``, ``node`` and ``is_probe`` columns.

    The members and the probes of an oversized bucket are each hash-partitioned into lanes of about ``tile_side`` rows.
    Each entry is replicated to all lanes of the opposite role, so every probe-member pair in a bucket appears in
    exactly one tile.
    """
    roles = {"member_lane": ~F.col("is_probe"), "probe_lane": F.col("is_probe")}
    lane_counts = [
        F.greatest(F.ceil(F.count_if(has_role) / tile_side), F.lit(1))
        .cast("int")
        .alias(lane)
        for lane, has_role in roles.items()
    ]
    oversized_buckets = stage_as_table(
        entries.groupBy("bucket").agg(*lane_counts).where(F.greatest(*roles) > 1)
    )
    tiled = broadcast_or_salted_join(
        entries, oversized_buckets, ["bucket"], "left", spread_by="node"
    ).fillna(1, list(roles))
    for lane, has_role in roles.items():
        tiled = tiled.withColumn(lane, _explode_lanes(F.col(lane), has_role))
    return tiled


def assign_triangular_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Like ``assign_tiles``, but for an all-pairs comparison within each bucket. Adds ``tile`` and ``is_probe``.

    Each unordered pair of lanes has one tile, in which the higher lane is the probe side. On diagonal tiles, where a
    lane is paired with itself, ``is_probe`` is null.
    """
    lane_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_side).cast("int").alias("lanes")
    )
    with_lanes = broadcast_or_salted_join(
        entries,
        stage_as_table(lane_counts.where("lanes > 1")),
        ["bucket"],
        "left",
        spread_by="node",
    )
    num_lanes = F.coalesce("lanes", F.lit(1))
    own_lane = F.pmod(F.hash("node"), num_lanes)
    other_lane = F.col("other_lane")
    replicated = with_lanes.withColumn(
        "other_lane", F.explode(F.sequence(F.lit(0), num_lanes - 1))
    )
    tile = F.xxhash64(
        "bucket", F.least(own_lane, other_lane), F.greatest(own_lane, other_lane)
    )
    return replicated.withColumns(
        {
            "tile": tile,
            "is_probe": F.when(own_lane != other_lane, own_lane > other_lane),
        }
    ).drop("lanes", "other_lane")


def _explode_lanes(num_lanes: Column, is_partitioned: Column) -> Column:
    own_lane = F.array(F.pmod(F.hash("node"), num_lanes))
    all_lanes = F.sequence(F.lit(0), num_lanes - 1)
    return F.explode(F.when(is_partitioned, own_lane).otherwise(all_lanes))
