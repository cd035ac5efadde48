"""Iterative graph algorithms over DataFrames. Each iteration is staged to truncate lineage."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.operators.joins import attach
from rowferry.operators.numbering import with_group_aggregate
from rowferry.session import stage_as_table

# A node jumps to its ancestors' ancestors only if its list of pending ancestors stays under a limit. The cost per
# unresolved node is quadratic in that limit, so the limit grows within these bounds as fewer nodes remain unresolved.
_FEWEST_AWAITED = 8
_MOST_AWAITED = 128
_LINKS_PER_PASS = 2_000_000
# Distances within a cycle double on every iteration, so cap them to avoid integer overflow.
_MAX_DISTANCE = 2**30 - 1


def cluster_by_shared_keys(
    rows: DataFrame, identity: str, keys: Sequence[Column]
) -> DataFrame:
    """Cluster rows that share a non-null value in any of the string ``keys``, directly or transitively.

    Returns each ``identity`` with its ``cluster_id`` (the minimum id in the cluster) and ``cluster_size``. Rows that
    share a value are linked only to the minimum id among them, so even a hot key costs just one edge per row.
    """
    exploded_keys = F.posexplode(F.array(*keys)).alias("kind", "value")
    key_values = rows.select(F.col(identity).alias("high"), exploded_keys).where(
        F.isnotnull("value")
    )
    key_stats = key_values.groupBy("kind", "value").agg(
        *alias_columns(low=F.min("high"), holders=F.count("*"))
    )
    edges = attach(
        key_values, key_stats.where("holders > 1"), ["kind", "value"], "inner"
    )
    components = contract_to_stars(
        edges.where("high > low").select("high", "low").distinct()
    )

    cluster_sizes = components.groupBy("low").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = rows.select(identity).join(
        components.withColumnRenamed("high", identity), identity, "left"
    )
    members = members.select(identity, F.coalesce("low", identity).alias("cluster_id"))
    return attach(members, cluster_sizes, {"cluster_id": "low"}).fillna(
        {"cluster_size": 1}
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``high``-to-``low`` edges until each node points directly to the minimum of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in the length of the longest chain.
    """
    while True:
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        edges = attach(edges, min_neighbours, {"low": "high"}).select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        edges = with_group_aggregate(edges, ["high"], F.min("low"), "lowest")
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = stage_as_table(
            edges.select(*alias_columns(high=new_high, low="lowest")).distinct()
        )

        endpoints = edges.select(
            F.posexplode(F.array("low", "high")).alias("is_high", "node")
        )
        node_stats = endpoints.groupBy("node").agg(
            *alias_columns(edges=F.count("*"), points_away=F.max("is_high"))
        )
        if node_stats.where("points_away = 1 AND edges > 1").isEmpty():
            return edges


def assign_load_waves(
    rows: DataFrame, identity: str, parents: Sequence[str]
) -> DataFrame:
    """Return each row's ``parent_count`` and ``wave``, its topological level (the longest path to a root).

    References to unknown rows are ignored. The wave is null for rows in a cycle and for their descendants.
    Uses pointer jumping: each row tracks a few pending ancestors with their distances and replaces them with their
    own pending ancestors on every iteration, so the number of iterations is logarithmic in the length of a chain.
    """
    nodes = rows.select(F.col(identity).alias("node"))
    parent_refs = rows.select(
        identity, F.explode(F.array_distinct(F.array(*parents))).alias("ancestor")
    )
    valid_refs = attach(parent_refs, nodes, {"ancestor": "node"}, "left_semi")
    parent_links = valid_refs.groupBy(identity).agg(
        F.collect_list(_ancestor_link(F.col("ancestor"), F.lit(1))).alias("awaited")
    )
    pending_links = F.coalesce("awaited", F.array())
    initial_columns = alias_columns(
        node=identity,
        parent_count=F.size(pending_links),
        wave=F.lit(0),
        awaited=pending_links,
    )
    state = stage_as_table(
        rows.select(identity)
        .join(parent_links, identity, "left")
        .select(*initial_columns)
    )

    is_resolved = F.size("awaited") == 0
    previous_count = None
    # Every iteration resolves at least one row until only cycles and their descendants remain.
    while (unresolved_count := state.where(~is_resolved).count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        max_pending = min(
            max(math.isqrt(_LINKS_PER_PASS // unresolved_count), _FEWEST_AWAITED),
            _MOST_AWAITED,
        )
        state = stage_as_table(
            state.where(is_resolved).unionByName(
                _advance_by_pointer_jumping(state, max_pending)
            )
        )
    wave = F.when(is_resolved, F.col("wave"))
    return state.select(
        F.col("node").alias(identity), "parent_count", wave.alias("wave")
    )


def _advance_by_pointer_jumping(state: DataFrame, max_pending: int) -> DataFrame:
    """Compute the next state of the unresolved rows. ``wave`` is a lower bound until no ancestors are pending."""
    exploded = state.select("node", "parent_count", "wave", F.inline("awaited"))
    joined = attach(
        exploded,
        state.selectExpr("node", "wave AS its_wave", "awaited AS beyond"),
        {"ancestor": "node"},
    )
    distance = F.col("distance")
    next_links = F.transform(
        "beyond",
        lambda link: _ancestor_link(
            link["ancestor"], _cap_distance(link["distance"] + distance)
        ),
    )
    no_fanout_links = F.when(F.size("beyond") <= 1, next_links).otherwise(
        F.array(_ancestor_link(F.col("ancestor"), distance))
    )
    merged = joined.groupBy("node", "parent_count").agg(
        F.max(F.greatest("wave", _cap_distance(F.col("its_wave") + distance))).alias(
            "wave"
        ),
        F.sort_array(F.flatten(F.collect_list(next_links))).alias("bold"),
        F.sort_array(F.flatten(F.collect_list(no_fanout_links))).alias("cautious"),
    )
    merged = merged.withColumns(
        {name: _keep_longest_links(name) for name in ("bold", "cautious")}
    )
    pending_links = F.when(F.size("bold") <= max_pending, F.col("bold")).otherwise(
        F.col("cautious")
    )
    return merged.select("node", "parent_count", "wave", pending_links.alias("awaited"))


def _ancestor_link(ancestor: Column, distance: Column) -> Column:
    return F.struct(ancestor.alias("ancestor"), distance.alias("distance"))


def _cap_distance(distance: Column) -> Column:
    return F.least(distance, F.lit(_MAX_DISTANCE))


def _keep_longest_links(links: str) -> Column:
    """Deduplicate a sorted array of links by ancestor, keeping the last one, which has the greatest distance."""
    return F.filter(
        links,
        lambda link, index: ~link["ancestor"].eqNullSafe(
            F.get(links, index + 1)["ancestor"]
        ),
    )
