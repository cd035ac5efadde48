"""Connected components. Each task reduces its edges to a spanning forest, and Spark merges the forests."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.graphs import contract_to_stars
from rowferry.operators.numbering import with_group_aggregate
from rowferry.session import stage_as_table


class UnionFind:
    """Vectorized union-find over the nodes in ``range(size)``. Each root is the smallest node in its component."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def min_value_per_component(
    nodes_df: DataFrame, edges_df: DataFrame, value_column: str
) -> DataFrame:
    """For each ``node`` on a (``high``, ``low``) edge, return its component's minimum non-null value as ``least``."""
    stars_df = contract_to_stars(stage_as_table(edges_df.distinct()))
    members_df = stars_df.select(
        F.explode(F.array("high", "low")).alias("node"), "low"
    ).distinct()
    member_values_df = members_df.join(nodes_df.select("node", value_column), "node")
    return with_group_aggregate(
        member_values_df, ["low"], F.min(value_column), "least"
    ).select("node", "least")
