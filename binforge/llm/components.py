"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binforge.llm.storage import save


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` (bigint, never null); direction, repeats and
    self-links do not matter. Returns ``node, root`` for every node but the roots
    themselves; an empty input gives an empty result.

    Each round points the larger neighbours of every node at the node's smallest
    neighbour, then the smaller ones (alternating stars). The number of links never grows
    and the rounds needed grow with the logarithm of the longest path. A node's smallest
    neighbour is an aggregate, so a node with very many links is never gathered in one task.
    """
    edges = save(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (
            both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = save(
            small.where("node != root").union(lowest.select("node", F.col("low").alias("root"))).distinct(), "links"
        )
