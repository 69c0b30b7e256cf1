"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, both long); nodes of a component share a root.

    Every round joins each node to the neighbour that comes first in a random
    order drawn anew for the round, which shrinks long chains as well as
    stars. Edges and assignments stay in tables; the number of rounds grows
    with the logarithm of the largest component.
    """
    links = saved(edges.where("a != b").select("a", "b").distinct(), "links")
    assigned, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        drawn = lambda node, turn=turn: F.struct(F.xxhash64(node, F.lit(turn)).alias("draw"), F.col(node).alias("node"))
        parents = saved(
            both.groupBy("a").agg(F.min(drawn("b")).alias("next"))
            .select(F.col("a").alias("node"), F.least(drawn("a"), "next")["node"].alias("root")),
            "parents",
        )
        if assigned is None:
            assigned = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            assigned = saved(
                assigned.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "assigned"
            )
        left = parents.select(F.col("node").alias("a"), F.col("root").alias("pa"))
        right = parents.select(F.col("node").alias("b"), F.col("root").alias("pb"))
        links = saved(
            links.join(left, "a").join(right, "b").where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "links",
        )
        turn += 1
    return assigned if assigned is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
