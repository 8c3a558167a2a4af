"""Connected components of a large sparse graph, by contracting it round by round."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import Workspace


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges`` (``src``, ``dst``: numbers).

    ``component`` is one of its nodes. In each round every node joins the one that comes first
    in a new random order among itself and its neighbours, and edges within the joined nodes
    vanish. That leaves a fraction of the graph, so the rounds grow with the logarithm of its
    size. Each round is stored, and a hub's edges are joined from plain tables, which lets Spark
    split them over several tasks.
    """
    edges = workspace.save(edges.where("src != dst").distinct(), "edges-0")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps) + 1
        pairs = edges.union(edges.select("dst", "src"))
        drawn = F.struct(F.xxhash64(F.lit(turn), "dst").alias("draw"), F.col("dst").alias("node"))
        own = F.struct(F.xxhash64(F.lit(turn), "src").alias("draw"), F.col("src").alias("node"))
        first = pairs.groupBy("src").agg(F.min(drawn).alias("first"))
        joined = workspace.save(first.select(F.col("src").alias("node"), F.least("first", own)["node"].alias("joins")), f"joined-{turn}")
        steps.append(joined)
        left = joined.select(F.col("node").alias("src"), F.col("joins").alias("new_src"))
        right = joined.select(F.col("node").alias("dst"), F.col("joins").alias("new_dst"))
        contracted = edges.join(left, "src").join(right, "dst").select(
            F.least("new_src", "new_dst").alias("src"), F.greatest("new_src", "new_dst").alias("dst")
        )
        edges = workspace.save(contracted.where("src != dst").distinct(), f"edges-{turn}")
        workspace.drop(f"edges-{turn - 1}")

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        later = step.select(F.col("node").alias("component"), "joins")
        return found.join(later, "component", "left").select("node", F.coalesce("joins", "component").alias("component"))

    nodes = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))  # empty by now
    if steps:
        nodes = reduce(follow, steps[1:], steps[0].select("node", F.col("joins").alias("component")))
    return workspace.save(nodes, "components")
