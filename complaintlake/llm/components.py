"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.storage import stored


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Links each node's neighbours to the smallest of them and the node.

    The large star moves larger neighbours, the small star those that are
    smaller and the node itself. The smallest is found by partial aggregation,
    so a hub is never gathered in one place.
    """
    near = edges if small else edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # near: (high = node, low = neighbour)
    least = near.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
    least = stored(least, "components")
    joined = near.join(least, F.col("high") == F.col("node"))
    if small:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    else:
        moved = joined.where("low > node").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").distinct()


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """The component of every node that has an edge: ``node`` and ``root``, the smallest node reachable.

    Each round writes its edges to a table. The rounds grow with the logarithm
    of the longest path. Nodes are integers; edges to a node itself don't count.
    """
    links = edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).where("high <> low").distinct()
    links = stored(links, "components")
    while True:
        # Done when every node has one link and that leads to a node without one.
        nodes = links.groupBy("high").agg(F.count(F.lit(1)).alias("links"))
        if not nodes.where("links > 1").head(1) and not links.join(nodes.select(F.col("high").alias("low")), "low", "left_semi").head(1):
            break
        links = stored(_star(_star(links, small=False), small=True), "components")
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
