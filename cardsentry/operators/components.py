"""Connected components of a graph that is given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.plans.workspace import stored


def drawn_together(edges: DataFrame) -> DataFrame:
    """Fewer (a, b) edges, ``a > b``, that connect the same nodes over shorter paths.

    Every node hands its smaller neighbours to the smallest of them, so dense groups shrink to
    little more than a star.  One task takes all smaller neighbours of a node; use it where they
    are few.
    """
    near = edges.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("near"))
    return near.select(F.when(F.col("b") == F.col("near"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("near").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) edges; root is the smallest node it can reach.

    Labels spread to neighbours and then to whatever their own label points to, so the
    number of rounds grows with the logarithm of the longest path.  Every round starts from
    stored tables, which also lets Spark split the rows of a node with very many edges.
    """
    both = edges.where("a != b").select("a", "b").unionByName(edges.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near")
        )
        spread = stored(
            roots.join(near, "node").select("node", F.least("root", "near").alias("next"), F.col("root").alias("before")), "spread"
        )
        target = spread.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        shorter = stored(
            spread.join(target, "next").select("node", F.col("beyond").alias("root"), (F.col("beyond") != F.col("before")).alias("moved")),
            "roots",
        )
        roots = shorter.select("node", "root")
        if shorter.where("moved").isEmpty():
            return roots
