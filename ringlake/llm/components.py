"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm import common


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b): component is one node of its connected group.

    Each pass points every node to its smallest neighbour and replaces the
    nodes of all links by what they point to.  Links within a group collapse,
    so the links shrink until none is left.  Nothing is gathered on the driver.
    """
    left = common.saved(links.where("a <> b").distinct(), "links")
    labels = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = common.saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                          .select("node", F.least("node", "least").alias("up")), "component-steps")
        if labels is None:
            labels = up.select("node", F.col("up").alias("component"))
        else:
            step = up.select(F.col("node").alias("component"), "up")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
        labels = common.saved(labels, "component-labels")
        moved = (left.join(up.select(F.col("node").alias("a"), F.col("up").alias("x")), "a")
                 .join(up.select(F.col("node").alias("b"), F.col("up").alias("y")), "b"))
        left = common.saved(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                            .distinct(), "links")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
