"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``,
    ``b``: whole numbers).

    In each round every node joins the neighbour (or itself) that comes first, and the edges
    between the joined nodes stay.  Every other round goes by the nodes' own order, which
    ends stars around their smallest node at once; those between draw a new order, which
    shortens chains of any numbering by a constant share.  Each round is written to
    ``folder``, so a lost executor costs no earlier round."""
    edges = materialize(edges.where("a <> b").select("a", "b").distinct(), folder)
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        drawn = len(steps) % 2 == 1
        order = lambda c: F.struct((F.xxhash64(c, F.lit(len(steps))) if drawn else F.col(c)).alias("place"), F.col(c).alias("id"))
        step = both.groupBy("a").agg(F.min(order("b")).alias("first")).select(
            F.col("a").alias("node"), F.least("first", order("a"))["id"].alias("into"))
        step = materialize(step, folder)
        steps.append(step)
        ends = edges.join(step.select(F.col("node").alias("a"), F.col("into").alias("x")), "a").join(
            step.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
        edges = materialize(ends.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), folder)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        return found.join(step.select(F.col("node").alias("at"), F.col("into").alias("next")), "at", "left").select(
            "node", F.coalesce("next", "at").alias("at"))

    found = reduce(follow, steps[1:], steps[0].select("node", F.col("into").alias("at")))
    smallest = found.groupBy("at").agg(F.min("node").alias("component"))
    return materialize(found.join(smallest, "at").select("node", "component"), folder)
