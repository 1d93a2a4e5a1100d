"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialized


def _summary(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b`` (non-null longs, in any order,
    repeats and self-links allowed). Returns ``node`` and ``component``, one
    row per node that is not the smallest of its component. Each pass points
    all neighbours of a node at the smallest one, first the larger neighbours,
    then the smaller ones; the number of passes grows with the logarithm of a
    component's size. Passes are written tables, so a lost executor costs no
    more than the current pass, and the minimum per node is combined before
    the shuffle.
    """
    edges = materialized(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high > low").distinct(), "component-links")
    seen = _summary(edges)
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = (both.join(nearest, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "high").where("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(lowest).distinct())
        edges = materialized(small, "component-links")
        now = _summary(edges)
        if now == seen:
            return edges.toDF("node", "component")
        seen = now
