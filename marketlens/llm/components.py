"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.llm.common import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one among them and the node itself.

    ``links`` has ``high`` > ``low``.  The large star moves a node's higher neighbours,
    the small star the node and its lower neighbours.
    """
    down = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    sides = down.union(links.select(F.col("low").alias("node"), F.col("high").alias("other"))) if large else down
    least = F.min("other")
    smallest = staged(sides.groupBy("node").agg(F.least("node", least).alias("least")), "component-minima")
    met = sides.join(smallest, "node")
    moved = met.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")) if large else (
        met.select(F.col("other").alias("high"), F.col("least").alias("low"))
        .union(smallest.select(F.col("node").alias("high"), F.col("least").alias("low")))
    )
    return staged(moved.where("high > low").distinct(), "component-links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all linked nodes but the roots.

    ``links`` has two long columns.  Both steps keep the components and turn them into
    stars around their smallest node; links are grouped and joined in Spark only.
    """
    a, b = (F.col(c) for c in links.columns)
    links = staged(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "component-links")
    mark = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != mark:
        mark = now
        if now[0]:
            links = _star(_star(links, large=True), large=False)
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
