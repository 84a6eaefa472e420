"""Totals over trees of any depth, given as parent links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.fields import split_levels
from marketlens.sinks.intermediate import written


def path_nodes(paths: DataFrame, path: str = "category_path", value: str = "value", sep: str = "--") -> DataFrame:
    """``(node, parent, depth, value)``: every leading run of the parts of each path, with the path's value at its end.

    ``paths`` has one value per path text.  Paths that differ only in separators at their end are one
    node; a path without parts gives nothing.
    """
    parts = paths.select(split_levels(F.col(path), sep).alias("parts"), value).where(F.size("parts") > 0)
    run = lambda n: F.when(n > 0, F.array_join(F.slice("parts", 1, n), sep))
    depth = F.col("depth")
    nodes = parts.select("parts", value, F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("depth")).select(
        run(depth).alias("node"), run(depth - 1).alias("parent"), "depth",
        F.when(depth == F.size("parts"), F.col(value)).otherwise(0).alias(value),
    )
    return nodes.groupBy("node", "parent", "depth").agg(F.try_sum(value).alias(value))


def tree_totals(nodes: DataFrame, value: str = "value", total: str = "total") -> DataFrame:
    """``(node, total)``: the value of each node plus those of all nodes below it.

    ``nodes`` has ``node``, ``parent`` (null at the top) and ``value``.  A parent without a row of its own
    counts as a top node of value 0.  Raises ValueError if a node has two parents or the links form a cycle.

    Each round doubles how far values have moved up: a node that has the sum of all nodes less than d
    links below it gets the same sums from the nodes d links below.  So a tree of depth n takes about
    log2(n) rounds, and each passes one row per node.
    """
    repeated = nodes.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1 and node is not null").first()
    if repeated is not None:
        raise ValueError(f"node {repeated.node!r} has more than one parent link")
    links = nodes.select("node", F.col("parent").alias("up"), F.col(value).alias("sum"))
    missing = links.where("up is not null").select(F.col("up").alias("node")).distinct().join(links, "node", "left_anti")
    state = written(links.unionByName(missing.select("node", F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("sum"))), "tree")
    size, reach = state.count(), 1
    while not state.where("up is not null").isEmpty():
        if reach > size:
            raise ValueError("the parent links form a cycle")
        moved = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.try_sum("sum").alias("moved"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        joined = state.join(above, "up", "left").join(moved, "node", "left")
        summed: Column = F.when(F.col("moved").isNull(), F.col("sum")).otherwise(F.try_add("sum", "moved"))
        state, reach = written(joined.select("node", F.col("next").alias("up"), summed.alias("sum")), "tree"), 2 * reach
    return state.select("node", F.col("sum").alias(total))
