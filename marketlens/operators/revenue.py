"""Revenue aggregates, rankings and reports.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key (one level-1 category holds about a tenth of all lines) costs one
partial row per task, not a skewed shuffle.  Rankings run on the aggregated
rows, whose number is bounded by the category and province vocabularies, not
by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.regions import province_of


def with_province(goods: DataFrame, address_col: str = "address") -> DataFrame:
    """Add the reporting ``province`` of each row's address."""
    return goods.withColumn("province", province_of(F.col(address_col)))


def revenue_by(goods: DataFrame, *keys: str) -> DataFrame:
    """Exact BIGINT sum of ``revenue`` per key."""
    return goods.groupBy(*keys).agg(F.try_sum("revenue").alias("revenue"))


def revenue_by_category(goods: DataFrame) -> DataFrame:
    """``(label, revenue)`` per level-1 category of three-level rows with a revenue."""
    return revenue_by(goods, "l1").withColumnRenamed("l1", "label")


def top_by(df: DataFrame, k: int, order_cols: list, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, numbered from 1.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top k and only those reach the final merge, so there is no global
    sort.  The numbering then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_categories_by_revenue(revenue: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, label, revenue)`` for the ``k`` highest revenues; ties by label."""
    ranked = top_by(revenue, k, [F.col("revenue").desc(), F.col("label").asc()])
    return ranked.select("rank", "label", "revenue")


def rank_within(df: DataFrame, group: str, rank_name: str = "rank") -> DataFrame:
    """Number rows by descending revenue within ``group``; ties by ascending label."""
    w = Window.partitionBy(group).orderBy(F.col("revenue").desc(), F.col("label").asc())
    return df.withColumn(rank_name, F.row_number().over(w).cast("int"))


def revenue_share(revenue: DataFrame) -> DataFrame:
    """Add ``share`` = revenue / total revenue (NULL when the total is 0).

    The total is a scalar subquery: Spark computes it as a separate one-row
    aggregate and inlines the value, with no all-rows window or cross join.
    """
    total = revenue.agg(F.try_sum("revenue")).scalar()
    return revenue.withColumn(
        "share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    )


def revenue_rollup(goods: DataFrame) -> DataFrame:
    """Revenue per (l1, l2, l3), per (l1, l2), per l1 and in total.

    ``rollup`` runs as one Expand + partial aggregate, so every level shares
    one scan and one shuffle; ``grouping_id`` tells the levels apart.
    """
    out = goods.rollup("l1", "l2", "l3").agg(
        F.try_sum("revenue").alias("revenue"), F.grouping_id().alias("_gid")
    )
    depth = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return out.select(depth.cast("int").alias("depth"), "l1", "l2", "l3", "revenue")


def crawl_day(file_name_col: str = "file_name"):
    """Crawl date taken from the ``dt=YYYY-MM-DD`` part of a goods file name; NULL without one."""
    return F.try_to_date(F.regexp_extract(F.col(file_name_col), "dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
