"""Consecutive numbers in a global order, without passing all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, name: str, key: str, *before: str) -> DataFrame:
    """Add ``name``: 1, 2, ... in the order of the columns ``before``, then of the text column ``key``.

    Rows are numbered within groups that share ``before`` and the first two
    characters of ``key``, and each group starts after the rows of the groups
    before it.  Only the group sizes are ordered as a whole.
    """
    groups = [*before, "_start"]
    marked = rows.withColumn("_start", F.coalesce(F.substring(key, 1, 2), F.lit("")))
    earlier = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    sizes = marked.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(*groups, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups).orderBy(F.col(key).asc())
    return marked.join(offsets, groups).select(*rows.columns, (F.col("_offset") + F.row_number().over(within)).alias(name))
