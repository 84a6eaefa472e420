"""Relational tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, where: str | None = None, properties: dict | None = None,
    column: str | None = None, bounds: tuple[int, int] | None = None, partitions: int = 8,
) -> DataFrame:
    """A stored table; ``where`` is pushed down to the database.

    With a numeric ``column`` and the ``bounds`` of its values, ``partitions``
    tasks read a range each; otherwise one task reads the whole table.
    """
    ranges = {"column": column, "lowerBound": bounds[0], "upperBound": bounds[1], "numPartitions": partitions} if column else {}
    df = spark.read.jdbc(url, table, properties=properties or {}, **ranges)
    return df.where(where) if where else df
