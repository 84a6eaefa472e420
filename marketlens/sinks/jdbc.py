"""Relational outputs through Spark's batched JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows with no duplicate check (batched inserts, one connection per task)."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})
