"""Stored documents kept as JSON Lines (or any Spark document connector)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def read_documents(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json", options: dict | None = None
) -> DataFrame:
    """Read documents with a fixed schema (no inference)."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)


def find_documents(
    docs: DataFrame, where: Column | None = None, fields: list[str | Column] | None = None
) -> DataFrame:
    """Filter documents and project fields, like a document store's find()."""
    out = docs.where(where) if where is not None else docs
    return out.select(*fields) if fields else out
