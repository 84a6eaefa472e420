"""Catalog records and ``id name`` person lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.fields import field, split_fields


def extract_catalog_labels(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(.., label_name)``: second field of lines with exactly three comma fields, as written."""
    keep = [c for c in lines.columns if c != value_col]
    f = split_fields(F.col(value_col), ",")
    return lines.withColumn("_f", f).where(F.size("_f") == 3).select(*keep, field(F.col("_f"), 1).alias("label_name"))


def java_trim(col):
    """Strip leading and trailing characters at or below U+0020 (Java's ``trim``)."""
    return F.regexp_replace(col, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def extract_trimmed_labels(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(.., label)``: second single-space field, trimmed, of lines with 2+ fields."""
    keep = [c for c in lines.columns if c != value_col]
    f = split_fields(F.col(value_col), " ")
    return lines.withColumn("_f", f).where(F.size("_f") >= 2).select(*keep, java_trim(field(F.col("_f"), 1)).alias("label"))


def label_counts(labels: DataFrame) -> DataFrame:
    """``(label_name, lines)``: occurrences of each label name."""
    return labels.groupBy("label_name").agg(F.count(F.lit(1)).alias("lines"))
