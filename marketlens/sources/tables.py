"""Stored input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` datasets.

    Parquet scans get column pruning and filter pushdown from Catalyst, so
    callers select only what they use.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw goods lines with their fixed schema."""
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path(tables_dir, "listing_lines"))
