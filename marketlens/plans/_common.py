"""Shared inputs of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.parse import GOODS_FIELDS, line_revenue, parse_goods_lenient, parse_goods_strict, with_levels
from marketlens.operators.revenue import with_province
from marketlens.sources.tables import read_listings


def listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw goods lines."""
    return read_listings(spark, tables_dir)


def strict_goods(spark: SparkSession, tables_dir: str, fields=GOODS_FIELDS) -> DataFrame:
    return parse_goods_strict(listing_lines(spark, tables_dir), fields=fields)


def lenient_goods(spark: SparkSession, tables_dir: str, fields=GOODS_FIELDS) -> DataFrame:
    return parse_goods_lenient(listing_lines(spark, tables_dir), fields=fields)


def strict_levels(spark: SparkSession, tables_dir: str, fields=GOODS_FIELDS) -> DataFrame:
    """Strict goods rows with a three-level path."""
    return with_levels(strict_goods(spark, tables_dir, fields))


def strict_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict three-level rows that have a revenue."""
    return line_revenue(strict_levels(spark, tables_dir, REVENUE_FIELDS))


def lenient_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows (any depth) with province and revenue."""
    return line_revenue(with_province(lenient_goods(spark, tables_dir, REVENUE_FIELDS)))


#: Goods fields the revenue reports read.
REVENUE_FIELDS = ("category_path", "address", "price", "sales")
#: Goods fields the title analyses read.
TITLE_FIELDS = ("title",)
TITLE_AND_PATH_FIELDS = ("category_path", "title")
