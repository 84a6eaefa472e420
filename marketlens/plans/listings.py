"""Parsing, validation and audits of raw goods lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.fields import field_from_right, split_fields
from marketlens.functions.regions import province_of
from marketlens.operators import audit
from marketlens.operators.history import unbroken_periods
from marketlens.operators.parse import GOODS_FIELDS, parse_goods_strict, rejected_goods, validate_listings
from marketlens.operators.revenue import crawl_day
from marketlens.plans._common import lenient_goods, listing_lines, strict_goods, strict_levels
from marketlens.session import run_dir
from marketlens.sinks import state

_GOODS = ["file_name", "line_no", *GOODS_FIELDS]


def goods_strict_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed goods rows of lines with exactly six fields."""
    return strict_goods(spark, tables_dir).select(*_GOODS)


def goods_lenient_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed goods rows of lines with six or more fields, read from the right."""
    return lenient_goods(spark, tables_dir).select(*_GOODS)


def three_level_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict rows with a three-level path, levels split out."""
    return strict_levels(spark, tables_dir).select(
        "file_name", "line_no", "l1", "l2", "l3", "title", "address", "price", "sales"
    )


def rejected_goods_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the lenient province jobs cannot use, with the first reason."""
    lines = listing_lines(spark, tables_dir).select("file_name", "line_no", "value")
    return rejected_goods(lines, "lenient")


def rejected_goods_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the strict jobs cannot use (not six fields, not three levels, bad price or sales)."""
    lines = listing_lines(spark, tables_dir).select("file_name", "line_no", "value")
    return rejected_goods(lines, "strict")


def validated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = listing_lines(spark, tables_dir).select("file_name", "line_no", "value")
    return validate_listings(lines).select(*_GOODS, "reason")


def run_listing_validation(lines: DataFrame, target: str) -> str:
    """Validate raw lines once and make them the current version of the table at ``target``.

    ``status`` ``valid`` marks the typed goods rows and ``rejected`` the
    quarantine (typed fields where the line had six, the raw line and the
    reason).  A single pass writes both, so they always partition the same
    input; readers see the latest run.
    """
    checked = validate_listings(lines.select("file_name", "line_no", "value"))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    state.commit_state(lines.sparkSession, target, uuid.uuid4().hex, checked.withColumn("status", status))
    return target


def listing_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every line, write the goods and quarantine tables, return every line with its reason."""
    target = run_listing_validation(listing_lines(spark, tables_dir), run_dir(spark, "listing_validation"))
    return state.read_state(spark, target).select(*_GOODS, "reason")


def file_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and rejected line counts per goods file and reason."""
    return audit.file_reject_summary(listing_lines(spark, tables_dir))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that occur more than once, with copies, files and load times."""
    return audit.repeated_lines(listing_lines(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods files that landed more than a day after their crawl date."""
    return audit.late_files(listing_lines(spark, tables_dir))


def address_province_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct address of lenient lines with the province it reports under."""
    f = split_fields(F.col("value"), ",")
    addresses = (
        listing_lines(spark, tables_dir)
        .select(f.alias("_f"))
        .where(F.size("_f") >= 6)
        .select(field_from_right(F.col("_f"), 4).alias("address"))
        .distinct()
    )
    return addresses.select("address", province_of(F.col("address")).alias("province"))


def fail_fast_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of each goods file at which a load that must not skip unreadable numbers would stop."""
    lines = listing_lines(spark, tables_dir)
    checked = validate_listings(lines.select("file_name", "line_no", "value"))
    fields = split_fields(F.col("value"), ",")
    failing = checked.where((F.size(fields) == 6) & (F.col("price").isNull() | F.col("sales").isNull()))
    of_price = F.col("price").isNull()
    stop = F.struct(
        "line_no", F.when(of_price, "price").otherwise("sales").alias("field"),
        F.when(of_price, F.get(fields, 3)).otherwise(F.get(fields, 5)).alias("value"),
    )
    return failing.groupBy("file_name").agg(F.min(stop).alias("stop")).select("file_name", "stop.*")


def run_listing_snapshot(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Make one row per listing, with its newest price and sales, the current snapshot at ``target``; return it."""
    key = ["category_path", "title", "address"]
    goods = parse_goods_strict(lines).where("price is not null and sales is not null").withColumn("day", crawl_day("file_name"))
    newest = F.max(F.struct("day", "loaded_at", "file_name", "line_no", "price", "sales"))
    snapshot = goods.groupBy(*key).agg(
        newest.alias("newest"), F.min("day").alias("first_day"), F.size(F.collect_set("day")).cast("long").alias("days"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
    )
    columns = [*key, "newest.price", "newest.sales", "first_day", F.col("newest.day").alias("last_day"), "days", "lowest_price", "highest_price"]
    state.commit_state(spark, target, uuid.uuid4().hex, snapshot.select(*columns))
    return state.read_state(spark, target)


def listing_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot of all listings crawled so far."""
    return run_listing_snapshot(spark, listing_lines(spark, tables_dir), run_dir(spark, "listing_snapshot"))


def listing_sale_periods(spark: SparkSession, tables_dir: str, most_days_apart: int = 7) -> DataFrame:
    """The unbroken periods in which each listing was seen."""
    key = ("category_path", "title", "address")
    seen = strict_goods(spark, tables_dir, key).withColumn("day", crawl_day("file_name"))
    return unbroken_periods(seen, *key, most_days_apart=most_days_apart)
