"""Data-quality reports over raw listing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.parse import validate_listings
from marketlens.operators.revenue import crawl_day

VALID_REASON = "ok"


def file_reject_summary(lines: DataFrame) -> DataFrame:
    """``(file_name, reason, lines)``: valid (``ok``) and rejected lines per file and reason."""
    checked = validate_listings(lines.select("file_name", "value"))
    return checked.groupBy("file_name", F.coalesce(F.col("reason"), F.lit(VALID_REASON)).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts occurring in two or more rows, with where and when they occur."""
    non_blank = lines.where(~F.col("value").rlike("^[ \\t\\n\\x0B\\f\\r]*\\z"))
    # Only texts whose hash repeats are shuffled.
    line_hash = F.xxhash64("value").alias("_hash")
    repeated = non_blank.groupBy(line_hash).count().where("count > 1").drop("count")
    grouped = non_blank.withColumn("_hash", line_hash).join(repeated, "_hash", "left_semi").groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return grouped.where(F.col("copies") >= 2)


def late_files(lines: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Files first landed more than ``lag_hours`` after their crawl day's midnight (UTC)."""
    per_file = lines.groupBy("file_name").agg(
        F.min("loaded_at").alias("first_loaded"), F.count(F.lit(1)).alias("lines")
    )
    day = crawl_day("file_name")
    midnight_micros = F.unix_date(day) * F.lit(86_400_000_000)
    lag = (F.unix_micros(F.col("first_loaded")) - midnight_micros) / F.lit(3_600_000_000.0)
    out = per_file.select("file_name", day.alias("day"), "first_loaded", lag.alias("lag_hours"), "lines")
    return out.where(F.col("lag_hours") > lag_hours)
