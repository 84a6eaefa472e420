"""Category revenue that stays right when goods files are sent again with other content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.parse import line_revenue, parse_goods_strict, with_levels
from marketlens.operators.revenue import crawl_day
from marketlens.sinks import state
from marketlens.streaming.jobs import of_days

CHANGE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("label", T.StringType()), T.StructField("revenue", T.LongType()),
    T.StructField("lines", T.LongType()), T.StructField("day", T.DateType()),
])


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums per key; keys whose differences cancel out are left out."""
    sums = rows.groupBy(*keys).agg(F.try_sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    return sums.where("revenue is null or revenue <> 0 or lines <> 0")


def file_revenue(lines: DataFrame) -> DataFrame:
    """``(file_name, label, revenue, lines)``: what each file adds to each level-1 category; a line landed twice counts once."""
    once = lines.select("file_name", "line_no", "value").dropDuplicates(["file_name", "line_no"])
    goods = line_revenue(with_levels(parse_goods_strict(once, fields=("category_path", "price", "sales"))))
    return goods.groupBy("file_name", F.col("l1").alias("label")).agg(F.try_sum("revenue").alias("revenue"), F.count("*").alias("lines"))


def apply_files(spark: SparkSession, lines: DataFrame, root: str, batch_id: str, files: DataFrame | None = None) -> DataFrame:
    """Count new goods files, and count again those sent before; return the category totals.

    ``lines`` holds whole files, and a file's new content replaces all of its old.  ``root/changes`` keeps
    what each file added, as signed differences between its versions, and ``root/totals`` their sums per category.  A file
    sent again adds its new sums less those kept for it, so neither its old lines nor other files are read.
    Applying a batch id or the same content again changes nothing, and files may come in any order.
    ``files`` names the files sent (``file_name``), which is needed if some have no lines left.
    """
    sent = (lines if files is None else files).select("file_name").distinct()
    changes = f"{root}/changes"
    sums = file_revenue(lines)
    earlier = state.read_appended(spark, changes, CHANGE_SCHEMA)
    if earlier is not None:
        replaced = of_days(earlier, sent).join(sent, "file_name", "left_semi")
        sums = sums.unionByName(replaced.select("file_name", "label", (-F.col("revenue")).alias("revenue"), (-F.col("lines")).alias("lines")))
    differences = _summed(sums, "file_name", "label").withColumn("day", crawl_day("file_name"))
    state.append_batch(spark, changes, batch_id, differences, "day")
    # Read back what was kept: if the run ends here, the next one adds the same differences.
    added = state.read_appended(spark, changes, CHANGE_SCHEMA, batch_id).select("label", "revenue", "lines")
    nothing = spark.createDataFrame([], "label string, revenue long, lines long")
    version = state.apply_batch(spark, f"{root}/totals", batch_id, lambda totals: _summed(totals.unionByName(added), "label"), nothing)
    return state.read_version(spark, f"{root}/totals", version)
