"""The province reports and label loads as one run with a target of the caller's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import revenue, taxonomy
from marketlens.plans._common import listing_lines
from marketlens.session import run_dir
from marketlens.sinks.documents import read_documents
from marketlens.sources.tables import read_table


def run_reports(spark: SparkSession, lines: DataFrame, catalog: DataFrame, persons: DataFrame, target: str) -> None:
    """Write all province reports and append all labels under ``target``.

    ``province_rank`` and ``redistribution`` (a document per province, categories by descending
    revenue) replace those of an earlier run; ``catalog`` and ``person`` grow by the labels of this one.
    """
    revenue.run_province_revenue(lines, f"{target}/province_rank")
    revenue.run_province_details(spark, lines, f"{target}/redistribution", provinces=None)
    taxonomy.run_catalog_labels(catalog.select("value"), f"{target}/catalog")
    taxonomy.run_person_labels(persons.select("value"), f"{target}/person")


def stored_reports(spark: SparkSession, target: str) -> DataFrame:
    """What :func:`run_reports` left under ``target``: one row per store, province and label, with its ``copies``."""
    ranks = read_documents(spark, f"{target}/province_rank", revenue.PROVINCE_RANK_SCHEMA)
    details = read_documents(spark, f"{target}/redistribution", revenue.PROVINCE_DOC_SCHEMA)
    none = F.lit(None).cast("string")
    stores = {
        "province_rank": ranks.select("province", none.alias("label"), "value"),
        "redistribution": details.select("province", F.inline("detail")),
        "catalog": spark.read.parquet(f"{target}/catalog").select(none.alias("province"), F.col("label_name").alias("label"), none.alias("value")),
        "person": spark.read.parquet(f"{target}/person").select(none.alias("province"), "label", none.alias("value")),
    }
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("store"), "*") for name, df in stores.items()])
    return rows.groupBy("store", "province", "label", F.col("value").cast("long").alias("revenue")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def report_rerun_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run everything twice against one target, as after a failed run, and return what is stored then."""
    target = run_dir(spark, "reports")
    inputs = [listing_lines(spark, tables_dir), read_table(spark, tables_dir, "catalog_lines"), read_table(spark, tables_dir, "person_lines")]
    for _ in range(2):
        run_reports(spark, *inputs, target)
    return stored_reports(spark, target)
