"""Revenue reports and report jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.fields import split_fields, split_levels
from marketlens.functions.regions import LISTED_PROVINCES, province_of
from marketlens.operators import documents as docs_ops
from marketlens.operators import revenue as rev
from marketlens.operators.parse import line_revenue, parse_goods_lenient, parse_goods_strict, with_levels
from marketlens.operators.revenue import with_province
from marketlens.operators.sampling import priority_sample
from marketlens.operators.trees import path_nodes, tree_totals
from marketlens.plans._common import REVENUE_FIELDS, lenient_revenue, listing_lines, strict_revenue
from marketlens.session import run_dir
from marketlens.sinks.documents import read_documents, write_documents
from marketlens.sinks.intermediate import written
from marketlens.sources.documents import find_documents
from marketlens.sources.tables import read_table

#: How many categories the top-category report keeps.
TOP_K = 10

LABEL_RANK_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("label", T.StringType()), T.StructField("value", T.StringType()),
])
PROVINCE_RANK_SCHEMA = T.StructType([T.StructField("province", T.StringType()), T.StructField("value", T.StringType())])
PROVINCE_DOC_SCHEMA = T.StructType([
    T.StructField("province", T.StringType()), T.StructField("detail", docs_ops.DETAIL_TYPE),
])


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every level-1 category (strict three-level rows)."""
    return rev.revenue_by_category(strict_revenue(spark, tables_dir))


def top_category_revenue(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """``(rank, label, value)`` for the k highest-revenue level-1 categories."""
    top = rev.top_categories_by_revenue(rev.revenue_by_category(strict_revenue(spark, tables_dir)), k)
    return top.select("rank", "label", F.col("revenue").cast("string").alias("value"))


def run_top_category_revenue(spark: SparkSession, lines: DataFrame, target: str, k: int = TOP_K) -> str:
    """Rank categories over ``lines`` and replace the label_rank documents at ``target``."""
    goods = line_revenue(with_levels(parse_goods_strict(lines)))
    top = rev.top_categories_by_revenue(rev.revenue_by_category(goods), k)
    write_documents(top.select("rank", "label", F.col("revenue").alias("value")), target)
    return target


def top_category_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ten best categories as label documents and return what was written."""
    target = run_top_category_revenue(spark, listing_lines(spark, tables_dir), run_dir(spark, "label_rank"))
    return read_documents(spark, target, LABEL_RANK_SCHEMA)


def province_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(province, revenue)`` over lenient rows (any path depth)."""
    return rev.revenue_by(lenient_revenue(spark, tables_dir), "province")


def run_province_revenue(lines: DataFrame, target: str) -> None:
    """Replace the province_rank documents at ``target`` with the revenues of ``lines``."""
    goods = line_revenue(with_province(parse_goods_lenient(lines, fields=REVENUE_FIELDS)))
    write_documents(rev.revenue_by(goods, "province").select("province", F.col("revenue").alias("value")), target)


def province_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one province_rank document per province and return them."""
    target = run_dir(spark, "province_rank")
    run_province_revenue(listing_lines(spark, tables_dir), target)
    return read_documents(spark, target, PROVINCE_RANK_SCHEMA)


def revenue_by_province_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per (province, level-1 category) over strict three-level rows."""
    goods = with_province(strict_revenue(spark, tables_dir))
    return rev.revenue_by(goods, "province", "l1").withColumnRenamed("l1", "label")


def province_category_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by revenue within every province, no limit."""
    ranked = rev.rank_within(revenue_by_province_category(spark, tables_dir), "province")
    return ranked.select("province", "rank", "label", "revenue")


def province_detail_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(province, detail)`` document per listed province."""
    return docs_ops.province_detail_documents(
        spark, revenue_by_province_category(spark, tables_dir), LISTED_PROVINCES
    )


def run_province_details(spark: SparkSession, lines: DataFrame, target: str, provinces=LISTED_PROVINCES) -> None:
    """Replace the province documents at ``target``; ``provinces=None`` writes one for every province found."""
    goods = with_province(line_revenue(with_levels(parse_goods_strict(lines, fields=REVENUE_FIELDS))))
    revenue = rev.revenue_by(goods, "province", "l1").withColumnRenamed("l1", "label")
    write_documents(docs_ops.province_detail_documents(spark, revenue, provinces), target, value_as_text=None)


def province_category_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the redistribution documents; return their items, one row per position."""
    target = run_dir(spark, "redistribution")
    run_province_details(spark, listing_lines(spark, tables_dir), target)
    written = read_documents(spark, target, PROVINCE_DOC_SCHEMA)
    return docs_ops.flatten_details(written)


def province_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's revenue and share of the total."""
    return rev.revenue_share(province_revenue(spark, tables_dir))


def revenue_by_level2_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per (l1, l2)."""
    return rev.revenue_by(strict_revenue(spark, tables_dir), "l1", "l2")


def revenue_by_level3_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units sold and lines per full three-level path."""
    return strict_revenue(spark, tables_dir).groupBy("l1", "l2", "l3").agg(
        F.try_sum("revenue").alias("revenue"), F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")
    )


def category_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at every category level plus the grand total."""
    return rev.revenue_rollup(strict_revenue(spark, tables_dir))


def daily_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per crawl day and level-1 category."""
    goods = strict_revenue(spark, tables_dir).withColumn("day", rev.crawl_day("file_name"))
    return goods.groupBy("day", F.col("l1").alias("label")).agg(
        F.try_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


#: Sampling rate and seed of the sampled province revenue estimate.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20_260_901


def sampled_province_revenue(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Revenue per province estimated from a Bernoulli sample of lines (sum / fraction).

    Each line is kept independently, before parsing, so the sample costs one
    pass over the raw lines and nothing is shuffled but the sampled rows.
    """
    sampled = listing_lines(spark, tables_dir).select("value").sample(False, fraction, seed)
    goods = line_revenue(with_province(parse_goods_lenient(sampled)))
    return goods.groupBy("province").agg((F.try_sum("revenue") / F.lit(fraction)).alias("revenue_estimate"))


def province_detail_find(spark: SparkSession, tables_dir: str, province: str = "吉林省") -> DataFrame:
    """Detail items of every stored document of one province."""
    docs = read_table(spark, tables_dir, "province_docs")
    found = find_documents(docs, F.col("province") == province, ["province", "detail"])
    return docs_ops.flatten_details(found, keep_empty=False)


def province_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the province revenue report counts and the report by category leaves out, per province.

    ``extra_fields`` is revenue of lines with more than six fields, ``category_depth`` of
    lines whose path has not three levels, and ``reported`` the rest.
    """
    lines = listing_lines(spark, tables_dir).select("value", F.size(split_fields(F.col("value"), ",")).alias("fields"))
    goods = line_revenue(with_province(parse_goods_lenient(lines, fields=REVENUE_FIELDS)))
    part = F.when(F.col("fields") > 6, "extra_fields").when(
        F.size(split_levels(F.col("category_path"))) != 3, "category_depth").otherwise("reported")
    parts = ("extra_fields", "category_depth", "reported")
    of_part = [F.coalesce(F.sum(F.when(F.col("part") == p, F.col("revenue"))), F.lit(0)).alias(p) for p in parts]
    return goods.withColumn("part", part).groupBy("province").agg(F.try_sum("revenue").alias("total_revenue"), *of_part)


def run_document_push(spark: SparkSession, lines: DataFrame, stored: DataFrame, target: str) -> None:
    """Write the ``stored`` province documents, with the ranked category revenues of ``lines`` appended, to ``target``."""
    goods = with_province(line_revenue(with_levels(parse_goods_strict(lines, fields=REVENUE_FIELDS))))
    items = docs_ops.detail_items(rev.revenue_by(goods, "province", "l1").withColumnRenamed("l1", "label"))
    write_documents(docs_ops.push_document_details(stored, items), target, value_as_text=None)


def province_docs_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append this run's ranked category revenues to every stored document of the province."""
    target = run_dir(spark, "province_docs")
    run_document_push(spark, listing_lines(spark, tables_dir), read_table(spark, tables_dir, "province_docs"), target)
    return read_documents(spark, target, PROVINCE_DOC_SCHEMA)


def run_output_push(stored: DataFrame, where: Column, item: Column, target: str) -> None:
    """Write the ``stored`` result documents to ``target``, with ``item`` appended to the first result of matching ones."""
    pushed = docs_ops.push_nested_array(stored, where, "result", 0, "list", item)
    write_documents(pushed, target, value_as_text=None)


def province_docs_nested_push(spark: SparkSession, tables_dir: str, username: str = "oskar") -> DataFrame:
    """Record a new ranking table in the first result of every document of one owner."""
    stored = read_table(spark, tables_dir, "province_result_docs")
    target = run_dir(spark, "province_result_docs")
    item = F.struct(F.lit("ranking").alias("name"), F.lit("table").alias("type"))
    run_output_push(stored, F.col("username") == username, item, target)
    return read_documents(spark, target, stored.schema)


def push_nested_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record each province's best category of this run in the first result of the province's documents.

    The item is named after the highest-revenue level-1 category and has the type ``category``.
    Documents name provinces in full, the report by its own rule, so ``北京市`` is found as ``北京市省``.
    """
    stored = read_table(spark, tables_dir, "province_result_docs")
    best = province_category_rank(spark, tables_dir).where(F.col("rank") == 1).select(
        F.col("province").alias("_reported"), F.col("label").alias("_best")
    )
    matched = stored.join(best, province_of(F.col("province")) == F.col("_reported"), "left")
    item = F.struct(F.col("_best").alias("name"), F.lit("category").alias("type"))
    pushed = docs_ops.push_nested_array(matched, F.col("_best").isNotNull(), "result", 0, "list", item)
    target = run_dir(spark, "nested_docs")
    write_documents(pushed.drop("_reported", "_best"), target, value_as_text=None)
    return read_documents(spark, target, stored.schema)


def category_tree_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every category of any depth, alone and with all categories below it."""
    goods = line_revenue(parse_goods_strict(listing_lines(spark, tables_dir), fields=("category_path", "price", "sales")))
    paths = goods.groupBy("category_path").agg(F.try_sum("revenue").alias("own_revenue"))
    nodes = written(path_nodes(paths, value="own_revenue"), "category_nodes")
    totals = tree_totals(nodes, value="own_revenue", total="total_revenue")
    return nodes.join(totals, "node").select("node", "parent", "depth", "own_revenue", "total_revenue")


def weighted_sample_revenue(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Revenue per province estimated from a sample that favours lines with high revenue."""
    drawn = priority_sample(lenient_revenue(spark, tables_dir).select("province", "revenue"), "revenue", percent)
    return drawn.groupBy("province").agg(F.sum("estimate").alias("revenue_estimate"), F.count("*").alias("lines"))
