"""Report documents: flat ``{label, value}`` documents and nested province details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETAIL_TYPE = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
]))


def detail_items(revenue: DataFrame, key: str = "province") -> DataFrame:
    """``(key, items)``: each key's ``{label, value}`` items by descending revenue, ties by label.

    The list is built per key from already aggregated rows (one per category),
    so a group holds at most one item per category.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        (-F.col("revenue")).alias("neg"), F.col("label"), F.col("revenue").cast("string").alias("value")
    )))
    return revenue.groupBy(key).agg(
        F.transform(ordered, lambda s: F.struct(s["label"].alias("label"), s["value"].alias("value"))).alias("items")
    )


def province_detail_documents(spark: SparkSession, revenue: DataFrame, provinces: Sequence[str] | None) -> DataFrame:
    """One ``(province, detail)`` document per listed province, empty detail kept; for None, per province found."""
    if provinces is None:
        return detail_items(revenue).withColumnRenamed("items", "detail")
    listed = spark.createDataFrame([(p,) for p in provinces], "province string")
    items = detail_items(revenue.where(F.col("province").isin(list(provinces))))
    return listed.join(items, "province", "left").select(
        "province", F.coalesce(F.col("items"), F.array().cast(DETAIL_TYPE)).alias("detail")
    )


def flatten_details(docs: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``(province, position, label, value)``; empty documents give one NULL row if kept."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    out = docs.select("province", explode("detail").alias("_pos", "_item"))
    return out.select(
        "province",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_item.label").alias("label"),
        F.col("_item.value").alias("value"),
    )


def push_document_details(docs: DataFrame, items: DataFrame, key: str = "province") -> DataFrame:
    """Append each key's items to the detail of every stored document with that key.

    Documents without items keep their detail (NULL becomes empty); items with
    no document create nothing.
    """
    joined = docs.join(items, key, "left")
    empty = F.array().cast(DETAIL_TYPE)
    return joined.select(
        *[c for c in docs.columns if c != "detail"],
        F.concat(F.coalesce(F.col("detail"), empty), F.coalesce(F.col("items"), empty)).alias("detail"),
    )


def push_nested_array(docs: DataFrame, where: Column, array_col: str, index: int, field: str, item: Column) -> DataFrame:
    """Append ``item`` to ``array_col[index].field`` in documents matching ``where``.

    The document-store update ``$push: {"<array_col>.<index>.<field>": item}`` as a column
    expression.  A null list counts as empty.  A null or missing entry at ``index`` is created with
    nothing but the item, after null entries if the array is shorter.  Documents for
    which ``where`` is false or null are unchanged.
    """
    array_type = docs.schema[array_col].dataType
    entry = array_type.elementType
    empty = F.array().cast(entry[field].dataType)
    created = F.struct(*[
        (F.array(item) if f.name == field else F.lit(None)).cast(f.dataType).alias(f.name) for f in entry.fields
    ])
    stored = F.coalesce(F.col(array_col), F.array().cast(array_type))
    missing = F.greatest(F.lit(index + 1) - F.size(stored), F.lit(0))
    entries = F.concat(stored, F.array_repeat(F.lit(None).cast(entry), missing))

    def update(x: Column, i: Column) -> Column:
        pushed = x.withField(field, F.concat(F.coalesce(x[field], empty), F.array(item).cast(entry[field].dataType)))
        return F.when(i != index, x).when(x.isNull(), created).otherwise(pushed)

    return docs.withColumn(array_col, F.when(where, F.transform(entries, update)).otherwise(F.col(array_col)))
