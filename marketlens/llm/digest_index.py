"""Exact deduplication against a persistent index of text digests, bucketed and sorted by digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.common import WHITE_SPACE, staged, text_hash
from marketlens.session import run_dir

DIGEST_SCHEMA = "digest string, keep_id long"


def text_digests(docs: DataFrame) -> DataFrame:
    """Per document: id, length, and the SHA-256 digest of its text without white space.

    Null counts as the empty text.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        text_hash(F.col("text")).alias("text_hash"),
        F.length(text).alias("n_chars"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest"),
    )


def create_index(spark: SparkSession, table: str, location: str, buckets: int | None = None) -> None:
    """Create an empty index table whose files lie in ``location``, an empty or new folder that all executors reach.

    The files outlive the session; :func:`open_index` declares them again in a later one.  An index keeps its number of
    buckets, by default the session's number of shuffle partitions: choose it for the size that the index will grow to.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.createDataFrame([], DIGEST_SCHEMA).write.bucketBy(buckets, "digest").sortBy("digest").option(
        "path", location
    ).saveAsTable(table)
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.json(f"{location}/_layout")


def open_index(spark: SparkSession, table: str, location: str) -> None:
    """Declare the index that an earlier session created in ``location`` as ``table``."""
    buckets = spark.read.schema("buckets int").json(f"{location}/_layout").first().buckets
    spark.sql(
        f"CREATE TABLE `{table}` (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def _buckets(spark: SparkSession, table: str) -> int:
    return int(spark.sql(f"DESCRIBE TABLE EXTENDED `{table}`").where("col_name = 'Num Buckets'").first().data_type)


def deduplicate(docs: DataFrame, index_table: str) -> DataFrame:
    """Mark the duplicates in ``docs``, among themselves and against all texts in the index.

    Of equal new texts the longest original stays, then the smallest ``doc_id``; a
    text that the index knows keeps the document recorded there.  The digests the index lacks
    are found by a sort-merge anti-join, which does not shuffle the index, and are appended.
    Repeating a batch changes nothing.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``keep_id``,
    ``group_size`` (equal texts in this batch), ``kept`` and ``text_sha256``.
    Rows equal in id and text get the same verdict.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    digests = staged(text_digests(docs), "text-digests")
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = staged(
        digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.col("best.doc_id").alias("keep_id"), "group_size"),
        "text-groups",
    )
    new = staged(
        groups.join(spark.table(index_table).hint("merge"), "digest", "left_anti").select("digest", "keep_id"), "new-digests"
    )
    buckets = _buckets(spark, index_table)
    new.repartition(buckets, "digest").write.bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(index_table)
    keepers = staged(
        groups.select("digest", "group_size").join(spark.table(index_table).hint("merge"), "digest"), "kept-texts"
    )
    return digests.join(keepers, "digest").select(
        "doc_id", "text_hash", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def new_index(spark: SparkSession) -> str:
    """Create an index for one run in the shared folder and return its table name."""
    location = run_dir(spark, "digest_index")
    table = location.rsplit("/", 1)[-1].replace("-", "_")
    create_index(spark, table, location)
    return table
