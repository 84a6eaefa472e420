"""Deal documents to shards of nearly equal size in bytes, equal texts together.

Texts are put in the order of their hashes and cut where the running sum of bytes reaches each
shard's share.  The sums are taken over ranges of hashes first, so that only the ranges that hold
a cut are looked at text by text.
"""

from __future__ import annotations

from heapq import heapify, heapreplace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.common import staged, text_hash


def byte_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and of the separator after it; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


class ShardPlan(NamedTuple):
    """Where texts go: large ones by hash, the others by the cuts between hashes."""

    large: DataFrame  # text_hash, shards: one or more shards that share the copies of a text
    cuts: list[int | None]  # the first hash of shard 1, 2, ...; None if no text lies there


def _deal(sizes: list[int], shards: int) -> tuple[list[int], list[float]]:
    """Give each size, largest first, to the emptiest shard; return these and what each shard holds."""
    held = [(0, shard) for shard in range(shards)]
    heapify(held)
    chosen = []
    for size in sizes:
        load, shard = held[0]
        heapreplace(held, (load + size, shard))
        chosen.append(shard)
    return chosen, [load for load, _ in sorted(held, key=lambda h: h[1])]


def plan_shards(sizes: DataFrame, shards: int = 16, finest: int = 256, range_texts: int = 100_000) -> ShardPlan:
    """Plan shards for documents with ``doc_id``, ``text_hash`` and ``size``.

    Texts of more than 1/``finest`` of a shard, copies counted, are dealt first; there are at most
    ``shards * finest`` of them.  One that outgrows a shard is dealt in parts, by the hash of ``doc_id``.
    The other texts fill the shards up in the order of their hashes.
    """
    spark = sizes.sparkSession
    texts = staged(sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes")), "text-bytes")
    number, total = texts.agg(F.count("*"), F.sum("bytes")).first()
    target = (total or 0) / shards
    large = texts.where(F.col("bytes") > target / finest)
    parts = F.when(F.col("bytes") > target, F.ceil(8 * F.col("bytes") / F.lit(target or 1.0))).otherwise(1).cast("int")
    pieces = (
        sizes.join(F.broadcast(large.select("text_hash", parts.alias("parts"))), "text_hash")
        .groupBy("text_hash", copy_part(F.col("doc_id"), F.col("parts")).alias("part"), "parts").agg(F.sum("size").alias("bytes"))
        .orderBy(F.col("bytes").desc(), "text_hash", "part").collect()
    )
    chosen, held = _deal([p.bytes for p in pieces], shards)
    homes: dict[int, list[int]] = {}
    for piece, shard in zip(pieces, chosen):
        homes.setdefault(piece.text_hash, [shard] * piece.parts)[piece.part] = shard
    room = [max(0.0, target - load) for load in held]
    rest = (total or 0) - sum(held)
    upto = [rest * sum(room[: i + 1]) / (sum(room) or 1) for i in range(shards - 1)]

    shift = 64 - max(1, (number // range_texts).bit_length())
    small = texts.where(F.col("bytes") <= target / finest).withColumn("range", F.shiftright("text_hash", shift))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = small.groupBy("range").agg(F.sum("bytes").alias("held")).withColumn("start", F.coalesce(F.sum("held").over(before), F.lit(0)))
    cut = F.explode(F.array([F.struct(F.lit(i).alias("shard"), F.lit(float(at)).alias("at")) for i, at in enumerate(upto, 1)] or [
        F.struct(F.lit(None).cast("int").alias("shard"), F.lit(None).cast("double").alias("at"))]))
    met = ranges.withColumn("cut", cut).where("cut.at >= start and cut.at < start + held").select("range", "start", "cut")
    running = F.sum("bytes").over(Window.partitionBy("range", "cut").orderBy("text_hash"))
    passed = small.join(F.broadcast(met), "range").withColumn("upto", F.col("start") + running).where("upto > cut.at")
    found = {r.shard: r.first for r in passed.groupBy("cut.shard").agg(F.min("text_hash").alias("first")).collect()}
    return ShardPlan(spark.createDataFrame(list(homes.items()), "text_hash long, shards array<int>"), [found.get(i) for i in range(1, shards)])


def copy_part(doc_id: Column, parts: Column) -> Column:
    """Which of so many parts of a text's copies a document belongs to."""
    return F.pmod(F.xxhash64(doc_id), parts).cast("int")


def with_shard(docs: DataFrame, plan: ShardPlan, hashed: Column) -> DataFrame:
    """Add ``shard`` to documents, whose text hash is ``hashed``, without shuffling them."""
    large = plan.large.select(F.struct("text_hash", "shards").alias("_large"))
    by_cut = sum((F.when(hashed >= cut, 1).otherwise(0) for cut in plan.cuts if cut is not None), F.lit(0))
    homes = F.col("_large.shards")
    shard = F.coalesce(F.get(homes, copy_part(F.col("doc_id"), F.size(homes))), by_cut).cast("int")
    return docs.join(F.broadcast(large), hashed == F.col("_large.text_hash"), "left").withColumn("shard", shard).drop("_large")


def shard_slots(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per document: ``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Equal texts share a shard unless
    they outgrow one.  A null text counts as empty; null and repeated ids are documents like any other.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id", byte_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            text_hash(text).alias("text_hash"), F.spark_partition_id().alias("chunk"),
        ),
        "document-bytes",
    )
    dealt = with_shard(rows, plan_shards(rows, shards), F.col("text_hash"))
    # Places are counted within the part of the table that a task read, after those of the parts before it.
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "chunk").count()
    starts = counts.select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_hash"))
    return dealt.join(starts, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + within - 1).alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, shards: int = 16) -> None:
    """Write the documents with all their columns to ``folder``/shard=0, shard=1, ..."""
    hashed = text_hash(F.coalesce("text", F.lit("")))
    sizes = staged(docs.select("doc_id", hashed.alias("text_hash"), byte_size(F.col("text")).alias("size")), "document-bytes")
    with_shard(docs, plan_shards(sizes, shards), hashed).write.partitionBy("shard").parquet(folder)
