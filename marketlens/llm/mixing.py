"""Mix document sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.common import staged, word_count

#: Bits of the document hash that order the documents of a source.
HASH_BITS = 60


def source_targets(totals: DataFrame, share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Add ``target``, the words each source should give, to one row per source.

    ``totals`` has ``source``, ``source_size`` and ``weight``.  The budget is
    ``share`` of all words and is dealt by weight.  No source gives more than
    ``max_repeats`` times its size: sources that reach this limit stay there and
    what they cannot give is dealt to the others by weight.  Sources reach the
    limit in order of size per weight, so one pass of running sums finds them.
    """
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(max_repeats))
    levels = totals.select(
        "*",
        cap.alias("_cap"),
        (
            (F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
            / F.sum("weight").over(onward)
        ).alias("_level"),
    )
    # The first source that stays below its limit fixes the words per unit of weight for all later ones.
    below = F.col("_level") * F.col("weight") < F.col("_cap")
    level = F.first(F.when(below, F.col("_level")), ignorenulls=True).over(
        by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    target = F.coalesce(F.least("_cap", level * F.col("weight")), F.col("_cap"))
    return levels.withColumn("target", target).drop("_cap", "_level")


def document_hash(key: Column, seed: int = 0) -> Column:
    """The position of a document within its source: a non-negative 60-bit hash of its key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - HASH_BITS)


def budget_thresholds(sizes: DataFrame, targets: DataFrame, bucket_bits: int = 12) -> DataFrame:
    """Find per source how often all its documents are taken and below which hash once more.

    ``sizes`` has ``source``, ``size`` and ``hash`` per document; ``targets`` has
    one row per source.  Adds ``passes`` and ``threshold``.  Sizes are summed by
    source and hash bucket; the bucket in which the running sum passes the budget
    is split into finer buckets, and only its documents are read on, until it
    holds a single hash.  That last document is taken if this brings the sum
    closer to the budget.  A larger budget always takes a superset.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", repeats.cast("long")).select(
        "*",
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("_rest"),
        F.lit(0).cast("long").alias("_prefix"),
        F.lit(None).cast("long").alias("threshold"),
    )
    shift = HASH_BITS
    while True:
        plan = staged(plan, "mix-thresholds")
        open_sources = plan.where("threshold is null")
        if open_sources.isEmpty():
            return plan.drop("_rest", "_prefix")
        above, shift = shift, max(0, shift - bucket_bits)
        inside = (
            sizes.alias("d")
            .join(open_sources.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .where(F.shiftright("d.hash", above) == F.col("p._prefix"))
        )
        buckets = inside.groupBy("d.source", F.shiftright("d.hash", shift).alias("bucket")).agg(
            F.sum("d.size").alias("held"),
            (F.min("d.hash") == F.max("d.hash")).alias("single"),
            F.first("p._rest").alias("rest"),
        )
        running = F.sum("held").over(Window.partitionBy("source").orderBy("bucket"))
        boundary = (
            buckets.withColumn("upto", running)
            .where("upto > rest")
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "upto", "held", "single")).alias("b"))
        )
        left = F.col("p._rest") - (F.col("b.upto") - F.col("b.held"))
        edge = F.shiftleft(F.col("b.bucket") + F.when(left * 2 >= F.col("b.held"), 1).otherwise(0), shift)
        found = (
            F.when(F.col("p.threshold").isNotNull(), F.col("p.threshold"))
            .when(F.col("b").isNull(), F.shiftleft(F.col("p._prefix") + 1, above))
            .when(F.col("b.single") | F.lit(shift == 0), edge)
        )
        kept = [F.col(f"p.{c}") for c in targets.columns] + [F.col("p.passes")]
        plan = plan.alias("p").join(boundary.alias("n"), F.col("p.source").eqNullSafe(F.col("n.source")), "left").select(
            *kept, left.alias("_rest"), F.col("b.bucket").alias("_prefix"), found.alias("threshold")
        )


def copies_taken(hash_value: Column) -> Column:
    """How often the mix takes a document that is joined with the row ``p`` of its source in the plan."""
    return F.col("p.passes") + F.when(hash_value < F.col("p.threshold"), 1).otherwise(0)


def repeating_weights(totals: DataFrame, cycle: int = 3) -> DataFrame:
    """Weigh sources 1, 2, ... ``cycle``, 1, ... in code-point order of their names, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return totals.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def plan_mix(docs: DataFrame, weigh=repeating_weights, share: float = 1.0, max_repeats: int = 3, seed: int = 0):
    """Return ``(sizes, plan)`` for mixing ``docs`` (``doc_id``, ``source``, ``text``).

    ``sizes`` has one row per document with its ``size`` in words and its
    ``hash``; ``plan`` has one row per source with target, passes and threshold.
    ``weigh`` adds a positive ``weight`` to one row per source.  Null is a source of its own;
    a null or blank text has size 0.  Rows that share a ``doc_id`` within a source share
    its hash and so are taken together.  An empty table gives empty results.
    """
    sizes = staged(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_hash(F.col("doc_id"), seed).alias("hash")),
        "mix-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(weigh(totals), share, max_repeats)
    return sizes, budget_thresholds(sizes, targets)


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    sizes, plan = plan_mix(docs, **options)
    joined = sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select(
        "d.doc_id", "d.source", "d.size", "p.source_size", "p.target",
        (F.col("d.size") * copies_taken(F.col("d.hash"))).alias("taken"),
    )


def mix_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns."""
    _, plan = plan_mix(docs, seed=seed, **options)
    marked = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    times = copies_taken(document_hash(F.col("d.doc_id"), seed)).cast("int")
    copy = "_copy" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    return marked.select("d.*", F.explode(F.array_repeat(F.lit(0), times)).alias(copy)).drop(copy)
