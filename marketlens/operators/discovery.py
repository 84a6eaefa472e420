"""Words that texts use and the lexicon lacks, found by how their characters stick together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sinks.intermediate import written

#: A run of Chinese characters.
HAN_RUN = "[\\x{4E00}-\\x{9FFF}]+"


def sequence_counts(titles: DataFrame, longest: int) -> DataFrame:
    """``(text, number)``: occurrences of all sequences of 1 to ``longest`` characters in runs of Chinese characters."""
    runs = titles.select(F.explode(F.regexp_extract_all("title", F.lit(HAN_RUN), F.lit(0))).alias("run")).groupBy("run").count()
    start = runs.select("run", "count", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("at"))
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("run") - F.col("at") + 1))).alias("size")
    texts = start.select("run", "count", "at", size).select(F.substring("run", F.col("at"), F.col("size")).alias("text"), "count")
    return texts.groupBy("text").agg(F.sum("count").alias("number"))


def new_words(titles: DataFrame, lexicon: DataFrame, longest: int = 4, min_number: int = 5, min_cohesion: float = 50.0,
              min_freedom: float = 1.0) -> DataFrame:
    """``(word, number, cohesion, freedom)``: sequences of 2 to ``longest`` characters that behave like words.

    ``cohesion``: how much more often the characters meet than chance would have it, at the weakest cut
    of the word in two.  ``freedom``: the entropy of the characters next to the word, on the side where they vary
    less; each start or end of a run counts as a character of its own.  Both follow from the counts of sequences: those
    one character longer than a word are the word with a neighbour.
    """
    counts = written(sequence_counts(titles, longest + 1), "sequence_counts")
    total = counts.where(F.length("text") == 1).agg(F.sum("number").cast("double")).scalar()
    common = counts.where(F.col("number") >= min_number)
    words = common.where(F.length("text").between(2, longest)).join(lexicon.select(F.col("word").alias("text")), "text", "left_anti")
    size = F.length("text")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    cuts = words.select("text", "number", cut).select(
        "text", "number", F.substring("text", F.lit(1), F.col("cut")).alias("a"), F.substring("text", F.col("cut") + 1, size).alias("b")
    )
    # A part occurs at least as often as the whole, so the common sequences hold every part.
    part = lambda name: common.select(F.col("text").alias(name), F.col("number").cast("double").alias(f"n_{name}"))
    strength = F.col("number") * total / (F.col("n_a") * F.col("n_b"))
    firm = cuts.join(part("a"), "a").join(part("b"), "b").groupBy("text", "number").agg(F.min(strength).alias("cohesion"))
    firm = written(firm.where(F.col("cohesion") >= min_cohesion), "firm_words")

    # With n occurrences of which m(c) have neighbour c, the entropy is ln n - sum(m(c) ln m(c)) / n; lone neighbours add 0.
    longer = counts.where((size > 2) & (F.col("number") > 1))
    spread = F.sum(F.col("number") * F.log("number"))
    before = longer.groupBy(F.substring("text", F.lit(2), size).alias("text")).agg(spread.alias("before"))
    after = longer.groupBy(F.substring("text", F.lit(1), size - 1).alias("text")).agg(spread.alias("after"))
    fixed = F.greatest(F.coalesce("before", F.lit(0.0)), F.coalesce("after", F.lit(0.0)))
    free = firm.join(before, "text", "left").join(after, "text", "left").withColumn("freedom", F.log("number") - fixed / F.col("number"))
    return free.where(F.col("freedom") >= min_freedom).select(F.col("text").alias("word"), "number", "cohesion", "freedom")
