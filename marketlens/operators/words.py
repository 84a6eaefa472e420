"""Title segmentation, noun counts and word reports.

Titles are segmented where the lines are read, and words are counted there, so
that only counts per word are shuffled and not the titles.  A token's tag
depends on the word alone; it is looked up after counting.

The lexicon is a dictionary, which does not grow with the listings.  Its words
are compiled into one regular expression for the tokenizer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.segment import fallback_tag, is_noun, lexicon_pattern, token_array
from marketlens.operators.numbering import numbered

#: Buckets a frequent word's TF-IDF rows are spread over.
TFIDF_SALT = 32


def compile_lexicon(lexicon: DataFrame) -> str:
    """Tokenizer pattern for a ``(word, pos)`` lexicon."""
    return lexicon_pattern(r["word"] for r in lexicon.select("word").where(F.length("word") > 0).collect())


def tagged(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``pos``, the lexicon's tag of each ``word`` or the tag of its kind of characters."""
    tags = lexicon.select("word", F.col("pos").alias("_lex_pos"))
    found = words.join(tags, "word", "left")
    return found.withColumn("pos", F.coalesce(F.col("_lex_pos"), fallback_tag(F.col("word")))).drop("_lex_pos")


def segment_titles(titles: DataFrame, lexicon: DataFrame, title_col: str = "title", pattern: str | None = None) -> DataFrame:
    """One row per token: the input columns plus ``position`` (from 0), ``word``, ``pos``.

    Empty titles give no rows.
    """
    pattern = pattern or compile_lexicon(lexicon)
    tokens = titles.select("*", F.posexplode(token_array(F.col(title_col), pattern)).alias("position", "word"))
    return tagged(tokens.withColumn("position", F.col("position").cast("int")), lexicon)


def distinct_titles(goods: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, title, lines)``: each distinct title (per key) with its line count."""
    return goods.groupBy(*keys, "title").agg(F.count(F.lit(1)).alias("lines"))


def noun_occurrences(goods: DataFrame, lexicon: DataFrame, *keys: str, pattern: str | None = None) -> DataFrame:
    """``(*keys, word, number)``: noun occurrences over all titles, repeats counted."""
    tokens = goods.select(*keys, F.explode(token_array(F.col("title"), pattern or compile_lexicon(lexicon))).alias("word"))
    counts = tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("number"))
    return tagged(counts, lexicon).where(is_noun(F.col("pos"))).select(*keys, "word", "number")


def stored_word_counts(store: DataFrame, pick: str = "first") -> DataFrame:
    """``(word, stored)``: one stored count per word, from its smallest-id row
    (``pick='first'``) or its highest-id row (``pick='last'``); NULL stays NULL."""
    chooser = F.min_by if pick == "first" else F.max_by
    return store.groupBy("word").agg(chooser("number", "id").alias("stored"))


def word_frequency_report(counts: DataFrame) -> DataFrame:
    """``(position, word, number)`` from rarest to most frequent, ties by word."""
    return numbered(counts, "position", "word", "number").select(F.col("position").cast("bigint"), "word", "number")


def top_words_per(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most frequent words in each group, ``rank`` from 1, ties by word."""
    w = Window.partitionBy(group).orderBy(F.col("number").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def tfidf_keywords(goods: DataFrame, lexicon: DataFrame, k: int = 15, pattern: str | None = None) -> DataFrame:
    """``(title, rank, word, score)``: each distinct non-empty title's top-k nouns by TF-IDF.

    tf = occurrences in the title, df = distinct titles containing the noun,
    D = distinct non-empty titles, score = tf * ln(D / df).
    """
    titles = goods.where(F.length("title") > 0).select("title").distinct()
    n_docs = titles.agg(F.count(F.lit(1))).scalar()
    nouns = segment_titles(titles, lexicon, pattern=pattern).where(is_noun(F.col("pos")))
    tf = nouns.groupBy("title", "word").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # A common noun occurs in a large share of titles, so the join on the word
    # is salted: term rows spread over SALT buckets by title, and the per-word
    # table (vocabulary-sized) is repeated once per bucket.
    salted_tf = tf.withColumn("_salt", F.pmod(F.xxhash64("title"), F.lit(TFIDF_SALT)))
    salted_df = df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(TFIDF_SALT - 1)).cast("array<bigint>")))
    scored = salted_tf.join(salted_df, ["word", "_salt"]).withColumn(
        "score", F.col("tf") * F.log(n_docs.cast("double") / F.col("df").cast("double"))
    )
    w = Window.partitionBy("title").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("title", "rank", "word", "score")


def heavy_hitters(counts: DataFrame, support: float = 0.001) -> DataFrame:
    """Words whose count is at least ``support`` of all occurrences.

    Counts are exact (a distributed aggregate over a bounded vocabulary), so
    every qualifying word appears with its true count and no other does.
    """
    if not 0 < support < 1 or math.isnan(support):
        raise ValueError("support must be in (0, 1)")
    total = counts.agg(F.sum("number")).scalar()
    return counts.where(F.col("number") >= total * F.lit(support))
