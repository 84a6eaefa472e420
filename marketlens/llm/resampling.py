"""Draw documents that resemble a target collection: importance resampling on hashed word runs.

Each document is weighed by how much likelier its words are in the target texts than in the
documents, and drawn at random in proportion to that.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.arrow_words import split_words, text_slices
from marketlens.llm.common import apply_verdicts, staged, text_hash

#: What separates words: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def hashed_runs(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all runs of 1 to ``longest`` consecutive words, one run length after the other.

    Yields ``(bounds, found)``: the runs of text i have the buckets ``found[bounds[i]:bounds[i + 1]]``.
    Only distinct runs are spelled out and hashed.
    """
    words = split_words(texts, SEPARATORS)
    spelled = [w.encode() for w in words.distinct.to_pylist()]
    for length in range(1, longest + 1):
        last = words.text[length - 1 :]
        starts = np.flatnonzero(words.text[: len(last)] == last)
        run = words.ids[starts]
        for k in range(1, length):
            run = np.unique(run * len(spelled) + words.ids[starts + k], return_inverse=True)[1]
        _, first, run = np.unique(run, return_index=True, return_inverse=True)
        names = (b" ".join(spelled[i] for i in words.ids[at : at + length].tolist()) for at in starts[first].tolist())
        hashed = np.fromiter((crc32(name) % buckets for name in names), np.int64, len(first))
        yield np.searchsorted(words.text[starts], np.arange(len(texts) + 1)), hashed[run]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many word runs of all ``texts`` (column ``text``) fall in each bucket.

    Tasks add up their own texts, so they send one number per bucket and not their words.
    """

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            for _, found in hashed_runs(part.column("text"), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    more, size, aim = len(corpus), sum(corpus), sum(target)
    return np.array([floor(1000 * log((t + 1) * (size + more) / ((s + 1) * (aim + more)))) for s, t in zip(corpus, target)])


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``n_features`` (its word runs) and ``weight``, their mean gain rounded down."""

    def weigh(batches):
        for part in text_slices(batches):
            runs, total, words = 0, 0, None
            for bounds, found in hashed_runs(part.column("text"), longest, len(gains)):
                upto = np.concatenate([[0], np.cumsum(gains.take(found))])
                total = total + upto[bounds[1:]] - upto[bounds[:-1]]
                runs = runs + np.diff(bounds)
                words = runs if words is None else words
            numbers = [words, runs, total // np.maximum(runs, 1)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], *(pa.array(x, pa.int64()) for x in numbers)], ["doc_id", "text_hash", "n_words", "n_features", "weight"]
            )

    source = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    return source.mapInArrow(weigh, "doc_id long, text_hash long, n_words long, n_features long, weight long")


def random_gain(key: Column, seed: int) -> Column:
    """A Gumbel-distributed number in thousandths, the same for the same key and seed.

    Taking the highest sums of weight and such numbers draws documents in proportion to the
    exponential of their weight, without putting any back.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and draw ``percent`` of those long enough.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.  Returns ``doc_id``,
    ``text_hash``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, ... for drawn
    documents by falling score, ties by smaller ``doc_id``, and null for the others.  A null or blank text has no words
    and weight 0.  Rows with the same ``doc_id`` and text share their score.  An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = document_weights(docs, gains, longest)
    scored = staged(weighed.withColumn("score", F.col("weight") + random_gain(F.col("doc_id"), seed)), "resampling-scores")
    # Documents are numbered among those of their own score.  The random part spreads even equal texts over
    # thousands of scores, so none holds a large share of the rows, and there are few enough to sum up in one task.
    enough = F.col("n_words") >= min_words
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = scored.where(enough).groupBy("score").count()
    places = sizes.select("score", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("_above"))
    drawn = scored.where(enough).count() * percent // 100
    order = Window.partitionBy("score").orderBy(enough.desc(), F.col("doc_id").asc_nulls_last(), "text_hash")
    place = F.col("_above") + F.row_number().over(order)
    ranked = scored.join(places, "score", "left").withColumn("_place", F.when(enough, place))
    return ranked.select(*scored.columns, F.when(F.col("_place") <= drawn, F.col("_place")).cast("long").alias("rank"))


def drawn_documents(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` drew."""
    return apply_verdicts(docs, scores.select("doc_id", "text_hash", F.col("rank").isNotNull().alias("kept")), single=False)
