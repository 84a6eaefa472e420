"""A statistical word segmenter: a unigram word model trained on the titles.

Training is a Spark aggregate: titles are segmented with the lexicon rules,
and each lexicon word's probability is its smoothed share of all tokens
(add-one over the lexicon).  Decoding picks, for every distinct title, the
segmentation with the highest total log-probability (Viterbi over the title's
characters), so the model can prefer two frequent words over one rare
longer word - which the longest-match rule never does.  Letter runs, digit
runs and characters outside the lexicon are single units with the smoothed
probability of an unseen word.

The model holds one probability per lexicon word, so its size does not grow with
the titles; decoding runs per title in Arrow batches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.words import compile_lexicon, segment_titles

TERM_SCHEMA = "title string, position int, word string, pos string"


def train_unigram_model(titles: DataFrame, lexicon: DataFrame, pattern: str | None = None) -> DataFrame:
    """``(word, pos, logp)``: smoothed log-probability of every lexicon word.

    ``titles`` is ``(title, lines)``; each title's tokens count ``lines`` times.
    """
    pattern = pattern or compile_lexicon(lexicon)
    tokens = segment_titles(titles, lexicon, pattern=pattern)
    counts = tokens.groupBy("word").agg(F.sum("lines").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    vocabulary = lexicon.agg(F.count(F.lit(1))).scalar()
    model = lexicon.join(counts, "word", "left").select(
        "word", "pos",
        F.log((F.coalesce(F.col("n"), F.lit(0)) + 1) / (total + vocabulary)).alias("logp"),
    )
    return model


def _viterbi_decoder():
    """The per-title decoder, built as a closure so tasks receive it by value."""
    run_pattern = re.compile(r"[A-Za-z]+|[0-9]+")
    space = " \t\n\x0b\f\r"

    def tag(word: str, tags: dict[str, str]) -> str:
        if word in tags:
            return tags[word]
        if word.isascii() and word.isalpha():
            return "en"
        if word.isascii() and word.isdigit():
            return "m"
        return "null"

    def decode(title: str, logp: dict[str, float], tags: dict[str, str], longest: int, unseen: float):
        n = len(title)
        best = [0.0] + [-math.inf] * n
        back = [0] * (n + 1)
        for i in range(n):
            if best[i] == -math.inf:
                continue
            if title[i] in space:
                if best[i] >= best[i + 1]:
                    best[i + 1], back[i + 1] = best[i], i
                continue
            run = run_pattern.match(title, i)
            ends = {run.end()} if run else {i + 1}
            ends.update(j for j in range(i + 1, min(n, i + longest) + 1) if title[i:j] in logp)
            for j in ends:
                score = best[i] + logp.get(title[i:j], unseen)
                if score > best[j]:
                    best[j], back[j] = score, i
        pieces, j = [], n
        while j > 0:
            pieces.append(title[back[j]:j])
            j = back[j]
        return [(w, tag(w, tags)) for w in reversed(pieces) if w[0] not in space]

    return decode


def segment_with_model(titles: DataFrame, model: DataFrame) -> DataFrame:
    """``(title, position, word, pos)`` for each distinct title, by the model's best path."""
    rows = [(r["word"], r["pos"], r["logp"]) for r in model.toLocalIterator()]
    logp = {w: p for w, _, p in rows}
    tags = {w: t for w, t, _ in rows}
    longest = max((len(w) for w in logp), default=1)
    unseen = min(logp.values(), default=0.0)
    context = titles.sparkSession.sparkContext
    shared = context.broadcast((logp, tags, longest, unseen))

    viterbi = _viterbi_decoder()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lp, tg, lo, un = shared.value
        for batch in batches:
            out = [(t, i, w, p) for t in batch["title"] for i, (w, p) in enumerate(viterbi(t, lp, tg, lo, un))]
            yield pd.DataFrame(out, columns=["title", "position", "word", "pos"])

    return titles.select("title").mapInPandas(decode, TERM_SCHEMA)
