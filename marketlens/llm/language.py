"""Language identification by unigram piece models, summed over all segmentations of each word."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.common import text_hash
from marketlens.llm.vocabulary import ship_file, shipped_ranks

#: Words are runs of letters, so that digits and punctuation say nothing about the language.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Words of more bytes than this together are scored one half after the other.
_MOST_BYTES = 500_000
#: So many words of one or more texts are looked up at once.
_PORTION = 20_000
#: The bits of a packed piece that hold its rank; a vocabulary has at most a million pieces, of up to 4,095 bytes.
_RANK = (1 << 20) - 1


def _words(text: str) -> Counter:
    return Counter(_WORD.findall(text.lower()))


def _sizes(ranks: dict[bytes, int]) -> dict[bytes, tuple[int, ...]]:
    """How long the pieces are that begin with each three bytes, 1 and 2 included."""
    sizes = defaultdict(set)
    for piece in ranks:
        sizes[piece[:3]].add(len(piece))
    return {start: tuple(sorted(found | {1, 2})) for start, found in sizes.items()}


def _pieces(word: bytes, ranks: dict[bytes, int], sizes: dict[bytes, tuple[int, ...]], at: int = 0) -> list[int]:
    """All vocabulary pieces within a word that begins at ``at``: end, size and rank packed in one number each."""
    found, rank_of, length = [], ranks.get, len(word)
    for start in range(length):
        for size in sizes.get(word[start : start + 3], (1, 2)):
            end = start + size
            if end > length:
                break
            if (rank := rank_of(word[start:end])) is not None:
                found.append(at + end << 32 | size << 20 | rank)
    return found


def fit_pieces(docs: DataFrame, vocabulary: str, fit_rows: int = 10_000) -> tuple[list[str], np.ndarray]:
    """Learn how probable each vocabulary piece is in each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a language or text are left out.
    Learns from about ``fit_rows`` documents, those with the smallest id hashes.  Each place
    in a word where a piece occurs counts for it.  Returns the languages and an array of
    probabilities (piece, language), whose size depends on the vocabulary and not on the corpus.
    """
    known = docs.where("lang is not null and text is not null").withColumn("_order", F.xxhash64("doc_id"))
    last = known.select("_order").orderBy("_order").limit(fit_rows).agg(F.max("_order")).first()[0]
    if last is None:
        return [], np.zeros((0, 0))
    name = ship_file(docs.sparkSession, vocabulary)

    def count(batches):
        ranks = shipped_ranks(name)
        sizes = _sizes(ranks)
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words[lang].update(_words(text))
        for lang, counter in words.items():
            found: Counter = Counter()
            for word, times in counter.items():
                for piece in _pieces(b" " + word.encode(), ranks, sizes):
                    found[piece & _RANK] += times
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "piece": list(found), "n": list(found.values())})

    counted = known.where(F.col("_order") <= last).select("lang", "text").mapInArrow(count, "lang string, piece long, n long")
    rows = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    langs = sorted({r.lang for r in rows})
    if not langs:
        return [], np.zeros((0, 0))
    counts = np.full((max(r.piece for r in rows) + 1, len(langs)), 0.1)
    column = {lang: i for i, lang in enumerate(langs)}
    for r in rows:
        counts[r.piece, column[r.lang]] += r.n
    return langs, counts / counts.sum(axis=0)


class WordScores(dict):
    """Log probability of words in each language, computed for many new words at once.

    Holds up to ``limit`` words.  Half of them are ``older``: when the other half is full, it takes
    their place, so words that have not come up since are dropped and common ones stay.
    """

    def __init__(self, ranks: dict[bytes, int], probabilities: np.ndarray, limit: int = 500_000):
        super().__init__()
        self.ranks, self.piece_sizes, self.limit = ranks, _sizes(ranks), limit
        self.older: dict[str, np.ndarray] = {}
        # A piece that no learned text had is as rare as the rarest ones.
        self.logs = np.log(np.vstack([probabilities, probabilities.min(axis=0)]))

    def add(self, words: list[str]) -> None:
        """The forward algorithm, position by position for all words: sums over all segmentations."""
        texts = [b" " + word.encode() for word in words]
        sizes = np.array([len(text) + 1 for text in texts])
        if len(words) > 1 and sizes.sum() > _MOST_BYTES:
            self.add(words[: len(words) // 2])
            self.add(words[len(words) // 2 :])
            return
        last = np.cumsum(sizes) - 1
        first = last - sizes + 1
        packed = np.array([piece for at, text in zip(first.tolist(), texts) for piece in _pieces(text, self.ranks, self.piece_sizes, at)], np.int64)
        packed.sort()
        end, rank = packed >> 32, packed & _RANK
        start = end - (packed >> 20 & 4095)
        place = end - np.repeat(first, sizes)[end]  # how far into its word a piece ends
        order = np.argsort(place, kind="stable")
        place, start, end, rank = place[order], start[order], end[order], rank[order]
        # Logarithms, as the probability of a long word is too small for a float.
        forward = np.full((sizes.sum(), self.logs.shape[1]), -1e300)
        forward[first] = 0
        bounds = np.searchsorted(place, np.arange(1, sizes.max() + 1))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if low == high:
                continue
            values = forward[start[low:high]] + self.logs[np.minimum(rank[low:high], len(self.logs) - 1)]
            groups = np.flatnonzero(np.diff(end[low:high], prepend=-1))
            top = np.maximum.reduceat(values, groups)
            values -= np.repeat(top, np.diff(groups, append=high - low), axis=0)
            forward[end[low:high][groups]] = top + np.log(np.add.reduceat(np.exp(values), groups))
        scores = forward[last]
        scores[scores < -1e299] = 0  # words that no pieces make up tell nothing
        self.update(zip(words, scores))

    def totals(self, texts: Iterable[Counter], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each of ``count`` texts in each language, and which of them have words.

        Adds up a portion of words at a time, so the texts can have more words than the table may hold.
        """
        totals, worded = np.zeros((count, self.logs.shape[1])), np.zeros(count, bool)
        most = max(1, min(_PORTION, self.limit // 2))
        portion, size = [], 0

        def add_up():
            every = set().union(*(part for _, part in portion))
            missing = [w for w in every if w not in self]
            if len(self) + len(missing) > self.limit // 2:
                self.older = dict(self)
                self.clear()
                missing = list(every)
            self.update((w, self.older[w]) for w in missing if w in self.older)
            if new := [w for w in missing if w not in self]:
                self.add(new)
            for i, part in portion:
                totals[i] += np.fromiter(part.values(), float) @ np.array([self[w] for w in part])
                worded[i] = True

        for i, words in enumerate(texts):
            entries = iter(words.items())
            for part in [words] if 0 < len(words) <= most else iter(lambda: dict(islice(entries, most)), {}):
                if size + len(part) > most:
                    add_up()
                    portion, size = [], 0
                portion.append((i, part))
                size += len(part)
        if portion:
            add_up()
        return totals, worded


#: The word table of the model that this worker process used last.
_tables: dict[str, WordScores] = {}


def _word_scores(model: str, vocabulary: str, probabilities: np.ndarray) -> WordScores:
    """The word table of a model; kept between tasks, which mostly meet the same words."""
    if model not in _tables:
        _tables.clear()
        _tables[model] = WordScores(shipped_ranks(vocabulary), probabilities)
    return _tables[model]


def predict_language(docs: DataFrame, vocabulary: str, langs: list[str], probabilities: np.ndarray, slice_rows: int = 256) -> DataFrame:
    """The most probable language of each whole text.

    Returns ``doc_id``, ``text_hash``, ``lang_pred`` and ``score``, the probability of that
    language given the text.  A text without letters, or null, is ``und`` with score 0, as is every
    text when no language was learned.  Ties go to the first language in order.
    """
    name = ship_file(docs.sparkSession, vocabulary)
    model, model_id = docs.sparkSession.sparkContext.broadcast(probabilities), uuid4().hex

    def predict(batches):
        scores = _word_scores(model_id, name, model.value) if langs else None
        for batch in batches:
            for part in (batch.slice(i, slice_rows) for i in range(0, batch.num_rows, slice_rows)):
                found, sure = ["und"] * part.num_rows, [0.0] * part.num_rows
                if langs:
                    totals, worded = scores.totals((_words(t.as_py() or "") for t in part.column(2)), part.num_rows)
                    for i in np.flatnonzero(worded):
                        found[i] = langs[int(totals[i].argmax())]
                        sure[i] = float(1 / np.exp(totals[i] - totals[i].max()).sum())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                    ["doc_id", "text_hash", "lang_pred", "score"],
                )

    source = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    return source.mapInArrow(predict, "doc_id long, text_hash long, lang_pred string, score double")
