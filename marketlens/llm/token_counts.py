"""Token counts under a unigram model, scored once per shared prefix of the words."""

from __future__ import annotations

from collections.abc import Iterable
from math import log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.common import text_hash
from marketlens.llm.vocabulary import ship_file, shipped_ranks

#: How the vocabulary's texts are cut into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def unigram_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities that fall with the rank as in Zipf's law.

    Ranks of a merge vocabulary follow how frequent the pieces were, so no corpus is needed.
    """
    total = sum(1 / (rank + 1) for rank in ranks.values())
    return {piece: -log((rank + 1) * total) for piece, rank in ranks.items()}


def token_counts(words: Iterable[bytes], scores: dict[bytes, float], longest: int) -> dict[bytes, int]:
    """Number of pieces in the most probable segmentation of each distinct word.

    Sorted words are a walk through their trie: each goes on from the prefix that it
    shares with the one before, whose forward scores are already there.  Equally probable
    segmentations count as the one with fewer pieces.
    """
    counts: dict[bytes, int] = {}
    best, pieces, before = [0.0], [0], b""
    get = scores.get
    for word in sorted(words):
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count = -1e300, 0
            for start in range(max(0, end - longest), end):
                score = get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and pieces[start] < count:
                        top, count = score, pieces[start] + 1
            best.append(top)
            pieces.append(count)
        counts[word] = pieces[len(word)]
        before = word
    return counts


def count_tokens(docs: DataFrame, vocabulary: str, slice_rows: int = 2000) -> DataFrame:
    """Add the number of tokens of each document's whole text.

    ``vocabulary`` is the path of a rank file that holds all single bytes, so every text has
    a segmentation.  Returns ``doc_id``, ``text_hash``, ``n_words`` (distinct places of
    pre-tokens) and ``n_tokens``; null and empty texts have none of either.
    """
    name = ship_file(docs.sparkSession, vocabulary)

    def count(batches):
        scores = unigram_scores(shipped_ranks(name))
        longest = max(map(len, scores))
        cut = regex.compile(PRE_TOKENS)
        for batch in batches:
            for part in (batch.slice(i, slice_rows) for i in range(0, batch.num_rows, slice_rows)):
                numbers: dict[str, int] = {}
                texts = [
                    np.fromiter((numbers.setdefault(w[0], len(numbers)) for w in cut.finditer(t.as_py() or "")), np.int64)
                    for t in part.column(2)
                ]
                counts = token_counts((w.encode() for w in numbers), scores, longest)
                sizes = np.fromiter((counts[w.encode()] for w in numbers), np.int64, len(numbers))
                totals = [[len(t) for t in texts], [int(sizes[t].sum()) for t in texts]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], *(pa.array(x, pa.int64()) for x in totals)], ["doc_id", "text_hash", "n_words", "n_tokens"]
                )

    source = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    return source.mapInArrow(count, "doc_id long, text_hash long, n_words long, n_tokens long")
