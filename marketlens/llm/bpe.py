"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

A text is read word by word.  Within a word, merges are applied in a window; a
token is emitted as soon as no later character can change it, so a word of any
length needs one window of memory.  How many characters decide that is a
property of the merge list: :func:`sufficient_lookahead`.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F, types as T

from marketlens.llm.vocabulary import ship_file

_CHUNK = re.compile(r"[^\x20\x09-\x0D]+")


def byte_alphabet() -> list[str]:
    """The character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], length=len) -> int:
    """Characters after a token's end that suffice to know that the token is final.

    Whether a merge (a, b) happens can depend on text beyond b only where b, or a
    piece that ends b, could sooner merge with what follows it.  Such a merge has a
    lower rank, so the reach of every merge follows from those before it in the list.
    """
    reach: dict[str, int] = {}  # token -> characters beyond its end that can decide whether it forms
    beyond: dict[str, int] = {}  # token -> the same, over all merges so far that have it on the left
    most = 0
    for left, right in merges:
        size = length(right)
        needed = max(
            reach.get(right, 0),
            beyond.get(right, 0),
            reach.get(left, 0) - size,
            beyond.get(left, 0) - size,
            0,
        )
        whole = left + right
        reach[whole] = max(reach.get(whole, 0), needed)
        beyond[left] = max(beyond.get(left, 0), size + needed)
        most = max(most, size + needed)
    return most


class WordEncoder(dict):
    """Token ids, as packed 32-bit integers, by run of non-space characters.

    An entry is computed when first asked for.  At most ``limit`` entries are held;
    when full the table starts anew, which costs time but changes no result.
    """

    def __init__(self, spec: dict, window: int = 0, limit: int = 500_000):
        super().__init__()
        model, self.limit = spec["model"], limit
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.rank = {m: i for i, m in reversed(list(enumerate(merges)))}
        self.lookahead = sufficient_lookahead(merges, lambda t: len(t.removesuffix(self.suffix)) if self.suffix else len(t))
        longest = max(map(len, self.ids))
        self.window = max(window, self.lookahead + 2 * longest)
        self.alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(_split_pattern(spec))
        #: The same by lower-cased pre-token, for words that occur with other capitals and punctuation.
        self.words: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = b"".join(map(self.encode_part, self.split_special.split(chunk))) if "<|" in chunk else self.encode_part(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self.words.clear()
            self[chunk] = ids
        return ids

    def encode_part(self, part: str) -> bytes:
        """Ids of a special token, or of a text without any and without ASCII white space."""
        if part in self.special:
            return np.int32(self.special[part]).tobytes()
        # Each letter is lower-cased by itself, so a final sigma gets no form of its own.
        plain = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        found = []
        for word in self.pieces.findall(plain):
            ids = self.words.get(word)
            if ids is None:
                ids = np.array([*self.encode_word(word)], np.int32).tobytes()
                if len(word) <= 64:
                    if len(self.words) >= self.limit:
                        self.words.clear()
                    self.words[word] = ids
            found.append(ids)
        return b"".join(found)

    def encode_word(self, word: str) -> Iterator[int]:
        """Ids of one pre-token, emitted once they are stable."""
        symbols = list(word) if word.isascii() and word.isprintable() else [self.alphabet[b] for b in word.encode()]
        symbols[-1] += self.suffix
        start, ids = 0, self.ids
        while len(symbols) - start > self.window:
            end = start
            for token in self.merge(symbols[start : start + self.window]):
                if end + len(token) > start + self.window - self.lookahead:
                    break
                end += len(token)
                yield ids[token]
            start = end
        yield from [ids[token] for token in self.merge(symbols[start:])]

    def merge(self, tokens: list[str]) -> list[str]:
        """Apply merges, the first in the list and leftmost each time, until none fits."""
        none, rank = len(self.rank), self.rank.get
        ranks = [rank(p, none) for p in zip(tokens, tokens[1:])]
        while ranks:
            low = min(ranks)
            if low == none:
                break
            i = ranks.index(low)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), none)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), none)
        return tokens

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, _CHUNK.findall(text))), np.int32)


def _split_pattern(spec: dict) -> str:
    """The pre-token pattern of a tokenizer file; only the kind this transducer implements is accepted."""
    steps = spec["pre_tokenizer"].get("pretokenizers", [])
    normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if (
        [s["type"] for s in steps] != ["Split", "ByteLevel"]
        or normal != ["NFC", "Replace", "Lowercase"]
        or spec["model"]["type"] != "BPE"
        or spec["decoder"] is not None
    ):
        raise ValueError("expected a lower-casing byte-level BPE file with a split pattern and no decoder")
    return steps[0]["pattern"]["Regex"]


class TextDecoder:
    """Turns token ids into text piece by piece.

    The state between pieces is an unfinished UTF-8 sequence and whether a token
    came before.  Files of this kind name no decoder, and their text is then the
    tokens joined by a space.
    """

    def __init__(self, spec: dict):
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.bytes = [names.get(i, "").encode() for i in range(max(names) + 1)]

    def decode(self, ids: Iterable[int], piece: int = 65536) -> Iterator[str]:
        state, gap = codecs.getincrementaldecoder("utf-8")("replace"), b""
        ids = np.asarray(ids)
        for at in range(0, len(ids), piece):
            yield state.decode(gap + b" ".join(map(self.bytes.__getitem__, ids[at : at + piece].tolist())))
            gap = b" "
        yield state.decode(b"", final=True)


@lru_cache(maxsize=4)
def _load(name: str) -> tuple[WordEncoder, TextDecoder]:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        spec = json.load(f)
    return WordEncoder(spec), TextDecoder(spec)


def _rows(batch: pa.RecordBatch, size: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that results of few texts are held at a time."""
    return (batch.slice(i, size) for i in range(0, batch.num_rows, size))


def encode_texts(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    ``tokenizer`` is the path of a tokenizer file.  A null text counts as empty and
    has no ids.  Other columns stay as they are.
    """
    name = ship_file(docs.sparkSession, tokenizer)
    kept = [c for c in docs.columns if c != text_column]
    fields = [docs.schema[c] for c in kept] + [T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)]

    def encode(batches):
        encoder, _ = _load(name)
        for batch in batches:
            for part in _rows(batch):
                ids = [encoder.encode(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], [*kept, "ids"])

    return docs.select(*kept, F.col(text_column)).mapInArrow(encode, T.StructType(fields))


def decode_ids(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``; null ids give an empty text."""
    name = ship_file(tokens.sparkSession, tokenizer)
    kept = [c for c in tokens.columns if c != "ids"] + ["ids"]

    def decode(batches):
        _, decoder = _load(name)
        for batch in batches:
            for part in _rows(batch):
                lists = part.column(part.num_columns - 1)
                texts = ["".join(decoder.decode(x.values.to_numpy())) if x.is_valid else "" for x in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, "decoded"])

    schema = T.StructType([tokens.schema[c] for c in kept] + [T.StructField("decoded", T.StringType(), False)])
    return tokens.select(*kept).mapInArrow(decode, schema)


def token_digests(tokens: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 digests of the ids, joined by spaces, and of the decoded text."""
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        *[c for c in tokens.columns if c not in ("ids", "decoded")],
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
