"""Source audit, resampling and sharding against brute force, on small and odd tables."""

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from marketlens.llm import arrow_words, divergence, resampling, sharding
from marketlens.session import run_dir
from marketlens.sources.tables import read_table

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    return read_table(spark, tables_dir("odd"), "documents")


def test_slices_and_words_cover_every_text():
    texts = ["", "Ab É-x", None, "  ", "9" * 50, "a a b"]
    batch = pa.RecordBatch.from_pydict({"id": range(6), "text": texts})
    slices = list(arrow_words.text_slices([batch], most_bytes=7))
    assert [i for s in slices for i in s.column("id").to_pylist()] == list(range(6)) and len(slices) > 2
    words = arrow_words.split_words(batch.column("text"), resampling.SEPARATORS)
    spelled = words.distinct.take(pa.array(words.ids)).to_pylist()
    assert list(zip(words.text.tolist(), spelled)) == [(1, "ab"), (1, "É"), (1, "x"), (4, "9" * 50), (5, "a"), (5, "a"), (5, "b")]


# --- source audit --------------------------------------------------------------


def audit_by_hand(rows, min_docs, top):
    found = []
    docs = [(r.lang or "", r.source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(UPPER))) for r in rows]
    for lang in {d[0] for d in docs}:
        held = Counter(t for la, _, terms in docs if la == lang for t in set(terms))
        kept = {t for t, n in held.items() if n >= min_docs}
        counts = defaultdict(Counter)
        for la, source, terms in docs:
            if la == lang:
                counts[source].update(t for t in terms if t in kept)
        whole = sum(counts.values(), Counter())
        prices = {}
        for source, c in [*counts.items(), (None, whole)]:
            size = c.total() + 5 * len(kept)
            prices[source] = {t: 1 + 10**9 * (c[t] + 5) // size for t in kept}
        for source, mine in counts.items():
            pairs = [(-sum(abs(prices[source][t] - prices[o][t]) for t in kept), o.encode()) for o in counts if o != source]
            over = {t: prices[source][t] - prices[None][t] for t in kept if mine[t]}
            terms = [(-value, t.encode()) for t, value in over.items() if value > 0]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_audit_of_odd_rows_equals_brute_force(spark, odd):
    got = sorted(tuple(r) for r in divergence.audit_sources(odd, min_docs=5).collect())
    assert got == audit_by_hand(odd.collect(), 5, 50)
    assert divergence.audit_sources(odd.limit(0)).count() == 0
    blank = odd.where("lang = 'en'").withColumn("text", F.lit(None).cast("string"))
    assert {(r.part, r.value) for r in divergence.audit_sources(blank).collect()} == {("pair", 0)}


def test_audit_over_several_tiles_equals_brute_force(spark):
    rnd = random.Random(4)
    terms = ["".join(t) for t in itertools.product("abcdefghijklmn", repeat=3)]
    rows = [(i, " ".join(rnd.choices(terms[: rnd.choice((60, len(terms)))], k=300)), rnd.choice(("x", "y")), f"s{rnd.randrange(40)}") for i in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in divergence.audit_sources(docs, 2, 9).collect()) == audit_by_hand(docs.collect(), 2, 9)


def test_tree_differences_equal_those_of_the_matrix():
    rnd = np.random.default_rng(6)
    rows_a, rows_b, columns = 70, 33, 900
    matrices, trees, zeros = [], [], []
    for rows in (rows_a, rows_b):
        zero = rnd.integers(1, 50, rows)
        matrix = np.repeat(zero[:, None], columns, axis=1)
        row, column = np.unravel_index(rnd.choice(rows * columns // 3, 400, replace=False), matrix.shape)
        matrix[row, column] = value = rnd.integers(50, 10**9, 400)
        matrices.append(matrix), zeros.append(zero), trees.append(divergence.quadtree(row, column, value, zero))
    total = np.zeros((rows_a, rows_b), np.int64)
    divergence.add_differences(total, *trees, *zeros, columns)
    assert (total == np.abs(matrices[0][:, None] - matrices[1][None]).sum(axis=2)).all()


# --- resampling ------------------------------------------------------------------


def scores_by_hand(docs, target, longest, buckets, percent, min_words):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([d.text for d in docs], target))
    size, aim = s.total() + buckets, t.total() + buckets
    gains = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b in range(buckets)]
    scored, eligible = [], []
    for d in docs:
        n, found = runs(d.text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        uniform = (int(sha256(f"2024:{d.doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append((d.doc_id, len(found), weight, score))
        if n >= min_words:
            eligible.append((-score, d.doc_id))
    drawn = sorted(eligible)[: len(eligible) * percent // 100]
    ranks = {doc_id: i for i, (_, doc_id) in enumerate(drawn, 1)}
    return sorted((*row, ranks.get(row[0])) for row in scored)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, odd, longest):
    target = read_table(spark, tables_dir("odd"), "benchmark")
    docs = odd.dropDuplicates(["doc_id"]).where("doc_id is not null")
    scores = resampling.resample(docs, target, percent=30, longest=longest)
    got = sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in scores.collect())
    want = scores_by_hand(docs.collect(), [r.text for r in target.collect()], longest, 10_000, 30, 20)
    assert [g[:4] for g in got] == [w[:4] for w in want] and [g[4] for g in got] == [w[4] for w in want]
    drawn = resampling.drawn_documents(docs, scores)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {w[0] for w in want if w[4]}


def test_resampling_odd_rows(spark):
    rows = [(None, "a b"), (1, None), (1, "a b"), (1, "a b"), (2, " -- "), (3, "a " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("x")).withColumn("score", F.lit(1))
    got = resampling.resample(docs, docs.limit(0), percent=100, min_words=2).collect()
    assert len(got) == len(rows) and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert {r.weight for r in got if r.n_features == 0} == {0}
    assert resampling.resample(docs.limit(0), docs).count() == 0


# --- sharding --------------------------------------------------------------------


def check_shards(docs, rows, shards):
    """Sizes and checksums hold, slots have no gaps, and equal texts share a shard; returns bytes per shard."""
    size = lambda text: len((text or "").encode()) + 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((d.doc_id, size(d.text), zlib.crc32((d.text or "").encode())) for d in docs)
    slots, held, homes = defaultdict(list), [0] * shards, defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        held[r.shard] += r.size
        homes[r.size, r.text_crc32].add(r.shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return held, homes


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_balanced_and_keep_texts_together(spark, odd, shards):
    rows = sharding.shard_slots(odd.repartition(3), shards).collect()
    held, homes = check_shards(odd.collect(), rows, shards)
    assert all(len(found) == 1 for found in homes.values())
    assert max(held) - min(held) <= 0.02 * sum(held) / shards


def test_a_text_that_outgrows_a_shard_is_shared_out(spark):
    rows = [(i, "again and again" if i % 2 else f"text {i}" * (i % 9)) for i in range(4000)] + [(None, None), (7, "again and again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    held, homes = check_shards(docs.collect(), sharding.shard_slots(docs, 8).collect(), 8)
    assert sum(len(found) > 1 for found in homes.values()) == 1
    assert max(held) - min(held) <= 0.02 * sum(held) / 8


def test_shards_of_few_or_no_documents(spark, odd):
    assert sharding.shard_slots(odd.limit(0)).count() == 0
    three = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sorted(r.size for r in sharding.shard_slots(three).collect()) == [1, 2, 2]
    folder = run_dir(spark, "shards-test")
    sharding.write_shards(odd, folder, 4)
    back = spark.read.parquet(folder)
    assert back.drop("shard").exceptAll(odd).isEmpty() and back.count() == odd.count() and back.select("shard").distinct().count() == 4
