"""Deduplication, mixing and archive operators against brute force, on small and odd tables."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from compare import tables_dir
from marketlens.llm import digest_index, mixing, simhash, warc
from marketlens.llm.common import apply_verdicts
from marketlens.session import run_dir
from marketlens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark):
    return read_table(spark, tables_dir("odd"), "documents")


def groups_of(values, distance):
    """Connected groups of values by comparing all pairs."""
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    ordered = sorted(values)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = defaultdict(set)
    for v in values:
        found[root(v)].add(v)
    return {frozenset(g) for g in found.values()}


def test_fingerprint_bits_are_majorities():
    text = "The cat, THE cat sat\non\tthe mat the cat sat"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(w), 42) for w in zip(words, words[1:], words[2:])]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want == simhash.fingerprint(text.encode(), piece=2)
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("limit", [200_000, 20])
def test_trie_join_links_all_close_values(spark, limit):
    rnd = random.Random(5)
    values = {0, 1, 3, 2**64 - 1} | {rnd.getrandbits(64) for _ in range(80)}
    for value in [*values][:40]:
        for _ in range(rnd.randrange(1, 15)):
            for _ in range(rnd.randrange(1, 5)):
                value ^= 1 << rnd.randrange(64)
            values.add(value)
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    roots = {r.node % 2**64: r.root % 2**64 for r in simhash.connected_components(simhash.close_links(table, 3, limit)).collect()}
    found = defaultdict(set)
    for v in values:
        found[roots.get(v, v)].add(v)
    assert {frozenset(g) for g in found.values()} == groups_of(values, 3)


def test_near_duplicate_groups_have_their_smallest_id(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    ids = defaultdict(set)
    for r in rows:
        ids[r.fingerprint % 2**64].add(r.doc_id)
    smallest = {v: min(i for f in group for i in ids[f]) for group in groups_of(set(ids), 3) for v in group}
    assert len(rows) == odd.count()
    assert all(r.component_id == smallest[r.fingerprint % 2**64] for r in rows)


def test_exact_duplicates_keep_the_longest_original(spark, odd):
    rows = digest_index.deduplicate(odd, digest_index.new_index(spark)).collect()
    texts = defaultdict(list)
    for r in odd.collect():
        texts[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", r.text or "").encode()).hexdigest()].append((-len(r.text or ""), r.doc_id))
    assert len(rows) == odd.count()
    assert all((r.keep_id, r.group_size) == (min(texts[r.text_sha256])[1], len(texts[r.text_sha256])) for r in rows)


def test_index_remembers_earlier_batches(spark):
    index = digest_index.new_index(spark)
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "ab"), (2, "d"), (3, None), (4, "")], "doc_id long, text string")
    digest_index.deduplicate(first, index).collect()
    for _ in range(2):  # the second time repeats the batch
        got = {r.doc_id: (r.keep_id, r.kept) for r in digest_index.deduplicate(second, index).collect()}
        assert got == {1: (5, False), 2: (2, True), 3: (3, True), 4: (3, False)}
    assert spark.table(index).count() == 4


def test_index_is_opened_again_after_its_session(spark):
    folder, name = run_dir(spark, "kept-index"), "kept_index"
    digest_index.create_index(spark, name, folder, buckets=3)
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    digest_index.deduplicate(first, name).collect()
    spark.sql(f"DROP TABLE {name}")  # what the end of a session does to the names of its tables; the files stay
    digest_index.open_index(spark, name, folder)
    second = spark.createDataFrame([(1, "ab"), (2, "d")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in digest_index.deduplicate(second, name).collect()} == {1: 5, 2: 2}
    plan = spark.table(name).groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert spark.table(name).count() == 3 and "SelectedBucketsCount: 3 out of 3" in plan


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", 2), (None, "c", 3), (None, "c", 3)], "doc_id long, text string, n_chars int")
    verdicts = digest_index.deduplicate(docs, digest_index.new_index(spark)).select("doc_id", "text_hash", "kept")
    assert sorted(r.text for r in apply_verdicts(docs, verdicts).collect()) == ["a", "b", "c"]


def test_mix_meets_its_targets(spark, odd):
    rows = mixing.mixed_sizes(odd).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    total = sum(r.size for r in rows)
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(by_source, key=lambda s: (s is None, s or "")))}
    targets = {s: 0.0 for s in weights}
    full = set()
    while True:  # deal out by weight and again without the sources that are full
        rest = total - sum(3 * sum(r.size for r in by_source[s]) for s in full)
        level = rest / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and level * w > 3 * sum(r.size for r in by_source[s])}
        if not over:
            break
        full |= over
    for source, docs in by_source.items():
        size = sum(r.size for r in docs)
        targets[source] = 3 * size if source in full else level * weights[source]
        assert abs(docs[0].target - targets[source]) < 1e-6 * total
        assert abs(sum(r.taken for r in docs) - docs[0].target) <= max(r.size for r in docs) / 2 + 1e-6
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in docs)
    mixed = mixing.mix_documents(odd)
    assert mixed.columns == odd.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, "a b c", "xy"[i % 2], i, 1, 2, "p") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, passes long, threshold int, _copy int, target string")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows) and 30 < mixed.count() < 50


def test_mix_of_nothing_is_empty(spark, odd):
    assert mixing.mixed_sizes(odd.limit(0)).count() == 0
    assert mixing.mixed_sizes(odd.where("text is null")).agg(F.sum("taken")).first()[0] in (0, None)


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_archives_give_back_every_payload(spark, chunk):
    # Made-up payloads that contain what separates records in an archive.
    parts = ["\r\n", "\r\n\r\n", "WARC/1.1", "WARC/1.1\r\n", "\r\n\r\nWARC/1.1\r\n", "x", "é\U0001f600", "\r", "WARC", "/1.1\r\n"]
    rnd = random.Random(3)
    rows = [(i, "http://a/b c\r\nX: y", "".join(rnd.choice(parts) for _ in range(rnd.randrange(12)))) for i in range(200)]
    rows += [(900, None, None), *[(i, "u", "q" * 1500) for i in (903, 901, 902)], (904, "u", "q" * 900), (905, "u", "q" * 900)]
    path = run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path, chunk)
    got = {r.record_id: tuple(r)[1:] for r in warc.archived_payloads(warc.read_archives(spark, path)).collect()}
    for page_id, _, html in rows:
        content = (html or "").encode()
        revisit = page_id in (901, 902)
        want = (len(content), hashlib.sha1(content).hexdigest(), "revisit" if revisit else "response", 903 if revisit else None)
        assert got[page_id] == want
    assert len(got) == len(rows)


def test_records_with_equal_or_no_ids_stay_apart(spark):
    texts = [(1, "a" * 3000), (1, "b" * 3500), (None, "c" * 2500), (None, "d" * 20), (2, "e" * 1700), (2, "e" * 1700)]
    path = run_dir(spark, "archive-test")
    pages = spark.createDataFrame([(i, "u", t) for i, t in texts], "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, path, 1000)
    got = [(r.record_id, r.payload_bytes, r.payload_digest) for r in warc.archived_payloads(warc.read_archives(spark, path)).collect()]
    assert sorted(got, key=str) == sorted(((i, len(t), hashlib.sha1(t.encode()).hexdigest()) for i, t in texts), key=str)


def test_pipeline_stages_keep_columns_and_shrink_to_tokens(spark):
    folder = tables_dir("odd")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = run_dir(spark, "stage-test")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and 0 < docs.count() <= 3000
    assert corpus_pipeline.tokenize(spark, docs, folder).where(F.size("ids") > 0).count() > 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stages_take_an_empty_table(spark, odd, name, stage):
    assert stage(spark, odd.limit(0), tables_dir("odd")).count() == 0
