"""The trained segmenter finds the best-scoring path; nested and flat document updates."""

import math
import re

from pyspark.sql import functions as F

from marketlens.operators import documents
from marketlens.operators.segment_model import segment_with_model, train_unigram_model

# Made-up lexicon and titles where longest match and the best-probability path can differ.
LEXICON = [("手机", "n"), ("手机壳", "nz"), ("机壳", "n"), ("壳套", "n"), ("套", "q"), ("手", "n"), ("大", "a")]
TITLES = ["手机壳套", "手机 壳套", "大手机壳", "机壳套USB12", "手机壳", "壳", "手机壳套手机壳套"]


def _units(title, words):
    """Every segmentation of ``title`` into lexicon words, letter/digit runs and single characters."""
    if not title:
        yield []
        return
    if title[0] == " ":
        yield from _units(title[1:], words)
        return
    heads = {title[:n] for n in range(1, len(title) + 1) if title[:n] in words} | {title[0]}
    for pattern in ("[A-Za-z]", "[0-9]"):
        run = re.match(pattern + "+", title)
        if run:
            heads = {run.group(0)} | {h for h in heads if h in words}
    for head in heads:
        for rest in _units(title[len(head):], words):
            yield [head, *rest]


def test_model_path_scores_best(spark):
    lexicon = spark.createDataFrame(LEXICON, "word string, pos string")
    titles = spark.createDataFrame([(t, 1 + i % 3) for i, t in enumerate(TITLES)], "title string, lines bigint")
    model = train_unigram_model(titles, lexicon)
    logp = {r.word: r.logp for r in model.collect()}
    unseen = min(logp.values())
    assert all(v < 0 for v in logp.values())
    got = {}
    for r in sorted(segment_with_model(titles.select("title"), model).collect(), key=lambda r: (r.title, r.position)):
        got.setdefault(r.title, []).append(r.word)

    def score(seg):
        return sum(logp.get(w, unseen) for w in seg)

    for title in TITLES:
        best = max(score(seg) for seg in _units(title, set(logp)))
        assert "".join(got[title]) == title.replace(" ", "")
        assert math.isclose(score(got[title]), best, rel_tol=1e-12)


def test_push_nested_array(spark):
    table, new = ("sales", "table"), ("returns", "table")
    docs = spark.createDataFrame(
        [
            ("nora", [("d1", [table]), ("d2", [])]), ("ivo", [("d1", [table])]), ("pia", []), ("pia", None), ("nora", [None, ("d2", None)]),
            ("nora", [("d1", None)]), ("nora", [("d1", [None, new])]), (None, []),
        ],
        "username string, result array<struct<run:string,list:array<struct<name:string,type:string>>>>",
    )
    item = F.struct(F.lit("returns").alias("name"), F.lit("table").alias("type"))

    def pushed(index):
        out = documents.push_nested_array(docs, F.col("username").isin("nora", "pia"), "result", index, "list", item)
        return [None if r.result is None else [None if e is None else (e.run, e.list) for e in r.result] for r in out.collect()]

    assert pushed(0) == [
        [("d1", [table, new]), ("d2", [])], [("d1", [table])], [(None, [new])], [(None, [new])], [(None, [new]), ("d2", None)],
        [("d1", [new])], [("d1", [None, new, new])], [],
    ]
    assert pushed(1)[:5] == [
        [("d1", [table]), ("d2", [new])], [("d1", [table])], [None, (None, [new])], [None, (None, [new])], [None, ("d2", [new])],
    ]


def test_push_document_details(spark):
    docs = spark.createDataFrame(
        [("吉林省", [("x", "1")]), ("吉林省", None), ("福建省", [])],
        "province string, detail array<struct<label:string,value:string>>",
    )
    revenue = spark.createDataFrame([("吉林省", "a", 5), ("吉林省", "b", 9), ("上海市省", "c", 1)],
                                    "province string, label string, revenue bigint")
    out = documents.push_document_details(docs, documents.detail_items(revenue))
    got = sorted((r.province, [tuple(d) for d in r.detail]) for r in out.collect())
    assert got == [("吉林省", [("b", "9"), ("a", "5")]), ("吉林省", [("x", "1"), ("b", "9"), ("a", "5")]), ("福建省", [])]
