"""Spark's parsing and segmentation agree with plain-Python statements of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from marketlens.functions.bands import band_index, band_labels
from marketlens.functions.fields import split_levels
from marketlens.operators import words
from marketlens.operators.parse import parse_goods_lenient, parse_goods_strict, rejected_goods, validate_listings
from marketlens.operators.revenue import revenue_by, with_province

# Made-up line pieces mixing separators, junk numbers, spaces, CR and full-width characters.
PIECES = ["", ",", ",,", "--", "-", " ", "\r", "12", "3.5", "1e3", "NaN", "-1.5", "１２", "面议", "1.2万",
          "a", "USB", "省", "区", "内蒙古", "江苏省", "北京市", "书包", "﻿", "，", "12,5", " 7"]

lines_strategy = st.lists(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), min_size=1, max_size=60)


def _frame(spark, values):
    rows = [("f.csv", i, v, dt.datetime(2026, 9, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string, loaded_at timestamp")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=lines_strategy)
def test_strict_and_lenient_parse(spark, values):
    df = _frame(spark, values)
    cols = ["category_path", "title", "address", "price", "comments", "sales"]
    got = {r.line_no: tuple(r[c] for c in cols) for r in parse_goods_strict(df).collect()}
    want = {i: brute.strict(v) for i, v in enumerate(values) if brute.strict(v) is not None}
    assert got == want
    got = {r.line_no: tuple(r[c] for c in cols) for r in parse_goods_lenient(df).collect()}
    want = {i: brute.lenient(v) for i, v in enumerate(values) if brute.lenient(v) is not None}
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=lines_strategy)
def test_valid_plus_rejected_is_the_input(spark, values):
    df = _frame(spark, values)
    checked = validate_listings(df)
    assert checked.count() == len(values)
    valid = checked.where(F.col("reason").isNull()).count()
    assert valid + rejected_goods(df, "strict").count() == len(values)
    lenient_ok = parse_goods_lenient(df).where(F.col("price").isNotNull() & F.col("sales").isNotNull()).count()
    assert lenient_ok + rejected_goods(df, "lenient").count() == len(values)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(paths=st.lists(st.lists(st.sampled_from(["a", "b", "-", "--", "", " "]), max_size=8).map("".join), max_size=30))
def test_level_split_drops_only_trailing_empties(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r.parts for r in df.select(split_levels(F.col("p"), "--").alias("parts")).collect()]
    assert got == [brute.java_split(p, "--") for p in paths]


def test_province_rule(spark):
    addresses = ["江苏省宿迁市", "内蒙古自治区包头市", "内蒙古包头市", "北京市", "", "空", "省", " 安徽省", "内蒙古"]
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    got = [r.province for r in with_province(df).collect()]
    assert got == [brute.province(a) for a in addresses]


def test_band_edges(spark):
    prices = [0.0, 19.99, 20.0, 100.99, 101.0, 999999.99, 1000000.0, -0.01, float("nan"), None, 15000.0]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    got = [r.b for r in df.select(band_index(F.col("price")).alias("b")).collect()]
    assert got == [0, 0, 1, 2, 3, 22, None, None, None, None, 22]
    assert band_labels()[3] == "101-150" and band_labels()[-1] == "15000-1000000"


# Made-up lexicon with overlapping prefixes, an ASCII word and tags that are or are not nouns.
LEXICON = {"手机": "n", "手机壳": "nz", "手": "v", "机壳": "n", "USB": "en", "Type": "en", "充电": "vn",
           "充电器": "n", "器": "null", "大": "a"}
TITLE_PIECES = ["手", "机", "壳", "充", "电", "器", "大", " ", "USB", "usb", "C", "Type", "12", "3", "！", "🙂", "\r"]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(titles=st.lists(st.lists(st.sampled_from(TITLE_PIECES), max_size=12).map("".join), min_size=1, max_size=40))
def test_segmentation_matches_longest_match_walk(spark, titles):
    lexicon = spark.createDataFrame(list(LEXICON.items()), "word string, pos string")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, title string")
    terms = words.segment_titles(df, lexicon).collect()
    got = {}
    for r in sorted(terms, key=lambda r: (r.id, r.position)):
        got.setdefault(r.id, []).append((r.word, r.pos))
    want = {i: brute.segment(t, LEXICON) for i, t in enumerate(titles) if brute.segment(t, LEXICON)}
    assert got == want


def test_many_first_characters_still_match_the_longest_word(spark):
    lexicon = {chr(0x4E00 + i) + tail: "n" for i in range(60) for tail in ("", "机", "机壳")} | {"🙂a": "n", "-+": "n", "]x": "n"}
    titles = ["".join(chr(0x4E00 + i) + t for i in range(0, 70, 7) for t in ("机壳", "机", "x", "")), "🙂a🙂b-+-]x]", "机壳"]
    df = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    terms = words.segment_titles(df, spark.createDataFrame(list(lexicon.items()), "word string, pos string")).collect()
    for i, title in enumerate(titles):
        assert [(r.word, r.pos) for r in sorted(terms, key=lambda r: r.position) if r.id == i] == brute.segment(title, lexicon)
