"""Tokenising, language, page text and rule operators against libraries, brute force and known texts."""

import itertools
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe, language, main_text, quality_rules, token_counts, url_reputation, vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_BPE = os.path.join(FOLDER, "word_bpe_49k.json")
#: Made-up texts: empty, blank, capitals, control characters, special tokens, no white space, non-Latin.
ODD_TEXTS = [
    None, "", " \n\t", "It's THE thing's ΣΑΣ", "a\x1cb\x0bc\x85d", "x<|endoftext|>y <|startoftext|>", "ab" * 3000,
    "!?" * 700, "中文テスト 한국어 123½", "é İ ǅ", "the the the",
]


@pytest.fixture(scope="module")
def tokenizer():
    spec = json.load(open(WORD_BPE, encoding="utf-8"))
    library = Tokenizer.from_file(WORD_BPE)
    library.no_truncation()
    library.no_padding()
    return bpe.WordEncoder(spec), bpe.TextDecoder(spec), library


def test_ids_and_texts_equal_the_library(tokenizer):
    encoder, decoder, library = tokenizer
    rnd = random.Random(7)
    made_up = ["".join(rnd.choice("abcdeinorst'!,.é ") for _ in range(rnd.randrange(80))) for _ in range(500)]
    for text in [t or "" for t in ODD_TEXTS] + made_up:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert "".join(decoder.decode(ids, piece=3)) == library.decode(ids, skip_special_tokens=False)


def test_long_words_are_merged_in_windows(tokenizer):
    encoder, _, library = tokenizer
    rnd = random.Random(8)
    for letters in ("ab", "aeinrsth", "!?."):
        word = "".join(rnd.choice(letters) for _ in range(5000))
        assert len(word) > encoder.window
        assert [*encoder.encode_word(word)] == library.encode(word, add_special_tokens=False).ids


def test_encoding_a_table_keeps_every_row(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)) + [(None, "a"), (0, None)], "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, WORD_BPE), WORD_BPE).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert next(r for r in rows if r.doc_id == 10).decoded == "the</w> the</w> the</w>"
    assert bpe.encode_texts(docs.limit(0), WORD_BPE).count() == 0


def test_token_counts_equal_the_best_of_all_segmentations():
    scores = {b: -3.0 for b in (b"a", b"b", b"c")} | {b"ab": -4.0, b"bc": -4.5, b"abc": -9.0, b"ca": -5.5}
    words = ["".join(w).encode() for n in range(1, 7) for w in itertools.product("abc", repeat=n)]

    def best(word):
        found = []
        for cuts in itertools.product((0, 1), repeat=len(word) - 1):
            ends = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
            pieces = [word[a:b] for a, b in zip(ends, ends[1:])]
            if all(p in scores for p in pieces):
                found.append((-sum(scores[p] for p in pieces), len(pieces)))
        return min(found)[1]

    assert token_counts.token_counts(words, scores, 3) == {w: best(w) for w in words}


def test_word_probability_sums_over_all_segmentations():
    ranks = {b" ": 0, b"a": 1, b"b": 2, b" a": 3, b"ab": 4, b" ab": 5}
    chances = np.array([[0.1, 0.2], [0.2, 0.1], [0.1, 0.3], [0.2, 0.1], [0.3, 0.1], [0.1, 0.2]])
    scores = language.WordScores(ranks, chances)
    scores.add(["ab"])
    p = chances
    assert np.allclose(np.exp(scores["ab"]), p[5] + p[0] * p[4] + p[3] * p[2] + p[0] * p[1] * p[2])


def test_long_words_and_pieces_count_whole():
    chances = np.array([[0.1, 0.2], [0.4, 0.3], [0.5, 0.5]])
    scores = language.WordScores({b" ": 0, b"a": 1, b"a" * 20: 2}, chances)
    scores.add(["a" * 90, "a"])
    sums = [chances[0]]
    for n in range(1, 91):
        sums.append(sums[n - 1] * chances[1] + (sums[n - 20] * chances[2] if n >= 20 else 0))
    assert np.allclose(scores["a" * 90], np.log(sums[90])) and np.allclose(scores["a"], np.log(sums[1]))


def test_language_is_learned_from_labelled_texts(spark):
    # Made-up sentences in two languages.
    english, german = "the house and the garden were there with this", "das haus und der garten waren nicht auf dieser"
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 6)), lang) for i in range(60) for t, lang in ((english, "en"), (german, "de"))]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 ² !?", "de"), (902, "x", None)], "doc_id long, text string, lang string")
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    model = language.fit_pieces(docs.where("doc_id % 2 = 0"), path)
    new = spark.createDataFrame([(1, "there and with the garden"), (2, "nicht der garten"), (3, None), (4, "1 2 ²")], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_language(new, path, *model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    nothing = language.fit_pieces(docs.where("lang is null"), path)
    assert {r.lang_pred for r in language.predict_language(new, path, *nothing).collect()} == {"und"}


def test_language_of_texts_with_more_words_than_the_table_holds(spark):
    # Made-up words: all of five letters out of fourteen, some of which the first text has already.
    words = ["".join(w) for w in itertools.product("abdeghilmnorst", repeat=5)]
    docs = spark.createDataFrame([(1, " ".join(words[:9])), (2, " ".join(words))], "doc_id long, text string").coalesce(1)
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    chances = np.array([[0.4, 0.5], [0.6, 0.5]])  # the rarest piece decides
    found = language.predict_language(docs, path, ["en", "de"], chances, slice_rows=1).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "de"), (2, "de")]


def test_vocabulary_holds_every_byte():
    ranks = vocabulary.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    assert all(bytes([b]) in ranks for b in range(256))


def test_page_text_is_the_article():
    page = """<html><body><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use, well, cookies.</div>
    <article><h1>A &amp; b</h1><p>First,
    with <a title="x>y">a link</a>.<p>Second<br>line&nbsp;here</article><div class=comments><p>Nice, great, yes.</p></div>
    <aside>More</aside><form><p>Mail</p></form><script>var a = "<p>no</p>";</script><footer>(c)</footer>"""
    assert main_text.main_text(page) == "A & b\nFirst, with a link.\nSecond line here"


#: Made-up paragraphs for pages of different layouts.
STORY = ("The council met on Monday, and after a long debate it agreed, narrowly, to repair the bridge.", "Short one.")


@pytest.mark.parametrize("layout", [
    '<div class="wrapper has-sidebar"><div class="post">{}</div><div class="sidebarLeft"><p>Fine, warm, dry, all day.</p></div></div>',
    '<div class="with-nav"><main>{}</main></div><ol class="commentlist"><li><p>No, no, no, and once more, no, said I, and so say we all.</p></ol>',
    '<table><tr><td><ul class="menu"><li><a href="/">News, and more</a></ul></td><td>{}</td></tr></table>',
    '<header><p>All the news, every day</p></header><div>{}</div><div class="cookie-notice"><p>Cookies, and so on, and on, and on.</p></div>',
])
def test_article_is_found_in_any_layout(layout):
    page = layout.format("".join(f"<p>{p}</p>" for p in STORY))
    assert main_text.main_text(f"<body>{page}</body>") == "\n".join(STORY)


@pytest.mark.parametrize("layout", [
    '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar"><p>Fine, warm, dry, all day.</p></div></div>',
    '<form id="aspnetForm"><div><p>Search</p></div><div class="post">{}</div><div class="comments"><p>No, no, no, no, no, no, no, no.</p></div></form>',
    '<p><a href="/">Home</a></p><div class="sidebar-layout"><div id="page-with-menu">{}</div></div><form><p>Your mail</p></form>',
    '<div class="share-page"><article>{}</article></div><div class="related"><article><p>More, and more, of this.</p></article></div>',
    '<div class="post">{}</div><div class="comments"><article><p>No, no, no, no, no, no.</p></article><article><p>So, so, so, so.</p></article></div>',
    '<main>{}</main><div class="sidebar"><p>Fine, warm, dry, all day, and so on, and on, and on, and on, and on, and on, and on.</p></div>',
])
def test_article_is_kept_in_elements_named_after_its_surroundings(layout):
    page = layout.format("".join(f"<p>{p}</p>" for p in STORY))
    assert main_text.main_text(f"<head><title>x</title><body>{page}") == "\n".join(STORY)


def test_words_of_a_sentence_stay_whatever_they_are_named():
    page = '<main><p>Call <code>run()</code> <span class="hljs-comment"># starts it</span> and wait.<span class="notice"> It takes long.</span></p></main>'
    assert main_text.main_text(page) == "Call run() # starts it and wait. It takes long."


@pytest.mark.parametrize("page", ["", "<", "<p", "<a href='x>y", "<script>x", "</p></div><!-- y", "<div>" * 5000, "<nav>menu</nav>"])
def test_broken_pages_have_little_text(page):
    assert len(main_text.main_text(page)) <= 1


def test_text_statistics_equal_their_definition(spark):
    # Made-up texts with repeated words, lines and symbols.
    texts = ["a b c a b c", "x\nx\n \n \nx y", "a a a a", "# $\v%|", "one two", "p q r p q r p q s\n" * 3, None, "", "ß é " * 90]
    rows = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_rules_cover_bad_rows_by_thresholds():
    rnd = random.Random(3)
    rows = [{"x": rnd.random(), "y": rnd.random()} for _ in range(600)]
    for row in rows:
        row["bad"] = int(row["x"] > 0.7 and row["y"] < 0.5 or row["y"] > 0.95)
    rules = quality_rules.learn_rules(rows, ["x", "y"])
    wrong = [r for r in rows if any(quality_rules._covers(rule, r) for rule in rules) != bool(r["bad"])]
    assert len(rules) >= 2 and len(wrong) < 20
    assert quality_rules.learn_rules([], ["x"]) == quality_rules.learn_rules([{"x": 1.0, "bad": 0}], ["x"]) == []


def test_url_rules_and_reputation(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "spam.test/": "block", "good.test/a": "allow"}
    urls = ["http://A.Example.org/es/1?q", "https://example.org/en#x", "http://notexample.net/", None, "no url", "http://x.org",
            *[f"http://www.spam.test/{i}" for i in range(30)], "http://new.spam.test"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en", "org/", "allow")
    assert got[2][2:] == (None, "allow")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5] == ("x.org", "", None, "allow")
    assert got[36] == ("new.spam.test", "", None, "block")  # judged by its domain
    assert url_reputation.judge_urls(pages.limit(0), rules).count() == 0


def test_a_small_word_table_gives_the_same_scores():
    rnd = random.Random(2)
    words = ["".join(w) for w in itertools.product("abc", repeat=4)]
    texts = [Counter(rnd.choices(words, k=rnd.randrange(60))) for _ in range(40)]
    ranks = {b" ": 0, b"a": 1, b"b": 2, b"c": 3, b"ab": 4, b"bca": 5, b" ab": 6}
    chances = np.random.default_rng(1).random((7, 3))
    want, worded = language.WordScores(ranks, chances).totals(texts, len(texts))
    for limit in (1, 10, 100):
        table = language.WordScores(ranks, chances, limit)
        got, _ = table.totals(texts, len(texts))
        assert np.allclose(got, want) and (got[~worded] == 0).all() and len(table) + len(table.older) <= max(2, limit)


def judged(row, rules):
    """Base checks, then the rules, on plain numbers; a share of nothing fails every condition."""
    share = lambda a, b: row[a] / row[b] if row[b] else None
    shares = {
        "symbols_per_word": share("n_symbols", "n_words"), "capitals_per_char": share("n_capitals", "word_chars"),
        "repeated_word_share": share("n_repeat_words", "n_words"), "repeated_line_share": share("n_dup_lines", "n_lines"),
        "chars_per_word": share("word_chars", "n_words"),
    }
    failed = row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
    return not failed and not any(quality_rules._covers(rule, shares) for rule in rules)


def test_judging_with_any_rules_equals_plain_python(spark):
    # Made-up texts: none, empty, blank, and long ones with symbols, capitals and repeated lines.
    rnd = random.Random(5)
    texts = [None, "", " \n", "#"] + [" ".join(rnd.choice(("Ab", "c#d", "e\n", "f\nf\n", "ghijkl", "m|")) for _ in range(rnd.randrange(150))) for _ in range(60)]
    statistics = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    names = list(quality_rules.SHARES)
    for rules in ([], [[(n, above, t) for above, t in ((True, 0.1), (False, 3.0))] for n in names], [[("symbols_per_word", True, 0.2), ("symbols_per_word", False, 0.5)]]):
        rows = quality_rules.judge(statistics, rules).collect()
        assert [r.kept for r in rows] == [judged(r.asDict(), rules) for r in rows] and len(rows) == len(texts)


def test_rules_learned_from_labels_drop_bad_documents(spark):
    # Made-up documents: bad ones are full of symbols.
    text = lambda i, bad: " ".join(f"w{i}x{j}{'#%' if bad and j % 2 else ''}" for j in range(80))
    docs = spark.createDataFrame([(i, text(i, i % 3 == 0)) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(900, 0), (901, 0), (5000, 0)], "doc_id long, quality int")
    statistics = quality_rules.text_statistics(docs)
    kept = {r.doc_id for r in quality_rules.judge(statistics, quality_rules.fit_rules(statistics, labels)).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 3}


def test_counts_and_page_texts_of_tables_with_odd_rows(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    texts = [None, "", " \n", "the the", "the the", "x" * 30000]
    counts = token_counts.count_tokens(spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string"), path).collect()
    numbers = [r.n_tokens for r in sorted(counts, key=lambda r: (r.doc_id, r.n_tokens))]
    assert len(numbers) == len(texts) and numbers[:2] == [0, 0] and numbers[3] > 0
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
    page = "<main><p>One, two.</p></main>"
    pages = spark.createDataFrame([(1, "u", page), (1, "u", page), (None, None, None), (2, "v", "")], "page_id long, url string, html string")
    got = main_text.extract_main_text(pages.withColumn("text", pages.url)).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got) == [(0, "", 0), (1, "One, two.", 9), (1, "One, two.", 9), (2, "", 0)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_domains_of_hosts(spark):
    hosts = {"a.b.co.in": ("b.co.in", "co.in"), "x.y.com": ("y.com", "com"), "192.168.1.20": ("192.168.1.20", ""), "u@n.com.mx:80": ("n.com.mx", "com.mx"),
             "[::1]:80": ("[::1]", ""), "localhost": ("localhost", "localhost"), "": ("", "")}
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    domain = url_reputation.domain_of(df.host)
    assert {r.host: (r.d, r.s) for r in df.select("host", domain.alias("d"), url_reputation.suffix_of(domain).alias("s")).collect()} == hosts
    assert df.select(url_reputation.domain_of(df.host, "y[.]com").alias("d")).where("d = 'x.y.com'").count() == 1


def test_reputations_equal_the_posterior_by_hand(spark):
    outcomes = [("a.x.com", 1)] * 30 + [("a.x.com", 0)] * 2 + [("b.x.com", 1)] + [("c.y.com", 0)] * 40 + [("d.z.org", 0)] * 5
    found = url_reputation.host_reputations(spark.createDataFrame(outcomes, "host string, bad int"))
    means, prior = {"": (31 + 1) / (len(outcomes) + 2)}, lambda name: name.partition(".")[2]
    for level in ("suffix", "domain", "host"):
        cut = {"suffix": -1, "domain": -2, "host": -3}[level]
        units = {}
        for host, bad in outcomes:
            units.setdefault(".".join(host.split(".")[cut:]), []).append(bad)
        rates = [sum(u) / len(u) for u in units.values()]
        mean, middle = 31 / len(outcomes), sum(rates) / len(rates)
        between = sum((r - middle) ** 2 for r in rates) / len(rates) - mean * (1 - mean) * sum(1 / len(u) for u in units.values()) / len(units)
        weight = min(1000, max(1, mean * (1 - mean) / between - 1)) if between > 0 else 1000
        means |= {name: (sum(u) + weight * means[prior(name)]) / (len(u) + weight) for name, u in units.items()}
        for row in found[level].collect():
            size = len(units[row.name]) + weight
            assert abs(row.mean - means[row.name]) < 1e-9
            assert abs(row.lower - (row.mean - 1.645 * (row.mean * (1 - row.mean) / (size + 1)) ** 0.5)) < 1e-9
