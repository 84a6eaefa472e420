"""Category trees, misspelt names and new words against brute force, and category revenue after corrected files."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from compare import duck, tables_dir
from marketlens.operators.discovery import new_words
from marketlens.operators.spelling import close_names
from marketlens.operators.trees import tree_totals
from marketlens.plans import corrections, taxonomy

NODE = "node string, parent string, value long"


def test_tree_totals_of_random_trees_and_long_chains(spark):
    rnd = random.Random(2)
    links = [("n0", None, 5)] + [(f"n{i}", f"n{rnd.randrange(max(0, i - 3), i)}", rnd.randrange(-5, 9)) for i in range(1, 120)]
    links += [("lone", None, 1), ("child", "unlisted", 7)]
    want = defaultdict(int)
    parents = {n: p for n, p, _ in links}
    for node, _, value in links:
        while node is not None:
            want[node] += value
            node = parents.get(node)
    assert {r.node: r.total for r in tree_totals(spark.createDataFrame(links, NODE)).collect()} == want


@pytest.mark.parametrize("links, problem", [
    ([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("d", None, 1), ("e", "d", 1)], "cycle"),
    ([("a", "a", 1)], "cycle"),
    ([("a", "b", 1), ("a", "c", 1)], "more than one parent"),
])
def test_links_that_are_no_tree_stop_the_job(spark, links, problem):
    with pytest.raises(ValueError, match=problem):
        tree_totals(spark.createDataFrame(links, NODE))


def edits(a, b):
    """Characters to insert, delete or replace, by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def near(name, known):
    distance = edits(name, known)
    return distance if 0 < distance <= (2 if min(len(name), len(known)) >= 5 else 1) else None


def test_close_names_equal_brute_force(spark):
    rnd = random.Random(9)
    make = lambda n: {"".join(rnd.choice("ab机🙂 ") for _ in range(rnd.randrange(9))) for _ in range(n)}
    names, known = make(150) | {"x" * 4000}, make(60)
    got = close_names(*(spark.createDataFrame([(i % 2, x) for x in s for i in (0, 1)], "level int, name string") for s in (names, known)), "level")
    want = sorted((level, a, b, near(a, b)) for level in (0, 1) for a in names for b in known if near(a, b))
    assert sorted(map(tuple, got.collect())) == want and want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_misspelt_categories_equal_brute_force_and_stay_out_of_the_load(spark, scale, scratch):
    con = duck(tables_dir(scale))
    lines = Counter()
    paths = [f[0] for (v,) in con.execute("SELECT value FROM listing_lines").fetchall() if len(f := brute.java_split(v, ",")) == 6]
    raw = [bytes(r).decode("gbk", "replace") for (r,) in con.execute("SELECT raw FROM category_lines").fetchall()]
    paths += [f[1] for v in raw if len(f := brute.java_split(v, "\t")) >= 2]
    for parts in (brute.java_split(p, "--") for p in paths):
        if len(parts) >= 3:
            lines.update(enumerate(parts[:3], 1))
    stored = {i: {r[0] for r in con.execute(f"SELECT {c} FROM {t}").fetchall()} for i, (c, t) in enumerate(
        (("label", "label_store"), ("name", "second_store"), ("name", "third_store")), 1)}
    want = sorted((i, name, known, near(name, known), n) for (i, name), n in lines.items() if name not in stored[i]
                  for known in stored[i] if abs(len(name) - len(known)) < 3 and near(name, known))
    got = taxonomy.misspelt_category_job(spark, tables_dir(scale)).collect()
    assert sorted((r.level, r.name, r.stored_name, r.distance, r.lines) for r in got) == want and want


def test_suspect_names_are_not_loaded(spark, scratch):
    path = "l1 string, l2 string, l3 string"
    paths = spark.createDataFrame([("家电", "手机配件", "耳机"), ("家电", "手机配伴", "音箱"), ("家电", "厨房", "锅子")], path)
    stores = (spark.createDataFrame([(1, "家电")], "id int, label string"), spark.createDataFrame([(1, "手机配", 1)], "id int, name string, label_id int"),
              spark.createDataFrame([(1, "锅", 1)], "id int, name string, second_id int"))
    got = taxonomy.run_misspelt_categories(spark, paths, paths.limit(0), stores, scratch)
    assert {(r.level, r.name) for r in got.collect()} == {(2, "手机配件"), (2, "手机配伴"), (3, "锅子")}
    assert {r.name for r in spark.read.parquet(f"{scratch}/second").collect()} == {"手机配"}


def test_planted_words_are_found_and_known_or_chance_ones_are_not(spark):
    # Made-up titles: characters drawn at random, and two words in every twentieth.
    rnd = random.Random(1)
    chars = [chr(0x4E00 + i) for i in range(300)]
    noise = lambda: "".join(rnd.choices(chars, k=rnd.randrange(9)))
    titles = [(f"{i}{noise()}龘龗{noise()}饕餮{noise()}" if i % 20 == 0 else f"{i}{noise()}{noise()}",) for i in range(600)]
    found = new_words(spark.createDataFrame(titles, "title string"), spark.createDataFrame([("饕餮",)], "word string")).collect()
    assert [(r.word, r.number) for r in found] == [("龘龗", 30)]


LINE = "file_name string, line_no long, value string"


def test_corrected_files_replace_what_they_added(spark, scratch):
    line = lambda label, price: f"{label}--b--c,t,x,{price},0,1"
    name = "goods/dt=2026-09-0{}/f.csv".format
    frame = lambda *rows: spark.createDataFrame([(name(f), i, v) for f, i, v in rows], LINE)
    first = frame((1, 1, line("a", 5)), (1, 1, line("a", 5)), (1, 2, line("b", 7)), (2, 1, line("a", 1)), (3, 1, line("c", 9)))
    totals = lambda df: {r.label: (r.revenue, r.lines) for r in df.collect()}
    assert totals(corrections.apply_files(spark, first, scratch, "1")) == {"a": (6, 2), "b": (7, 1), "c": (9, 1)}
    fix, gone = frame((1, 1, line("a", 50)), (1, 3, "junk")), frame((3, 1, ""))
    for batch in ("2", "2", "again"):  # a repeated batch, and the same content under another id
        assert totals(corrections.apply_files(spark, fix, scratch, batch)) == {"a": (51, 2), "c": (9, 1)}
    assert totals(corrections.apply_files(spark, gone.limit(0), scratch, "3", gone)) == {"a": (51, 2)}


def test_a_batch_reads_only_its_own_days(spark, scratch):
    frame = lambda day: spark.createDataFrame([(f"goods/dt=2026-09-{day:02d}/f.csv", 1, "a--b--c,t,x,1,0,1")], LINE)
    for day in range(1, 6):
        corrections.apply_files(spark, frame(day), scratch, str(day))
    kept = corrections.state.read_appended(spark, f"{scratch}/changes", corrections.CHANGE_SCHEMA)
    plan = corrections.of_days(kept, frame(3))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ = 2026-09-03", plan)
    assert corrections.of_days(kept, frame(3)).count() == 1
