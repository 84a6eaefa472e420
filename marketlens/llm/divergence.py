"""Compare the word use of sources: how far the term frequencies of two groups of texts lie apart.

The groups and terms of a language form a matrix of counts that is mostly zero.  It is cut into
tiles, each kept as a quadtree whose all-zero quadrants are not stored.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.arrow_words import split_words, text_slices
from marketlens.llm.common import staged
from marketlens.operators.numbering import numbered

#: What separates terms: all ASCII characters but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"
#: Groups, and terms, in a tile and in the smallest quadrants of its tree.
TILE, LEAF = 1024, 32
#: Frequencies are whole numbers of so many parts.
PARTS = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` that hold the term.

    Slices of documents are counted before anything is shuffled, so a common term or a large
    source costs a row per slice.
    """

    def count(batches):
        for part in text_slices(batches):
            words = split_words(part.column("text"), SEPARATORS)
            width = max(1, len(words.distinct))
            pairs, times = np.unique(words.text * width + words.ids, return_counts=True)
            groups = pa.StructArray.from_arrays(part.columns[:2], ["lang", "source"])
            spelled = [tuple(g.values()) for g in groups.to_pylist()]
            known = {g: i for i, g in enumerate(dict.fromkeys(spelled))}
            of_text = np.array([known[g] for g in spelled])
            cells, inverse, held = np.unique(of_text[pairs // width] * width + pairs % width, return_inverse=True, return_counts=True)
            n = np.bincount(inverse, weights=times, minlength=len(cells)).astype(np.int64)
            names = list(known)
            yield pa.RecordBatch.from_arrays([
                pa.array([names[g][0] for g in (cells // width).tolist()], pa.string()),
                pa.array([names[g][1] for g in (cells // width).tolist()], pa.string()),
                words.distinct.take(pa.array(cells % width)), pa.array(n), pa.array(held),
            ], ["lang", "source", "term", "n", "docs"])

    found = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(n: Column, size: Column, terms: Column, smoothing: int = 5) -> Column:
    """One more than the smoothed share of a term, in whole :data:`PARTS`; exact for any counts."""
    above = F.lit(PARTS).cast("decimal(10,0)") * (n + smoothing).cast("decimal(20,0)")
    whole = F.call_function("div", above, (size + smoothing * terms).cast("decimal(20,0)"))
    return F.when(terms > 0, 1 + whole).otherwise(0).cast("long")


# --- quadtrees ---------------------------------------------------------------


def quadtree(row: np.ndarray, column: np.ndarray, value: np.ndarray, zeros: np.ndarray, size: int = TILE):
    """The tree of a tile: None for an all-zero quadrant, an array for a smallest one, else its four quadrants.

    ``zeros`` has the frequency that a count of zero has in each row.
    """
    if not len(row):
        return None
    if size == LEAF:
        leaf = np.repeat(zeros[:, None], LEAF, axis=1)
        leaf[row, column] = value
        return leaf
    half = size // 2
    quadrants = {}
    for i, j in product((0, 1), repeat=2):
        inside = (row // half == i) & (column // half == j)
        quadrants[i, j] = quadtree(row[inside] - i * half, column[inside] - j * half, value[inside], zeros[i * half : (i + 1) * half], half)
    return quadrants


def add_differences(total: np.ndarray, a, b, zeros_a: np.ndarray, zeros_b: np.ndarray, columns: int, size: int = TILE) -> None:
    """Add to ``total[i, j]`` the absolute differences of row i of tree ``a`` and row j of tree ``b``.

    Both trees span the same ``columns`` terms.  Where both are zero, all terms differ alike and are
    priced at once; elsewhere both trees are walked down together.
    """
    if columns <= 0 or not total.size:
        return
    if a is None and b is None:
        total += columns * np.abs(zeros_a[:, None] - zeros_b)
    elif size == LEAF:
        left = zeros_a[:, None] if a is None else a[:, :columns]
        right = zeros_b[:, None] if b is None else b[:, :columns]
        total += np.abs(left[:, None, :] - right[None, :, :]).sum(axis=2)
    else:
        half = size // 2
        for i, j, k in product((0, 1), repeat=3):
            rows_a, rows_b = slice(i * half, (i + 1) * half), slice(j * half, (j + 1) * half)
            add_differences(
                total[rows_a, rows_b], a and a[i, k], b and b[j, k], zeros_a[rows_a], zeros_b[rows_b], min(half, columns - k * half), half
            )


def _tile_differences(batches):
    """For pairs of tiles over the same terms: the difference of each pair of their groups over these terms."""

    def tree(cells, zeros):
        parts = [cells.values.field(name).to_numpy() for name in ("row", "column", "value")] if cells.is_valid else [np.zeros(0, np.int64)] * 3
        return quadtree(*parts, zeros)

    for batch in batches:
        for i in range(batch.num_rows):
            lang, row_a, row_b, columns = (batch.column(c)[i].as_py() for c in ("lang", "row_a", "row_b", "columns"))
            zeros_a, zeros_b = (batch.column(c)[i].values.to_numpy() for c in ("zeros_a", "zeros_b"))
            total = np.zeros((len(zeros_a), len(zeros_b)), np.int64)
            add_differences(total, tree(batch.column("cells_a")[i], zeros_a), tree(batch.column("cells_b")[i], zeros_b), zeros_a, zeros_b, columns)
            first, second = np.nonzero(np.ones_like(total) if row_a < row_b else np.triu(np.ones_like(total), 1))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(first), pa.string()), pa.array(first + row_a * TILE), pa.array(second + row_b * TILE),
                pa.array(total[first, second]),
            ], ["lang", "a", "b", "value"])


def group_differences(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b``, ``value``: the summed frequency differences of each two groups of a language.

    ``groups`` has ``lang``, ``row`` (0, 1, ...), ``terms`` (of the language) and ``zero``, the frequency of an absent
    term; ``cells`` has ``lang``, ``row``, ``column`` and ``value`` of the terms that a group has.
    """
    tile = lambda name: F.floor(F.col(name) / TILE).cast("long").alias(f"{name}_tile")
    inside = lambda name: (F.col(name) % TILE).cast("long").alias(name)
    kept = cells.groupBy("lang", tile("row"), tile("column")).agg(
        F.collect_list(F.struct(inside("row"), inside("column"), "value")).alias("cells")
    )
    zeros = F.transform(F.sort_array(F.collect_list(F.struct("row", "zero"))), lambda x: x["zero"])
    rows = groups.groupBy("lang", "terms", tile("row")).agg(zeros.alias("zeros"))
    last = F.greatest(F.ceil(F.col("terms") / TILE) - 1, F.lit(0)).cast("long")
    grid = rows.withColumn("column_tile", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    tiles = staged(grid.join(kept, ["lang", "row_tile", "column_tile"], "left"), "term-tiles")
    a, b = (
        tiles.select("lang", "column_tile", "terms", *(F.col(c).alias(f"{new}_{x}") for c, new in (("row_tile", "row"), ("zeros", "zeros"), ("cells", "cells"))))
        for x in "ab"
    )
    pairs = a.join(b.drop("terms"), ["lang", "column_tile"]).where("row_a <= row_b")
    columns = F.least(F.lit(TILE), F.col("terms") - F.col("column_tile") * TILE).alias("columns")
    found = pairs.select("lang", "row_a", "row_b", columns, "zeros_a", "zeros_b", "cells_a", "cells_b").mapInArrow(
        _tile_differences, "lang string, a long, b long, value long"
    )
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


# --- the audit ---------------------------------------------------------------


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How the sources of each language differ from one another and from the language as a whole.

    ``docs`` has ``text``, ``lang`` and ``source``, where null counts as empty; other columns are ignored and each row is a
    document of its own.  Terms in fewer than ``min_docs`` documents of a language are left out.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair`` the item is another source of the language
    and the value the summed difference of all term frequencies.  In part ``term`` it is a term that the source
    uses more than the language does, and by how much; only the first ``top_terms`` are given.  Ties go to the item
    first in byte order.  An empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = staged(term_counts(texts), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    terms = staged(numbered(common.drop("docs"), "number", "term", "lang"), "terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_size"), F.min("number").alias("first_term"))
    sources = staged(numbered(texts.select("lang", "source").distinct(), "number", "source", "lang"), "sources")
    first = sources.groupBy("lang").agg(F.min("number").alias("first_source"))
    used = staged(counts.drop("docs").join(terms, ["lang", "term"]), "common-term-counts")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = staged(
        sources.join(first, "lang").join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
        .withColumn("row", F.col("number") - F.col("first_source")).drop("number", "first_source")
        .fillna(0, ["terms", "lang_size", "size"])
        .withColumn("zero", frequency(F.lit(0), F.col("size"), F.col("terms"))),
        "source-sizes",
    )
    cells = used.join(groups, ["lang", "source"]).withColumn("value", frequency(F.col("n"), F.col("size"), F.col("terms")))
    apart = group_differences(groups, cells.select("lang", "row", (F.col("number") - F.col("first_term")).alias("column"), "value"))
    both = apart.select("lang", "value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("ab"))
    named = lambda key, name: groups.select("lang", F.col("row").alias(key), F.col("source").alias(name))
    pairs = both.select("lang", "value", "ab.a", "ab.b").join(named("a", "source"), ["lang", "a"]).join(named("b", "item"), ["lang", "b"])
    above = F.col("value") - frequency(F.col("lang_n"), F.col("lang_size"), F.col("terms"))
    excess = cells.withColumn("value", above).where("value > 0").withColumnRenamed("term", "item")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)).select(columns)
    return ranked(pairs, "pair").union(ranked(excess, "term").where(F.col("rank") <= top_terms))
