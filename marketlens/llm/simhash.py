"""SimHash near-duplicates: a self-join of fingerprints by walking their binary trie against itself."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.common import staged, text_hash
from marketlens.llm.components import connected_components

BITS = 64
#: Node pairs with up to this many value pairs are compared value by value.
LEAF_PAIRS = 64


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42, piece: int = 1 << 15) -> int:
    """SimHash of a UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    A-Z are lower-cased.  Fewer words than a shingle has count as one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    total = len(words) - span + 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:total]
    ends = ends[span - 1 :]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, piece):
        slices = map(joined.__getitem__, map(slice, starts[at : at + piece].tolist(), ends[at : at + piece].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, slices, repeat(seed)), ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash`` and ``fingerprint`` (a signed long)."""

    def compute(batches):
        for batch in batches:
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    source = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.col("text").cast("binary"))
    return source.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def _rotated(value: Column, bits: int) -> Column:
    if bits == 0:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits))


def trie_roots(values: DataFrame, max_distance: int) -> DataFrame:
    """Deal out ``fingerprint`` values so that any two close ones meet in one trie node.

    With ``max_distance`` + 1 blocks of bits, close values agree on a whole block.  Each
    value enters one trie per block, rotated to start with it, and in that trie
    no bit of the first levels may differ.  So each node there is only paired with itself.
    """
    width = BITS // (max_distance + 1)
    turns = F.explode(F.array(*[
        F.struct(F.lit(k * width).alias("turn"), _rotated(F.col("fingerprint"), k * width).alias("value"))
        for k in range(max_distance + 1)
    ]))
    return values.select(turns.alias("t")).select(
        "t.turn", F.lit(width).alias("depth"), F.shiftrightunsigned("t.value", BITS - width).alias("left"),
        F.shiftrightunsigned("t.value", BITS - width).alias("right"), F.lit(0).alias("spent"),
        F.lit(False).alias("on_right"), "t.value",
    )


PAIR = ["turn", "depth", "left", "right"]


def split_large_pairs(nodes: DataFrame, max_distance: int, limit: int, step: int = 4) -> DataFrame:
    """Replace node pairs with over ``limit`` values by the pairs of their descendants ``step`` levels down.

    The bits in which two descendants differ are added to what the pair has spent;
    pairs beyond ``max_distance`` are dropped, as none of their values are close.
    """
    depth, done = BITS // (max_distance + 1), []
    siblings = F.sequence(F.lit(0), F.lit((1 << step) - 1))
    alone, own, other = F.col("left") == F.col("right"), F.col("own"), F.col("other")
    while True:
        nodes = staged(nodes, "trie-pairs")
        sizes = nodes.groupBy(*PAIR).agg(F.count("*").alias("n"), (F.min("on_right") != F.max("on_right")).alias("met"))
        large = staged(sizes.where(F.col("n") > limit), "large-trie-pairs")
        if depth + step > BITS or large.isEmpty():
            done.append(nodes)
            return reduce(DataFrame.union, done)
        done.append(nodes.join(large, PAIR, "left_anti"))
        # A pair of two nodes of which one is empty holds no two values to compare.
        children = (
            nodes.join(large.where(alone | F.col("met")), PAIR, "left_semi")
            .withColumn("own", F.shiftrightunsigned("value", BITS - depth - step).bitwiseAND(F.lit((1 << step) - 1)))
            .withColumn("other", F.explode(siblings))
            .withColumn("spent", F.col("spent") + F.bit_count(own.bitwiseXOR(other)))
            .where(F.col("spent") <= max_distance)
            # Two children of one node form one pair, named with the smaller first.
            .withColumn("on_right", F.when(alone, own > other).otherwise(F.col("on_right")))
        )
        depth += step
        nodes = children.select(
            "turn", F.lit(depth).alias("depth"),
            (F.shiftleft("left", step) + F.when(F.col("on_right"), other).otherwise(own)).alias("left"),
            (F.shiftleft("right", step) + F.when(F.col("on_right"), own).otherwise(other)).alias("right"),
            "spent", "on_right", "value",
        )


def link_values(values: np.ndarray, roots: np.ndarray, start: int, max_distance: int, most: int = 1 << 18) -> np.ndarray:
    """Group values at up to ``max_distance`` bits from each other; returns each one's representative index.

    ``roots`` has a row (first, end, first, end) per node pair, each range sorted and
    alike in the bits above ``start``; a node paired with itself has equal ranges.  Both
    nodes of a pair are descended together, a level at a time; a pair is dropped
    once its prefixes differ in too many bits, or when all its values are already grouped.
    """
    parent = np.arange(len(values))
    ones: dict[int, np.ndarray] = {}

    def join(i, j):
        nonlocal parent
        while True:
            a, b = parent[i], parent[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, up := parent[parent]):
                parent = up

    stack = [(start, np.column_stack([roots, np.zeros(len(roots), np.int64)]))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > most:
            stack += [(level, pairs[:most]), (level, pairs[most:])]
            continue
        changes = np.concatenate([[0], np.cumsum(parent[1:] != parent[:-1])])
        a, b, c, d, _ = pairs.T
        grouped = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (parent[a] == parent[c])
        pairs = pairs[~grouped]
        a, b, c, d, spent = pairs.T
        small = (b - a) * (d - c) <= LEAF_PAIRS
        if level == BITS:
            small[:] = True
        if small.any():
            a, b, c, d = pairs[small, :4].T
            sizes = (b - a) * (d - c)
            pair = np.repeat(np.arange(len(sizes)), sizes)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            i, j = a[pair] + k // (d - c)[pair], c[pair] + k % (d - c)[pair]
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_distance)
            join(i[near], j[near])
            pairs = pairs[~small]
        if not len(pairs):
            continue
        if level not in ones:
            bit = (values >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        a, b, c, d, spent = pairs.T
        left, right = b - (ones[level][b] - ones[level][a]), d - (ones[level][d] - ones[level][c])
        apart = (a != c)  # a node with itself needs its two children paired only once
        below = np.concatenate([
            np.column_stack([a, left, c, right, spent]),
            np.column_stack([left, b, right, d, spent]),
            np.column_stack([a, left, right, d, spent + 1]),
            np.column_stack([left, b, c, right, spent + 1])[apart],
        ])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_distance)]
        if len(below):
            stack.append((level + 1, below))
    return parent


def _links(max_distance: int, piece: int = 200_000):
    """A function for ``mapInArrow`` that reads sorted node pairs and emits links to representatives."""

    def solve(rows: np.ndarray) -> pa.RecordBatch:
        values = rows[:, 5].view(np.uint64)
        new_pair = np.concatenate([[True], (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])
        new_side = new_pair | np.concatenate([[True], rows[1:, 4] != rows[:-1, 4]])
        first = np.flatnonzero(new_side)
        end = np.concatenate([first[1:], [len(rows)]])
        alone = rows[first, 2] == rows[first, 3]
        both = np.flatnonzero(~new_pair[first[1:]]) if len(first) > 1 else np.array([], np.int64)
        roots = np.concatenate([
            np.column_stack([first, end, first, end])[alone],
            np.column_stack([first[both], end[both], first[both + 1], end[both + 1]]),
        ])
        parent = link_values(values, roots, BITS // (max_distance + 1), max_distance)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        turn = rows[:, 0].astype(np.uint64)
        plain = np.where(turn == 0, values, (values >> turn) | (values << ((np.uint64(BITS) - turn) % np.uint64(BITS))))
        ends = [plain[linked].view(np.int64), plain[parent[linked]].view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 6), np.int64)
        for batch in batches:
            rows = np.column_stack([c.cast(pa.int64()).to_numpy(zero_copy_only=False) for c in batch.columns])
            held = np.concatenate([held, rows])
            if len(held) > piece:
                # Hold back the last pair, which the next batch may go on with.
                open_at = len(held) - 1 - np.argmax((held[::-1, :4] != held[-1, :4]).any(axis=1))
                if (held[open_at, :4] != held[-1, :4]).any():
                    yield solve(held[: open_at + 1])
                    held = held[open_at + 1 :]
        if len(held):
            yield solve(held)

    return links


def close_links(values: DataFrame, max_distance: int = 3, node_limit: int = 200_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Each node pair gives at most one link per value, to a representative of its group,
    so that a large group of near copies does not give all its pairs.
    """
    pairs = split_large_pairs(trie_roots(values, max_distance), max_distance, node_limit)
    rows = pairs.repartition(*PAIR).sortWithinPartitions(*PAIR, "on_right", "value")
    order = [*PAIR, F.col("on_right").cast("int"), "value"]
    return rows.select(*order).mapInArrow(_links(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, node_limit: int = 200_000) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint`` and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts without words have the
    fingerprint 0 and are linked like any other; null counts as such a text.
    """
    marked = staged(fingerprints(docs, shingle_words), "fingerprints")
    values = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_links(values, max_distance, node_limit))
    joined = values.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    joined = staged(joined, "fingerprint-groups")
    smallest = staged(joined.groupBy("root").agg(F.min("first_id").alias("component_id")), "group-ids")
    named = staged(joined.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")
