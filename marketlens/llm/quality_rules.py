"""Quality rules learned from labelled documents: an ordered list of threshold conjunctions."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.functions.evaluate import evaluated
from marketlens.llm.common import WORD, text_hash

#: What the rules may test: shares that do not grow with the length of a text; null where there is nothing to share.
SHARES = {
    "symbols_per_word": lambda: F.try_divide("n_symbols", "n_words"),
    "capitals_per_char": lambda: F.try_divide("n_capitals", "word_chars"),
    "repeated_word_share": lambda: F.try_divide("n_repeat_words", "n_words"),
    "repeated_line_share": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "chars_per_word": lambda: F.try_divide("word_chars", "n_words"),
}


def _repeated_words(words: Column, bits: Column) -> Column:
    """Sorted window keys: a hash of each three words in the high bits, its position in the low ones."""
    last = F.size(words) - 3
    key = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.call_function("shiftleft", key(i), bits).bitwiseOR(i.cast("long")))
    return F.when(last >= 0, F.sort_array(windows)).otherwise(F.array().cast("array<bigint>"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document, over its whole text (null counts as empty).

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur twice or more; and
    ``n_lines`` and ``n_capitals`` for the learned rules.
    """
    source = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    split = evaluated(
        source,
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        keep=["doc_id", "text_hash"],
    )
    bits = F.ceil(F.log2(F.size("words") + 1)).cast("int")
    keyed = evaluated(
        split,
        _repeated_words(F.col("words"), bits).alias("windows"),
        bits.alias("bits"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        keep=["doc_id", "text_hash", "n_symbols", "n_capitals"],
    )
    same = lambda x, i: F.call_function("shiftright", x.bitwiseXOR(F.get("windows", i)), F.col("bits")) == 0
    twice = F.filter("windows", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.transform(F.array(*map(F.lit, range(3))), lambda k: place(x) + k))))
    return keyed.select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.size(covered).cast("long").alias("n_repeat_words"), "n_lines", "n_capitals",
    )


def base_failed(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Too short to judge, or mostly repeated."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


Condition = tuple[str, bool, float]  # feature, whether it must be above, threshold


def _covers(rule: list[Condition], row: dict) -> bool:
    return all(row[f] is not None and (row[f] > t) == above for f, above, t in rule)


def _best_condition(rows: list[dict], features: list[str]) -> tuple[float, Condition | None]:
    """The condition that gains most information on bad rows (first-order inductive learner's gain)."""
    bad, total = sum(r["bad"] for r in rows), len(rows)
    best: tuple[float, Condition | None] = (0.0, None)
    for feature in features:
        ordered = sorted((r[feature], r["bad"]) for r in rows if r[feature] is not None)
        all_bad, below_bad = sum(b for _, b in ordered), 0
        for i, ((value, is_bad), (after, _)) in enumerate(zip(ordered, ordered[1:]), 1):
            below_bad += is_bad
            if value == after:
                continue
            for above, hit, size in ((False, below_bad, i), (True, all_bad - below_bad, len(ordered) - i)):
                if hit and (gain := hit * (log2(hit / size) - log2(bad / total))) > best[0] + 1e-9:
                    best = (gain, (feature, above, (value + after) / 2))
    return best


def learn_rules(rows: list[dict], features: list[str], min_precision: float = 0.95, min_covered: int = 5) -> list[list[Condition]]:
    """Learn conjunctions that cover bad rows, one after the other.

    Each is grown on two thirds of the rows not yet covered until it holds no good row,
    then loses its last conditions as long as that helps on the other third.  Learning
    ends when the next conjunction would be too imprecise or covers too few.
    """
    rules: list[list[Condition]] = []
    while any(r["bad"] for r in rows):
        grow = [r for i, r in enumerate(rows) if i % 3]
        check = [r for i, r in enumerate(rows) if i % 3 == 0]
        rule: list[Condition] = []
        inside = grow
        while any(r["bad"] for r in inside) and not all(r["bad"] for r in inside):
            _, condition = _best_condition(inside, features)
            if condition is None:
                break
            rule.append(condition)
            inside = [r for r in inside if _covers([condition], r)]

        def worth(length: int) -> tuple[float, int]:
            hit = [r["bad"] for r in check if _covers(rule[:length], r)]
            return ((2 * sum(hit) - len(hit)) / len(hit) if hit else -1.0, -length)

        if rule:
            rule = rule[: max(range(1, len(rule) + 1), key=worth)]
        covered = [r["bad"] for r in rows if _covers(rule, r)]
        if not rule or len(covered) < min_covered or sum(covered) < min_precision * len(covered):
            break
        rules.append(rule)
        rows = [r for r in rows if not _covers(rule, r)]
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: false at the first rule that holds, else true."""
    verdict = F
    for rule in rules:
        holds = F.lit(True)
        for feature, above, threshold in rule:
            value = SHARES[feature]()
            holds = holds & F.coalesce(value > threshold if above else value <= threshold, F.lit(False))
        verdict = verdict.when(holds, F.lit(False))
    return F.lit(True) if verdict is F else verdict.otherwise(F.lit(True))


def fit_rules(statistics: DataFrame, labels: DataFrame, fit_rows: int = 10_000) -> list[list[Condition]]:
    """Learn rules from at most ``fit_rows`` labelled documents that pass the base checks.

    ``labels`` has ``doc_id`` and ``quality`` (0: bad).  The documents with the smallest id hashes are
    taken, so reruns agree.  Without labelled bad documents there are no rules.
    """
    labelled = statistics.where(~base_failed()).join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "text_hash").limit(fit_rows)
    features = [share().cast("double").alias(name) for name, share in SHARES.items()]
    rows = chosen.select((F.col("quality") == 0).cast("int").alias("bad"), *features).collect()
    return learn_rules([r.asDict() for r in rows], list(SHARES))


def judge(statistics: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to text statistics."""
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & rules_column(rules))
