"""Prepare a training corpus: filter, deduplicate, mix and tokenise the documents table.

Each stage takes all documents that the one before it kept.  Stages are written out in
between, so a failed run costs one stage and not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm import bpe, digest_index, mixing, quality_rules, simhash
from marketlens.llm.common import apply_verdicts, staged
from marketlens.llm.queries import tokenizer_file
from marketlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the rules learned from ``labels``."""
    statistics = staged(quality_rules.text_statistics(docs), "text-statistics")
    rules = quality_rules.fit_rules(statistics, read_table(spark, tables_dir, "labels"))
    dropped = quality_rules.judge(statistics, rules).select("doc_id", "text_hash", "kept")
    return apply_verdicts(docs, staged(dropped, "quality-verdicts"), single=False)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    verdicts = digest_index.deduplicate(docs, digest_index.new_index(spark))
    return apply_verdicts(docs, staged(verdicts.select("doc_id", "text_hash", "kept"), "copy-verdicts"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return apply_verdicts(docs, staged(groups.select("doc_id", "text_hash", kept), "near-copy-verdicts"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source gives its share of the words."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", keep_distinct_texts),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
