"""The corpus operators applied to whole tables, each with its production parameters.

Every function takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm import (
    bpe, digest_index, divergence, language, main_text, mixing, quality_rules, resampling, sharding, simhash, token_counts, url_reputation, warc,
)
from marketlens.llm.common import staged
from marketlens.session import run_dir
from marketlens.sources.tables import read_table

#: Which parts of which sites are allowed or blocked whatever their reputation.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with sources weighed 1, 2, 3, 1, ... takes of each document."""
    return mixing.mixed_sizes(read_table(spark, tables_dir, "documents"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token number, and digests of ids and decoded text, of every document."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.decode_ids(bpe.encode_texts(docs, path), path))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the records read back."""
    archives = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), archives)
    records = warc.archived_payloads(warc.read_archives(spark, archives))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model over a byte vocabulary."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return counts.drop("text_hash")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether rules learned from the labelled ones keep it."""
    statistics = staged(quality_rules.text_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    rules = quality_rules.fit_rules(statistics, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge(statistics, rules).drop("text_hash", "n_lines", "n_capitals")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by site rules, else by the reputation of its host."""
    return url_reputation.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = language.predict_language(docs, path, *language.fit_pieces(docs.where(~held_out), path))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when each text is kept once, differences in white space aside."""
    docs = read_table(spark, tables_dir, "documents")
    return digest_index.deduplicate(docs, digest_index.new_index(spark)).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word use of each source differs from the other sources and from its language."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target, longest=1).select("doc_id", "n_features", "weight", "score", "rank")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 16 shards of nearly equal bytes."""
    placed = sharding.shard_slots(read_table(spark, tables_dir, "documents"))
    nothing = F.lit(None).cast("int").alias("grown_shard")  # cuts move when a shard is added
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", nothing)
