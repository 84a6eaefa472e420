"""Category dimension loads and lookups, catalog labels and person labels."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.fields import split_levels
from marketlens.operators import catalog as cat
from marketlens.operators import taxonomy as tx
from marketlens.operators.spelling import close_names
from marketlens.plans._common import strict_goods, strict_levels
from marketlens.session import run_dir
from marketlens.sinks import state
from marketlens.sinks.intermediate import written
from marketlens.sources.tables import read_table
from marketlens.sources.text import decode_bytes, recover_mixed_lines

#: Encoding of the category files.
CATEGORY_CHARSET = "gbk"


def decoded_category_lines(spark: SparkSession, tables_dir: str, charset: str = CATEGORY_CHARSET) -> DataFrame:
    """``(line_id, value)``: category lines decoded, bad bytes as U+FFFD."""
    raw = read_table(spark, tables_dir, "category_lines")
    return raw.select("line_id", decode_bytes(F.col("raw"), charset).alias("value"))


def category_line_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category line as text."""
    return decoded_category_lines(spark, tables_dir)


def _paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.category_paths(decoded_category_lines(spark, tables_dir))


def _stored_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same paths written out once, for jobs that read them several times."""
    folder = run_dir(spark, "category_paths")
    _paths(spark, tables_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def category_path_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three path levels of each category line that has them."""
    return _paths(spark, tables_dir).select("line_id", "l1", "l2", "l3")


def distinct_level1_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct level-1 names of two-field category lines, any depth."""
    return tx.distinct_top_categories(decoded_category_lines(spark, tables_dir))


def _stores(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "label_store"), read_table(spark, tables_dir, "second_store"),
            read_table(spark, tables_dir, "third_store"))


def run_label_dimension(spark: SparkSession, names: DataFrame, labels_path: str, staging: str) -> DataFrame:
    """Append level-1 names not yet in the dimension at ``labels_path``; return the new rows.

    The new rows are staged in a new folder under ``staging`` before the
    append, so they are numbered once
    against the stored ids; rerunning appends nothing.
    """
    labels = spark.read.parquet(labels_path)
    stage = f"{staging}/{uuid.uuid4().hex}"
    tx.build_label_dimension(names, labels).write.parquet(stage)
    new = spark.read.parquet(stage)
    new.write.mode("append").parquet(labels_path)
    return new


def top_label_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New level-1 rows for names not stored yet, appended to a copy of the dimension."""
    root = run_dir(spark, "label")
    read_table(spark, tables_dir, "label_store").write.parquet(f"{root}/label")
    names = distinct_level1_categories(spark, tables_dir)
    return run_label_dimension(spark, names, f"{root}/label", f"{root}/_staging").select(
        F.col("id").cast("int"), "label"
    )


def label_id_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored level-1 id of every level-1 name of three-level category paths, -1 if absent."""
    names = _paths(spark, tables_dir).select(F.col("l1").alias("label")).distinct()
    ids = tx.smallest_id_by(read_table(spark, tables_dir, "label_store"), "label", out="label_id")
    return names.join(ids, "label", "left").select(
        "label", F.coalesce(F.col("label_id"), F.lit(tx.MISSING_ID)).cast("int").alias("label_id")
    )


def second_level_id_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored level-2 id of every level-2 name of the category files, -1 if absent."""
    names = _paths(spark, tables_dir).select(F.col("l2").alias("name")).distinct()
    ids = tx.smallest_id_by(read_table(spark, tables_dir, "second_store"), "name", out="second_id")
    return names.join(ids, "name", "left").select(
        "name", F.coalesce(F.col("second_id"), F.lit(tx.MISSING_ID)).cast("int").alias("second_id")
    )


def second_level_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New level-2 rows for names not stored yet, with their parent label id."""
    labels, seconds, _ = _stores(spark, tables_dir)
    return tx.build_second_level(_paths(spark, tables_dir), labels, seconds)


def third_level_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New level-3 rows, one per (name, parent) not stored yet."""
    labels, seconds, thirds = _stores(spark, tables_dir)
    paths = _stored_paths(spark, tables_dir)
    new_seconds = tx.build_second_level(paths, labels, seconds)
    return tx.build_third_level(paths, seconds, new_seconds, thirds)


def third_level_build_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy level-3 load: every path line, minus names that are level-2 names."""
    labels, seconds, _ = _stores(spark, tables_dir)
    paths = _stored_paths(spark, tables_dir)
    new_seconds = tx.build_second_level(paths, labels, seconds)
    return tx.build_third_level_legacy(paths, seconds, new_seconds)


def run_category_hierarchy(spark: SparkSession, paths: DataFrame, labels: DataFrame, seconds_path: str,
                           thirds_path: str, staging: str) -> DataFrame:
    """Append new level-2 rows, then new level-3 rows, to the stored dimensions.

    New rows are computed against what is stored and staged in a new folder
    under ``staging`` before anything is appended, so the appends write exactly the
    rows that were numbered (re-evaluating after the level-2 append would
    find nothing new).  Level-2 rows go first because level-3 parents refer
    to them; a reload appends nothing.  Returns the appended rows as
    ``(level, id, name, parent_id)``.
    """
    seconds = spark.read.parquet(seconds_path)
    thirds = spark.read.parquet(thirds_path)
    stage = f"{staging}/{uuid.uuid4().hex}"
    tx.build_second_level(paths, labels, seconds).write.parquet(f"{stage}/second")
    new_seconds = spark.read.parquet(f"{stage}/second")
    tx.build_third_level(paths, seconds, new_seconds, thirds).write.parquet(f"{stage}/third")
    new_thirds = spark.read.parquet(f"{stage}/third")
    new_seconds.write.mode("append").parquet(seconds_path)
    new_thirds.write.mode("append").parquet(thirds_path)
    return new_seconds.select(F.lit(2).alias("level"), "id", "name", F.col("label_id").alias("parent_id")).unionByName(
        new_thirds.select(F.lit(3).alias("level"), "id", "name", F.col("second_id").alias("parent_id"))
    )


def category_hierarchy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New level-2 and level-3 rows appended to copies of the stored dimensions."""
    labels, seconds, thirds = _stores(spark, tables_dir)
    root = run_dir(spark, "category_hierarchy")
    seconds.write.parquet(f"{root}/second")
    thirds.write.parquet(f"{root}/third")
    added = run_category_hierarchy(spark, _stored_paths(spark, tables_dir), labels, f"{root}/second", f"{root}/third",
                                   f"{root}/_staging")
    return added.select(F.col("level").cast("int"), F.col("id").cast("int"), "name", F.col("parent_id").cast("int"))


def run_dimension_repair(spark: SparkSession, labels: DataFrame, seconds: DataFrame, thirds: DataFrame, target: str) -> DataFrame:
    """Merge category rows stored twice and write the repaired dimensions under ``target``.

    ``target/label``, ``target/second`` and ``target/third`` replace what an earlier run left there, and
    ``target/removed`` lists every removed row with the id of its ``survivor``.  Returns the surviving rows.
    """
    found = f"{target}/_staging-{uuid.uuid4().hex}"
    tx.repair_dimension(labels, seconds, thirds).write.parquet(found)
    repaired = spark.read.parquet(found)
    kept = tx.surviving_rows(repaired)
    tables = {
        "label": kept.where("level = 1").select("id", F.col("name").alias("label")),
        "second": kept.where("level = 2").select("id", "name", F.col("parent_id").alias("label_id")),
        "third": kept.where("level = 3").select("id", "name", F.col("parent_id").alias("second_id")),
        "removed": repaired.where("id <> survivor").select("level", "id", "name", "survivor"),
    }
    for name, rows in tables.items():
        state.commit_state(spark, f"{target}/{name}", uuid.uuid4().hex, rows)
    return kept


def category_dimension_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored category dimension without the rows that reruns stored twice."""
    return run_dimension_repair(spark, *_stores(spark, tables_dir), run_dir(spark, "repaired_dimension"))


def run_charset_recovery(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Recover lines (``line_id``, ``raw``) that are each UTF-8 or GBK.

    ``target/lines`` holds the recovered lines as UTF-8 text and ``target/quarantine`` those valid in
    neither; both replace an earlier run's.  Returns all lines with ``charset`` and ``value``.
    """
    found = f"{target}/_staging-{uuid.uuid4().hex}"
    recover_mixed_lines(lines).write.parquet(found)
    judged = spark.read.parquet(found)
    bad = F.col("charset") == "bad"
    state.commit_state(spark, f"{target}/lines", uuid.uuid4().hex, judged.where(~bad).select("value"), fmt="text")
    state.commit_state(spark, f"{target}/quarantine", uuid.uuid4().hex, judged.where(bad).select("line_id", "raw"))
    return judged.select("line_id", "charset", "value")


def mixed_charset_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category lines decoded in the charset that each was written in, so that no name is garbled."""
    lines = read_table(spark, tables_dir, "category_lines").select("line_id", "raw")
    return run_charset_recovery(spark, lines, run_dir(spark, "recovered_lines"))


def category_dimension_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension flattened to one row per level-3 entry."""
    labels, seconds, thirds = _stores(spark, tables_dir)
    return tx.flatten_dimension(labels, seconds, thirds)


def unknown_category_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods category paths the stored dimension does not know, with line counts."""
    labels, seconds, thirds = _stores(spark, tables_dir)
    return tx.unknown_paths(strict_levels(spark, tables_dir), labels, seconds, thirds)


def catalog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.extract_catalog_labels(read_table(spark, tables_dir, "catalog_lines"))


def catalog_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each label name occurs in catalog records."""
    return cat.label_counts(catalog_labels(spark, tables_dir))


def run_catalog_labels(lines: DataFrame, target: str) -> None:
    """Append the label names of catalog records to the table at ``target``, duplicates kept."""
    cat.extract_catalog_labels(lines).write.mode("append").parquet(target)


def run_person_labels(lines: DataFrame, target: str) -> None:
    """Append the trimmed names of ``id name`` lines to the label table at ``target``."""
    cat.extract_trimmed_labels(lines).write.mode("append").parquet(target)


def catalog_label_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append catalog label names (duplicates kept) to the catalog table."""
    target = run_dir(spark, "catalog")
    run_catalog_labels(read_table(spark, tables_dir, "catalog_lines"), target)
    return spark.read.parquet(target)


def person_label_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the trimmed names of ``id name`` lines as label rows."""
    target = run_dir(spark, "person_label")
    run_person_labels(read_table(spark, tables_dir, "person_lines"), target)
    return spark.read.parquet(target)


def level_names(paths: DataFrame) -> DataFrame:
    """``(level, name, lines)``: the names on each level of ``(l1, l2, l3)`` paths, with the lines that have them."""
    counted = paths.groupBy("l1", "l2", "l3").count()
    names = F.array(*(F.struct(F.lit(i).alias("level"), F.col(f"l{i}").alias("name")) for i in (1, 2, 3)))
    return counted.select("count", F.inline(names)).groupBy("level", "name").agg(F.sum("count").alias("lines"))


def run_misspelt_categories(spark: SparkSession, paths: DataFrame, listed: DataFrame, stores: tuple[DataFrame, DataFrame, DataFrame],
                            target: str) -> DataFrame:
    """Report names that look like misspelt stored ones, and load only the other new names.

    ``paths`` are those of the category files, which fill the dimensions, ``listed`` those of goods lines; both have
    ``l1``, ``l2`` and ``l3``.  ``target/suspects`` holds the report until someone decides.  Paths with a reported name are
    kept out of the load of ``target/second`` and ``target/third``, copies of the stored levels.
    """
    labels, seconds, thirds = stores
    known = labels.select(F.lit(1).alias("level"), F.col("label").alias("name")).union(seconds.select(F.lit(2), "name")).union(thirds.select(F.lit(3), "name"))
    names = level_names(paths.select("l1", "l2", "l3").union(listed.select("l1", "l2", "l3"))).join(known, ["level", "name"], "left_anti")
    names = written(names, "new_category_names")
    close_names(names, known, "level").join(names, ["level", "name"]).select("level", "name", "stored_name", "distance", "lines").write.parquet(
        f"{target}/suspects"
    )
    suspects = spark.read.parquet(f"{target}/suspects")
    sure = paths
    for i in (1, 2, 3):
        sure = sure.join(suspects.where(F.col("level") == i).select(F.col("name").alias(f"l{i}")), f"l{i}", "left_anti")
    seconds.write.parquet(f"{target}/second")
    thirds.write.parquet(f"{target}/third")
    run_category_hierarchy(spark, written(sure, "sure_paths"), labels, f"{target}/second", f"{target}/third", f"{target}/_staging")
    return suspects


def misspelt_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names of goods and category files that look like misspellings of stored ones."""
    levels = F.col("_levels")
    goods = strict_goods(spark, tables_dir, ("category_path",)).select(split_levels(F.col("category_path")).alias("_levels")).where(F.size(levels) >= 3)
    listed = goods.select(*(F.get(levels, i - 1).alias(f"l{i}") for i in (1, 2, 3)))
    return run_misspelt_categories(spark, _stored_paths(spark, tables_dir), listed, _stores(spark, tables_dir), run_dir(spark, "misspelt_categories"))
