"""Versioned state: a batch is applied once; jobs write what they return; reruns are safe."""

import os

from pyspark.sql import functions as F

from compare import tables_dir
from marketlens.plans import listings, revenue, taxonomy
from marketlens.sinks import state
from marketlens.sinks.documents import read_documents
from marketlens.sources.tables import read_table


def test_report_jobs_overwrite_their_output(spark, scratch):
    d = tables_dir("sf0.001")
    lines = read_table(spark, d, "listing_lines")
    target = os.path.join(scratch, "label_rank")
    revenue.run_top_category_revenue(spark, lines, target)
    revenue.run_top_category_revenue(spark, lines, target)
    written = read_documents(spark, target, revenue.LABEL_RANK_SCHEMA)
    assert written.count() == 10
    assert sorted(r["rank"] for r in written.collect()) == list(range(1, 11))


def test_validation_job_partitions_the_input(spark, scratch):
    d = tables_dir("sf0.001")
    lines = read_table(spark, d, "listing_lines")
    out = listings.run_listing_validation(lines, os.path.join(scratch, "validated"))
    written = state.read_state(spark, out)
    assert written.count() == lines.count()
    assert written.where((F.col("status") == "valid") != F.col("reason").isNull()).count() == 0


def test_dimension_loads_reload_nothing(spark, scratch):
    d = tables_dir("sf0.01")
    labels_path = os.path.join(scratch, "label")
    read_table(spark, d, "label_store").write.parquet(labels_path)
    names = taxonomy.distinct_level1_categories(spark, d)
    first = taxonomy.run_label_dimension(spark, names, labels_path, os.path.join(scratch, "s1")).count()
    assert first > 0
    assert taxonomy.run_label_dimension(spark, names, labels_path, os.path.join(scratch, "s2")).count() == 0

    root = os.path.join(scratch, "hier")
    read_table(spark, d, "second_store").write.parquet(f"{root}/second")
    read_table(spark, d, "third_store").write.parquet(f"{root}/third")
    paths = taxonomy._paths(spark, d)
    labels = spark.read.parquet(labels_path)
    added = taxonomy.run_category_hierarchy(spark, paths, labels, f"{root}/second", f"{root}/third", f"{root}/st1")
    assert added.where(F.col("level") == 2).count() > 0 and added.where(F.col("level") == 3).count() > 0
    again = taxonomy.run_category_hierarchy(spark, paths, labels, f"{root}/second", f"{root}/third", f"{root}/st2")
    assert again.count() == 0


def test_new_ids_follow_the_stored_ones(spark):
    d = tables_dir("sf0.01")
    stored_max = read_table(spark, d, "second_store").agg(F.max("id")).first()[0]
    new = taxonomy.second_level_build(spark, d).orderBy("id").collect()
    assert [r.id for r in new] == list(range(stored_max + 1, stored_max + 1 + len(new)))
    assert [(r.name, r.label_id) for r in new] == sorted((r.name, r.label_id) for r in new)
