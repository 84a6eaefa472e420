"""No arrival is lost: tables of many files, files in parts, new checkpoints, and odd lines and names."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from marketlens.operators.audit import late_files, repeated_lines
from marketlens.operators.numbering import numbered
from marketlens.operators.parse import line_revenue, parse_goods_lenient, parse_goods_strict, rejected_goods
from marketlens.plans import revenue, taxonomy
from marketlens.sinks import state
from marketlens.sinks.documents import read_documents


def _rows(df):
    return sorted(map(str, df.collect()))


def test_only_prices_beyond_a_double_are_rejected(spark):
    lines = spark.createDataFrame([("a--b--c,t,x,1e30,0,5",), ("a--b--c,t,x,1e999,0,5",), ("a--b--c,t,x,2,0,5",)], "value string")
    assert [r.revenue for r in line_revenue(parse_goods_strict(lines)).collect()] == [10]
    assert [(r.value, r.reason) for r in rejected_goods(lines).collect()] == [("a--b--c,t,x,1e999,0,5", "bad_price")]


def test_a_load_can_stop_at_unreadable_numbers(spark):
    good = spark.createDataFrame([("a--b--c,t,x,1,0,5",), ("only,three,fields",)], "value string")
    bad = good.union(spark.createDataFrame([("a--b--c,t,x,1,0,many",)], "value string"))
    for parse in (parse_goods_strict, parse_goods_lenient):
        assert [r.sales for r in parse(good, on_error="fail").collect()] == [5]
        assert sorted((r.sales for r in parse(bad).collect()), key=str) == [5, None]
        with pytest.raises(Exception, match="unreadable sales"):
            parse(bad, on_error="fail").collect()


def test_late_files_use_utc_and_skip_names_without_a_day(spark):
    rows = [("goods/dt=2026-09-01/a.csv", 1790000000), ("goods/other.csv", 1790000000)]
    lines = spark.createDataFrame(rows, "file_name string, s long").select("file_name", F.timestamp_seconds("s").alias("loaded_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        found = late_files(lines).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    midnight = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc).timestamp()
    assert [r.lag_hours for r in found] == [(1790000000 - midnight) / 3600]


def test_repeated_lines(spark):
    rows = [("f", "x", dt.datetime(2026, 9, 1))] * 2 + [("g", "y", dt.datetime(2026, 9, 1)), ("g", " ", dt.datetime(2026, 9, 1))]
    found = repeated_lines(spark.createDataFrame(rows, "file_name string, value string, loaded_at timestamp")).collect()
    assert [(r.value, r.copies, r.files) for r in found] == [("x", 2, 1)]


def test_numbers_follow_the_global_order(spark):
    words = ["b", "a", "ab", "abc", "abd", "手机", "手", "", "B"]
    rows = [(w, n) for n in (2, 1) for w in words]
    got = {(r.number, r.word): r.at for r in numbered(spark.createDataFrame(rows, "word string, number int"), "at", "word", "number").collect()}
    assert [got[k] for k in sorted(got)] == list(range(1, len(rows) + 1))


def test_reports_are_replaced_and_label_tables_grow(spark, scratch):
    lines = spark.createDataFrame([("a--b--c,t,江苏省南京市,10,0,1",)], "value string")
    labels = spark.createDataFrame([("7,手机,x",)], "value string")
    for _ in range(2):
        revenue.run_province_revenue(lines, f"{scratch}/report")
        revenue.run_province_details(spark, lines, f"{scratch}/details", provinces=None)
        taxonomy.run_catalog_labels(labels, f"{scratch}/labels")
    assert read_documents(spark, f"{scratch}/report", revenue.PROVINCE_RANK_SCHEMA).count() == read_documents(spark, f"{scratch}/details", revenue.PROVINCE_DOC_SCHEMA).count() == 1
    assert spark.read.parquet(f"{scratch}/labels").count() == 2
