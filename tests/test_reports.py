"""Reports over a few invented goods lines with results worked out by hand."""

import datetime as dt

import pytest

from marketlens.plans import listings, revenue

#: Invented lines: (day, line number, text).
LINES = [
    (1, 1, "a--b--c,红杯 蓝帽,江苏省南京市,10,0,2"),
    (8, 1, "a--b--c,红杯 蓝帽,江苏省南京市,12,0,3"),
    (8, 2, "a--b,红杯 红杯,江苏省苏州市,5,0,1"),
    (8, 3, "a--b--c,x,y,江苏省苏州市,7,0,1"),
    (9, 1, "a--b--c,蓝帽,江苏省南京市,面议,0,1"),
    (9, 2, "a--b--c,蓝帽,江苏省南京市,1,0,"),
    (9, 3, "a--b--c,1,江苏省南京市,1,0,many"),
]


@pytest.fixture()
def tables(spark, scratch):
    rows = [(f"goods/dt=2026-09-{d:02d}/a.csv", n, text, dt.datetime(2026, 9, d)) for d, n, text in LINES]
    spark.createDataFrame(rows, "file_name string, line_no long, value string, loaded_at timestamp").write.parquet(
        f"{scratch}/listing_lines.parquet"
    )
    spark.createDataFrame([("红杯", "n"), ("蓝帽", "n")], "word string, pos string").write.parquet(f"{scratch}/lexicon.parquet")
    return scratch


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_revenue_left_out_of_the_category_report(spark, tables):
    assert _rows(revenue.province_revenue_reconciliation(spark, tables)) == [("江苏省", 68, 7, 5, 56)]


def test_first_failing_line_of_each_file(spark, tables):
    assert _rows(listings.fail_fast_parse_report(spark, tables)) == [("goods/dt=2026-09-09/a.csv", 1, "price", "面议")]


def test_snapshot_has_the_newest_price_of_each_listing(spark, tables):
    got = {r.address: (r.price, r.sales, r.days, r.lowest_price, r.highest_price) for r in listings.listing_snapshot_job(spark, tables).collect()}
    assert got == {"江苏省南京市": (12.0, 3, 2, 10.0, 12.0), "江苏省苏州市": (5.0, 1, 1, 5.0, 5.0)}
