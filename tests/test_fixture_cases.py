"""Hand-worked goods, taxonomy and merge cases with known answers."""

import datetime as dt
from decimal import Decimal

from marketlens.functions.regions import LISTED_PROVINCES
from marketlens.operators import documents, revenue
from marketlens.operators.catalog import extract_catalog_labels
from marketlens.operators.parse import line_revenue, parse_goods_lenient, parse_goods_strict, with_levels

GOODS = [
    "箱包皮具--功能箱包--休闲运动包,轻便折叠登山包 墨绿,江苏省徐州市,64.5,812,1930",
    "箱包皮具--功能箱包--书包,学生书包,江苏省南京市,20,3,10",
    "手机数码--手机配件--数据线,手机配件,内蒙古自治区包头市,100.99,1,4",
    "手机数码--手机配件--充电器,新款手机,江苏省苏州市,101,0,2,,",
    "手机数码--手机配件--耳机,红,宝蓝,内蒙古自治区赤峰市,50,0,3",
    "手机数码--手机配件,手机,吉林省长春市,19.99,0,5",
    "食品--饮料--可乐,可乐,北京市,3.5,0,100",
    "食品--饮料--可乐,可乐,浙江省杭州市,3,7,",
    "食品--饮料--可乐,可乐,浙江省杭州市,面议,0,1",
    "箱包皮具--功能箱包--书包,戒指,江苏省无锡市,1000000,0,1",
    "7,手机数码,x",
]


def goods_lines(spark):
    rows = [("goods/dt=2026-09-01/a.csv", i + 1, v, dt.datetime(2026, 9, 1, 8)) for i, v in enumerate(GOODS)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string, loaded_at timestamp")


def test_strict_and_lenient_parsers_keep_the_right_lines(spark):
    strict = parse_goods_strict(goods_lines(spark)).collect()
    assert sorted(r.line_no for r in strict) == [1, 2, 3, 4, 6, 7, 9, 10]
    assert [r.price for r in strict if r.line_no == 9] == [None]
    lenient = parse_goods_lenient(goods_lines(spark)).collect()
    assert sorted(r.line_no for r in lenient) == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    five = [r for r in lenient if r.line_no == 5][0]
    assert (five.title, five.address, five.price, five.sales) == ("红,宝蓝", "内蒙古自治区赤峰市", 50.0, 3)


def test_catalog_label_of_a_catalog_line(spark):
    labels = extract_catalog_labels(goods_lines(spark)).collect()
    assert [r.label_name for r in labels] == ["手机数码"]


def test_top_categories(spark):
    goods = line_revenue(with_levels(parse_goods_strict(goods_lines(spark))))
    top = revenue.top_categories_by_revenue(revenue.revenue_by_category(goods), 10).collect()
    assert [(r.rank, r.label, r.revenue) for r in top] == [(1, "箱包皮具", 1123720), (2, "手机数码", 602), (3, "食品", 300)]


def test_revenue_by_province(spark):
    goods = line_revenue(revenue.with_province(parse_goods_lenient(goods_lines(spark))))
    got = {r.province: r.revenue for r in revenue.revenue_by(goods, "province").collect()}
    assert got == {"江苏省": 1123922, "内蒙古自治区": 550, "北京市省": 300, "吉林省": 95}


def test_province_detail_documents(spark):
    goods = line_revenue(revenue.with_province(with_levels(parse_goods_strict(goods_lines(spark)))))
    by_pc = revenue.revenue_by(goods, "province", "l1").withColumnRenamed("l1", "label")
    docs = {r.province: [(d.label, d.value) for d in r.detail]
            for r in documents.province_detail_documents(spark, by_pc, LISTED_PROVINCES).collect()}
    assert docs.pop("江苏省") == [("箱包皮具", "1123720"), ("手机数码", "202")]
    assert docs.pop("内蒙古自治区") == [("手机数码", "400")]
    assert len(docs) == 9 and all(v == [] for v in docs.values())
