"""As-of lookups, silences, rolling title counts and weighted samples."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from compare import duck, tables_dir
from marketlens.operators.history import dated_band_sales, unbroken_periods
from marketlens.operators.sampling import priority_sample
from marketlens.plans import revenue
from marketlens.plans.reference_sql import GOODS_CTES
from marketlens.sinks import state


def day(n):
    return dt.date(2026, 9, 1) + dt.timedelta(n)


def test_bands_follow_the_edges_of_their_day(spark):
    history = {day(5): (0, 10), day(2): (0, 5, 10, 99.5), day(8): (1, 2, 3)}
    rnd = random.Random(3)
    rows = [(day(rnd.randrange(12)), rnd.choice((0.0, 1.0, 4.99, 5.0, 10.0, 99.0, 99.5, -1.0, None)), rnd.choice((1, 2, None))) for _ in range(300)]
    want = {}
    for d, price, sales in rows + [(None, 1.0, 1)]:
        start = max((s for s in history if d and s <= d), default=None)
        if start is None or price is None or sales is None:
            continue
        for i, (lo, hi) in enumerate(zip(history[start], history[start][1:])):
            if lo <= price < hi:
                key = (start, i, f"{lo}-{hi}")
                want[key] = want.get(key, 0) + sales
    goods = spark.createDataFrame(rows + [(None, 1.0, 1)], "day date, price double, sales long")
    assert {tuple(r)[:3]: r.sales for r in dated_band_sales(goods, history).collect()} == want


def test_late_days_join_periods(spark):
    seen = [("a", day(n)) for n in (20, 0, 0, 7, 15)] + [(None, day(3)), ("b", None)]
    periods = lambda rows: sorted(map(tuple, unbroken_periods(spark.createDataFrame(rows, "k string, day date"), "k").collect()), key=str)
    assert periods(seen) == sorted([("a", day(0), day(7), 2), ("a", day(15), day(20), 2), (None, day(3), day(3), 1)], key=str)
    assert ("a", day(0), day(20), 5) in periods(seen + [("a", day(10))])


def test_weighted_sample_is_within_its_bound(spark):
    got = {r.province: r for r in revenue.weighted_sample_revenue(spark, tables_dir("sf0.01")).collect()}
    exact = duck(tables_dir("sf0.01")).execute(
        f"WITH {GOODS_CTES} SELECT province, sum(revenue), sum(abs(revenue)), count(*) FROM lrev WHERE revenue IS NOT NULL GROUP BY province").fetchall()
    k = -(-sum(n for *_, n in exact) // 100)
    whole = float(sum(a for _, _, a, _ in exact))
    assert sum(r.lines for r in got.values()) == k
    for province, total, part, _ in exact:
        estimate = got[province].revenue_estimate if province in got else 0.0
        assert abs(estimate - float(total)) <= 4 * math.sqrt(whole * float(part) / k) + 5 * whole / k


def test_sample_totals_are_right_on_average(spark):
    rnd = random.Random(6)
    rows = [(i % 3, rnd.choice((-1, 1)) * int(rnd.paretovariate(0.8))) for i in range(200)] + [(0, 0)] * 50
    table = spark.createDataFrame(rows, "k int, amount long").coalesce(1)
    exact = [sum(a for k, a in rows if k == i) for i in range(3)]
    runs = [{r.k: r.e for r in priority_sample(table, "amount", 10, seed).groupBy("k").agg(F.sum("estimate").alias("e")).collect()} for seed in range(12)]
    for i in range(3):
        values = [run.get(i, 0.0) for run in runs]
        mean = sum(values) / len(values)
        spread = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1) / len(values))
        assert abs(mean - exact[i]) <= 4 * spread + 1e-6
    assert priority_sample(table, "amount", 100).count() == len(rows)
    assert priority_sample(table.limit(0), "amount").count() == 0
