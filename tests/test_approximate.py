"""Approximate and sampled queries stay within their stated bounds of the exact answers."""

import math

from compare import duck, tables_dir
from marketlens.plans import revenue
from marketlens.plans.reference_sql import GOODS_CTES

SCALE = "sf0.01"


def test_sampled_revenue_within_its_bound(spark):
    """Four standard deviations of the sample sum, plus what one or two drawn large lines add."""
    got = {r.province: r.revenue_estimate for r in revenue.sampled_province_revenue(spark, tables_dir(SCALE)).collect()}
    exact = duck(tables_dir(SCALE)).execute(
        f"WITH {GOODS_CTES} SELECT province, sum(revenue), sum(revenue * revenue), max(abs(revenue)) FROM lrev "
        "WHERE revenue IS NOT NULL GROUP BY province"
    ).fetchall()
    totals = {p: (float(s), float(sq), float(m)) for p, s, sq, m in exact}
    assert set(got) <= set(totals)
    for province, (total, squares, largest) in totals.items():
        if province in got:
            assert abs(got[province] - total) <= 4 * math.sqrt(99 * squares) + 200 * largest
