"""Physical plans: pruned scans, no Python in the hot paths, no global sort under top-k."""

from compare import tables_dir
from marketlens.plans import revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_take_ordered(spark):
    plan = _plan(revenue.top_category_revenue(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(revenue.revenue_by_category(spark, tables_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:string>" in scan


def test_revenue_plan_parses_prices_once_and_no_unused_fields(spark):
    plan = _plan(revenue.revenue_by_category(spark, tables_dir("sf0.001")))
    assert plan.count("[eE]") == 1
    assert "comments" not in plan and "title" not in plan
