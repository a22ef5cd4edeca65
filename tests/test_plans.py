"""Physical plans stay JVM-side, never pair every row with every row, and
avoid the row expansion of several distinct counts."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopwarehouse import jobs
from shopwarehouse.sources.tables import ShopTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


MODELS = {
    "fact": lambda t: jobs._fact(t),
    "daily_sales": lambda t: jobs._daily_sales(t),
    "dim_customers": lambda t: jobs._dim_customers(t),
    "clv": lambda t: jobs._clv(t),
    "dim_products": lambda t: jobs._dim_products(t),
    "ledger": lambda t: jobs._ledger(t),
    "monthly": lambda t: jobs.reports.monthly_category_sales(jobs._fact(t)),
    "snapshot": lambda t: jobs.inventory.daily_stock_snapshot(jobs._ledger(t), jobs.staging.stg_products(t.products)),
    "share": lambda t: jobs.reports.product_revenue_share(jobs._dim_products(t)),
}


@pytest.mark.parametrize("name", sorted(MODELS))
def test_plan_is_jvm_side_without_pairing(spark, sf_small, name):
    plan = _plan(MODELS[name](ShopTables(spark, sf_small)))
    for node in PYTHON_NODES + PAIRING_NODES:
        assert node not in plan, f"{name} plans {node}"


def test_finance_mart_has_no_row_expansion(spark, sf_small):
    plan = _plan(jobs._daily_sales(ShopTables(spark, sf_small)))
    assert "Expand" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.reports.payment_mix(jobs.staging.stg_orders(ShopTables(spark, sf_small).shop_orders)))
    assert "shipping_address" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_lines_are_not_shuffled_by_product(spark, sf_small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs._fact(ShopTables(spark, sf_small)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin [order_id" in plan and "SortMergeJoin [product_id" not in plan
