"""A hand-made shop on the business thresholds, with results worked out by hand.

All rows below are made up for the test.  Report date 2025-05-31.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shopwarehouse.plans import customers, inventory, sales, staging
from shopwarehouse.sources import schemas

AS_OF = dt.date(2025, 5, 31)
LOADED = dt.datetime(2025, 5, 31, 2, 0)
DAY = dt.date(2025, 5, 31)


def T(s):
    return dt.datetime.fromisoformat(s)


def D(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    shoppers = [
        ("c1", "A", "B", "a@x", None, "1 St", "Town", "ST", "01234", D("2025-01-01"), "Gold", "Frequent", 700),
        ("c2", "C", "D", "c@x", None, "2 St", "Town", "ST", "01234", D("2025-01-01"), "Gold", "Frequent", 700),
        ("c3", "E", "F", "e@x", None, "3 St", "Town", "ST", "01234", D("2025-01-01"), "Gold", "Frequent", 700),
        ("c4", "G", "H", "g@x", None, "4 St", "Town", "ST", "01234", D("2025-05-31"), "Gold", "Frequent", 700),
        (None, "I", "J", "i@x", None, "5 St", "Town", "ST", "01234", D("2025-01-01"), "Gold", "Frequent", 700),
    ]
    prods = [
        ("p1", "s1", "n1", "Electronics", "x", "Acme", 100.0, 200.0, 1.0, D("2025-01-01"), True, 10),
        ("p2", "s2", "n2", "Clothing", "x", "Bolt", 10.0, 20.0, 1.0, D("2025-01-01"), True, 10),
        ("p3", "s3", "n3", "Books", "x", "Cove", 5.0, 8.0, 1.0, D("2025-01-01"), True, 10),
    ]
    orders = [
        ("o1", "c1", False, T("2025-05-01 10:00"), "completed", 500.0, "a", "b", "c", "d", "Card", "paid", 10.0, DAY),
        ("o2", "c2", False, T("2025-03-02 09:00"), "completed", 100.0, "a", "b", "c", "d", "Card", "paid", 0.0, DAY),
        ("o3", "c2", False, T("2025-02-21 09:00"), "returned", 0.0, "a", "b", "c", "d", "Card", "paid", 5.0, DAY),
        ("o4", None, True, T("2025-05-28 08:00"), "completed", 25.0, "a", "b", "c", "d", "Card", "paid", 5.0, DAY),
        ("o5", "c3", False, T("2025-03-01 12:00"), "cancelled", 0.0, "a", "b", "c", "d", "Card", "paid", 5.0, DAY),
        ("o6", None, True, T("2025-05-27 22:59"), "processing", 0.0, "a", "b", "c", "d", "Card", "paid", 5.0, DAY),
    ]
    lines = [
        ("i1", "o1", "p1", 3.0, 200.0, 0.25, 450.0, "not_returned", None, DAY),
        ("i2", "o1", "p2", 2.0, 20.0, 0.0, 40.0, "not_returned", None, DAY),
        ("i3", "o2", "p2", 5.0, 20.0, 0.0, 100.0, "not_returned", None, DAY),
        ("i4", "o3", "p1", 1.0, 200.0, 0.0, 200.0, "refunded", "damaged", DAY),
        ("i5", "o4", "p2", 1.0, 20.0, 0.0, 20.0, "not_returned", None, DAY),
        ("i6", "o5", "p9", 1.0, 7.0, 0.0, 7.0, "not_returned", None, DAY),
        ("i7", "o6", "p2", 1.0, 20.0, 0.0, 20.0, None, None, DAY),
    ]
    moves = [
        ("m1", "p1", T("2025-05-01 08:00"), 50, "purchase", "r", None, DAY),
        ("m2", "p1", T("2025-05-02 09:00"), -20, "sale", "r", None, DAY),
        ("m3", "p1", T("2025-05-02 09:00"), 5, "return", "r", None, DAY),
        ("m4", "p1", T("2025-05-03 10:00"), -3, "adjustment", "r", None, DAY),
        ("m5", "p2", T("2025-05-01 08:00"), 4, "adjustment", "r", None, DAY),
        ("m6", "p9", T("2025-05-01 08:00"), 0, "adjustment", "r", None, DAY),
    ]
    mk = spark.createDataFrame
    return {"shoppers": mk(shoppers, schemas.SHOPPERS), "products": mk(prods, schemas.PRODUCTS),
            "shop_orders": mk(orders, schemas.SHOP_ORDERS), "order_lines": mk(lines, schemas.ORDER_LINES),
            "stock_moves": mk(moves, schemas.STOCK_MOVES)}


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_fact(shop):
    fact = _by(sales.fact_orders(shop["order_lines"], shop["shop_orders"], shop["products"]), "order_item_id")
    assert sorted(fact) == ["i1", "i2", "i3", "i4", "i5", "i7"]
    expected = {"i1": (300, 150, False), "i2": (20, 20, False), "i3": (50, 50, False), "i4": (100, 100, True),
                "i5": (10, 10, False), "i7": (10, 10, False)}
    for k, (cost, profit, ret) in expected.items():
        assert (fact[k]["total_cost"], fact[k]["gross_profit"], fact[k]["is_returned"]) == (cost, profit, ret)


def test_daily_sales(shop):
    rows = sales.daily_sales(shop["order_lines"], shop["shop_orders"], shop["products"]).collect()
    got = {(r["order_date"].isoformat(), r["category"]): (r["gross_revenue"], r["total_discounts"], r["net_revenue"],
                                                          r["gross_profit"], r["returned_amount"], r["return_rate"])
           for r in rows}
    assert got == {
        ("2025-02-21", "Electronics"): (200, 0, 200, 100, 200, 1),
        ("2025-03-02", "Clothing"): (100, 0, 100, 50, 0, 0),
        ("2025-05-01", "Clothing"): (40, 0, 40, 20, 0, 0),
        ("2025-05-01", "Electronics"): (450, 112.5, 337.5, 37.5, 0, 0),
        ("2025-05-27", "Clothing"): (20, 0, 20, 10, 0, 0),
        ("2025-05-28", "Clothing"): (20, 0, 20, 10, 0, 0),
    }


def test_customers(shop):
    stg_c = staging.stg_customers(shop["shoppers"], LOADED)
    stg_o = staging.stg_orders(shop["shop_orders"])
    dim = _by(customers.dim_customers(stg_c, stg_o, AS_OF), "customer_id")
    assert {k: (r["order_count"], r["lifetime_value"], r["days_as_customer"], r["purchase_frequency_segment"])
            for k, r in dim.items()} == {"c1": (1, 500, 150, "One-Time"), "c2": (2, 100, 150, "Repeat"),
                                         "c3": (1, 0, 150, "One-Time"), "c4": (None, None, 0, "New")}
    clv = _by(customers.customer_lifetime_value(stg_o, stg_c, AS_OF), "customer_id")
    assert {k: (r["avg_order_value"], r["active_days"], r["orders_per_day"], r["days_since_last_order"],
                r["activity_segment"], r["value_segment"], r["projected_annual_value"], r["lifecycle_stage"])
            for k, r in clv.items()} == {
        "c1": (500, 1, 1, 30, "Active", "High Value", 182500, "Champion"),
        "c2": (50, 10, 0.2, 90, "Lapsing", "Medium Value", 3650, "At Risk"),
        "c3": (0, 1, 1, 91, "Inactive", "Low Value", 0, "Low Priority")}
