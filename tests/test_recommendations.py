"""Recommendation lists: complete, new to the customer, and led by the customer's own taste."""

from __future__ import annotations

import os
from collections import defaultdict

from shopwarehouse import jobs
from shopwarehouse.plans import recommendations
from shopwarehouse.sources.tables import ShopTables
from tests.conftest import data_dir


def test_lists_follow_taste_and_are_as_long_as_they_can_be(spark):
    # Made-up purchases: "a" buys books, "b" has bought every active product but one.
    products = [(f"book{k}", "Books", True) for k in range(4)] + [(f"toy{k}", None, True) for k in range(3)] + [("old", "Books", False)]
    bought = [("a", "book0")] * 12 + [("a", "book1"), ("b", "old")] + [("b", p) for p, _, active in products if active and p != "toy2"] + [("c", "toy0"), ("c", "toy1")] * 4
    lists = defaultdict(list)
    for r in recommendations.recommend(spark.createDataFrame(bought, "customer_id string, product_id string"),
                                       spark.createDataFrame(products, "product_id string, category string, is_active boolean"), k=4).orderBy("customer_id", "position").collect():
        assert r.position == len(lists[r.customer_id]) + 1
        lists[r.customer_id].append(r.product_id)
    assert lists["a"] == ["book2", "book3", "toy0", "toy1"] and lists["b"] == ["toy2"]
    assert len(lists) == 3 and len(lists["c"]) == 4 and not {"toy0", "toy1", "old"} & set(lists["c"])


def test_every_customer_gets_new_active_products(spark):
    t = ShopTables(spark, os.path.join(data_dir(), "odd"))
    purchases, products = jobs._purchases(t)
    bought, active = defaultdict(set), {r[0] for r in products.where("is_active").select("product_id").collect()}
    for r in purchases.collect():
        bought[r.customer_id].add(r.product_id)
    got = defaultdict(list)
    for r in jobs.product_recommendations(spark, t.root).orderBy("position").collect():
        got[r.customer_id].append((r.score, r.product_id))
    assert set(got) == {c for c, items in bought.items() if active - items}
    for customer, offers in got.items():
        named = {p for _, p in offers}
        assert len(named) == len(offers) == min(10, len(active - bought[customer])) and named <= active - bought[customer]
        assert offers == sorted(offers, key=lambda o: -o[0])


def test_hits_in_latest_orders(spark):
    purchases, products = jobs._purchases(ShopTables(spark, os.path.join(data_dir(), "sf0.01")))
    found = recommendations.measure_hits(purchases, products).first()
    assert found.new_products >= found.customers > 0
    # Taste must not cost more than chance against the best sellers.
    assert found.recommended_hits >= 0.8 * found.best_seller_hits > 0
