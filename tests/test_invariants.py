"""Cross-model invariants on the test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopwarehouse import jobs
from shopwarehouse.sources.tables import ShopTables
from tests.conftest import data_dir


def test_last_running_balance_is_net_change(spark):
    t = ShopTables(spark, os.path.join(data_dir(), "sf0.01"))
    ledger = jobs._ledger(t)
    last = ledger.groupBy("product_id").agg(
        F.coalesce(F.max_by("running_inventory_balance", "movement_sequence_num"), F.lit(0)).alias("final"))
    dim = jobs._dim_products(t).select("product_id", "net_inventory_change")
    joined = dim.join(last, "product_id", "left").select(
        "product_id", "net_inventory_change", F.coalesce("final", F.lit(0)).alias("final"))
    assert joined.where(F.col("net_inventory_change") != F.col("final")).count() == 0


def test_sequence_numbers_are_dense_per_product(spark):
    ledger = jobs._ledger(ShopTables(spark, os.path.join(data_dir(), "sf0.01")))
    per = ledger.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.max("movement_sequence_num").alias("m"),
                                           F.count_distinct("movement_sequence_num").alias("d"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0
