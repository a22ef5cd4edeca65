"""Merge arriving order lines into the order fact as their drops land.

Each drop day D acts as one batch: its lines (one row per line) become fact
rows joined to the orders landed by D and to the product list; lines whose
order date is NULL or before D - lookback are skipped.  A micro-batch may
carry several drop days; per line the row of its latest kept day is merged,
which is what merging the days one after another would leave.  Stored rows
carry their drop day as ``run_day`` and only a later one replaces them, so a
batch replayed after a restart, or an older drop that arrives late, changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarehouse.operators.dedup import first_per_key
from shopwarehouse.operators.merge import upsert_partitioned
from shopwarehouse.plans import staging
from shopwarehouse.plans.sales import FACT_COLUMNS, with_fact_columns
from shopwarehouse.streaming.sources import run_available


def _order_heads(shop_orders: DataFrame) -> DataFrame:
    heads = staging.stg_orders(shop_orders).select("order_id", "customer_id", "order_date", "order_status",
                                                   "payment_method", "shipping_cost")
    landed = shop_orders.groupBy("order_id").agg(F.min("landing_day").alias("order_landing"))
    return heads.join(landed, "order_id", "inner")


def _referenced(shop_orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the orders a micro-batch refers to (only these are staged for the batch)."""
    return shop_orders.join(batch.select("order_id").distinct(), "order_id", "left_semi")


def fact_rows_by_drop(lines: DataFrame, heads: DataFrame, products: DataFrame, lookback_days: int) -> DataFrame:
    """Fact rows for drop rows, each as of its own drop day; the latest kept day per line."""
    rows = first_per_key(lines, ["order_item_id", "landing_day"], [F.col("landing_day")])
    rows = staging.stage_item_rows(rows)
    prods = products.select("product_id", "category", "brand", "cost_price")
    joined = (rows.join(prods, "product_id", "inner").join(heads, "order_id", "inner")
              .where((F.col("order_landing") <= F.col("landing_day"))
                     & (F.col("order_date") >= F.date_sub(F.col("landing_day"), lookback_days))))
    latest = first_per_key(with_fact_columns(joined), ["order_item_id"], [F.col("landing_day").desc()])
    return latest.select(*FACT_COLUMNS, F.col("landing_day").alias("run_day"))


def run_fact_upsert(spark: SparkSession, stream: DataFrame, shop_orders: DataFrame, products: DataFrame,
                    target: str, work: str, checkpoint: str, lookback_days: int = 3) -> str:
    """Upsert each micro-batch of arriving lines into the fact at ``target`` by order_item_id."""
    prods = staging.stg_products(products)

    def publish(batch: DataFrame, batch_id: int) -> None:
        heads = _order_heads(_referenced(shop_orders, batch))
        rows = fact_rows_by_drop(batch, heads, prods, lookback_days)
        upsert_partitioned(spark, rows, target, "order_item_id", "order_date", f"{work}/stream_merge",
                           version_cols=["run_day"])

    run_available(stream.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return target
