"""Estimated counts and quantiles for fast dashboards over large data.

Distinct counts use HLL sketches (``hll_sketch_agg``): a sketch is built per
group on each executor, only sketches cross the network, and a sketch stays
an exact list while a group is small, so tiny groups cost little memory and
are counted exactly.  With ``lg_k = 14`` the relative standard error is
about 0.8%.  Quantiles use ``percentile_approx``, whose rank error is at
most count / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarehouse.functions.dates import period_start
from shopwarehouse.functions.money import as_double, msum_exact

LG_K = 14


def approx_distinct(col: str, lg_k: int = LG_K):
    """Estimated number of distinct non-NULL values (0 for none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def daily_sales_approx(joined: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Daily sales per category and brand with estimated order and customer counts.

    One aggregation pass: no per-order pre-aggregation and no row expansion.
    Units, net revenue and profit are exact, with the finance mart's formulas.
    """
    t, d = F.col("total_price"), F.col("discount_pct")
    c = F.col("cost_price") * F.col("quantity")
    out = joined.groupBy("order_date", "category", "brand").agg(
        approx_distinct("order_id", lg_k).alias("approx_order_count"),
        approx_distinct("customer_id", lg_k).alias("approx_customer_count"),
        F.sum("quantity").alias("total_items"),
        msum_exact(t * (1 - d)).alias("net_revenue"),
        msum_exact(t * (1 - d) - c).alias("gross_profit"))
    return out.select("order_date", "category", "brand", "approx_order_count", "approx_customer_count",
                      F.col("total_items").cast("long").alias("total_items"),
                      as_double("net_revenue").alias("net_revenue"), as_double("gross_profit").alias("gross_profit"))


def product_reach_approx(fact: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Lines and estimated distinct buyers per product; partial sketches absorb a hot product."""
    out = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                         approx_distinct("customer_id", lg_k).alias("approx_buyers"))
    return out.select("product_id", F.col("lines").cast("long").alias("lines"), "approx_buyers")


def order_value_quantiles(staged_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly median, 90th and 99th percentile of completed order values; count and max exact."""
    rows = staged_orders.where((F.col("order_status") == "completed") & F.col("order_date").isNotNull()
                               & F.col("total_amount").isNotNull())
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    out = rows.groupBy(period_start("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("total_amount", probs, accuracy).alias("q"),
        F.max("total_amount").alias("max_amount"))
    return out.select("month_start", F.col("orders").cast("long").alias("orders"),
                      F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p90_amount"),
                      F.col("q")[2].alias("p99_amount"), "max_amount")
