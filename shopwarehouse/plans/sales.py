"""Order fact and finance mart.

Both start from the same join: the current version of each line, its order
header and its product.  The joined rows come out hash-partitioned by order_id,
so the first aggregation level of the finance mart (per order) needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarehouse.functions.ids import full_ids, short_ids
from shopwarehouse.functions.money import safe_divide
from shopwarehouse.operators.lookup import is_lookup
from shopwarehouse.operators.rollup import order_customer_rollup
from shopwarehouse.functions.segments import return_flag
from shopwarehouse.plans.staging import stg_order_items, stg_orders, stg_products

FACT_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "product_id", "category", "brand", "order_date",
    "order_status", "quantity", "unit_price", "discount_pct", "total_price", "total_cost",
    "gross_profit", "return_status", "return_reason", "payment_method", "shipping_cost", "is_returned",
]

# What lines take from their product and from their order.
PRODUCT_COLUMNS = ["product_id", "category", "brand", "cost_price"]
HEAD_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "payment_method", "shipping_cost"]


def joined_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines with their staged order and product; unmatched lines are dropped.

    Inputs are staged frames (one row per key), so the result has one row per
    order_item_id.  A product list of moderate size is sent whole to every task;
    with a larger one the lines are shuffled by product first, and Spark splits
    the hot product's partition.
    """
    prods = products.select(*PRODUCT_COLUMNS)
    heads = orders.select(*HEAD_COLUMNS)
    if is_lookup(prods):
        return items.join(heads, "order_id", "inner").join(F.broadcast(prods), "product_id", "inner")
    return items.join(prods, "product_id", "inner").join(heads, "order_id", "inner")


def line_profit(rows: DataFrame) -> DataFrame:
    """Add total_cost = cost_price x quantity and gross_profit = total_price - total_cost (NULL if an operand is)."""
    total_cost = F.col("cost_price") * F.col("quantity")
    return rows.withColumns({"total_cost": total_cost, "gross_profit": F.col("total_price") - total_cost})


def with_fact_columns(rows: DataFrame) -> DataFrame:
    """Joined lines with every column of the fact."""
    return line_profit(rows).withColumn("is_returned", return_flag("return_status"))


def lookback_filter(df: DataFrame, as_of, days: int = 3, date_col: str = "order_date") -> DataFrame:
    """Rows dated on or after ``as_of - days``, with no upper bound; NULL dates are left out."""
    return df.where(F.col(date_col) >= F.date_sub(F.lit(as_of).cast("date"), days))


def fact_orders_from_staged(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The fact from staged frames (used by full and incremental builds)."""
    return with_fact_columns(joined_lines(items, orders, products)).select(*FACT_COLUMNS)


def fact_orders(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Line-level order fact with cost, profit and return flag, built in full.

    total_cost = cost_price x quantity; gross_profit = total_price - total_cost
    (the discount is already inside total_price and is not applied again).
    is_returned is true for any return status other than exactly
    'not_returned'; NULL status is false.  Guests and every status stay.
    """
    return full_ids(short_fact_orders(order_lines, shop_orders, products))


def short_fact_orders(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with short ids, for models that join or group it further."""
    return fact_orders_from_staged(stg_order_items(short_ids(order_lines)), stg_orders(short_ids(shop_orders)), stg_products(short_ids(products)))


DAILY_SALES_KEYS = ["order_date", "category", "brand"]


def daily_sales_from_joined(rows: DataFrame) -> DataFrame:
    """Finance mart from joined lines.

    With t = total_price, d = discount_pct, c = cost_price x quantity:
    gross Σt, discounts Σt·d, net Σt(1-d), cost Σc, profit Σ(t(1-d) - c).
    The discount is applied to a price that already includes it, so this
    profit differs from the fact's; both formulas are the shop's definitions.

    Distinct orders and customers come from ``order_customer_rollup``.  Lines
    are unique after staging, so distinct lines and distinct returned lines
    are row counts.
    """
    t, d = F.col("total_price"), F.col("discount_pct")
    c = F.col("cost_price") * F.col("quantity")
    returned = return_flag("return_status")
    out = order_customer_rollup(
        rows, DAILY_SALES_KEYS,
        money={"gross_revenue": t, "total_discounts": t * d, "net_revenue": t * (1 - d),
               "total_cost": c, "gross_profit": t * (1 - d) - c,
               "returned_amount": F.when(returned, t).otherwise(F.lit(0.0))},
        counts={"total_items": F.col("quantity"), "returned_items": F.when(returned, 1).otherwise(0)},
    )
    return out.select(
        *DAILY_SALES_KEYS, "order_count", "customer_count", "total_items", "gross_revenue",
        "total_discounts", "net_revenue", "total_cost", "gross_profit", "returned_amount",
        "returned_items", safe_divide("returned_items", "lines").alias("return_rate"),
    )


def daily_sales(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Daily orders, customers, units, revenue, discount, cost, profit and returns per category and brand.

    Built from staging, not from the stored fact, so late lines that the
    incremental fact never receives still count here.
    """
    rows = joined_lines(stg_order_items(short_ids(order_lines)), stg_orders(short_ids(shop_orders)), stg_products(short_ids(products)))
    return daily_sales_from_joined(rows)
