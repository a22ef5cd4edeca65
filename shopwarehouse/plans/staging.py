"""Staging layer: one clean row per business key, types fixed, audit time added.

Staged frames are lazy; Catalyst inlines them into every model that reads
them, so filters and column choices of the model reach the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarehouse.functions.dates import timestamp_lit
from shopwarehouse.functions.money import round_half_up
from shopwarehouse.operators.dedup import first_per_key, greatest_row_per_key, latest_version


def stg_customers(shoppers: DataFrame, loaded_at=None) -> DataFrame:
    """One row per known shopper.

    Rows without a customer_id are dropped.  An id sent with different details
    keeps its greatest row (columns compared left to right, NULL lowest).  The
    address is dropped; text keeps its case and spacing; the load time is stamped.
    """
    rows = greatest_row_per_key(shoppers.where(F.col("customer_id").isNotNull()), ["customer_id"])
    return rows.select(
        "customer_id", "first_name", "last_name", "email", "phone", "city", "state", "zip_code",
        F.col("join_date").cast("date").alias("join_date"), "loyalty_tier", "segment",
        F.col("credit_score").cast("long").alias("credit_score"),
        timestamp_lit(loaded_at).alias("loaded_at"),
    )


def stg_products(products: DataFrame, loaded_at=None) -> DataFrame:
    """One row per product; an id sent twice keeps its greatest row (higher price wins).

    Inactive products stay; categories are not corrected.  ``created_at``
    becomes a timestamp at midnight.
    """
    rows = greatest_row_per_key(products.where(F.col("product_id").isNotNull()), ["product_id"])
    return rows.select(
        "product_id", "sku", "name", "category", "subcategory", "brand", "cost_price",
        "selling_price", "weight", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        "is_active", "inventory_qty", timestamp_lit(loaded_at).alias("loaded_at"),
    )


STG_ORDER_COLUMNS = ["order_id", "customer_id", "is_guest", "order_timestamp", "order_date",
                     "order_status", "total_amount", "shipping_cost", "payment_method", "payment_status"]


def stg_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order, its time split into timestamp and date; status kept as sent.

    Rows of one order_id are copies of each other (each drop re-sends the
    whole header), so one per id remains.  Shipping address and drop day are
    dropped; guests and NULL flags stay.
    """
    rows = shop_orders.select(
        "order_id", "customer_id", "is_guest",
        F.col("order_date").alias("order_timestamp"),
        F.to_date("order_date").alias("order_date"),
        F.col("status").alias("order_status"),
        "total_amount", "shipping_cost", "payment_method", "payment_status",
    ).where(F.col("order_id").isNotNull())
    return greatest_row_per_key(rows, ["order_id"]).select(*STG_ORDER_COLUMNS)


def current_lines(order_lines: DataFrame) -> DataFrame:
    """The current version of each order line: the row from its latest drop."""
    return latest_version(order_lines.where(F.col("order_item_id").isNotNull()), "order_item_id", "landing_day")


STG_ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
                    "total_price", "return_status", "return_reason"]


def stage_item_rows(lines: DataFrame) -> DataFrame:
    """Line rows in staged form: quantity rounded half away from zero to a whole number."""
    return lines.withColumn("quantity", round_half_up("quantity").cast("long"))


def stg_order_items(order_lines: DataFrame) -> DataFrame:
    """Current version of each line, quantity rounded half away from zero to a whole number.

    Orphan order and product ids stay here; the fact drops them.
    """
    return stage_item_rows(current_lines(order_lines)).select(*STG_ITEM_COLUMNS)


def distinct_movements(stock_moves: DataFrame) -> DataFrame:
    """One row per movement_id (re-sent drops repeat a movement unchanged)."""
    rows = stock_moves.where(F.col("movement_id").isNotNull())
    rest = [c for c in rows.columns if c != "movement_id"]
    return first_per_key(rows, ["movement_id"], [F.col(c).desc_nulls_last() for c in rest])
