"""Audits of the raw drops: unfit lines, price and total mismatches, repeated
drops, line versions, lookback misses, lateness and orphan references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.functions.money import line_price, round_half_up, to_money


def _keys(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


LINE_STATUSES = ("not_returned", "returned", "refunded")


def validate_lines(current: DataFrame, staged_orders: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Current lines with ``reason``: the first failing rule, NULL when the line passes.

    Rules in order: unknown_order, unknown_product, bad_quantity (NULL, at
    most 0 or fractional), missing_price (unit price, discount or total
    NULL), bad_status (NULL or not exactly not_returned, returned, refunded).
    """
    rows = (current.join(_keys(staged_orders, "order_id", "__order_ok"), "order_id", "left")
            .join(_keys(staged_products, "product_id", "__product_ok"), "product_id", "left"))
    q = F.col("quantity")
    reason = (F.when(F.col("__order_ok").isNull(), "unknown_order")
              .when(F.col("__product_ok").isNull(), "unknown_product")
              .when(q.isNull() | (q <= 0) | (q != F.floor(q)), "bad_quantity")
              .when(F.col("unit_price").isNull() | F.col("discount_pct").isNull() | F.col("total_price").isNull(),
                    "missing_price")
              .when(F.col("return_status").isNull() | ~F.col("return_status").isin(*LINE_STATUSES), "bad_status"))
    return rows.select(*current.columns, reason.alias("reason"))


def order_lines_quarantine(validated: DataFrame) -> DataFrame:
    """One row per unfit line with its drop day and reason."""
    return validated.where(F.col("reason").isNotNull()).select("order_item_id", "landing_day", "reason")


def clean_lines(validated: DataFrame) -> DataFrame:
    """Lines that pass every rule, raw columns only."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def line_price_check(current: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines whose stored total differs from quantity x unit price x (1 - discount) by more than a half cent."""
    cols = ["quantity", "unit_price", "discount_pct", "total_price"]
    rows = current
    for c in cols:
        rows = rows.where(F.col(c).isNotNull())
    expected = line_price("quantity", "unit_price", "discount_pct")
    out = rows.select("order_item_id", *cols, expected.alias("expected_total"))
    out = out.withColumn("difference", F.col("total_price") - F.col("expected_total"))
    return out.where(F.abs("difference") > tolerance)


def order_totals(staged_orders: DataFrame, staged_items: DataFrame) -> DataFrame:
    """Each order's total as the shop computes it, with its number of lines.

    expected_amount = round(Σ line total_price + shipping, 2) (exact decimals,
    half away from zero) when the status is exactly 'completed', else 0.
    Lines are summed per order before the join, so the join is one-to-one.
    """
    per_order = staged_items.groupBy("order_id").agg(
        F.sum(to_money("total_price")).alias("lines_total"), F.count(F.lit(1)).alias("line_count"))
    rows = staged_orders.join(per_order, "order_id", "left")
    gross = F.coalesce(F.col("lines_total"), F.lit(0).cast("decimal(38,6)")) + to_money("shipping_cost")
    expected = F.when(F.col("order_status") == "completed", round_half_up(gross, 2).cast("double")).otherwise(F.lit(0.0))
    return rows.select("order_id", "order_status", "total_amount", expected.alias("expected_amount"),
                       F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"))


def order_total_check(staged_orders: DataFrame, staged_items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders whose total differs from their recomputed total by more than a half cent, or is NULL."""
    out = order_totals(staged_orders, staged_items)
    return out.where(F.col("total_amount").isNull()
                     | (F.abs(F.col("total_amount") - F.col("expected_amount")) > tolerance))


def repeated_rows_per_day(df: DataFrame, table_name: str) -> DataFrame:
    """Per drop day: rows, and rows beyond the distinct whole rows (repeats)."""
    copies = df.groupBy(*df.columns).count()
    per_day = copies.groupBy("landing_day").agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_day.select(F.lit(table_name).alias("table_name"), "landing_day",
                          F.col("rows").cast("long").alias("rows"),
                          (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"))


def duplicate_load_days(tables: dict[str, DataFrame]) -> DataFrame:
    """Drop days loaded more than once, per transaction table."""
    parts = [repeated_rows_per_day(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("repeated_rows") > 0)


def line_version_history(order_lines: DataFrame) -> DataFrame:
    """Lines that arrived in more than one drop, with first and last drop day and status."""
    versions = order_lines.select("order_item_id", "landing_day", "return_status").distinct()
    out = versions.groupBy("order_item_id").agg(
        F.count_distinct("landing_day").alias("versions"),
        F.min("landing_day").alias("first_landing_day"), F.max("landing_day").alias("last_landing_day"),
        F.min_by("return_status", "landing_day").alias("first_status"),
        F.max_by("return_status", "landing_day").alias("last_status"))
    return out.where(F.col("versions") >= 2).select(
        "order_item_id", F.col("versions").cast("long").alias("versions"), "first_landing_day",
        "last_landing_day", "first_status", "last_status")


def lookback_miss_report(fact: DataFrame, order_lines: DataFrame, shop_orders: DataFrame,
                         lookback_days: int = 3) -> DataFrame:
    """Fact lines that a daily merge with a lookback never loads ('missing') or leaves outdated ('stale').

    A line can first be merged on the later of its first drop and its
    order's drop; a daily run only takes lines whose order date is within the
    lookback.  Later versions landing after the window never reach the fact.
    """
    line_days = order_lines.groupBy("order_item_id").agg(
        F.min("landing_day").alias("first_day"), F.max("landing_day").alias("latest_day"))
    order_days = shop_orders.groupBy("order_id").agg(F.min("landing_day").alias("order_day"))
    rows = (fact.where(F.col("order_date").isNotNull()).select("order_item_id", "order_id", "order_date")
            .join(line_days, "order_item_id", "inner").join(order_days, "order_id", "inner"))
    available = F.greatest("first_day", "order_day")
    limit = F.date_add("order_date", lookback_days)
    kind = F.when(available > limit, "missing").when(F.col("latest_day") > limit, "stale")
    late = F.when(available > limit, F.datediff(available, "order_date")).otherwise(
        F.datediff("latest_day", "order_date"))
    out = rows.select("order_item_id", "order_id", "order_date", available.alias("available_day"),
                      late.cast("long").alias("days_late"), kind.alias("kind"))
    return out.where(F.col("kind").isNotNull())


def late_arrival_profile(shop_orders: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """Rows per days between event date and drop day, with each lateness's share of its table.

    The share divides by a per-table total over the aggregated rows (one row
    per distinct lateness), not over the raw table.
    """
    parts = []
    for name, df, ts in (("shop_orders", shop_orders, "order_date"), ("stock_moves", stock_moves, "movement_date")):
        rows = df.where(F.col(ts).isNotNull())
        parts.append(rows.groupBy(F.datediff("landing_day", F.to_date(ts)).cast("long").alias("days_late"))
                     .agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)))
    out = parts[0].unionByName(parts[1])
    total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return out.select("table_name", "days_late", F.col("row_count").cast("long").alias("row_count"),
                      (F.col("row_count") / total).cast("double").alias("share"))


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 child_name: str, parent_name: str) -> DataFrame:
    """Child rows and distinct values whose non-NULL value has no parent (values counted before the anti-join)."""
    counts = child.where(F.col(column).isNotNull()).groupBy(column).count()
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    missing = counts.join(keys, column, "left_anti")
    return missing.agg(
        F.lit(child_name).alias("child_table"), F.lit(column).alias("child_column"),
        F.lit(parent_name).alias("parent_table"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_keys"))


def orphan_references(staged_items: DataFrame, staged_orders: DataFrame, staged_products: DataFrame,
                      staged_customers: DataFrame, movements: DataFrame) -> DataFrame:
    """Orphan counts for every key reference among the staged tables (four rows)."""
    parts = [
        orphan_count(staged_items, "order_id", staged_orders, "order_id", "stg_order_items", "stg_orders"),
        orphan_count(staged_items, "product_id", staged_products, "product_id", "stg_order_items", "stg_products"),
        orphan_count(staged_orders, "customer_id", staged_customers, "customer_id", "stg_orders", "stg_customers"),
        orphan_count(movements, "product_id", staged_products, "product_id", "stock_ledger", "stg_products"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def return_lag_profile(fact: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Returned lines per category by days from the order date to the drop that first carried the return.

    A line counts when its current version is returned or refunded (the
    fact's flag) and its order date is known; its return drop is the earliest
    drop day among its versions with a return flag.  share is the line's
    share of its category's returned lines (a window over one row per lateness).
    """
    flagged = order_lines.where(F.coalesce(F.col("return_status") != "not_returned", F.lit(False)))
    first_return = flagged.groupBy("order_item_id").agg(F.min("landing_day").alias("return_day"))
    rows = (fact.where(F.col("is_returned") & F.col("order_date").isNotNull())
            .join(first_return, "order_item_id", "inner"))
    out = rows.groupBy("category", F.datediff("return_day", "order_date").cast("long").alias("days_to_return")) \
        .agg(F.count(F.lit(1)).alias("returned_lines"))
    total = F.sum("returned_lines").over(Window.partitionBy("category"))
    return out.select("category", "days_to_return", F.col("returned_lines").cast("long").alias("returned_lines"),
                      (F.col("returned_lines") / total).cast("double").alias("share"))
