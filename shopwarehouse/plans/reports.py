"""Dashboard tiles and analysis reports over the core models.

Each report takes the model it summarises (fact, dimensions or marts) and
returns a small DataFrame.  Rates are divided as doubles and are NULL on a
zero divisor; money is summed exactly (see ``functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.functions.dates import iso_week, iso_year, period_start
from shopwarehouse.functions.money import as_double, msum, msum_exact, safe_divide
from shopwarehouse.functions.segments import discount_band
from shopwarehouse.operators.rollup import order_customer_rollup


def top_customers(dim_customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime value (NULL last, ties by id).

    ``orderBy().limit(k)`` runs as a per-partition top-k merged on one task,
    so no global sort; only the k survivors are numbered.
    """
    order = [F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = dim_customers.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "customer_id", "first_name", "last_name", "lifetime_value", "order_count")


def segment_summary(clv: DataFrame) -> DataFrame:
    """Customers, orders and revenue per lifecycle stage."""
    out = clv.groupBy("lifecycle_stage").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("order_count").alias("orders"),
        msum("total_revenue").alias("revenue"))
    return out.select("lifecycle_stage", F.col("customers").cast("long").alias("customers"),
                      F.col("orders").cast("long").alias("orders"), "revenue",
                      safe_divide("revenue", "customers").alias("avg_revenue_per_customer"))


def regional_performance(dim_customers: DataFrame) -> DataFrame:
    """Customers, ordering customers, orders and lifetime value per state and city (exact text)."""
    out = dim_customers.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("customers"), F.count("order_count").alias("ordering_customers"),
        F.sum("order_count").alias("orders"), msum("lifetime_value").alias("lifetime_value"))
    return out.select("state", "city", F.col("customers").cast("long").alias("customers"),
                      F.col("ordering_customers").cast("long").alias("ordering_customers"),
                      F.col("orders").cast("long").alias("orders"), "lifetime_value")


def category_return_rates(fact: DataFrame) -> DataFrame:
    """Share of lines returned or refunded, per category (a rate by line)."""
    out = fact.groupBy("category").agg(F.count(F.lit(1)).alias("lines"),
                                       F.count_if(F.col("is_returned")).alias("returned_lines"))
    return out.select("category", F.col("lines").cast("long").alias("lines"),
                      F.col("returned_lines").cast("long").alias("returned_lines"),
                      safe_divide("returned_lines", "lines").alias("return_rate"))


def product_revenue_share(dim_products: DataFrame) -> DataFrame:
    """Each product's revenue and its share of all product revenue.

    The total is one value, computed once as a scalar subquery and not joined.
    """
    total = dim_products.agg(msum("total_revenue")).scalar()
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.col("total_revenue"), total))
    return dim_products.select("product_id", "category", "total_revenue", share.alias("revenue_share"))


def stock_position(dim_products: DataFrame) -> DataFrame:
    """Units in and out and closing stock, taking the master's inventory_qty as opening stock."""
    return dim_products.select(
        "product_id", F.col("inventory_qty").alias("opening_stock"),
        (F.col("total_purchased") + F.col("total_returned")).cast("long").alias("units_in"),
        (-F.col("total_sold")).cast("long").alias("units_out"),
        (F.col("net_inventory_change") - F.col("total_purchased") - F.col("total_sold")
         - F.col("total_returned")).cast("long").alias("adjustments"),
        (F.col("inventory_qty") + F.col("net_inventory_change")).cast("long").alias("closing_stock"))


def _margin(profit: str, revenue: str):
    return F.when(F.col(revenue) == 0, F.lit(None).cast("double")).otherwise(safe_divide(profit, revenue))


def daily_margin_trend(daily_sales: DataFrame) -> DataFrame:
    """Net revenue, profit and margin per day from the finance mart (its double discount included)."""
    out = daily_sales.groupBy("order_date").agg(msum("net_revenue").alias("net_revenue"),
                                                msum("gross_profit").alias("gross_profit"))
    return out.select("order_date", "net_revenue", "gross_profit", _margin("gross_profit", "net_revenue").alias("margin"))


def category_comparison(daily_sales: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and margin per category over all days."""
    out = daily_sales.groupBy("category").agg(
        F.sum("total_items").alias("units"), msum("gross_revenue").alias("gross_revenue"),
        msum("net_revenue").alias("net_revenue"), msum("total_cost").alias("total_cost"),
        msum("gross_profit").alias("gross_profit"))
    return out.select("category", F.col("units").cast("long").alias("units"), "gross_revenue", "net_revenue",
                      "total_cost", "gross_profit", _margin("gross_profit", "net_revenue").alias("margin"))


def discount_impact(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue, discount given and profit per discount band.

    Discount given is list value minus charged price: quantity x unit_price - total_price.
    """
    given = F.col("quantity") * F.col("unit_price") - F.col("total_price")
    out = fact.groupBy(discount_band("discount_pct").alias("discount_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        msum("total_price").alias("revenue"), msum(given).alias("discount_given"),
        msum("gross_profit").alias("gross_profit"))
    return out.select("discount_band", F.col("lines").cast("long").alias("lines"),
                      F.col("units").cast("long").alias("units"), "revenue", "discount_given", "gross_profit")


def weekly_sales_iso(fact: DataFrame) -> DataFrame:
    """Sales per ISO week (Monday start) and category.

    The ISO year and week follow from the week's Monday, so grouping is by
    (week_start, category) and they are computed once per group.
    """
    rows = fact.where(F.col("order_date").isNotNull()).withColumn("week_start", period_start("order_date", "week"))
    out = rows.groupBy("week_start", "category").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("quantity").alias("units"),
        msum("total_price").alias("revenue"), msum("gross_profit").alias("gross_profit"))
    return out.select("week_start", iso_year("week_start").alias("iso_year"), iso_week("week_start").alias("iso_week"),
                      "category", F.col("order_count").cast("long").alias("order_count"),
                      F.col("units").cast("long").alias("units"), "revenue", "gross_profit")


def monthly_category_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales per category on a gap-free month x category grid (zeros where no sales).

    The grid has months x categories rows; the month span and the category
    list are both small, and the span bounds are scalar subqueries.
    """
    rows = fact.where(F.col("order_date").isNotNull()).withColumn("month_start", period_start("order_date", "month"))
    agg = order_customer_rollup(rows, ["month_start", "category"],
                                money={"revenue": F.col("total_price"), "total_cost": F.col("total_cost"),
                                       "gross_profit": F.col("gross_profit")})
    first = rows.agg(F.min("month_start")).scalar()
    last = rows.agg(F.max("month_start")).scalar()
    grid = rows.select("category").distinct().select(
        "category", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    a = agg.alias("a")
    g = grid.alias("g")
    joined = g.join(a, (F.col("g.month_start") == F.col("a.month_start"))
                    & F.col("g.category").eqNullSafe(F.col("a.category")), "left")
    z = F.lit(0)
    return joined.select(
        F.col("g.month_start").alias("month_start"), F.col("g.category").alias("category"),
        F.coalesce(F.col("a.lines"), z).cast("long").alias("lines"),
        F.coalesce(F.col("a.order_count"), z).cast("long").alias("order_count"),
        F.coalesce(F.col("a.customer_count"), z).cast("long").alias("customer_count"),
        F.coalesce(F.col("a.revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("a.total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.col("a.gross_profit"), F.lit(0.0)).alias("gross_profit"))


def return_reasons_summary(fact: DataFrame) -> DataFrame:
    """Returned lines, units and value per category and return reason (exact text)."""
    out = fact.where(F.col("is_returned")).groupBy("category", "return_reason").agg(
        F.count(F.lit(1)).alias("returned_lines"), F.sum("quantity").alias("returned_units"),
        msum("total_price").alias("returned_amount"))
    return out.select("category", "return_reason", F.col("returned_lines").cast("long").alias("returned_lines"),
                      F.col("returned_units").cast("long").alias("returned_units"), "returned_amount")


def top_products_per_category(dim_products: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue products per category (ties by product_id).

    The ``row_number() <= k`` filter is planned as a group limit that keeps
    at most k rows per category in each task before the shuffle.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc())
    ranked = dim_products.select("category", F.row_number().over(w).alias("rank"), "product_id",
                                 "total_revenue", "order_count")
    return ranked.where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("long").alias("rank"), "product_id", "total_revenue", "order_count")


def slow_moving_stock(dim_products: DataFrame) -> DataFrame:
    """Cold or never-sold products that still hold stock, with its value at cost."""
    on_hand = F.col("inventory_qty") + F.col("net_inventory_change")
    rows = dim_products.where(F.col("sales_status").isin("Cold", "Never Sold") & (on_hand > 0))
    return rows.select("product_id", "sales_status", on_hand.cast("long").alias("stock_on_hand"),
                       (on_hand * F.col("cost_price")).alias("stock_value"), "days_since_creation")


def payment_mix(staged_orders: DataFrame) -> DataFrame:
    """Orders and order value per month, payment method and payment status."""
    rows = staged_orders.where(F.col("order_date").isNotNull())
    out = rows.groupBy(period_start("order_date", "month").alias("month_start"), "payment_method",
                       "payment_status").agg(F.count(F.lit(1)).alias("orders"), msum("total_amount").alias("amount"))
    return out.select("month_start", "payment_method", "payment_status",
                      F.col("orders").cast("long").alias("orders"), "amount")


def product_daily_sales(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue and returned units per product and order day."""
    r = F.col("is_returned")
    out = fact.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), msum("total_price").alias("revenue"),
        F.count_if(r).alias("returned_lines"), F.sum(F.when(r, F.col("quantity"))).alias("returned_units"))
    return out.select("product_id", "order_date", F.col("lines").cast("long").alias("lines"),
                      F.col("units").cast("long").alias("units"), "revenue",
                      F.when(F.col("returned_lines") == 0, F.lit(0)).otherwise(F.col("returned_units"))
                      .cast("long").alias("returned_units"))


def guest_order_share(staged_orders: DataFrame) -> DataFrame:
    """Orders and order value per day split between guests, registered and unflagged orders."""
    g = F.col("is_guest")
    rows = staged_orders.where(F.col("order_date").isNotNull())
    out = rows.groupBy("order_date").agg(
        F.count_if(g == F.lit(True)).alias("guest_orders"),
        F.count_if(g == F.lit(False)).alias("registered_orders"),
        F.count_if(g.isNull()).alias("unflagged_orders"),
        msum_exact(F.when(g == F.lit(True), F.col("total_amount"))).alias("guest_amount"),
        msum_exact(F.when(g == F.lit(False), F.col("total_amount"))).alias("registered_amount"))
    return out.select("order_date", *[F.col(c).cast("long").alias(c) for c in
                                      ("guest_orders", "registered_orders", "unflagged_orders")],
                      F.coalesce(as_double("guest_amount"), F.lit(0.0)).alias("guest_amount"),
                      F.coalesce(as_double("registered_amount"), F.lit(0.0)).alias("registered_amount"))


def product_affinity(fact: DataFrame) -> DataFrame:
    """Pairs of products bought in one order: how often, and how much more often than chance (lift).

    Pairs are formed inside each order's list of products, so no row of a
    frequent product is joined with all orders that hold it.  Each pair comes
    once, with product_a before product_b.
    """
    baskets = fact.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    orders = baskets.agg(F.count(F.lit(1))).scalar()
    of_product = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    products = F.col("products")
    pairs = F.flatten(F.transform(products, lambda a, at: F.transform(
        F.slice(products, at + 2, F.size(products)), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    together = baskets.where(F.size("products") > 1).select(F.inline(pairs)).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        together = together.join(of_product.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                                 f"product_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
