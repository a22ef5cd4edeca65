"""Where rows and money go between the daily drops and the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.functions.money import MONEY_SUM, as_double, msum_exact
from shopwarehouse.functions.segments import return_flag
from shopwarehouse.operators.dedup import greatest_row_per_key


def _or_zero(x) -> Column:
    return F.coalesce(x, F.lit(0).cast(MONEY_SUM))


def revenue_reconciliation(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month: order totals, fact revenue and the mart's net revenue, and what explains their differences.

    Takes the staged lines, orders and products.  Order totals hold shipping
    and are 0 unless the order is completed; lines of unknown products are in
    no fact row; the mart takes the discount a second time.  What is then left
    is ``unexplained``.  All sums are exact decimals until the last step.
    """
    month = F.trunc("order_date", "month").alias("month_start")
    completed = F.coalesce(F.col("order_status") == "completed", F.lit(False))
    totals = orders.groupBy(month).agg(
        _or_zero(msum_exact("total_amount")).alias("order_amount"),
        _or_zero(msum_exact(F.when(completed, F.col("shipping_cost")))).alias("shipping"))
    price, known = F.col("total_price"), F.col("known").isNotNull()
    lines = items.join(products.select("product_id", F.lit(True).alias("known")), "product_id", "left").join(
        orders.select("order_id", "order_date", "order_status"), "order_id")
    revenue = lines.groupBy(month.alias("of_month")).agg(
        msum_exact(F.when(known, price)).alias("fact_revenue"),
        msum_exact(F.when(known & ~completed, price)).alias("not_completed_revenue"),
        msum_exact(F.when(~known & completed, price)).alias("unknown_product_revenue"),
        msum_exact(F.when(known, price * (1 - F.col("discount_pct")))).alias("mart_net_revenue"))
    parts = ["fact_revenue", "not_completed_revenue", "unknown_product_revenue", "mart_net_revenue"]
    rows = totals.join(revenue, F.col("month_start").eqNullSafe(F.col("of_month")), "left").select(
        "month_start", "order_amount", "shipping", *[_or_zero(F.col(c)).alias(c) for c in parts])
    c = F.col
    unexplained = c("fact_revenue") - (c("order_amount") - c("shipping") + c("not_completed_revenue") - c("unknown_product_revenue"))
    return rows.select(
        "month_start", *[as_double(x).alias(x) for x in ("order_amount", "shipping", "not_completed_revenue", "unknown_product_revenue")],
        as_double(unexplained).alias("unexplained"), as_double("fact_revenue").alias("fact_revenue"),
        as_double(c("fact_revenue") - c("mart_net_revenue")).alias("mart_gap"), as_double("mart_net_revenue").alias("mart_net_revenue"))


def revenue_restatements(order_lines: DataFrame, shop_orders: DataFrame, staged_orders: DataFrame,
                         staged_products: DataFrame) -> DataFrame:
    """Revenue and returns of each order month as known at the end of every later month.

    A version of a line counts from the month in which it and its order have
    landed until the month before its next version's.  It adds its amounts at
    the start of that span and takes them back after its end, so a running sum
    over months gives every known state without building the fact once per
    month.
    """
    def month(day) -> Column:
        return F.trunc(day, "month")
    versions = greatest_row_per_key(order_lines, ["order_item_id", "landing_day"])
    following = F.lead("landing_day").over(Window.partitionBy("order_item_id").orderBy("landing_day"))
    landed = shop_orders.groupBy("order_id").agg(F.min("landing_day").alias("order_landing"))
    rows = (versions.withColumn("next_landing", following)
            .join(staged_products.select("product_id"), "product_id")
            .join(staged_orders.select("order_id", "order_date").join(landed, "order_id"), "order_id")
            .where(F.col("order_date").isNotNull())
            .select(month("order_date").alias("order_month"), "total_price", return_flag("return_status").alias("is_returned"),
                    F.greatest(month("landing_day"), month("order_landing"), month("order_date")).alias("since"),
                    month("next_landing").alias("until"))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))
    changes = F.array(F.struct(F.col("since").alias("known_month"), F.lit(1).alias("sign")),
                      F.struct(F.col("until").alias("known_month"), F.lit(-1).alias("sign")))
    sign = F.col("sign")
    changed = (rows.select("order_month", "total_price", "is_returned", F.inline(changes)).where(F.col("known_month").isNotNull())
               .groupBy("order_month", "known_month").agg(
                   F.sum(sign).alias("lines"), msum_exact(F.col("total_price") * sign).alias("revenue"),
                   msum_exact(F.when(F.col("is_returned"), F.col("total_price") * sign)).alias("returned")))
    last = order_lines.select("landing_day").unionAll(shop_orders.select("landing_day")).agg(month(F.max("landing_day"))).scalar()
    grid = changed.groupBy("order_month").agg(F.sum("lines").alias("n")).where(F.col("n") > 0).select(
        "order_month", F.explode(F.sequence("order_month", last, F.expr("INTERVAL 1 MONTH"))).alias("known_month"))
    w = Window.partitionBy("order_month").orderBy("known_month")
    revenue = _or_zero(F.sum("revenue").over(w))
    return grid.join(changed, ["order_month", "known_month"], "left").select(
        "order_month", "known_month", F.coalesce(F.sum("lines").over(w), F.lit(0)).alias("fact_lines"), revenue.alias("revenue"),
        _or_zero(F.sum("returned").over(w)).alias("returned")).select(
        "order_month", "known_month", "fact_lines", as_double("revenue").alias("revenue"), as_double("returned").alias("returned_revenue"),
        as_double(F.col("revenue") - F.lag("revenue").over(w)).alias("revenue_change"))


def _traced(table: str, rows: DataFrame, outcome: Column) -> DataFrame:
    """Outcomes of rows that stand for ``copies`` equal ones: one has the outcome, the others are repeats."""
    each = F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("n")),
                   F.struct(F.lit("repeated").alias("outcome"), (F.col("copies") - 1).alias("n")))
    return rows.select("landing_day", F.inline(each)).where(F.col("n") > 0).groupBy("landing_day", "outcome").agg(
        F.sum("n").alias("row_count")).select(F.lit(table).alias("table_name"), "landing_day", "outcome", "row_count")


def row_lineage(order_lines: DataFrame, shop_orders: DataFrame, stock_moves: DataFrame, staged_orders: DataFrame,
                staged_products: DataFrame, fact: DataFrame) -> DataFrame:
    """Where every delivered row ends in the warehouse, counted per table, landing day and outcome.

    Lines: repeated, superseded by a later drop, unknown_order, unknown_product
    or in_fact.  Orders: repeated, in_fact or no_fact_lines.  Movements:
    repeated or in_ledger.
    """
    copies = F.count(F.lit(1)).alias("copies")
    # Dealt by line first, so that counting copies and looking for later drops share one shuffle.
    lines = order_lines.select("order_item_id", "landing_day", "order_id", "product_id").repartition("order_item_id").groupBy(
        "order_item_id", "landing_day").agg(copies, F.first("order_id").alias("order_id"), F.first("product_id").alias("product_id"))
    lines = lines.withColumn("later", F.lead("landing_day").over(Window.partitionBy("order_item_id").orderBy("landing_day")))
    lines = lines.join(staged_orders.select("order_id", F.lit(True).alias("order_known")), "order_id", "left").join(
        staged_products.select("product_id", F.lit(True).alias("product_known")), "product_id", "left")
    of_line = (F.when(F.col("later").isNotNull(), "superseded").when(F.col("order_known").isNull(), "unknown_order")
               .when(F.col("product_known").isNull(), "unknown_product").otherwise("in_fact"))
    orders = shop_orders.groupBy("order_id").agg(copies, F.min("landing_day").alias("landing_day")).join(
        fact.select("order_id").distinct().withColumn("has_lines", F.lit(True)), "order_id", "left")
    moves = stock_moves.groupBy("movement_id").agg(copies, F.min("landing_day").alias("landing_day"))
    return (_traced("order_lines", lines, of_line)
            .unionByName(_traced("shop_orders", orders, F.when(F.col("has_lines"), "in_fact").otherwise("no_fact_lines")))
            .unionByName(_traced("stock_moves", moves, F.lit("in_ledger"))))
