"""Customer dimension, marketing mart and customer reports.

Customer metrics use registered orders only: ``is_guest`` exactly false
(true and NULL flags are left out).  Order statuses are not filtered, so
cancelled orders count, with their zero amount.  Aggregates run before the
join to the customer list, which keeps the join one-to-one; partial
aggregation on the map side absorbs a customer with a large share of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.functions.dates import date_lit, months_between_starts
from shopwarehouse.functions.money import as_double, msum, msum_exact, safe_divide
from shopwarehouse.operators.dedup import greatest_row_per_key
from shopwarehouse.functions.segments import (activity_segment, customer_value_segment, lifecycle_stage,
                                              purchase_frequency_segment)


def registered_orders(staged_orders: DataFrame) -> DataFrame:
    """Orders whose guest flag is exactly false."""
    return staged_orders.where(F.col("is_guest") == F.lit(False))


def customer_order_history(staged_orders: DataFrame) -> DataFrame:
    """Per customer: orders, first and latest order date, lifetime value (sum of totals)."""
    return registered_orders(staged_orders).groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        msum("total_amount").alias("lifetime_value"),
    )


DIM_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "city", "state", "zip_code",
    "join_date", "loyalty_tier", "segment", "credit_score", "order_count", "first_order_date",
    "most_recent_order_date", "lifetime_value", "days_as_customer", "purchase_frequency_segment",
]


def dim_customers(staged_customers: DataFrame, staged_orders: DataFrame, as_of=None) -> DataFrame:
    """Every staged customer with order history, tenure and frequency segment.

    Customers without registered orders keep NULL history (never 0), so they
    are 'New' rather than counted as loyal.
    """
    hist = customer_order_history(staged_orders)
    rows = staged_customers.drop("loaded_at").join(hist, "customer_id", "left")
    return rows.select(
        *[c for c in DIM_CUSTOMER_COLUMNS[:12]],
        F.col("order_count").cast("long").alias("order_count"),
        "first_order_date", "most_recent_order_date", "lifetime_value",
        F.datediff(date_lit(as_of), F.col("join_date")).cast("long").alias("days_as_customer"),
        purchase_frequency_segment("order_count").alias("purchase_frequency_segment"),
    )


def customer_metrics(staged_orders: DataFrame, as_of=None) -> DataFrame:
    """Per registered customer: frequency, spend, span of activity and recency."""
    agg = registered_orders(staged_orders).groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        msum_exact("total_amount").alias("revenue_exact"),
        F.count("total_amount").alias("amounts"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    active_days = (F.datediff("last_order", "first_order") + 1).cast("long")
    return agg.select(
        "customer_id",
        F.col("order_count").cast("long").alias("order_count"),
        as_double("revenue_exact").alias("total_revenue"),
        safe_divide(as_double("revenue_exact"), F.col("amounts")).alias("avg_order_value"),
        active_days.alias("active_days"),
        safe_divide(F.col("order_count"), active_days).alias("orders_per_day"),
        F.datediff(date_lit(as_of), F.col("last_order")).cast("long").alias("days_since_last_order"),
    )


CLV_COLUMNS = [
    "customer_id", "order_count", "total_revenue", "avg_order_value", "active_days", "orders_per_day",
    "days_since_last_order", "first_name", "last_name", "join_date", "loyalty_tier",
    "activity_segment", "value_segment", "projected_annual_value", "lifecycle_stage",
]


def customer_lifetime_value(staged_orders: DataFrame, staged_customers: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency, spend, projected annual value and lifecycle stage per ordering customer.

    Registered orders grouped by customer, inner-joined to staged customers
    (unknown ids drop out).  projected_annual_value = revenue / active_days x 365.
    """
    m = customer_metrics(staged_orders, as_of)
    cust = staged_customers.select("customer_id", "first_name", "last_name", "join_date", "loyalty_tier")
    rows = m.join(cust, "customer_id", "inner")
    activity = activity_segment("days_since_last_order")
    value = customer_value_segment("total_revenue")
    projected = F.try_divide(F.col("total_revenue"), F.nullif(F.col("active_days"), F.lit(0)).cast("double")) * 365
    return rows.select(
        "customer_id", "order_count", "total_revenue", "avg_order_value", "active_days", "orders_per_day",
        "days_since_last_order", "first_name", "last_name", "join_date", "loyalty_tier",
        activity.alias("activity_segment"), value.alias("value_segment"),
        projected.alias("projected_annual_value"),
        lifecycle_stage(activity, value).alias("lifecycle_stage"),
    )


def new_customers_by_day(dim: DataFrame) -> DataFrame:
    """Customers by the day of their first registered order, with a running total.

    The running total is an ordered pass over one row per calendar day, so its
    size is bounded by the calendar, not by the number of customers.
    """
    per_day = dim.where(F.col("first_order_date").isNotNull()).groupBy("first_order_date").agg(
        F.count(F.lit(1)).alias("new_customers"))
    w = Window.orderBy("first_order_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "first_order_date", F.col("new_customers").cast("long").alias("new_customers"),
        F.sum("new_customers").over(w).cast("long").alias("cumulative_customers"))


def _cohort_orders(staged_orders: DataFrame) -> DataFrame:
    return registered_orders(staged_orders).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_cohorts(staged_orders: DataFrame) -> DataFrame:
    """Monthly cohort retention of registered customers (unknown ids count too).

    A customer's cohort is the month of their first order.  Each cohort gets a
    row for every month from its own to the last month with orders;
    active_customers counts cohort members with an order that month.  The grid
    has at most months x months rows, whatever the number of customers.
    """
    active = _cohort_orders(staged_orders).select(
        "customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohort, "customer_id", "inner")
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    last_month = active.agg(F.max("month")).scalar()
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rows = grid.join(counts, ["cohort_month", "month"], "left")
    active_n = F.coalesce(F.col("active_customers"), F.lit(0)).cast("long")
    return rows.select(
        "cohort_month",
        months_between_starts("month", "cohort_month").alias("months_since"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        active_n.alias("active_customers"),
        safe_divide(active_n, F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_gaps(staged_orders: DataFrame) -> DataFrame:
    """Average and longest gap in days between consecutive registered orders.

    Orders of one day have gap 0, so the longest gap is found among the
    customer's distinct order days: the ordered pass runs over at most one row
    per calendar day per customer, however many orders a customer places.
    The mean gap is (last - first) / (orders - 1) and needs no ordering.
    """
    rows = _cohort_orders(staged_orders)
    counts = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    days = rows.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (days.select("customer_id", F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"))
            .groupBy("customer_id").agg(F.max("gap").alias("max_gap")))
    return counts.where(F.col("orders") >= 2).join(gaps, "customer_id", "inner").select(
        "customer_id", F.col("orders").cast("long").alias("orders"),
        F.try_divide(F.datediff("last_day", "first_day").cast("double"),
                     (F.col("orders") - 1).cast("double")).alias("mean_gap_days"),
        F.coalesce(F.col("max_gap"), F.lit(0)).cast("long").alias("max_gap_days"),
    )


def quintile_score(value: Column, bounds: Column, reverse: bool = False) -> Column:
    """1 + number of the four boundaries strictly below the value (5 - that when reversed)."""
    below = sum((bounds[i] < value).cast("int") for i in range(4))
    score = (F.lit(5) - below) if reverse else (F.lit(1) + below)
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(score.cast("int"))


def rfm_scores(clv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary quintile scores per ordering customer.

    Quintile boundaries are estimated with ``percentile_approx`` (each a value
    of the metric, rank error at most 1/accuracy of the customer count), as
    three scalar subqueries: one pass each, no data on the driver.
    """
    probs = F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8)])

    def bounds(col: str) -> Column:
        return clv.where(F.col(col).isNotNull()).agg(F.percentile_approx(col, probs, accuracy)).scalar()

    r, f, m = F.col("days_since_last_order"), F.col("order_count"), F.col("total_revenue")
    rows = clv.select("customer_id", r.alias("recency_days"), f.alias("frequency"), m.alias("monetary"),
                      quintile_score(r, bounds("days_since_last_order"), reverse=True).alias("r_score"),
                      quintile_score(f, bounds("order_count")).alias("f_score"),
                      quintile_score(m, bounds("total_revenue")).alias("m_score"))
    return rows.withColumn("rfm_cell", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def customer_reactivations(staged_orders: DataFrame, gap_days: int = 90) -> DataFrame:
    """Per month: registered customers who ordered again after more than ``gap_days`` days without an order.

    A reactivation is an order day whose previous order day of the same
    customer lies more than ``gap_days`` days before it.  The ordered pass
    runs over distinct order days per customer (at most one row per calendar
    day), so a customer with very many orders does not fill one task.
    reactivated_customers counts distinct customers per month; their
    returning orders count all orders on the reactivation days.
    """
    rows = _cohort_orders(staged_orders)
    days = rows.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select("customer_id", "order_date", "orders",
                       F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"))
    back = gaps.where(F.col("gap") > gap_days)
    out = back.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("reactivated_customers"),
        F.sum("orders").alias("returning_orders"), F.avg("gap").alias("mean_gap_days"))
    return out.select("month_start", F.col("reactivated_customers").cast("long").alias("reactivated_customers"),
                      F.col("returning_orders").cast("long").alias("returning_orders"), "mean_gap_days")


def lifecycle_migration(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Customers per month and move between lifecycle stages, from one month end to the next.

    A customer's stage at a month end follows the marketing mart's rules with
    the orders dated by then; from_stage is NULL in the month of the first
    order, and customers who keep their stage count too.  Orders are summed per
    customer and month first.  Between two months with orders a customer's
    spend stays the same, so the month ends in between need no further ordered
    pass: each is worked out from the row of the last month with orders.
    """
    orders = _cohort_orders(staged_orders).join(staged_customers.select("customer_id"), "customer_id", "left_semi")
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        msum_exact("total_amount").alias("amount"), F.max("order_date").alias("last_order"))
    last_month = monthly.agg(F.max("month")).scalar()
    w = Window.partitionBy("customer_id").orderBy("month")
    earlier = [F.lag(c).over(w).alias(f"earlier_{c}") for c in ("last_order", "spend")]
    states = monthly.withColumn("spend", as_double(F.sum("amount").over(w))).select(
        "month", "last_order", "spend", *earlier,
        F.coalesce(F.add_months(F.lead("month").over(w), -1), last_month).alias("until"))

    def stage(month_end: Column, last_order: Column, spend: Column) -> Column:
        return lifecycle_stage(activity_segment(F.datediff(month_end, last_order)), customer_value_segment(spend))
    ends = states.withColumn("month_start", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    first = F.col("month_start") == F.col("month")
    last_order = F.when(first, F.col("earlier_last_order")).otherwise(F.col("last_order"))
    spend = F.when(first, F.col("earlier_spend")).otherwise(F.col("spend"))
    return ends.groupBy(
        "month_start",
        F.when(last_order.isNotNull(), stage(F.date_sub("month_start", 1), last_order, spend)).alias("from_stage"),
        stage(F.last_day("month_start"), F.col("last_order"), F.col("spend")).alias("to_stage"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def guest_order_matching(shop_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders without a customer, with the one known shopper who lives at the shipping address.

    An address that several shoppers share decides nothing.  Shoppers are
    counted per address before the join, so an address gives one row however
    many live there or were sent twice.  Text is compared exactly.
    """
    place = ["shipping_address", "shipping_city", "shipping_state"]
    at_home = shoppers.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("address").alias(place[0]), F.col("city").alias(place[1]), F.col("state").alias(place[2])).agg(
        F.count_distinct("customer_id").alias("shoppers"), F.min("customer_id").alias("resident"))
    orders = greatest_row_per_key(shop_orders.where(F.col("customer_id").isNull() & F.col("order_id").isNotNull()).select(
        "order_id", F.to_date("order_date").alias("order_date"), "total_amount", *place), ["order_id"])
    matched = F.coalesce(F.col("shoppers"), F.lit(0))
    return orders.join(at_home, place, "left").select(
        "order_id", "order_date", "total_amount", matched.alias("matched_shoppers"), F.when(matched == 1, F.col("resident")).alias("customer_id"))
