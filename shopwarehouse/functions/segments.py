"""Classifiers that label rows.  The first matching branch wins.

Thresholds are parameters whose defaults are the shop's business rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def movement_direction(movement_type, quantity) -> Column:
    """Inbound for purchase or return, Outbound for sale, signed adjustments, else Other."""
    t, q = _c(movement_type), _c(quantity)
    return (F.when(t.isin("purchase", "return"), "Inbound")
            .when(t == "sale", "Outbound")
            .when((t == "adjustment") & (q > 0), "Positive Adjustment")
            .when((t == "adjustment") & (q < 0), "Negative Adjustment")
            .otherwise("Other"))


def purchase_frequency_segment(order_count, repeat_max: int = 5) -> Column:
    """New without orders, One-Time for one, Repeat up to ``repeat_max``, else Loyal."""
    n = _c(order_count)
    return (F.when(n.isNull(), "New")
            .when(n == 1, "One-Time")
            .when(n.between(2, repeat_max), "Repeat")
            .otherwise("Loyal"))


def sales_status(last_sale_date, as_of, recent_days: int = 30, warm_days: int = 90) -> Column:
    """Never Sold, Recently Sold, Warm or Cold by days since the last sale."""
    d = F.datediff(F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of, _c(last_sale_date))
    return (F.when(_c(last_sale_date).isNull(), "Never Sold")
            .when(d <= recent_days, "Recently Sold")
            .when(d <= warm_days, "Warm")
            .otherwise("Cold"))


# Product categories by value band.
HIGH_VALUE_CATEGORIES = ("Electronics", "Home")
MEDIUM_VALUE_CATEGORIES = ("Clothing", "Beauty")


def product_value_segment(category) -> Column:
    """High, Medium or Low Value by exact category text."""
    c = _c(category)
    return (F.when(c.isin(*HIGH_VALUE_CATEGORIES), "High Value")
            .when(c.isin(*MEDIUM_VALUE_CATEGORIES), "Medium Value")
            .otherwise("Low Value"))


def activity_segment(days_since_last_order, active_days: int = 30, lapsing_days: int = 90) -> Column:
    """Active, Lapsing or Inactive (NULL recency is Inactive)."""
    d = _c(days_since_last_order)
    return F.when(d <= active_days, "Active").when(d <= lapsing_days, "Lapsing").otherwise("Inactive")


def customer_value_segment(total_revenue, low_below: float = 100, medium_below: float = 500) -> Column:
    """Low, Medium or High Value by spend (NULL spend is High Value)."""
    r = _c(total_revenue)
    return F.when(r < low_below, "Low Value").when(r < medium_below, "Medium Value").otherwise("High Value")


def lifecycle_stage(activity, value) -> Column:
    """Marketing stage from activity and value segments.

    Active: Champion (High), Loyal (Medium), Potential (Low).
    Lapsing: At Risk (High or Medium).  Inactive: Can't Lose (High).
    Everything else: Low Priority.
    """
    a, v = _c(activity), _c(value)
    return (F.when((a == "Active") & (v == "High Value"), "Champion")
            .when((a == "Active") & (v == "Medium Value"), "Loyal")
            .when((a == "Active") & (v == "Low Value"), "Potential")
            .when((a == "Lapsing") & v.isin("High Value", "Medium Value"), "At Risk")
            .when((a == "Inactive") & (v == "High Value"), "Can't Lose")
            .otherwise("Low Priority"))


def return_flag(return_status) -> Column:
    """True for any non-NULL status other than exactly 'not_returned'."""
    return F.coalesce(_c(return_status) != "not_returned", F.lit(False))


def discount_band(discount_pct) -> Column:
    """none, up_to_10, up_to_20 or above_20; NULL for a NULL discount."""
    d = _c(discount_pct)
    return (F.when(d == 0, "none")
            .when((d > 0) & (d <= 0.10), "up_to_10")
            .when((d > 0.10) & (d <= 0.20), "up_to_20")
            .when(d > 0.20, "above_20"))
