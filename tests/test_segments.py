"""Classifier thresholds and branch order."""

from __future__ import annotations

import datetime as dt

from shopwarehouse.functions import segments as S


def _eval(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_frequency(spark):
    assert _eval(spark, S.purchase_frequency_segment("n"), [(None,), (1,), (2,), (5,), (6,)], "n bigint") == \
        ["New", "One-Time", "Repeat", "Repeat", "Loyal"]


def test_value_and_activity(spark):
    assert _eval(spark, S.customer_value_segment("v"), [(99.99,), (100.0,), (499.99,), (500.0,), (None,)],
                 "v double") == ["Low Value", "Medium Value", "Medium Value", "High Value", "High Value"]
    assert _eval(spark, S.activity_segment("d"), [(30,), (31,), (90,), (91,), (None,)], "d bigint") == \
        ["Active", "Lapsing", "Lapsing", "Inactive", "Inactive"]


def test_sales_status(spark):
    as_of = dt.date(2025, 5, 31)
    days = [(as_of - dt.timedelta(days=n),) for n in (30, 31, 90, 91)] + [(None,)]
    assert _eval(spark, S.sales_status("d", as_of), days, "d date") == \
        ["Recently Sold", "Warm", "Warm", "Cold", "Never Sold"]


def test_lifecycle_grid(spark):
    acts, vals = ["Active", "Lapsing", "Inactive"], ["High Value", "Medium Value", "Low Value"]
    rows = [(a, v) for a in acts for v in vals]
    got = _eval(spark, S.lifecycle_stage("a", "v"), rows, "a string, v string")
    assert got == ["Champion", "Loyal", "Potential", "At Risk", "At Risk", "Low Priority",
                   "Can't Lose", "Low Priority", "Low Priority"]


def test_direction_and_bands(spark):
    rows = [("purchase", 5), ("return", 5), ("sale", -5), ("adjustment", 3), ("adjustment", -3), ("adjustment", 0),
            ("Sale", -5), (None, 1), ("transfer", 2)]
    assert _eval(spark, S.movement_direction("t", "q"), rows, "t string, q bigint") == [
        "Inbound", "Inbound", "Outbound", "Positive Adjustment", "Negative Adjustment", "Other", "Other", "Other",
        "Other"]
    assert _eval(spark, S.discount_band("d"), [(0.0,), (0.05,), (0.10,), (0.15,), (0.20,), (0.3,), (None,)],
                 "d double") == ["none", "up_to_10", "up_to_10", "up_to_20", "up_to_20", "above_20", None]
    assert _eval(spark, S.return_flag("s"), [("not_returned",), ("NOT_RETURNED",), ("refunded",), (None,)],
                 "s string") == [False, True, True, False]
