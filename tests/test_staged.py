"""Jobs that change stored tables, stopped at each write and run again.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shopwarehouse.operators.differences import compare_versions
from shopwarehouse.plans import retention
from shopwarehouse.sources import landing, schemas
from tests.rows import frame

DAYS = [dt.date(2025, 3, d) for d in range(1, 12)]


class Stopped(Exception):
    pass


def _at(day: dt.date | None) -> dt.datetime | None:
    return day and dt.datetime.combine(day, dt.time(9))


def _orders(spark, rows):
    return frame(spark, schemas.SHOP_ORDERS, "order_id order_date landing_day", [(o, _at(day), landed) for o, day, landed in rows])


def _lines(spark, rows):
    return frame(spark, schemas.ORDER_LINES, "order_item_id order_id product_id quantity total_price return_status landing_day",
                 [(i, o, "p", 1.0, 10.0, status, landed) for i, o, status, landed in rows])


def test_versions_are_compared_with_equal_nulls(spark):
    old = spark.createDataFrame([("a", None, 1), ("b", None, None), ("c", "x", 1), ("d", None, 1), (None, None, 1)], "k string, d string, v int")
    new = spark.createDataFrame([("a", None, 1), ("b", None, 2), ("c", "y", 1), ("e", None, None), (None, None, 1)], "k string, d string, v int")
    got = {(r.k, r.d): r.change for r in compare_versions(old, new, ["k", "d"]).select(
        F.coalesce("new.k", "old.k").alias("k"), F.coalesce("new.d", "old.d").alias("d"), "change").collect()}
    assert got == {("a", None): None, ("b", None): "updated", ("c", "x"): "removed", ("c", "y"): "added", ("d", None): "removed",
                   ("e", None): "added", (None, None): None}


@pytest.fixture(scope="module")
def shop(spark):
    products = frame(spark, schemas.PRODUCTS, "product_id cost_price", [("p", 4.0)])
    orders = _orders(spark, [("o1", DAYS[0], DAYS[0]), ("o2", DAYS[5], DAYS[5]), ("late", DAYS[1], DAYS[9]), ("undated", None, DAYS[3])])
    lines = _lines(spark, [("a", "o1", "not_returned", DAYS[0]), ("a", "o1", "returned", DAYS[9]), ("b", "o2", None, DAYS[5]),
                           ("c", "late", None, DAYS[9]), ("d", "undated", None, DAYS[3]), ("e", "o1", None, DAYS[0]), ("e", "o2", None, DAYS[10])])
    return lines, orders, products


def _everywhere(spark, root, table, schema):
    rows = [retention.active_rows(spark, root, table), retention.archived_rows(spark, root, table)]
    return Counter(str(r) for part in rows for r in part.select(*schema.fieldNames()).collect())


def test_publish_replaces_files_of_a_stopped_attempt(spark, scratch_dir):
    target = f"{scratch_dir}/master"
    landing.csv_sink(spark.range(2), target)
    landing.sink_if_absent(spark.range(10), target)
    landing.sink_if_absent(spark.range(4), target)
    assert spark.read.option("header", True).csv(target).count() == 10
