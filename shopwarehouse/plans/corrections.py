"""Corrections of stored tables: bring the order fact up to date, and withdraw a bad drop.

The daily fact merge only sees orders within its lookback, so lines that land
later never reach the stored fact.  A correction compares the stored fact with
a full build and rewrites only the order dates that differ.  Stopped part way,
it is finished by running it again.

Versions are compared by a 64-bit hash of each row, so that only ids, dates and
hashes are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarehouse.functions.ids import short_id
from shopwarehouse.operators import staged
from shopwarehouse.operators.differences import ADDED, REMOVED, UPDATED
from shopwarehouse.operators.lookup import lookup
from shopwarehouse.plans import sales
from shopwarehouse.plans.incremental import fact_merges
from shopwarehouse.sources import stores


def _hashed(fact: DataFrame, name: str) -> DataFrame:
    """Each row's line, date and a hash of all its columns, NULLs told apart from other values."""
    columns = [F.col(c) for c in sales.FACT_COLUMNS]
    return fact.select(short_id(F.col("order_item_id")).alias("line"), "order_date",
                       F.xxhash64(*columns, *(c.isNull() for c in columns)).alias(name))


def _line() -> Column:
    return F.xxhash64("order_item_id")


def correct_fact(spark: SparkSession, fact: DataFrame, target: str, work: str, run_day: dt.date,
                 touched: DataFrame | None = None) -> DataFrame:
    """Make the stored fact equal to ``fact``; returns what changed per order date.

    order_date, added_lines, updated_lines, removed_lines, and fact_lines (the
    date's rows afterwards).  Lines are matched by order_item_id within an
    order date, so a line that moves counts as removed from one date and added
    to the other.  Rewritten rows carry ``run_day``, so later daily merges go
    on from there.  With ``touched`` (see ``touched_lines``) ``fact`` holds only
    the rows of these lines, and all others stay as they are.
    """
    staging = fact_merges(work)
    staged.finish(spark, staging)
    folder = staged.new_change(staging)
    new = fact.select(*sales.FACT_COLUMNS).withColumn("run_day", F.lit(run_day))
    rows = stores.load_replace(new, f"{folder}/new")
    stored, new = (spark.read.schema(new.schema).parquet(path) for path in (target, rows))
    old = stored if touched is None else stored.join(touched, _line() == F.col("touched"), "left_semi")
    compared = _hashed(old, "old").unionByName(_hashed(new, "new"), allowMissingColumns=True).groupBy("line", "order_date").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))

    def lines(condition: Column, change: str) -> Column:
        return F.count_if(condition).alias(f"{change}_lines")
    changes = compared.where(~F.col("old").eqNullSafe(F.col("new"))).groupBy("order_date").agg(
        lines(F.col("old").isNull(), ADDED), lines(F.col("old") != F.col("new"), UPDATED), lines(F.col("new").isNull(), REMOVED))
    changes = spark.read.parquet(stores.load_replace(changes.coalesce(1), f"{folder}/changes"))
    dates = [r[0] for r in changes.select("order_date").collect()]
    changed = staged.in_values(F.col("order_date"), dates)
    if touched is not None or not new.where(~changed).isEmpty():
        replaced = new.where(changed)
        if touched is not None:
            others = stored.where(changed).join(touched, _line() == F.col("touched"), "left_anti")
            replaced = replaced.unionByName(others.withColumn("run_day", F.lit(run_day)))
        rows = stores.load_replace(replaced, f"{folder}/rows")
        stores.load_replace(spark.createDataFrame([], new.schema), f"{folder}/new")
    held = spark.read.schema(new.schema).parquet(rows).groupBy(F.col("order_date").alias("date")).agg(F.count("*").alias("fact_lines"))
    report = changes.join(held, F.col("order_date").eqNullSafe(F.col("date")), "left").drop("date").fillna(0, ["fact_lines"])
    report = spark.read.parquet(stores.load_replace(report.coalesce(1), f"{folder}/report"))
    if dates:
        staged.list_partitions(spark, dates, rows)
        staged.apply(spark, staging, folder, [staged.Write(rows, target, "order_date", whole=False)])
    return report


def touched_lines(spark: SparkSession, day: dt.date, shop_orders: DataFrame, order_lines: DataFrame, work: str) -> DataFrame:
    """Hashed ids of the lines that a drop may have changed: those it holds, and those that ever referred to its orders."""
    landed = F.col("landing_day") == F.lit(day)
    sent = lookup(shop_orders.where(landed).select("order_id").distinct())
    found = order_lines.where(landed).select(_line().alias("touched")).unionByName(order_lines.join(sent, "order_id", "left_semi").select(_line().alias("touched"))).distinct()
    return lookup(spark.read.parquet(stores.load_replace(found, f"{staged.new_change(work)}/touched")))


def withdraw_from_fact(spark: SparkSession, day: dt.date, shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                       target: str, work: str, run_day: dt.date) -> DataFrame:
    """Bring the stored fact to what it is without the rows landed on ``day``; returns what changed per order date.

    To be run before these rows leave the raw stores: they tell which lines to build again.
    """
    touched = touched_lines(spark, day, shop_orders, order_lines, work)
    orders, lines = (table.where(~F.col("landing_day").eqNullSafe(F.lit(day))) for table in (shop_orders, order_lines))
    lines = lines.join(touched, _line() == F.col("touched"), "left_semi")
    orders = orders.join(lookup(lines.select("order_id").distinct()), "order_id", "left_semi")
    return correct_fact(spark, sales.fact_orders(lines, orders, products), target, work, run_day, touched)


def withdraw_drop(spark: SparkSession, day: dt.date, orders_store: str, lines_store: str, work: str) -> None:
    """Remove every row that landed on ``day`` from the raw order and line stores.

    Orders are partitioned by order_day and lines by landing_day; only
    partitions that hold rows of the day are rewritten.
    """
    staging = f"{work}/withdrawals"
    staged.finish(spark, staging)
    folder = staged.new_change(staging)
    writes = []
    for name, store, by in (("orders", orders_store, "order_day"), ("lines", lines_store, "landing_day")):
        rows, landed = spark.read.parquet(store), F.col("landing_day") == F.lit(day)
        values = [r[0] for r in rows.where(landed).select(by).distinct().collect()]
        if values:
            staged.list_partitions(spark, values, f"{folder}/{name}")
            stores.load_replace(rows.where(staged.in_values(F.col(by), values) & ~landed), f"{folder}/{name}")
            writes.append(staged.Write(f"{folder}/{name}", store, by, whole=False))
    if writes:
        staged.apply(spark, staging, folder, writes)
