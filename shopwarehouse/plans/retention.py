"""Data lifecycle: old orders move from the active raw stores to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwarehouse.functions.ids import full_ids, short_ids
from shopwarehouse.operators import staged
from shopwarehouse.sources import schemas, stores

ORDERS, LINES = "shop_orders", "order_lines"
# Active stores: partition column of each.
ACTIVE = {ORDERS: "order_day", LINES: "landing_day"}
_ORDER_FIELDS = schemas.SHOP_ORDERS.fields + [T.StructField("order_day", T.DateType())]
_SCHEMAS = {ORDERS: _ORDER_FIELDS, LINES: schemas.ORDER_LINES.fields}


def active_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of an active store (``<root>/raw/<table>``)."""
    return spark.read.schema(T.StructType(_SCHEMAS[table])).parquet(f"{root}/raw/{table}")


def archived_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of an archive (``<root>/archive/<table>``), with ``order_month`` and the ``run`` that moved them."""
    fields = _SCHEMAS[table] + [T.StructField("order_month", T.DateType()), T.StructField("run", T.StringType())]
    path = f"{root}/archive/{table}"
    if not stores.store_exists(spark, path):
        return spark.createDataFrame([], T.StructType(fields))
    return spark.read.schema(T.StructType(fields)).parquet(path)


def _order_days(orders: DataFrame) -> DataFrame:
    """The day of every order, once per order however often it was sent."""
    return orders.groupBy("order_id").agg(F.min("order_day").alias("order_day"))


def archive_orders(spark: SparkSession, root: str, keep_days: int = 365) -> dt.date | None:
    """Move orders dated more than ``keep_days`` before the latest one to the archive, with all their lines.

    Returns the first day that stays (None without dated orders).  Orders
    without a date and lines of unknown orders stay.  Lines that land after
    their order was archived follow it on the next run.  Each run's rows get a
    folder of their own in the archive, and only partitions of the active
    stores that lose rows are rewritten.  All rows are staged first: a run that
    stops is finished by the next one, so no order is lost, doubled or split.
    """
    staging = f"{root}/work/archive"
    staged.finish(spark, staging)
    orders, lines = short_ids(active_rows(spark, root, ORDERS)), short_ids(active_rows(spark, root, LINES))
    latest = orders.agg(F.max("order_day")).first()[0]
    if latest is None:
        return None
    cutoff = latest - dt.timedelta(days=keep_days)
    old = orders.where(F.col("order_day") < F.lit(cutoff))
    # Lines without an active order may belong to one that is in the archive already.
    strays = lines.join(orders.select("order_id"), "order_id", "left_anti")
    moved = {
        ORDERS: old.withColumn("order_month", F.trunc("order_day", "month")),
        LINES: lines.join(_order_days(old), "order_id").unionByName(
            strays.join(_order_days(short_ids(archived_rows(spark, root, ORDERS))), "order_id"))
        .withColumn("order_month", F.trunc("order_day", "month")).drop("order_day"),
    }
    folder = staged.new_change(staging)
    run = folder.rsplit("/", 1)[1]
    into_archive, out_of_active = [], []
    for table, by in ACTIVE.items():
        rows = spark.read.parquet(stores.load_replace(full_ids(moved[table]), f"{folder}/{table}"))
        values = [r[0] for r in rows.select(by).distinct().collect()]
        if not values:
            continue
        into_archive.append(staged.Write(f"{folder}/{table}", f"{root}/archive/{table}/run={run}"))
        kept = f"{folder}/{table}-kept"
        staged.list_partitions(spark, values, kept)
        active = short_ids(active_rows(spark, root, table).where(staged.in_values(F.col(by), values)))
        stores.load_replace(full_ids(active.join(short_ids(rows.select("order_id")), "order_id", "left_anti")), kept)
        out_of_active.append(staged.Write(kept, f"{root}/raw/{table}", by, whole=False))
    if into_archive:
        staged.apply(spark, staging, folder, into_archive + out_of_active)
    return cutoff


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the archive and in the active store, per table and month of the row's order (NULL if unknown)."""
    days = _order_days(short_ids(active_rows(spark, root, ORDERS)))
    months = {ORDERS: active_rows(spark, root, ORDERS), LINES: short_ids(active_rows(spark, root, LINES)).join(days, "order_id", "left")}
    parts = []
    for table, active in months.items():
        kept = active.groupBy(F.trunc("order_day", "month").alias("order_month")).agg(
            F.lit(0).cast("long").alias("archived_rows"), F.count(F.lit(1)).alias("kept_rows"))
        archived = archived_rows(spark, root, table).groupBy("order_month").agg(
            F.count(F.lit(1)).alias("archived_rows"), F.lit(0).cast("long").alias("kept_rows"))
        parts.append(kept.unionByName(archived).groupBy("order_month").agg(
            F.sum("archived_rows").alias("archived_rows"), F.sum("kept_rows").alias("kept_rows"))
            .select(F.lit(table).alias("table_name"), "order_month", "archived_rows", "kept_rows"))
    return parts[0].unionByName(parts[1])


SHIPPING = ["shipping_address", "shipping_city", "shipping_state", "shipping_zip"]


def without_expired(orders: DataFrame, shoppers: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Orders and shoppers without the personal data of customers who neither ordered nor joined since ``cutoff``.

    Their orders stay, without customer and address.  Orders that had no
    customer lose their address once they are dated before the cutoff; they
    are set apart, so that they do not all meet in one task of the join.
    """
    recent = F.to_date("order_date") >= F.lit(cutoff)
    current = orders.where(recent).select("customer_id").unionAll(
        shoppers.where(F.col("join_date") >= F.lit(cutoff)).select("customer_id")).where(F.col("customer_id").isNotNull()).distinct()

    def erased(rows: DataFrame, expired, columns: list[str]) -> DataFrame:
        return rows.select(*[F.when(~expired, F.col(c)).alias(c) if c in columns else F.col(c) for c in orders.columns])
    named = orders.where(F.col("customer_id").isNotNull()).join(current.withColumn("current", F.lit(True)), "customer_id", "left")
    unnamed = orders.where(F.col("customer_id").isNull())
    kept = erased(named, F.col("current").isNull(), ["customer_id", *SHIPPING]).unionAll(
        erased(unnamed, F.coalesce(~recent, F.lit(False)), SHIPPING))
    return kept, shoppers.join(current, "customer_id", "left_semi").select(*shoppers.columns)


def expire_personal_data(spark: SparkSession, orders_store: str, shoppers_store: str, work: str, keep_days: int = 365) -> None:
    """Erase the personal data of customers without an order or joining date in the last ``keep_days`` days, in both stores.

    Both stores are replaced in one change, which a rerun finishes after a stop.
    """
    staging = f"{work}/expiry"
    staged.finish(spark, staging)
    orders, shoppers = spark.read.parquet(orders_store), spark.read.parquet(shoppers_store)
    latest = orders.agg(F.to_date(F.max("order_date"))).first()[0]
    if latest is None:
        return
    folder = staged.new_change(staging)
    kept = without_expired(orders, shoppers, latest - dt.timedelta(days=keep_days))
    staged.apply(spark, staging, folder, [
        staged.Write(stores.load_replace(rows, f"{folder}/{name}"), store)
        for name, rows, store in zip(("orders", "shoppers"), kept, (orders_store, shoppers_store))])
