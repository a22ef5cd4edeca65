"""Streams that remember what has arrived: versioned deduplication, live stock
balances and live revenue counted once per line.  All of them use built-in
operators only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwarehouse.functions.ids import full_ids, id_columns, short_ids
from shopwarehouse.functions.money import MONEY_SUM, as_double, msum_exact
from shopwarehouse.operators import staged
from shopwarehouse.operators.dedup import first_per_key
from shopwarehouse.plans import staging
from shopwarehouse.sources import stores
from shopwarehouse.streaming.sources import run_available

VERSION = ["order_item_id", "landing_day"]


def new_versions(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """The first row of each (order_item_id, landing_day) version that the store does not hold yet.

    The store is partitioned by landing_day, so rows are compared with those of
    their own drop days only, however large the history is.
    """
    first = first_per_key(short_ids(rows), VERSION, [F.col(c).desc_nulls_last() for c in rows.columns if c not in VERSION])
    if not stores.store_exists(spark, store):
        return full_ids(first, id_columns(rows))
    days = [r[0] for r in rows.select("landing_day").distinct().collect()]
    held = spark.read.schema(rows.schema).parquet(store).where(staged.in_values(F.col("landing_day"), days))
    new = first.join(short_ids(held.select(*VERSION)), VERSION, "left_anti").select(*rows.columns)
    return full_ids(new, id_columns(rows))


def run_dedup_lines(stream: DataFrame, store: str, checkpoint: str) -> str:
    """Append each arriving line version to the store once, also if its drop comes again much later.

    The store itself is the memory, so no state grows with the history.  A
    micro-batch that is run again after a stop finds the rows that it had
    already appended and adds the others.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        stores.write_partitioned(new_versions(batch.sparkSession, batch, store), store, "landing_day", mode="append")
    run_available(stream.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return store


def stock_balance(stream: DataFrame) -> DataFrame:
    """Per product: distinct movements, balance and latest movement time.

    Late movements count whenever they arrive: the state keeps every movement's key,
    and one row per product.
    """
    return stream.dropDuplicates(["movement_id"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("quantity").alias("balance"),
        F.max("movement_date").alias("last_movement_time"))


def run_stock_balance(stream: DataFrame, result: str, checkpoint: str) -> str:
    """Keep ``result`` equal to the balances after the latest micro-batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("product_id", F.col("movements").cast("long").alias("movements"),
                     F.col("balance").cast("long").alias("balance"),
                     "last_movement_time").write.mode("overwrite").parquet(result)
    run_available(stock_balance(stream).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return result


def first_line_rows(stream: DataFrame) -> DataFrame:
    """Per line that arrives: its first row so far (``first``) and the time of the latest micro-batch with it.

    A row is marked with its micro-batch's time, which stays the same if the
    batch is run again.  The earliest batch wins, and inside it the earliest
    drop day.  A line is new in a batch if both times are the same.
    """
    row = F.struct("arrived", "landing_day", "order_id", "product_id", "total_price")
    return stream.withColumn("arrived", F.current_timestamp()).groupBy("order_item_id").agg(
        F.min(row).alias("first"), F.max("arrived").alias("latest"))


REVENUE_KEYS = ["order_date", "category"]


def run_daily_revenue(spark: SparkSession, stream: DataFrame, shop_orders: DataFrame, staged_products: DataFrame,
                      result_root: str, checkpoint: str) -> str:
    """Live lines and revenue per order day and category, each line counted once.

    The first rows of lines that are new in a micro-batch are joined to the staged orders they refer
    to (only those orders are staged per batch) and to the staged products
    (unmatched lines are skipped), summed per group and added to the totals
    of the previous batch.  Totals are written per batch id, so a replayed
    batch rewrites the same snapshot.  Returns the snapshot folder root; see
    ``latest_snapshot``.
    """
    prods, shop_orders = short_ids(staged_products.select("product_id", "category")), short_ids(shop_orders)

    def publish(touched: DataFrame, batch_id: int) -> None:
        batch = touched.where(F.col("first.arrived") == F.col("latest")).select("first.*")
        referenced = shop_orders.join(batch.select("order_id").distinct(), "order_id", "left_semi")
        orders = staging.stg_orders(referenced).select("order_id", "order_date")
        rows = batch.join(orders, "order_id", "inner").join(prods, "product_id", "inner")
        delta = rows.groupBy(*REVENUE_KEYS).agg(F.count(F.lit(1)).alias("lines"),
                                              msum_exact("total_price").alias("revenue"))
        previous = _previous_snapshot(spark, result_root, batch_id)
        if previous is not None:
            delta = delta.unionByName(previous.select(*REVENUE_KEYS, "lines", F.col("revenue").cast(MONEY_SUM)))
        totals = delta.groupBy(*REVENUE_KEYS).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
        totals.select(*REVENUE_KEYS, F.col("lines").cast("long").alias("lines"),
                      F.col("revenue").cast(MONEY_SUM).alias("revenue")).write.mode("overwrite").parquet(
            f"{result_root}/batch={batch_id}")

    run_available(first_line_rows(short_ids(stream)).writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return result_root


def _snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    try:
        ids = spark.read.parquet(root).select("batch").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    return sorted(r[0] for r in ids)


def _previous_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    ids = [i for i in _snapshot_ids(spark, root) if i < batch_id]
    if not ids:
        return None
    return spark.read.parquet(f"{root}/batch={ids[-1]}")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue (as double) from the newest snapshot."""
    ids = _snapshot_ids(spark, root)
    schema = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("category", T.StringType()),
                           T.StructField("lines", T.LongType()), T.StructField("revenue", T.DoubleType())])
    if not ids:
        return spark.createDataFrame([], schema)
    snap = spark.read.parquet(f"{root}/batch={ids[-1]}")
    return snap.select(*REVENUE_KEYS, "lines", as_double("revenue").alias("revenue"))
