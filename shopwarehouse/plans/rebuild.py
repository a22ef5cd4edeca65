"""Full rebuild of the published warehouse from all raw data, in place."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarehouse.operators import staged
from shopwarehouse.operators.checks import enforce
from shopwarehouse.plans import customers, incremental, inventory, products, quality, sales, staging
from shopwarehouse.plans.refresh import RAW_STORES, Warehouse
from shopwarehouse.sources import stores

VIEWS = ("stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_inventory_movements")
TABLES = {"fact_orders": "core", "dim_customers": "core", "dim_products": "core", "daily_sales": "finance",
          "customer_lifetime_value": "marketing"}


def rebuild_warehouse(spark: SparkSession, root: str, raw: Callable[[str], DataFrame], as_of: dt.date,
                      loaded_at: dt.datetime, fail_on_error: bool = True) -> DataFrame:
    """Build all ten models from the raw tables and replace the warehouse at ``root``; returns one row per model.

    ``raw`` gives a raw table by name.  The staging models become views of the
    session, the others tables at ``<root>/<layer>/<name>``, where the daily
    refresh goes on from them.  Each table keeps its earlier version until the
    new one is complete, and a rebuild that stopped is finished by running it
    again.  The data checks run on the published tables and are stored at
    ``<root>/audit/quality_report``; with ``fail_on_error`` a failed
    error-level check then raises.
    """
    wh = Warehouse(spark, root)
    views = {
        "stg_customers": staging.stg_customers(raw("shoppers"), loaded_at),
        "stg_orders": staging.stg_orders(raw("shop_orders")),
        "stg_order_items": staging.stg_order_items(raw("order_lines")),
        "stg_products": staging.stg_products(raw("products"), loaded_at),
        "stg_inventory_movements": inventory.stock_ledger(raw("stock_moves"), raw("products"), loaded_at),
    }
    for name in VIEWS:
        stores.materialize_view(views[name], name)

    drops = raw("order_lines").select("landing_day").unionAll(raw("shop_orders").select("landing_day"))
    last = drops.agg(F.max("landing_day")).first()[0] or as_of
    incremental.run_fact_day(spark, raw("order_lines"), raw("shop_orders"), raw("products"),
                             wh.path("core/fact_orders"), wh.path("work"), last, full_refresh=True)
    fact = wh.read("core/fact_orders").select(*sales.FACT_COLUMNS)

    _replace(wh, "core/dim_customers", customers.dim_customers(views["stg_customers"], views["stg_orders"], as_of))
    _replace(wh, "core/dim_products", products.dim_products(
        views["stg_products"], fact, staging.distinct_movements(raw("stock_moves")), as_of))
    _replace(wh, "finance/daily_sales", sales.daily_sales(raw("order_lines"), raw("shop_orders"), raw("products")), by="order_date")
    _replace(wh, "marketing/customer_lifetime_value",
             customers.customer_lifetime_value(views["stg_orders"], views["stg_customers"], as_of))

    checked = {name: raw(name) for name in RAW_STORES} | {"stg_orders": views["stg_orders"], "stg_order_items": views["stg_order_items"]}
    checked |= {"fact_orders": fact, "dim_customers": wh.read("core/dim_customers"), "dim_products": wh.read("core/dim_products")}
    _replace(wh, "audit/quality_report", quality.quality_report(checked))
    if fail_on_error:
        enforce(wh.read("audit/quality_report").collect())
    return published_models(wh)


def _replace(wh: Warehouse, name: str, rows: DataFrame, by: str | None = None) -> None:
    staged.replace_table(wh.spark, rows, wh.path(name), wh.path(f"work/{name}"), by)


def published_models(wh: Warehouse) -> DataFrame:
    """layer, table_name, kind and row_count of every model, counted where it is published.

    The ten counts are taken at once, so the result stays as it is when the
    warehouse is replaced later.
    """
    places = [("staging", name, "view", wh.spark.table(name)) for name in VIEWS]
    places += [(layer, name, "table", wh.read(f"{layer}/{name}")) for name, layer in TABLES.items()]
    counts = [(layer, name, kind, rows.count()) for layer, name, kind, rows in places]
    return wh.spark.createDataFrame(counts, "layer string, table_name string, kind string, row_count bigint")
