"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw Parquet tables it needs from ``root`` and returns the
model's DataFrame.  Jobs whose model is a published table replace it in the
warehouse folder given as ``warehouse`` and return it read back from there;
without one, the warehouse lies in the session's work folder (see
``shopwarehouse.session.work_root``).  Business dates are fixed by ``AS_OF`` and
``LOADED_AT`` so that reruns give the same rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwarehouse.functions.ids import full_ids
from shopwarehouse.operators.checks import enforce
from shopwarehouse.plans import (analytics, audits, calendars, corrections, customers, estimates, incremental, inventory, loads,
                                 products, quality, rebuild, recommendations, reconciliation, refresh, reports, retention, sales, staging)
from shopwarehouse.session import new_run_folder, work_root
from shopwarehouse.sources import landing, schemas, stores
from shopwarehouse.sources.tables import ShopTables, source_scan

# The run date of the reports (the day after the last order day) and the
# load time stamped on staged rows.
AS_OF = date(2026, 7, 1)
LOADED_AT = datetime(2026, 7, 1, 2, 0, 0)


def _t(spark: SparkSession, root: str, short: bool = False) -> ShopTables:
    return ShopTables(spark, root, short)


def _publish(spark: SparkSession, df: DataFrame, layer: str, name: str, by: str | None = None,
             warehouse: str | None = None) -> DataFrame:
    """Replace a model's table in the warehouse and read it back."""
    root = warehouse or f"{work_root(spark)}/warehouse"
    if by:
        path = stores.materialize_partitioned(df, root, layer, name, by)
    else:
        path = stores.materialize_table(df, root, layer, name)
    return stores.read_store(spark, path, df.schema, df.columns)


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers: one row per known shopper, address dropped, load time stamped."""
    return stores.materialize_view(staging.stg_customers(_t(spark, root).shoppers, LOADED_AT), "stg_customers")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products: one row per product, creation date as a timestamp."""
    return stores.materialize_view(staging.stg_products(_t(spark, root).products, LOADED_AT), "stg_products")


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders: one row per order, time split into timestamp and date."""
    return stores.materialize_view(staging.stg_orders(_t(spark, root).shop_orders), "stg_orders")


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines: the current version of each line, whole-number quantity."""
    return stores.materialize_view(staging.stg_order_items(_t(spark, root).order_lines), "stg_order_items")


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every movement with product details, direction, sequence, running balance and neighbours."""
    return stores.materialize_view(_ledger(_t(spark, root)), "stock_ledger")


def fact_orders(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Full build of the order fact, written partitioned by order_date."""
    return _publish(spark, _fact(_t(spark, root)), "core", "fact_orders", by="order_date", warehouse=warehouse)


def daily_sales(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The finance mart, written partitioned by order_date."""
    return _publish(spark, _daily_sales(_t(spark, root)), "finance", "daily_sales", by="order_date", warehouse=warehouse)


def dim_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Customer dimension with order history, tenure and frequency segment, published."""
    return _publish(spark, _dim_customers(_t(spark, root)), "core", "dim_customers", warehouse=warehouse)


def customer_lifetime_value(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Marketing mart (recency, frequency, spend, projected value, lifecycle stage), published."""
    return _publish(spark, _clv(_t(spark, root)), "marketing", "customer_lifetime_value", warehouse=warehouse)


def dim_products(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Product dimension with sales, returns, stock totals, age and segments, published."""
    return _publish(spark, _dim_products(_t(spark, root)), "core", "dim_products", warehouse=warehouse)


# Shared model builders for the reports below.

def _fact(t: ShopTables) -> DataFrame:
    """The order fact, with short ids if the tables have them."""
    build = sales.short_fact_orders if t.short else sales.fact_orders
    return build(t.order_lines, t.shop_orders, t.products)


def _dim_customers(t: ShopTables) -> DataFrame:
    return customers.dim_customers(staging.stg_customers(t.shoppers, LOADED_AT), staging.stg_orders(t.shop_orders), AS_OF)


def _clv(t: ShopTables) -> DataFrame:
    return customers.customer_lifetime_value(staging.stg_orders(t.shop_orders),
                                             staging.stg_customers(t.shoppers, LOADED_AT), AS_OF)


def _dim_products(t: ShopTables) -> DataFrame:
    return products.dim_products(staging.stg_products(t.products, LOADED_AT), _fact(t),
                                 staging.distinct_movements(t.stock_moves), AS_OF)


def _daily_sales(t: ShopTables) -> DataFrame:
    return sales.daily_sales(t.order_lines, t.shop_orders, t.products)


def _ledger(t: ShopTables) -> DataFrame:
    return inventory.stock_ledger(t.stock_moves, t.products, LOADED_AT)


def _movements(t: ShopTables) -> DataFrame:
    return inventory.described_movements(staging.distinct_movements(t.stock_moves), staging.stg_products(t.products))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: the 10 customers with the highest lifetime value."""
    return reports.top_customers(_dim_customers(_t(spark, root)), k=10)


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: customers, orders and revenue per lifecycle stage."""
    return reports.segment_summary(_clv(_t(spark, root)))


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: customers, orders and lifetime value per state and city."""
    return reports.regional_performance(_dim_customers(_t(spark, root)))


def category_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: share of lines returned or refunded per category."""
    return reports.category_return_rates(_fact(_t(spark, root)))


def product_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: each product's revenue and share of all revenue."""
    return reports.product_revenue_share(_dim_products(_t(spark, root)))


def stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: units in and out and closing stock per product."""
    return reports.stock_position(_dim_products(_t(spark, root)))


def daily_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: daily net revenue, profit and margin from the finance mart."""
    return reports.daily_margin_trend(_daily_sales(_t(spark, root)))


def category_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: units, revenue, cost, profit and margin per category."""
    return reports.category_comparison(_daily_sales(_t(spark, root)))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: lines, units, revenue, discount and profit per discount band."""
    return reports.discount_impact(_fact(_t(spark, root)))


def weekly_sales_iso(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales per category on ISO weeks."""
    return reports.weekly_sales_iso(_fact(_t(spark, root)))


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per category on a gap-free month grid."""
    return reports.monthly_category_sales(_fact(_t(spark, root)))


def new_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the day of their first registered order, with a running total."""
    return customers.new_customers_by_day(_dim_customers(_t(spark, root)))


def return_reasons_summary(spark: SparkSession, root: str) -> DataFrame:
    """Returned lines, units and value per category and return reason."""
    return reports.return_reasons_summary(_fact(_t(spark, root)))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest-revenue products of each category."""
    return reports.top_products_per_category(_dim_products(_t(spark, root)), k=5)


def slow_moving_stock(spark: SparkSession, root: str) -> DataFrame:
    """Cold or never-sold products still holding stock, valued at cost."""
    return reports.slow_moving_stock(_dim_products(_t(spark, root)))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders and value per month, payment method and payment status."""
    return reports.payment_mix(staging.stg_orders(_t(spark, root).shop_orders))


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, revenue and returned units per product and day."""
    return reports.product_daily_sales(_fact(_t(spark, root)))


def guest_order_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders and value of guests, registered and unflagged orders."""
    return reports.guest_order_share(staging.stg_orders(_t(spark, root).shop_orders))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohort retention of registered customers."""
    return customers.customer_cohorts(staging.stg_orders(_t(spark, root).shop_orders))


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Average and longest gap between consecutive orders per customer."""
    return customers.repeat_purchase_gaps(staging.stg_orders(_t(spark, root).shop_orders))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per ordering customer."""
    return customers.rfm_scores(_clv(_t(spark, root)))


def daily_stock_flows(spark: SparkSession, root: str) -> DataFrame:
    """Daily movements, units and net change per category and direction."""
    return inventory.daily_stock_flows(_movements(_t(spark, root)))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Final ledger balance per product against its typed and untyped movements."""
    t = _t(spark, root)
    return inventory.stock_reconciliation(_ledger(t), staging.stg_products(t.products, LOADED_AT))


def negative_stock_events(spark: SparkSession, root: str) -> DataFrame:
    """Movements at which stock counted from the opening quantity drops below zero."""
    t = _t(spark, root)
    return inventory.negative_stock_events(_ledger(t), staging.stg_products(t.products, LOADED_AT))


def daily_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily closing stock per product with quiet days filled."""
    t = _t(spark, root)
    return inventory.daily_stock_snapshot(_movements(t), staging.stg_products(t.products, LOADED_AT))


def _quality_tables(t: ShopTables) -> dict[str, DataFrame]:
    """Every checked table; the fact and the product dimension are written once and read by all their checks."""
    work = new_run_folder(t.spark, "checked")
    fact = t.spark.read.parquet(stores.load_replace(_fact(t), f"{work}/fact_orders"))
    dim_products = products.dim_products(staging.stg_products(t.products, LOADED_AT), fact,
                                         staging.distinct_movements(t.stock_moves), AS_OF)
    return {
        "shop_orders": t.shop_orders, "products": t.products, "stock_moves": t.stock_moves,
        "shoppers": t.shoppers, "order_lines": t.order_lines,
        "stg_orders": staging.stg_orders(t.shop_orders),
        "stg_order_items": staging.stg_order_items(t.order_lines),
        "dim_products": t.spark.read.parquet(stores.load_replace(dim_products, f"{work}/dim_products")), "fact_orders": fact, "dim_customers": _dim_customers(t),
    }


def quality_report(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """Run the 38 checks, write the results table and return it.

    With ``fail_on_error`` the job raises after writing when an error-level
    check failed (warnings never fail).  The tables as delivered always carry
    some dirt, so the default only reports.
    """
    report = _publish(spark, quality.quality_report(_quality_tables(_t(spark, root, short=True))), "audit", "quality_report")
    if fail_on_error:
        enforce(report.collect())
    return report


def order_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set unfit current lines aside with a reason; passing lines go to the clean line store."""
    t = _t(spark, root)
    work = new_run_folder(spark, "quarantine")
    checked = stores.load_replace(
        audits.validate_lines(staging.current_lines(t.order_lines), staging.stg_orders(t.shop_orders),
                              staging.stg_products(t.products, LOADED_AT)), f"{work}/validated")
    validated = spark.read.parquet(checked)
    stores.load_replace(audits.clean_lines(validated), f"{work}/clean_lines")
    quarantine = stores.load_replace(audits.order_lines_quarantine(validated), f"{work}/quarantine")
    return spark.read.parquet(quarantine)


def line_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose stored total differs from quantity x price x (1 - discount)."""
    return audits.line_price_check(staging.current_lines(_t(spark, root).order_lines))


def order_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total differs from their lines plus shipping."""
    t = _t(spark, root)
    return audits.order_total_check(staging.stg_orders(t.shop_orders), staging.stg_order_items(t.order_lines))


def duplicate_load_days(spark: SparkSession, root: str) -> DataFrame:
    """Drop days loaded more than once, per transaction table."""
    t = _t(spark, root)
    return audits.duplicate_load_days({"shop_orders": t.shop_orders, "order_lines": t.order_lines,
                                       "stock_moves": t.stock_moves})


def line_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Lines that arrived in more than one drop, with first and last status."""
    return audits.line_version_history(_t(spark, root).order_lines)


def lookback_miss_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines a daily three-day-lookback merge never loads or leaves outdated."""
    t = _t(spark, root, short=True)
    return full_ids(audits.lookback_miss_report(_fact(t), t.order_lines, t.shop_orders, lookback_days=3))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per days between event date and drop day, per table."""
    t = _t(spark, root)
    return audits.late_arrival_profile(t.shop_orders, t.stock_moves)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys referring to no parent, for each key reference of the staged tables."""
    t = _t(spark, root)
    return audits.orphan_references(staging.stg_order_items(t.order_lines), staging.stg_orders(t.shop_orders),
                                    staging.stg_products(t.products, LOADED_AT),
                                    staging.stg_customers(t.shoppers, LOADED_AT),
                                    staging.distinct_movements(t.stock_moves))


def latest_drop_day(table: DataFrame):
    """The most recent drop day of a transaction table (one aggregate value)."""
    return table.agg(F.max("landing_day")).first()[0]


ORDERS_STORE_SCHEMA = T.StructType(schemas.SHOP_ORDERS.fields + [T.StructField("order_day", T.DateType())])


def load_orders_day(spark: SparkSession, root: str) -> DataFrame:
    """Append the latest day's order drop to a new raw order store partitioned by order day."""
    orders = _t(spark, root).shop_orders
    day = latest_drop_day(orders)
    drop = loads.require_rows(loads.day_drop(orders, day), f"shop_orders on {day}")
    store = f"{new_run_folder(spark, 'raw')}/orders"
    loads.load_orders_day(drop, store)
    return stores.read_store(spark, store, ORDERS_STORE_SCHEMA)


def _load_day(spark: SparkSession, table: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    day = latest_drop_day(table)
    drop = loads.require_rows(loads.day_drop(table, day), f"{name} on {day}")
    store = f"{new_run_folder(spark, 'raw')}/{name}"
    loads.load_lines_day(drop, store)
    return stores.read_store(spark, store, schema)


def load_order_lines_day(spark: SparkSession, root: str) -> DataFrame:
    """Append the latest day's line drop to a new raw line store, repeats kept."""
    return _load_day(spark, _t(spark, root).order_lines, "order_items", schemas.ORDER_LINES)


def load_stock_moves_day(spark: SparkSession, root: str) -> DataFrame:
    """Append the latest day's movement drop to a new raw movement store, repeats kept."""
    return _load_day(spark, _t(spark, root).stock_moves, "inventory_movements", schemas.STOCK_MOVES)


def load_shoppers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the raw customer store with the full shopper extract."""
    store = f"{warehouse or work_root(spark) + '/warehouse'}/raw/customers"
    loads.load_master(_t(spark, root).shoppers, store)
    return stores.read_store(spark, store, schemas.SHOPPERS)


def load_products(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the raw product store with the full product extract."""
    store = f"{warehouse or work_root(spark) + '/warehouse'}/raw/products"
    loads.load_master(_t(spark, root).products, store)
    return stores.read_store(spark, store, schemas.PRODUCTS)


def export_landing_day(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest day of orders as a header CSV day folder and read it back."""
    orders = _t(spark, root).shop_orders
    day = latest_drop_day(orders)
    folder = new_run_folder(spark, "landing")
    landing.landing_day_sink(loads.day_drop(orders, day).drop("landing_day"), folder, "orders", day)
    return landing.landing_day_scan(spark, folder, "orders", day, schemas.without(schemas.SHOP_ORDERS, "landing_day"))


def publish_master_once(spark: SparkSession, root: str) -> DataFrame:
    """Publish the product master as CSV unless already published; read the published copy."""
    target = f"{new_run_folder(spark, 'published')}/master/products"
    landing.sink_if_absent(_t(spark, root).products, target)
    return landing.csv_scan(spark, target, schemas.PRODUCTS)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """ISO-week calendar over the span of order dates."""
    return calendars.date_dimension(calendars.days_spanning(_t(spark, root).shop_orders, "order_date"))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-week calendar over the span of order dates."""
    return calendars.date_spine(calendars.days_spanning(_t(spark, root).shop_orders, "order_date"))


def fact_orders_incremental(spark: SparkSession, root: str, first_day: date | None = None,
                            last_day: date | None = None) -> DataFrame:
    """The fact after a full build on the first drop day and a lookback merge for every day up to the last."""
    t = _t(spark, root)
    first, last = drop_span(t)
    target, _ = _incremental_fact(t, first_day or first, last_day or last)
    fact = _fact(t)
    return stores.read_store(spark, target, fact.schema, fact.columns)


def drop_span(t: ShopTables) -> tuple[date, date]:
    """First and last day with a drop of orders or lines."""
    spans = [table.agg(F.min("landing_day"), F.max("landing_day")).first() for table in (t.shop_orders, t.order_lines)]
    return min((s[0] for s in spans if s[0]), default=AS_OF), max((s[1] for s in spans if s[1]), default=AS_OF)


def _incremental_fact(t: ShopTables, first: date, last: date) -> tuple[str, str]:
    """A new store with the incrementally built fact, and its work folder."""
    work = new_run_folder(t.spark, "incremental")
    target = f"{work}/core/fact_orders"
    incremental.build_fact_incrementally(t.spark, t.order_lines, t.shop_orders, t.products, target, work,
                                         first, last, lookback_days=3)
    return target, work


def fact_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Late and outdated lines that the daily merges missed, brought into the stored fact; changes per order date."""
    t = _t(spark, root)
    first, last = drop_span(t)
    target, work = _incremental_fact(t, first, last)
    return corrections.correct_fact(spark, _fact(t), target, work, last)


def drop_rollback(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """One day's drops (by default the day with most lines) withdrawn from the raw stores and the fact."""
    t = _t(spark, root)
    day = day or t.order_lines.groupBy("landing_day").count().agg(F.max(F.struct("count", "landing_day"))).first()[0]["landing_day"]
    wh = new_run_folder(spark, "withdrawn")
    orders, lines, fact = f"{wh}/raw/shop_orders", f"{wh}/raw/order_lines", f"{wh}/core/fact_orders"
    loads.load_orders_day(t.shop_orders, orders)
    stores.write_partitioned(t.order_lines, lines, "landing_day")
    last = drop_span(t)[1]
    incremental.run_fact_day(spark, t.order_lines, t.shop_orders, t.products, fact, f"{wh}/work", last, full_refresh=True)
    # The fact first: stopped in between, a second run still finds which lines the drop changed.
    report = corrections.withdraw_from_fact(spark, day, stores.read_store(spark, orders, schemas.SHOP_ORDERS),
                                            stores.read_store(spark, lines, schemas.ORDER_LINES), t.products, fact, f"{wh}/work", last)
    corrections.withdraw_drop(spark, day, orders, lines, f"{wh}/work")
    return report.select(
        "order_date", "removed_lines", "added_lines", F.col("updated_lines").alias("reverted_lines"), "fact_lines")


def order_archive(spark: SparkSession, root: str, keep_days: int = 365) -> DataFrame:
    """Orders older than ``keep_days`` moved with their lines to an archive; rows per table and month in both places."""
    t = _t(spark, root)
    wh = new_run_folder(spark, "retention")
    loads.load_orders_day(t.shop_orders, f"{wh}/raw/{retention.ORDERS}")
    stores.write_partitioned(t.order_lines, f"{wh}/raw/{retention.LINES}", retention.ACTIVE[retention.LINES])
    retention.archive_orders(spark, wh, keep_days)
    return retention.archive_report(spark, wh)


def warehouse_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """All ten models built from all raw data, replacing the published warehouse in place; rows per model."""
    return rebuild.rebuild_warehouse(spark, warehouse or f"{work_root(spark)}/warehouse", partial(source_scan, spark, root), AS_OF, LOADED_AT,
                                     fail_on_error=False)


# Latest drop days that order_lines_merge merges one by one.
SINGLE_DAYS = 7


def order_lines_merge(spark: SparkSession, root: str) -> DataFrame:
    """Keyed line store after merging every drop up to the latest one.

    Drops up to a week before the latest are merged as one batch (merging is
    order-free, see ``incremental.merge_lines``); the last week is merged day
    by day.
    """
    lines = _t(spark, root).order_lines
    last = latest_drop_day(lines)
    first = last - timedelta(days=SINGLE_DAYS - 1)
    work = new_run_folder(spark, "line_store")
    target = f"{work}/raw/order_lines_current"
    incremental.merge_lines(spark, lines.where(F.col("landing_day") < F.lit(first)), target, f"{work}/staging")
    day = first
    while day <= last:
        drop = loads.day_drop(lines, day)
        if drop.limit(1).count():
            incremental.merge_lines(spark, drop, target, f"{work}/staging")
        day += timedelta(days=1)
    return incremental.current_line_store(spark, target, schemas.ORDER_LINES)


def latest_full_drop_day(t: ShopTables):
    """The most recent day with a drop in all three transaction tables."""
    days = [getattr(t, n).select("landing_day").distinct() for n in schemas.TRANSACTION_TABLES]
    common = days[0].join(days[1], "landing_day").join(days[2], "landing_day")
    return common.agg(F.max("landing_day")).first()[0]


def _bootstrapped_warehouse(spark: SparkSession, t: ShopTables, day) -> str:
    """A new warehouse holding every drop before ``day`` and the fact built as of the day before."""
    root = new_run_folder(spark, "warehouse")
    drop, extract = refresh.table_drops(t)

    def drops_until(name, through):
        return getattr(t, name).where(F.col("landing_day") <= F.lit(through))
    before = day - timedelta(days=1)
    wh = refresh.Warehouse(spark, root)
    refresh.load_history(wh, drops_until, extract, before)
    incremental.run_fact_day(spark, wh.raw("order_lines"), wh.raw("shop_orders"), wh.raw("products"),
                             wh.path("core/fact_orders"), wh.path("work"), before, full_refresh=True)
    return root


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh for the latest drop day on a warehouse holding all earlier drops; returns the check results."""
    t = _t(spark, root)
    day = latest_full_drop_day(t)
    wh_root = _bootstrapped_warehouse(spark, t, day)
    drop, extract = refresh.table_drops(t)
    return refresh.daily_refresh(spark, wh_root, drop, extract, day, as_of=AS_OF, loaded_at=LOADED_AT,
                                 fail_on_error=False)


def refresh_restart(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after the fact merge, then run again in full; returns the warehouse summary."""
    t = _t(spark, root)
    day = latest_full_drop_day(t)
    wh_root = _bootstrapped_warehouse(spark, t, day)
    drop, extract = refresh.table_drops(t)
    refresh.daily_refresh(spark, wh_root, drop, extract, day, as_of=AS_OF, loaded_at=LOADED_AT,
                          steps=("load", "stage", "fact"), fail_on_error=False)
    refresh.daily_refresh(spark, wh_root, drop, extract, day, as_of=AS_OF, loaded_at=LOADED_AT,
                          fail_on_error=False)
    return refresh.warehouse_summary(spark, wh_root)


def daily_sales_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per category and brand with estimated distinct orders and customers."""
    t = _t(spark, root)
    joined = sales.joined_lines(staging.stg_order_items(t.order_lines), staging.stg_orders(t.shop_orders),
                                staging.stg_products(t.products, LOADED_AT))
    return estimates.daily_sales_approx(joined)


def product_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Lines and estimated distinct registered buyers per product."""
    return estimates.product_reach_approx(_fact(_t(spark, root)))


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Monthly median, 90th and 99th percentile of completed order values."""
    return estimates.order_value_quantiles(staging.stg_orders(_t(spark, root).shop_orders))


def metric_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose revenue, orders or return rate per category leave their recent range."""
    return analytics.metric_anomalies(_fact(_t(spark, root)))


def inventory_reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """Reorder proposal per product from stock, recent sales rate and lead time."""
    t = _t(spark, root)
    return analytics.inventory_reorder_plan(_dim_products(t), _fact(t), AS_OF)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily unit forecast per product for the next four weeks."""
    t = _t(spark, root)
    return analytics.demand_forecast(_fact(t), staging.distinct_movements(t.stock_moves), AS_OF)


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Chance per registered customer of no order in the next 90 days."""
    t = _t(spark, root)
    return analytics.churn_prediction(*_landed_before(t, AS_OF - timedelta(days=90)), _known_orders(t, t.shop_orders), _fact(t), AS_OF)


def _known_orders(t: ShopTables, shop_orders: DataFrame) -> DataFrame:
    """Staged orders of customers in the shopper list."""
    return staging.stg_orders(shop_orders).join(staging.stg_customers(t.shoppers).select("customer_id"), "customer_id", "left_semi")


def _landed_before(t: ShopTables, day: date) -> tuple[DataFrame, DataFrame]:
    """Known customers' orders and the fact, from drops before ``day``."""
    lines, orders = (incremental.landed_by(table, day - timedelta(days=1)) for table in (t.order_lines, t.shop_orders))
    return _known_orders(t, orders), sales.fact_orders(lines, orders, t.products)


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour clusters of registered customers (k-means on RFM and category mix)."""
    t = _t(spark, root)
    return analytics.customer_clusters(_known_orders(t, t.shop_orders), _fact(t), AS_OF)


def stock_monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """Monthly opening, inbound, outbound, adjustments and closing stock per product."""
    t = _t(spark, root)
    return inventory.stock_monthly_close(_movements(t), staging.stg_products(t.products, LOADED_AT))


def customer_reactivations(spark: SparkSession, root: str) -> DataFrame:
    """Customers per month who ordered again after more than 90 days without an order."""
    return customers.customer_reactivations(staging.stg_orders(_t(spark, root).shop_orders), gap_days=90)


def return_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Returned lines per category by days from order to the drop carrying the return."""
    t = _t(spark, root)
    return audits.return_lag_profile(_fact(t), t.order_lines)


def stock_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Units in stock and their value at cost, per product and age band."""
    t = _t(spark, root)
    return inventory.stock_ageing(t.stock_moves, staging.stg_products(t.products))


def supplier_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per product of the depot: stock-outs and days from each to the next purchase."""
    return inventory.supplier_lead_times(source_scan(spark, root, "depot_moves"))


def lifecycle_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers who move between lifecycle stages from each month end to the next."""
    t = _t(spark, root)
    return customers.lifecycle_migration(staging.stg_orders(t.shop_orders), staging.stg_customers(t.shoppers))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought together in one order, with their lift."""
    return full_ids(reports.product_affinity(_fact(_t(spark, root, short=True))), ["product_a", "product_b"])


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month, why order totals, fact revenue and the finance mart's net revenue differ."""
    t = _t(spark, root)
    return reconciliation.revenue_reconciliation(staging.stg_order_items(t.order_lines), staging.stg_orders(t.shop_orders),
                                                 staging.stg_products(t.products))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each order month's revenue and returns as known at the end of every later month."""
    t = _t(spark, root)
    return reconciliation.revenue_restatements(t.order_lines, t.shop_orders, staging.stg_orders(t.shop_orders),
                                               staging.stg_products(t.products))


def row_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Where every row of the daily drops ends, per table and landing day."""
    t = _t(spark, root)
    return reconciliation.row_lineage(t.order_lines, t.shop_orders, t.stock_moves, staging.stg_orders(t.shop_orders),
                                      staging.stg_products(t.products), _fact(t))


def guest_order_matching(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a customer, attributed to the one known shopper at the shipping address."""
    t = _t(spark, root)
    return customers.guest_order_matching(t.shop_orders, t.shoppers)


def personal_data_expiry(spark: SparkSession, root: str, keep_days: int = 365) -> DataFrame:
    """The order store after the personal data of customers who long stopped ordering was erased."""
    t, wh = _t(spark, root), new_run_folder(spark, "expiry")
    orders = stores.load_replace(t.shop_orders, f"{wh}/raw/orders")
    retention.expire_personal_data(spark, orders, stores.load_replace(t.shoppers, f"{wh}/raw/customers"), f"{wh}/work", keep_days)
    return stores.read_store(spark, orders, schemas.SHOP_ORDERS)


def product_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The products that each known customer is most likely to buy next."""
    purchases, products_now = _purchases(_t(spark, root, short=True))
    return full_ids(recommendations.recommend(purchases, products_now, k))


def _purchases(t: ShopTables) -> tuple[DataFrame, DataFrame]:
    """Known customers' fact lines, written once, and the staged products."""
    bought = _fact(t).join(staging.stg_customers(t.shoppers).select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "product_id", "order_id", "order_date")
    stored = stores.load_replace(bought, f"{new_run_folder(t.spark, 'purchases')}/lines")
    return t.spark.read.parquet(stored), staging.stg_products(t.products)
