"""Stock ledger and the inventory reports built on it.

Movement quantities are signed: purchases and returns add, sales subtract,
adjustments go either way.  The ledger's running balance starts at zero and
ignores the product master's ``inventory_qty``; reports that want a stock
level add the master quantity as opening stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.functions.segments import movement_direction
from shopwarehouse.operators.running import running_scan
from shopwarehouse.functions.dates import timestamp_lit
from shopwarehouse.plans.staging import distinct_movements, stg_products

LEDGER_COLUMNS = [
    "movement_id", "product_id", "sku", "product_name", "category", "movement_timestamp",
    "movement_date", "quantity", "absolute_quantity", "movement_type", "movement_direction",
    "reference_id", "notes", "loaded_at", "movement_sequence_num", "running_inventory_balance",
    "previous_movement_time", "next_movement_time",
]


def stock_ledger(stock_moves: DataFrame, products: DataFrame, loaded_at=None) -> DataFrame:
    """Every movement once, with product details, direction and its place in the product's history.

    Per product (NULL ids form one group), movements are ordered by time with
    NULL first, then movement_id.  The sequence number, running balance and
    neighbouring times come from ``running_scan``, which splits a hot
    product's history into daily chunks so no task holds all of it.
    Unknown products keep NULL product columns.
    """
    base = stock_moves.select(
        "movement_id", "product_id",
        F.col("movement_date").alias("movement_timestamp"),
        "quantity", "movement_type", "reference_id", "notes",
    ).where(F.col("movement_id").isNotNull())
    scanned = running_scan(
        base, "product_id", "movement_timestamp", "movement_id", "quantity",
        seq_col="movement_sequence_num", running_col="running_inventory_balance",
        prev_col="previous_movement_time", next_col="next_movement_time",
        distinct_on="movement_id",
    )
    prods = stg_products(products).select(
        "product_id", "sku", F.col("name").alias("product_name"), "category")
    return scanned.join(prods, "product_id", "left").select(
        "movement_id", "product_id", "sku", "product_name", "category", "movement_timestamp",
        F.to_date("movement_timestamp").alias("movement_date"),
        "quantity", F.abs("quantity").cast("long").alias("absolute_quantity"), "movement_type",
        movement_direction("movement_type", "quantity").alias("movement_direction"),
        "reference_id", "notes", timestamp_lit(loaded_at).alias("loaded_at"),
        "movement_sequence_num", "running_inventory_balance",
        "previous_movement_time", "next_movement_time",
    )


def described_movements(movements: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Distinct movements with day, category, direction and units: the ledger's rows without their running values."""
    return movements.join(staged_products.select("product_id", "category"), "product_id", "left").select(
        "movement_id", "product_id", "category", F.to_date("movement_date").alias("movement_date"), "quantity",
        F.abs("quantity").cast("long").alias("absolute_quantity"), "movement_type",
        movement_direction("movement_type", "quantity").alias("movement_direction"))


def inventory_stats(ledger_or_moves: DataFrame) -> DataFrame:
    """Per product: net signed quantity and signed sums for purchase, sale and return.

    Adjustments and off-list types count only in the net.
    """
    q = F.col("quantity")
    t = F.col("movement_type")
    return ledger_or_moves.groupBy("product_id").agg(
        F.sum(q).alias("net_inventory_change"),
        F.sum(F.when(t == "purchase", q).otherwise(0)).alias("total_purchased"),
        F.sum(F.when(t == "sale", q).otherwise(0)).alias("total_sold"),
        F.sum(F.when(t == "return", q).otherwise(0)).alias("total_returned"),
    )


def daily_stock_flows(movements: DataFrame) -> DataFrame:
    """Movements, units and net change per day, category and direction."""
    return movements.groupBy("movement_date", "category", "movement_direction").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("absolute_quantity").cast("long").alias("units"),
        F.sum("quantity").cast("long").alias("net_quantity"),
    )


RECOGNISED_TYPES = ("purchase", "sale", "return", "adjustment")


def stock_reconciliation(ledger: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Each product's final ledger balance next to its movements split by recognised type.

    The final balance is the running balance of the product's last movement
    in ledger order, i.e. the one with the highest sequence number.
    """
    q = F.col("quantity")
    known = F.col("movement_type").isin(*RECOGNISED_TYPES)
    per_product = ledger.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.max_by("running_inventory_balance", "movement_sequence_num").alias("final_balance"),
        F.coalesce(F.sum(F.when(known, q)), F.lit(0)).alias("typed_total"),
        F.coalesce(F.sum(F.when(~known | F.col("movement_type").isNull(), q)), F.lit(0)).alias("untyped_total"),
    )
    keys = staged_products.select("product_id", F.lit(True).alias("known_product"))
    return per_product.join(keys, "product_id", "left").select(
        "product_id", F.coalesce("known_product", F.lit(False)).alias("known_product"),
        F.col("movements").cast("long").alias("movements"),
        F.col("final_balance").cast("long").alias("final_balance"),
        F.col("typed_total").cast("long").alias("typed_total"),
        F.col("untyped_total").cast("long").alias("untyped_total"),
    )


def negative_stock_events(ledger: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Movements at which stock counted from the opening quantity first drops below zero.

    stock_after = inventory_qty + running balance (NULL balance counts 0).  The
    previous row's stock_after is derived from the current row (balance minus
    this row's quantity), so no second ordered pass over the product is needed.
    """
    opening = staged_products.where(F.col("inventory_qty").isNotNull()).select("product_id", "inventory_qty")
    rows = ledger.join(opening, "product_id", "inner")
    bal = F.coalesce(F.col("running_inventory_balance"), F.lit(0))
    after = F.col("inventory_qty") + bal
    before = F.col("inventory_qty") + bal - F.coalesce(F.col("quantity"), F.lit(0))
    return rows.where((after < 0) & ((F.col("movement_sequence_num") == 1) | (before >= 0))).select(
        "movement_id", "product_id", "movement_timestamp", after.cast("long").alias("stock_after"))


def daily_stock_snapshot(movements: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Closing stock per product and day, quiet days filled, up to the ledger's last day.

    Movements are first summed per product and day, so the ordered pass runs
    over at most one row per calendar day per product, however hot the product.
    """
    opening = staged_products.where(F.col("inventory_qty").isNotNull()).select("product_id", "inventory_qty")
    dated = movements.where(F.col("movement_date").isNotNull()).join(opening, "product_id", "inner")
    daily = dated.groupBy("product_id", "movement_date").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("quantity").alias("net"))
    # The ledger's last day is one value, computed once as a scalar subquery.
    last_day = daily.agg(F.max("movement_date")).scalar()
    spans = daily.groupBy("product_id").agg(F.min("movement_date").alias("first_day"))
    grid = spans.select("product_id", F.explode(F.sequence("first_day", last_day)).alias("snapshot_date"))
    filled = grid.join(daily.withColumnRenamed("movement_date", "snapshot_date"),
                       ["product_id", "snapshot_date"], "left").join(opening, "product_id", "inner")
    w = Window.partitionBy("product_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "product_id", "snapshot_date",
        F.coalesce("movements", F.lit(0)).cast("long").alias("movements"),
        (F.col("inventory_qty") + F.coalesce(F.sum("net").over(w), F.lit(0))).cast("long").alias("closing_stock"),
    )


def stock_monthly_close(movements: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Per known product and month with movements: opening stock, inbound, outbound,
    adjustments (including off-list types) and closing stock.

    Opening stock of the first month is the master's inventory_qty (NULL
    counts as 0); each later month opens with the previous close.  Movements
    are summed per product and month first, so the ordered pass runs over
    one row per month, however hot the product.  Movements without a date
    are left out.
    """
    opening = staged_products.select("product_id", F.coalesce(F.col("inventory_qty"), F.lit(0)).alias("opening_qty"))
    q, direction = F.col("quantity"), F.col("movement_direction")
    rows = movements.where(F.col("movement_date").isNotNull()).join(opening, "product_id", "inner")
    monthly = rows.groupBy("product_id", F.trunc("movement_date", "month").alias("month_start")).agg(
        F.first("opening_qty").alias("opening_qty"),
        F.coalesce(F.sum(F.when(direction == "Inbound", q)), F.lit(0)).alias("inbound"),
        F.coalesce(-F.sum(F.when(direction == "Outbound", q)), F.lit(0)).alias("outbound"),
        F.coalesce(F.sum(F.when(~direction.isin("Inbound", "Outbound"), q)), F.lit(0)).alias("adjustments"),
        F.coalesce(F.sum(q), F.lit(0)).alias("net"))
    w = Window.partitionBy("product_id").orderBy("month_start")
    before = F.coalesce(F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return monthly.select(
        "product_id", "month_start", (F.col("opening_qty") + before).cast("long").alias("opening_stock"),
        F.col("inbound").cast("long").alias("inbound"), F.col("outbound").cast("long").alias("outbound"),
        F.col("adjustments").cast("long").alias("adjustments"),
        (F.col("opening_qty") + before + F.col("net")).cast("long").alias("closing_stock"))


def stock_ageing(stock_moves: DataFrame, staged_products: DataFrame) -> DataFrame:
    """How long the units now in stock have been there, per product and age band, with their value at cost.

    Stock is sold in the order it came in, so what is left are the latest
    receipts (rows with a quantity above 0) up to the closing stock; the rest
    is opening stock, as are receipts without a date.  Ages count to the last
    movement day of the whole ledger.  Receipts are summed per product and day
    first, as all of a day have one age: the sums from the end run over at most
    one row per calendar day, however hot the product.
    """
    q = F.col("quantity")
    daily = distinct_movements(stock_moves).groupBy("product_id", F.to_date("movement_date").alias("day")).agg(
        F.sum(q).alias("net"), F.sum(F.when(q > 0, q)).alias("received"))
    last_day = daily.agg(F.max("day")).scalar()
    held = staged_products.where(F.col("inventory_qty").isNotNull()).select("product_id", "inventory_qty", "cost_price")
    of_product = Window.partitionBy("product_id")
    newer_days = of_product.orderBy(F.col("day").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rows = held.join(daily, "product_id", "left").select(
        "product_id", "cost_price", "day", F.coalesce("received", F.lit(0)).alias("received"),
        (F.col("inventory_qty") + F.coalesce(F.sum("net").over(of_product), F.lit(0))).alias("closing"),
        F.coalesce(F.sum("received").over(newer_days), F.lit(0)).alias("newer"))
    left = F.least(F.col("received"), F.greatest(F.col("closing") - F.col("newer"), F.lit(0)))
    age = F.datediff(last_day, "day")
    bands = {"up_to_30": age <= 30, "up_to_90": (age > 30) & (age <= 90), "above_90": age > 90}
    sums = rows.groupBy("product_id").agg(
        F.first("cost_price").alias("cost_price"), F.first("closing").alias("closing"),
        *[F.coalesce(F.sum(F.when(inside, left)), F.lit(0)).alias(band) for band, inside in bands.items()])
    opening = F.col("closing") - sum(F.col(band) for band in bands)
    per_band = F.array(*[F.struct(F.lit(band).alias("age_band"), units.cast("long").alias("units"))
                         for band, units in [(band, F.col(band)) for band in bands] + [("opening", opening)]])
    return sums.where(F.col("closing") > 0).select("product_id", "cost_price", F.inline(per_band)).where(F.col("units") > 0).select(
        "product_id", "age_band", "units", (F.col("units") * F.col("cost_price")).alias("stock_value"))


def supplier_lead_times(moves: DataFrame) -> DataFrame:
    """Per product: days from a sale that empties the stock to the next purchase.

    Stock starts empty and follows the movements in order (time, then id).  A
    stock-out is a sale that takes stock from above 0 to 0 or less; stock-outs
    that share a purchase each count, and those without one, or without a date,
    have no lead time.  The balance comes from ``running_scan``.  The next
    purchase is looked up per day: later on the same day, or else on the next
    day with one, so no ordered pass holds all movements of a hot product.
    """
    rows = running_scan(
        moves.where(F.col("product_id").isNotNull()).select("movement_id", "product_id", "movement_date", "quantity", "movement_type"),
        "product_id", "movement_date", "movement_id", "quantity", seq_col="place", running_col="balance",
        prev_col="previous", next_col="following", distinct_on="movement_id",
    ).withColumn("day", F.to_date("movement_date"))
    days = rows.groupBy("product_id", "day").agg(
        F.max(F.when(F.col("movement_type") == "purchase", F.col("place"))).alias("last_purchase"))
    later = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first()).rowsBetween(1, Window.unboundedFollowing)
    days = days.select("product_id", F.col("day").alias("of_day"), "last_purchase",
                       F.min(F.when(F.col("last_purchase").isNotNull(), F.col("day"))).over(later).alias("next_day"))
    after = F.coalesce("balance", F.lit(0))
    before = after - F.coalesce("quantity", F.lit(0))
    emptied = rows.where((F.col("movement_type") == "sale") & (before > 0) & (after <= 0)).withColumnRenamed("product_id", "product")
    restock = F.when(F.col("last_purchase") > F.col("place"), F.col("day")).otherwise(F.col("next_day"))
    found = emptied.join(days, F.col("product").eqNullSafe(F.col("product_id")) & F.col("day").eqNullSafe(F.col("of_day"))).select(
        "product_id", F.datediff(restock, "day").alias("lead_days"))
    return found.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("stockouts"), F.count("lead_days").alias("restocked"),
        F.avg("lead_days").alias("mean_lead_days"), F.max("lead_days").cast("long").alias("max_lead_days"))
