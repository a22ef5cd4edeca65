"""Forward-looking analytics: anomalies, reorder plan, demand forecast,
churn scores and behaviour clusters.

All of it runs on Spark: features are DataFrame aggregates, models are
``pyspark.ml`` estimators trained across the executors, and per-product or
per-category time series are windows over at most one row per calendar day.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.functions.money import as_double, msum_exact
from shopwarehouse.functions.dates import date_lit
from shopwarehouse.plans.customers import registered_orders
from shopwarehouse.plans.quality import CATEGORIES
from shopwarehouse.session import new_run_folder
from shopwarehouse.sources import stores


def _stored(features: DataFrame, label: str) -> DataFrame:
    """The rows, written once and read back: training and scoring go over them many times."""
    spark = features.sparkSession
    return spark.read.parquet(stores.load_replace(features, f"{new_run_folder(spark, label)}/features"))


# ---------------------------------------------------------------- anomalies

ANOMALY_METRICS = ("revenue", "order_count", "return_rate")


def category_day_metrics(fact: DataFrame) -> DataFrame:
    """Revenue, orders and line return rate per category and day, with zero-sale days filled in.

    The grid spans the first to the last order day for every category seen;
    a day without lines has revenue and orders 0 and no return rate.
    """
    rows = fact.where(F.col("order_date").isNotNull())
    daily = rows.groupBy("order_date", "category").agg(
        msum_exact("total_price").alias("revenue"), F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_returned")).alias("returned"))
    first = rows.agg(F.min("order_date")).scalar()
    last = rows.agg(F.max("order_date")).scalar()
    grid = rows.select("category").distinct().select("category", F.explode(F.sequence(first, last)).alias("order_date"))
    g, d = grid.alias("g"), daily.alias("d")
    joined = g.join(d, (F.col("g.order_date") == F.col("d.order_date"))
                    & F.col("g.category").eqNullSafe(F.col("d.category")), "left")
    return joined.select(
        F.col("g.order_date").alias("order_date"), F.col("g.category").alias("category"),
        F.coalesce(as_double("d.revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("d.order_count"), F.lit(0)).cast("double").alias("order_count"),
        F.try_divide(F.col("d.returned").cast("double"), F.col("d.lines").cast("double")).alias("return_rate"))


def metric_anomalies(fact: DataFrame, window_days: int = 28, min_history: int = 14,
                     threshold: float = 3.0) -> DataFrame:
    """Days whose revenue, order count or return rate per category is more than
    ``threshold`` standard deviations from the previous ``window_days`` days.

    The baseline needs at least ``min_history`` observed days and a non-zero
    spread.  Windows run per (category, metric) over one row per day.
    """
    daily = category_day_metrics(fact)
    stacked = daily.select("order_date", "category", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ANOMALY_METRICS])).alias("m"))
    stacked = stacked.select("order_date", "category", "m.metric", "m.value")
    w = Window.partitionBy("category", "metric").orderBy("order_date").rowsBetween(-window_days, -1)
    scored = stacked.select(
        "order_date", "category", "metric", "value",
        F.avg("value").over(w).alias("baseline_mean"), F.stddev_samp("value").over(w).alias("baseline_std"),
        F.count("value").over(w).alias("history"))
    z = F.try_divide(F.col("value") - F.col("baseline_mean"), F.col("baseline_std"))
    flagged = scored.where(F.col("value").isNotNull() & (F.col("history") >= min_history)
                           & (F.col("baseline_std") > 0)).withColumn("z_score", z)
    return flagged.where(F.abs("z_score") > threshold).select(
        "order_date", "category", "metric", "value", "baseline_mean", "baseline_std", "z_score",
        F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("direction"))


# ------------------------------------------------------------ reorder plan

def product_daily_units(fact: DataFrame, start: Column, end: Column) -> DataFrame:
    """Units sold per product and day with start <= order_date < end (days without sales absent)."""
    rows = fact.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    return rows.groupBy("product_id", "order_date").agg(F.sum("quantity").cast("double").alias("units"))


def inventory_reorder_plan(dim_products: DataFrame, fact: DataFrame, as_of=None, window_days: int = 28,
                           lead_time_days: int = 7, review_days: int = 14, service_z: float = 1.65) -> DataFrame:
    """Reorder proposal per product from stock on hand, recent daily sales and lead time.

    rate and std are the mean and sample deviation of daily units over the
    last ``window_days`` days (quiet days count as 0).  safety stock =
    z x std x sqrt(lead time); reorder point = rate x lead time + safety;
    when stock on hand is at or below the reorder point, order up to
    rate x (lead time + review period) + safety, rounded up.
    """
    end = date_lit(as_of)
    daily = product_daily_units(fact, F.date_sub(end, window_days), end)
    sums = daily.groupBy("product_id").agg(F.sum("units").alias("s1"), F.sum(F.col("units") ** 2).alias("s2"))
    n = float(window_days)
    rows = dim_products.select("product_id", "category", "is_active", "inventory_qty", "net_inventory_change") \
        .join(sums, "product_id", "left")
    s1 = F.coalesce(F.col("s1"), F.lit(0.0))
    s2 = F.coalesce(F.col("s2"), F.lit(0.0))
    rate = s1 / n
    std = F.sqrt(F.greatest((s2 - s1 * s1 / n) / (n - 1), F.lit(0.0)))
    on_hand = (F.coalesce(F.col("inventory_qty"), F.lit(0)) + F.col("net_inventory_change")).cast("long")
    safety = F.lit(service_z) * std * F.lit(float(lead_time_days) ** 0.5)
    point = rate * lead_time_days + safety
    target = rate * (lead_time_days + review_days) + safety
    need = on_hand <= point
    qty = F.when(need, F.ceil(F.greatest(target - on_hand, F.lit(0.0)))).otherwise(F.lit(0)).cast("long")
    return rows.select(
        "product_id", "category", "is_active", on_hand.alias("stock_on_hand"), rate.alias("daily_rate"),
        std.alias("demand_std"), F.lit(lead_time_days).cast("long").alias("lead_time_days"),
        safety.alias("safety_stock"), point.alias("reorder_point"), need.alias("needs_reorder"),
        qty.alias("reorder_qty"),
        F.try_divide(on_hand.cast("double"), F.when(rate > 0, rate)).alias("days_of_cover"))


# ---------------------------------------------------------- demand forecast

def demand_forecast(fact: DataFrame, movements: DataFrame, as_of=None, history_days: int = 56,
                    recent_days: int = 14, horizon_days: int = 28) -> DataFrame:
    """Daily unit forecast per product for ``horizon_days`` days from ``as_of``.

    level = mean of the recent-days rate and the history rate; each weekday
    gets level x (its mean units / the overall daily mean) over the history.
    Products without order lines in the history fall back to their sale
    movements (units = -quantity) with a flat week.  Forecasts are never
    negative.  Rows: products x horizon.
    """
    end = date_lit(as_of)
    start = F.date_sub(end, history_days)
    daily = product_daily_units(fact, start, end)
    sales_moves = movements.where((F.col("movement_type") == "sale") & (F.to_date("movement_date") >= start)
                                  & (F.to_date("movement_date") < end) & F.col("product_id").isNotNull())
    stock_rate = sales_moves.groupBy("product_id").agg((-F.sum("quantity") / history_days).alias("stock_rate"))
    hist = daily.groupBy("product_id").agg(
        (F.sum("units") / history_days).alias("hist_rate"),
        (F.sum(F.when(F.col("order_date") >= F.date_sub(end, recent_days), F.col("units"))) / recent_days)
        .alias("recent_rate"))
    weeks = history_days / 7.0
    dow = daily.groupBy("product_id", F.dayofweek("order_date").alias("dow")).agg(
        (F.sum("units") / weeks).alias("dow_mean"))
    products = hist.select("product_id").unionByName(stock_rate.select("product_id")).distinct()
    base = products.join(hist, "product_id", "left").join(stock_rate, "product_id", "left")
    level = F.when(F.col("hist_rate").isNotNull(),
                   (F.coalesce(F.col("recent_rate"), F.lit(0.0)) + F.col("hist_rate")) / 2) \
        .otherwise(F.greatest(F.col("stock_rate"), F.lit(0.0)))
    source = F.when(F.col("hist_rate").isNotNull(), "orders").otherwise("stock_moves")
    days = base.select("product_id", level.alias("level"), source.alias("source"), "hist_rate",
                       F.explode(F.sequence(end, F.date_add(end, horizon_days - 1))).alias("forecast_date"))
    days = days.withColumn("dow", F.dayofweek("forecast_date"))
    out = days.join(dow, ["product_id", "dow"], "left")
    factor = F.when(F.col("source") == "orders",
                    F.coalesce(F.try_divide(F.coalesce(F.col("dow_mean"), F.lit(0.0)), F.col("hist_rate")), F.lit(0.0))) \
        .otherwise(F.lit(1.0))
    return out.select("product_id", "forecast_date", F.col("dow").cast("long").alias("day_of_week"),
                      F.greatest(F.col("level") * factor, F.lit(0.0)).alias("forecast_units"), "level", "source")


def forecast_error(forecast: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean absolute error of a forecast against the units actually sold on its days."""
    days = forecast.select("forecast_date").distinct()
    actual = fact.join(days, F.col("order_date") == F.col("forecast_date"), "left_semi") \
        .groupBy("product_id", F.col("order_date").alias("forecast_date")).agg(F.sum("quantity").alias("actual"))
    joined = forecast.join(actual, ["product_id", "forecast_date"], "left")
    err = F.abs(F.col("forecast_units") - F.coalesce(F.col("actual"), F.lit(0)))
    return joined.agg(F.avg(err).alias("mae"), F.avg(F.coalesce(F.col("actual"), F.lit(0))).alias("mean_actual"))


# ------------------------------------------------------------------- churn

CHURN_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "orders_last_90", "cancel_share",
                  "return_share"]


def churn_features(staged_orders: DataFrame, fact: DataFrame, cutoff: Column) -> DataFrame:
    """Per registered customer with an order before ``cutoff``: recency, frequency, spend, tenure,
    recent orders, share of cancelled orders and share of returned lines."""
    orders = registered_orders(staged_orders).where(F.col("customer_id").isNotNull()
                                                    & (F.col("order_date") < cutoff))
    per_customer = orders.groupBy("customer_id").agg(
        F.datediff(cutoff, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(as_double(msum_exact("total_amount")), F.lit(0.0)).alias("monetary"),
        F.datediff(cutoff, F.min("order_date")).alias("tenure_days"),
        F.count_if(F.col("order_date") >= F.date_sub(cutoff, 90)).alias("orders_last_90"),
        F.avg((F.lower(F.trim("order_status")) == "cancelled").cast("double")).alias("cancel_share"))
    lines = fact.where(F.col("customer_id").isNotNull() & (F.col("order_date") < cutoff)) \
        .groupBy("customer_id").agg(F.avg(F.col("is_returned").cast("double")).alias("return_share"))
    out = per_customer.join(lines, "customer_id", "left")
    return out.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                       for c in CHURN_FEATURES])


def churn_labels(staged_orders: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """1.0 for customers with no registered order in (cutoff, cutoff + horizon], else 0.0 (ordering ones)."""
    later = registered_orders(staged_orders).where(
        (F.col("order_date") >= cutoff) & (F.col("order_date") < F.date_add(cutoff, horizon_days)))
    return later.select("customer_id").distinct().withColumn("active", F.lit(1.0))


def churn_training_set(orders_then: DataFrame, fact_then: DataFrame, staged_orders: DataFrame, as_of=None,
                       horizon_days: int = 90) -> DataFrame:
    """Features at as_of - horizon and whether the customer then ordered within the horizon.

    ``orders_then`` and ``fact_then`` hold what had landed by then, so that no
    later return or late order is learned from.
    """
    cutoff = F.date_sub(date_lit(as_of), horizon_days)
    feats = churn_features(orders_then, fact_then, cutoff)
    labels = churn_labels(staged_orders, cutoff, horizon_days)
    return feats.join(labels, "customer_id", "left").withColumn(
        "label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0)).drop("active")


def churn_model(training: DataFrame, reg: float = 0.01):
    """Standardised logistic regression on the churn features."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ])
    model = pipe.fit(training)
    _warn_unsettled("churn model", model.stages[-1].summary.totalIterations, 100)
    return model


def _warn_unsettled(what: str, iterations: int, limit: int) -> None:
    """Say so when a model used up its iterations, as it may not have settled."""
    if iterations >= limit:
        warnings.warn(f"{what} stopped after {limit} iterations without settling", stacklevel=3)


def churn_prediction(orders_then: DataFrame, fact_then: DataFrame, staged_orders: DataFrame, fact: DataFrame, as_of=None,
                     horizon_days: int = 90) -> DataFrame:
    """Chance that each registered customer places no order in the next ``horizon_days`` days.

    The model learns from the customers' state ``horizon_days`` before
    ``as_of`` and what happened in the following ``horizon_days`` days, then
    scores their state at ``as_of``.
    """
    model = churn_model(_stored(churn_training_set(orders_then, fact_then, staged_orders, as_of, horizon_days), "churn"))
    current = churn_features(staged_orders, fact, date_lit(as_of))
    scored = model.transform(current)
    p = vector_to_array("probability")[1]
    return scored.select(
        "customer_id", F.col("recency_days").cast("long").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"), "monetary", p.alias("churn_probability"),
        F.when(p >= 0.7, "high").when(p >= 0.4, "medium").otherwise("low").alias("churn_risk"))


# ---------------------------------------------------------------- clusters

def _category_bucket(c: Column) -> Column:
    return F.when(c.isin(*CATEGORIES), c).otherwise(F.lit("Other"))


CLUSTER_SHARES = [f"share_{c.lower()}" for c in (*CATEGORIES, "Other")]
CLUSTER_FEATURES = ["recency_days", "log_frequency", "log_monetary", *CLUSTER_SHARES]


def cluster_features(staged_orders: DataFrame, fact: DataFrame, as_of=None) -> DataFrame:
    """Recency, log frequency, log spend and the share of line revenue per category, per registered customer."""
    orders = registered_orders(staged_orders).where(F.col("customer_id").isNotNull()
                                                    & F.col("order_date").isNotNull())
    rfm = orders.groupBy("customer_id").agg(
        F.datediff(date_lit(as_of), F.max("order_date")).cast("double").alias("recency_days"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.coalesce(as_double(msum_exact("total_amount")), F.lit(0.0)), F.lit(0.0)))
        .alias("log_monetary"))
    lines = fact.where(F.col("customer_id").isNotNull()).withColumn("bucket", _category_bucket(F.col("category")))
    spend = lines.groupBy("customer_id").agg(*[
        F.sum(F.when(F.col("bucket") == c, F.coalesce(F.col("total_price"), F.lit(0.0))).otherwise(0.0)).alias(n)
        for c, n in zip((*CATEGORIES, "Other"), CLUSTER_SHARES)])
    total = sum((F.col(n) for n in CLUSTER_SHARES), F.lit(0.0))
    shares = spend.select("customer_id", *[F.coalesce(F.try_divide(F.col(n), total), F.lit(0.0)).alias(n)
                                           for n in CLUSTER_SHARES])
    feats = rfm.join(shares, "customer_id", "left")
    return feats.select("customer_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CLUSTER_FEATURES])


def customer_clusters(staged_orders: DataFrame, fact: DataFrame, as_of=None, k: int = 5, seed: int = 7,
                      max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Behaviour clusters: k-means on standardised features, iterated until the centres stop moving.

    Returns each customer's cluster, its raw features and its distance to the
    cluster centre in standardised units.
    """
    feats = _stored(cluster_features(staged_orders, fact, as_of), "clusters")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=tol),
    ])
    model = pipe.fit(feats)
    _warn_unsettled("customer clusters", model.stages[-1].summary.numIter, max_iter)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(feats)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])[F.col("cluster")]
    vec = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(vec, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return out.select("customer_id", F.col("cluster").cast("long").alias("cluster"), *CLUSTER_FEATURES,
                      dist.alias("distance_to_centre"))

