"""Products that customers are likely to buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Orders' worth of the average customer that is added to each customer's own purchases.
PRIOR = 5.0


def recommend(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k active products that each customer is most likely to buy next and has never bought.

    ``purchases`` has a row (customer_id, product_id) per bought line, repeats
    included; ``products`` has product_id, category and is_active.  The chance
    of a product is the customer's chance of buying from its category, learned
    from their own purchases and, with the weight of ``PRIOR`` lines, from
    everybody's, times the product's share of the category's sales.

    Inside a category all customers rank products alike, so a customer's best
    k new ones are among its first k + (products they bought there).  Only
    those are looked at, not every product for every customer.  Ties go by
    product_id.  Lists are shorter only if fewer products are left.
    """
    known = products.select("product_id", "category")
    lines = purchases.join(known, "product_id")
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    of_category = Window.partitionBy("category")
    active = products.where("is_active").select("product_id", "category").join(sold, "product_id", "left").withColumn(
        "weight", F.coalesce("sold", F.lit(0)) + 0.5)
    ranked = active.select(
        "product_id", "category", F.try_divide("weight", F.sum("weight").over(of_category)).alias("share"),
        F.row_number().over(of_category.orderBy(F.col("weight").desc(), "product_id")).alias("rank"))

    # One row per category: its part of all sales and its number of active products.
    categories = ranked.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    totals = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"))
    every = totals.agg(F.sum("lines")).scalar()
    categories = categories.join(totals, categories["category"].eqNullSafe(totals["category"]), "left").select(
        categories["category"], "products", (F.coalesce("lines", F.lit(0)) / every).alias("usual"))
    categories = categories.groupBy().agg(F.collect_list(F.struct("category", "products", "usual")).alias("categories"))

    bought = lines.groupBy("customer_id", "category", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    own = bought.groupBy("customer_id", "category").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("kinds"))
    own = own.groupBy("customer_id").agg(F.sum("lines").alias("all_lines"), F.collect_list(F.struct("category", "lines", "kinds")).alias("own"))
    taste = own.withColumn("of", F.explode(categories.select("categories").scalar())).withColumn(
        "mine", F.try_element_at(F.filter("own", lambda c: c["category"].eqNullSafe(F.col("of.category"))), F.lit(1)))
    chance = (F.coalesce("mine.lines", F.lit(0)) + PRIOR * F.col("of.usual")) / (F.col("all_lines") + PRIOR)
    places = taste.select("customer_id", F.col("of.category").alias("category"), chance.alias("chance"), F.explode(F.sequence(
        F.lit(1), F.least(F.coalesce("mine.kinds", F.lit(0)) + k, "of.products").cast("int"))).alias("rank"))
    offered = places.alias("p").join(ranked.alias("r"), F.col("p.category").eqNullSafe(F.col("r.category")) & (F.col("p.rank") == F.col("r.rank"))).select(
        "customer_id", "product_id", (F.col("chance") * F.col("share")).alias("score"))
    new = offered.join(bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id"))
    return new.withColumn("position", position.cast("long")).where(F.col("position") <= k).select("customer_id", "position", "product_id", "score")


def best_sellers(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The same k most-bought active products for every customer, for comparison."""
    sold = purchases.join(products.where("is_active").select("product_id"), "product_id").groupBy("product_id").count()
    top = sold.orderBy(F.col("count").desc(), "product_id").limit(k).agg(F.collect_list("product_id")).scalar()
    return purchases.select("customer_id").distinct().withColumn("product_id", F.explode(top))


def measure_hits(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """How many new products of each customer's latest order the lists would have hit, learned from all orders before it.

    ``purchases`` also has order_id and order_date.  Returns one row: customers
    with an earlier order, new_products in their latest one, and how many of them
    the recommendations and the best sellers named.
    """
    latest = purchases.groupBy("customer_id").agg(F.max(F.struct("order_date", "order_id")).alias("latest"))
    rows = purchases.join(latest, "customer_id").withColumn("held_out", F.col("order_id") == F.col("latest.order_id"))
    before = rows.where(~F.col("held_out")).select("customer_id", "product_id")
    new = rows.where("held_out").select("customer_id", "product_id").distinct().join(before, ["customer_id", "product_id"], "left_anti").join(
        before.select("customer_id").distinct(), "customer_id", "left_semi")
    for name, lists in (("recommended", recommend(before, products, k)), ("best_sellers", best_sellers(before, products, k))):
        new = new.join(lists.select("customer_id", "product_id", F.lit(1).alias(name)), ["customer_id", "product_id"], "left")
    return new.agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("new_products"),
                   F.count("recommended").alias("recommended_hits"), F.count("best_sellers").alias("best_seller_hits"))
