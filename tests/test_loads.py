"""Loads, landing folders and published masters: repeats, replacement and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopwarehouse.plans import calendars
from shopwarehouse.sources import landing, schemas, stores
from shopwarehouse.sources.tables import source_scan


def test_missing_landing_folder_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception):
        landing.landing_day_scan(spark, scratch_dir, "orders", "2025-01-01", schemas.SHOP_ORDERS).collect()


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up movement rows: notes with commas, quotes, a line break, an empty
    # string and a NULL; ids with leading zeros and trailing spaces.
    rows = [
        ("m1", "007", dt.datetime(2025, 1, 1, 8), 5, "purchase ", "r1", 'note with "quotes", commas', dt.date(2025, 1, 1)),
        ("m2", " p2", None, None, None, "r2", "line one\nline two", dt.date(2025, 1, 1)),
        ("m3", "p3", dt.datetime(2025, 1, 2, 9), -3, "sale", "r3", "", dt.date(2025, 1, 1)),
        ("m4", None, dt.datetime(2025, 1, 2, 9), 0, "adjustment", "r4", None, dt.date(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.STOCK_MOVES)
    landing.landing_day_sink(df, scratch_dir, "inventory", "2025-01-01")
    back = landing.landing_day_scan(spark, scratch_dir, "inventory", "2025-01-01", schemas.STOCK_MOVES)
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])


def test_export_replaces_only_its_day(spark, sf_small, scratch_dir):
    orders = source_scan(spark, sf_small, "shop_orders").drop("landing_day")
    landing.landing_day_sink(orders.limit(3), scratch_dir, "orders", "2025-01-01")
    landing.landing_day_sink(orders.limit(5), scratch_dir, "orders", "2025-01-02")
    landing.landing_day_sink(orders.limit(4), scratch_dir, "orders", "2025-01-01")
    schema = schemas.without(schemas.SHOP_ORDERS, "landing_day")
    assert landing.landing_day_scan(spark, scratch_dir, "orders", "2025-01-01", schema).count() == 4
    assert landing.landing_day_scan(spark, scratch_dir, "orders", "2025-01-02", schema).count() == 5


def test_landing_scan_ignores_other_files(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    landing.landing_day_sink(df, scratch_dir, "t", "2025-01-01")
    with open(f"{scratch_dir}/t/2025-01-01/notes.txt", "w") as fh:
        fh.write("not,a,drop\n")
    back = landing.landing_day_scan(spark, scratch_dir, "t", "2025-01-01", df.schema)
    assert back.collect() == [("a", 1)]


def test_publish_once_keeps_first_copy(spark, sf_small, scratch_dir):
    products = source_scan(spark, sf_small, "products")
    target = f"{scratch_dir}/master/products"
    landing.sink_if_absent(products, target)
    landing.sink_if_absent(products.withColumn("selling_price", F.lit(1.0)), target)
    back = landing.csv_scan(spark, target, schemas.PRODUCTS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, products.collect()), key=str)


def test_publish_after_an_attempt_that_never_finished(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/master/_temporary/0")
    landing.sink_if_absent(spark.range(3), f"{scratch_dir}/master")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/master").count() == 3


def test_calendars_on_known_days(spark):
    days = calendars.days_between(spark, "2025-01-01", "2025-05-31")
    iso = {r["date_day"].isoformat(): r for r in calendars.date_dimension(days).collect()}
    sun = {r["date_day"].isoformat(): r for r in calendars.date_spine(days).collect()}
    assert len(iso) == 151
    # (ISO week start, ISO weekday, ISO week, Sunday week start, Sunday weekday, Sunday week)
    expected = {
        "2025-01-01": ("2024-12-30", 3, 1, "2024-12-29", 4, 0),
        "2025-01-05": ("2024-12-30", 7, 1, "2025-01-05", 1, 1),
        "2025-01-06": ("2025-01-06", 1, 2, "2025-01-05", 2, 1),
        "2025-04-01": ("2025-03-31", 2, 14, "2025-03-30", 3, 13),
        "2025-05-31": ("2025-05-26", 6, 22, "2025-05-25", 7, 21),
    }
    for day, (iw, idow, iwk, sw, sdow, swk) in expected.items():
        r, s = iso[day], sun[day]
        assert (r["date_week"].isoformat(), r["day_of_week"], r["week_of_year"]) == (iw, idow, iwk)
        assert (s["date_week"].isoformat(), s["day_of_week"], s["week_of_year"]) == (sw, sdow, swk)
    assert iso["2025-01-01"]["date_id"] == 20250101 and iso["2025-01-01"]["day_name"] == "Wednesday"
    assert sun["2025-05-31"]["days_since_start"] == 150
    assert calendars.days_between(spark, "2025-02-01", "2025-01-01").count() == 0


def test_seed_load(spark, scratch_dir):
    days = calendars.date_dimension(calendars.days_between(spark, "2025-01-01", "2025-01-31"))
    landing.csv_sink(days, f"{scratch_dir}/seed")
    target = calendars.seed_load(spark, f"{scratch_dir}/seed", calendars.DATE_DIMENSION_SCHEMA, f"{scratch_dir}/t")
    assert sorted(spark.read.parquet(target).collect()) == sorted(days.collect())


def test_stores_are_compressed_with_zstd(spark, scratch_dir):
    rows = spark.range(4).selectExpr("uuid() AS id", "id % 2 AS day")
    written = [stores.load_replace(rows, f"{scratch_dir}/whole"), stores.load_append(rows, f"{scratch_dir}/added"),
               stores.write_partitioned(rows, f"{scratch_dir}/by_day", "day")]
    files = [name for path in written for name in spark.read.parquet(path).inputFiles()]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
