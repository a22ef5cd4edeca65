"""Calendar tables.

``date_dimension`` uses ISO weeks (Monday first, Monday = 1, week 1-53);
``date_spine`` uses Sunday weeks (Sunday = 1, days before the year's first
Sunday are week 0) and counts days from the first day.  Both take a frame of
days so that the range can come from data (e.g. the span of order dates).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwarehouse.functions import dates as D


def days_between(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (empty when end < start)."""
    s = date.fromisoformat(start) if isinstance(start, str) else start
    e = date.fromisoformat(end) if isinstance(end, str) else end
    n = max((e - s).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day"))


def days_spanning(df: DataFrame, col: str) -> DataFrame:
    """One row per day from the earliest to the latest date of ``col`` (a date or timestamp).

    The bounds are one aggregate; the day rows are generated from them, so
    the frame is as long as the span in days, whatever the size of ``df``.
    """
    bounds = df.agg(F.min(F.to_date(col)).alias("s"), F.max(F.to_date(col)).alias("e"))
    return bounds.where(F.col("s") <= F.col("e")).select(F.explode(F.sequence("s", "e")).alias("date_day"))


def _parts(d: Column) -> list[Column]:
    return [
        D.period_start(d, "month").alias("date_month"),
        D.period_start(d, "quarter").alias("date_quarter"),
        D.period_start(d, "year").alias("date_year"),
    ]


def date_dimension(days: DataFrame) -> DataFrame:
    """16-column calendar with ISO weeks and a YYYYMMDD key; no day is a holiday."""
    d = F.col("date_day")
    return days.select(
        D.date_key(d).alias("date_id"), d.alias("date_day"), D.period_start(d, "week").alias("date_week"),
        *_parts(d),
        D.iso_weekday(d).alias("day_of_week"), F.dayofmonth(d).cast("long").alias("day_of_month"),
        D.iso_week(d).alias("week_of_year"), F.month(d).cast("long").alias("month_of_year"),
        F.quarter(d).cast("long").alias("quarter_of_year"), F.year(d).cast("long").alias("year"),
        D.day_name(d).alias("day_name"), D.month_name(d).alias("month_name"),
        D.is_weekend(d).alias("is_weekend"), F.lit(0).cast("long").alias("is_holiday"),
    )


def date_spine(days: DataFrame) -> DataFrame:
    """14-column calendar with Sunday weeks and days since the first day (from 0)."""
    d = F.col("date_day")
    first = days.agg(F.min("date_day")).scalar()
    return days.select(
        d.alias("date_day"), D.sunday_week_start(d).alias("date_week"), *_parts(d),
        D.sunday_weekday(d).alias("day_of_week"), F.dayofmonth(d).cast("long").alias("day_of_month"),
        D.sunday_week_of_year(d).alias("week_of_year"), F.month(d).cast("long").alias("month_of_year"),
        F.quarter(d).cast("long").alias("quarter_of_year"), F.year(d).cast("long").alias("year"),
        D.day_name(d).alias("day_name"), D.month_name(d).alias("month_name"),
        F.datediff(d, first).cast("long").alias("days_since_start"),
    )


DATE_DIMENSION_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()), T.StructField("date_day", T.DateType()),
    T.StructField("date_week", T.DateType()), T.StructField("date_month", T.DateType()),
    T.StructField("date_quarter", T.DateType()), T.StructField("date_year", T.DateType()),
    T.StructField("day_of_week", T.LongType()), T.StructField("day_of_month", T.LongType()),
    T.StructField("week_of_year", T.LongType()), T.StructField("month_of_year", T.LongType()),
    T.StructField("quarter_of_year", T.LongType()), T.StructField("year", T.LongType()),
    T.StructField("day_name", T.StringType()), T.StructField("month_name", T.StringType()),
    T.StructField("is_weekend", T.LongType()), T.StructField("is_holiday", T.LongType()),
])


def seed_load(spark: SparkSession, path: str, schema: T.StructType, target: str) -> str:
    """Load a static lookup CSV (header row) with a declared schema as a Parquet table."""
    from shopwarehouse.sources.landing import csv_scan
    from shopwarehouse.sources.stores import load_replace
    return load_replace(csv_scan(spark, path, schema), target)
