"""Customer history: every version of each customer's details, with validity dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwarehouse.operators import staged
from shopwarehouse.operators.differences import ADDED, UPDATED, compare_versions
from shopwarehouse.sources import stores


def read_history(spark: SparkSession, target: str, columns: T.StructType) -> DataFrame:
    """All versions: the extract's columns, valid_from and valid_to (NULL while open)."""
    schema = T.StructType(columns.fields + [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])
    if not stores.store_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def load_extract(spark: SparkSession, extract: DataFrame, day: dt.date, target: str, work: str, key: str = "customer_id") -> None:
    """Add a full extract of ``day`` to the history: open a version for new and changed keys, closing the changed ones.

    Keys that the extract lacks keep their open version.  The history is
    partitioned by valid_to, so a load rewrites the open versions and adds the
    ones that it closes; older versions are not touched.  Loading an extract
    again changes nothing, and a load that stopped is finished by the next.
    """
    staging = f"{work}/history"
    staged.finish(spark, staging)
    folder = staged.new_change(staging)
    history = read_history(spark, target, extract.schema)
    still_open = history.where(F.col("valid_to").isNull())
    compared = compare_versions(still_open.select(*extract.columns), extract, [key]).join(
        still_open.select(F.col(key).alias("of_key"), "valid_from"), F.col(f"old.{key}") == F.col("of_key"), "left")
    opened = F.col("change").isin(ADDED, UPDATED)

    def version(row: str, since, until):
        fields = [F.col(f"{row}.{c}").alias(c) for c in extract.columns]
        return F.struct(*fields, since.alias("valid_from"), until.cast("date").alias("valid_to"))
    today, none = F.lit(day), F.lit(None)
    versions = F.array(
        F.when(opened, version("new", today, none)),
        F.when(F.col("old").isNotNull(), version("old", F.col("valid_from"), F.when(opened, today))))
    rows = spark.read.parquet(stores.load_replace(
        compared.select("change", F.explode(versions).alias("version")).where(F.col("version").isNotNull()), f"{folder}/versions"))
    if not rows.where(F.col("change").isin(ADDED, UPDATED)).isEmpty():
        closed_today = history.where(F.col("valid_to") == today)
        staged.list_partitions(spark, [None, day], f"{folder}/rows")
        stores.load_replace(rows.select("version.*").unionByName(closed_today), f"{folder}/rows")
        staged.apply(spark, staging, folder, [staged.Write(f"{folder}/rows", target, "valid_to", whole=False)])
    stores.load_replace(spark.createDataFrame([], rows.schema), f"{folder}/versions")
