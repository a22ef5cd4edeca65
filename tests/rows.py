"""Small frames for tests: rows give some columns of a table, the others are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def frame(spark: SparkSession, schema: T.StructType, columns: str, rows: list[tuple]) -> DataFrame:
    names = columns.split()
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(f.name) for f in schema.fields) for row in rows], schema)
