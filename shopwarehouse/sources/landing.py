"""CSV landing folders: ``<root>/<folder>/<YYYY-MM-DD>/*.csv`` per daily drop,
``<root>/master/<name>`` for master data.

CSV is written with a header, double quotes doubled inside quoted values and
``multiLine`` reads, so text with commas, quotes or line breaks, leading
zeros and NULLs read back unchanged with a declared schema.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwarehouse.sources import stores

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Landing folder of each transaction table.
LANDING_FOLDERS = {"shop_orders": "orders", "order_lines": "order_items", "stock_moves": "inventory"}


# An unquoted empty field is NULL; a quoted empty field ("") is the empty
# string.  The reader marks the quoted empty with this private code point and
# string columns turn it back into "" after parsing.
_QUOTED_EMPTY = "\u0001"


def _restore_empty(df: DataFrame) -> DataFrame:
    cols = [F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def _reader(spark: SparkSession):
    return spark.read.options(**CSV_OPTIONS).option("emptyValue", _QUOTED_EMPTY).option("mode", "FAILFAST")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with one header row.  With a schema, a malformed value is an error;
    without one, types are inferred (zip codes then lose leading zeros)."""
    reader = _reader(spark)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return _restore_empty(reader.csv(path))


def day_path(root: str, folder: str, day: date | str) -> str:
    return f"{root.rstrip('/')}/{folder}/{day if isinstance(day, str) else day.isoformat()}"


def landing_day_scan(spark: SparkSession, root: str, folder: str, day: date | str,
                     schema: T.StructType) -> DataFrame:
    """Read one day's drop: only ``*.csv`` files; a missing day folder is an error."""
    reader = _reader(spark).option("pathGlobFilter", "*.csv")
    return _restore_empty(reader.schema(schema).option("enforceSchema", "false").csv(day_path(root, folder, day)))


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> str:
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path, compression=compression)
    return path


def landing_day_sink(df: DataFrame, root: str, folder: str, day: date | str) -> str:
    """Write one day's drop as header CSV, replacing that day's folder only."""
    return csv_sink(df, day_path(root, folder, day), mode="overwrite")


def sink_if_absent(df: DataFrame, path: str) -> str:
    """Publish ``df`` as header CSV once: if it was published at ``path`` before, nothing is written.

    A note beside the folder (``<path>-published``) says that the copy is
    complete.  Files left by an attempt that stopped before it are replaced.
    """
    spark, note = df.sparkSession, f"{path.rstrip('/')}-published"
    if not stores.store_exists(spark, note):
        csv_sink(df, path)
        stores.load_replace(spark.createDataFrame([(path,)], "path string").coalesce(1), note)
    return path
