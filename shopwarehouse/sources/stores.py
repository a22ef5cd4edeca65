"""Parquet stores: replace, append, partitioned rebuilds and read-back.

Paths may be any Hadoop URI (hdfs://, s3a://, abfss://, file:/...).  Writes of
day-partitioned tables ask adaptive execution to rebalance rows by the
partition column first: each day's rows go to few tasks, so each day gets few
files, while a day too large for one task is split across several.

Files are compressed with zstd: most bytes of a row are ids in random hexadecimal
digits, which faster codecs leave at full length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopwarehouse.functions.ids import with_short_ids

COMPRESSION = "zstd"


def load_replace(df: DataFrame, target: str) -> str:
    """Replace the whole store with ``df`` (full extracts, dimensions, marts)."""
    df.write.mode("overwrite").parquet(target, compression=COMPRESSION)
    return target


def load_append(df: DataFrame, target: str) -> str:
    """Append ``df`` to an unpartitioned store, creating it on first use.  Nothing is deduplicated."""
    df.write.mode("append").parquet(target, compression=COMPRESSION)
    return target


def write_partitioned(df: DataFrame, target: str, by: Sequence[str] | str, mode: str = "overwrite",
                      dynamic: bool = False) -> str:
    """Write ``df`` partitioned by ``by``.

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps
    the others; otherwise ``mode`` applies to the whole store, whatever the
    session's own overwrite mode is.
    """
    cols = [by] if isinstance(by, str) else list(by)
    writer = with_short_ids(df, lambda rows: rows.hint("rebalance", *cols)).write.mode(mode).partitionBy(*cols)
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(target, compression=COMPRESSION)
    return target


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy model as a session view (staging); readers get its current plan."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Rebuild a model in full at ``<root>/<layer>/<name>``."""
    return load_replace(df, f"{root.rstrip('/')}/{layer}/{name}")


def materialize_partitioned(df: DataFrame, root: str, layer: str, name: str, by: str) -> str:
    """Rebuild a model in full at ``<root>/<layer>/<name>``, partitioned by ``by``."""
    return write_partitioned(df, f"{root.rstrip('/')}/{layer}/{name}", by)


def read_store(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet store with a declared schema (partition columns included), in the given column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def store_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds finished Parquet files, with or without a success marker (some clusters write none)."""
    try:
        spark.read.parquet(path)
        return True
    except Exception as exc:  # the reader raises when the path is missing or has no finished file
        if any(reason in str(exc) for reason in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "does not exist")):
            return False
        raise
