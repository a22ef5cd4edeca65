"""Append arriving drops to raw Parquet stores, each drop exactly once.

The Parquet file sink records committed files in its own log; readers of the
store see only committed files, and the checkpoint records which source files
were processed, so a restart neither repeats nor loses a drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopwarehouse.plans.loads import with_order_day
from shopwarehouse.streaming.sources import run_available


def ingest_drops(stream: DataFrame, store: str, checkpoint: str, partition_by: Sequence[str] = ()) -> str:
    """Append every arriving row unchanged to the store at ``store``."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint, store)
    return store


def ingest_order_drops(stream: DataFrame, store: str, checkpoint: str) -> str:
    """Append arriving orders with ``order_day``, partitioned by it."""
    return ingest_drops(with_order_day(stream), store, checkpoint, ["order_day"])
