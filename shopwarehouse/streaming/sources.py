"""Streaming source of drop files and a runner for availableNow queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from shopwarehouse.sources.landing import _QUOTED_EMPTY, CSV_OPTIONS


def drop_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 4) -> DataFrame:
    """Rows of the CSV drop files, plain or gzipped, arriving under ``path`` (declared schema, header row).

    Files are taken oldest first, at most ``max_files_per_trigger`` per
    micro-batch, which bounds the size of each batch.
    """
    reader = (spark.readStream.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _QUOTED_EMPTY)
              .option("maxFilesPerTrigger", max_files_per_trigger).option("pathGlobFilter", "*.{csv,csv.gz}"))
    df = reader.csv(path)
    cols = [F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return df.select(*cols)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything that has arrived, then stop; errors of the query are raised."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
