"""Joins of large tables with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many narrow rows are sent whole to every task.
LOOKUP_ROWS = 1_000_000


def is_lookup(df: DataFrame) -> bool:
    """Whether the table is small enough to be sent whole."""
    return df.count() <= LOOKUP_ROWS


def lookup(df: DataFrame) -> DataFrame:
    """The table, sent whole to every task if it is small, so that the rows joined to it are not shuffled."""
    return F.broadcast(df) if is_lookup(df) else df
