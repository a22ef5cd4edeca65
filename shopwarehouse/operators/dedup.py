"""Pick one row per key.

Both helpers filter ``row_number() == 1`` over a window.  Spark plans that
filter as a group limit that already keeps one row per key inside each map
task, before the shuffle, so a key with many rows sends one row per task
across the network, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_pick"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each key in the given ordering (columns or sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def greatest_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the greatest, comparing the other columns left to right, NULL lowest.

    Exact repeats collapse to one row.  Used for master extracts that send an
    id twice with different details.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in rest])


def latest_version(df: DataFrame, key: str, version_col: str = "landing_day") -> DataFrame:
    """The row with the latest version per key.

    Rows of one version are expected to be identical; if they are not, the
    greatest of them (other columns compared left to right) is kept, so the
    result never depends on how rows were split into tasks.
    """
    rest = [c for c in df.columns if c not in (key, version_col)]
    order = [F.col(version_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]
    return first_per_key(df, [key], order)
