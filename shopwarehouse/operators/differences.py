"""Differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, UPDATED = "added", "removed", "updated"


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of either version: ``old`` and ``new`` (structs, NULL where missing) and ``change``.

    change is added, removed or updated, and NULL for equal rows.  Two NULLs
    are equal, in keys as in other columns.  Both versions have the columns of
    ``new`` and one row per key.
    """
    columns = new.columns
    before = old.select(F.struct(*columns).alias("old"))
    after = new.select(F.struct(*columns).alias("new"))
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    change = (F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED)
              .when(~F.col("old").eqNullSafe(F.col("new")), UPDATED))
    return before.join(after, same_key, "full_outer").select("old", "new", change.alias("change"))
