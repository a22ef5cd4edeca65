"""Connected components of a graph held in a DataFrame, by turning it into stars round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarehouse.session import new_run_folder


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least of the node and its neighbours.

    With larger_only, neighbours above the node move (and the node keeps its smaller
    ones through their own turn); otherwise the node itself and its smaller ones move.
    """
    if larger_only:
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("high"), F.col("least").alias("low"))
    else:
        least = edges.groupBy("b").agg(F.min("a").alias("least"))
        moved = edges.join(least, "b").select(F.col("a").alias("high"), F.col("least").alias("low")).unionAll(
            least.select(F.col("b").alias("high"), F.col("least").alias("low")))
    return moved.where("high <> low").select(F.least("high", "low").alias("a"), F.greatest("high", "low").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component is its least node.

    Each round links every node's larger neighbours to the least node around, then the
    node and its smaller neighbours (the large-star and small-star steps of Kiveris and
    others).  Rounds are written to the work folder; the last is the one that changes
    nothing, when every edge joins a node to its component's least.
    """
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "components")
    edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{folder}/0")
    before, turn = None, 0
    while True:
        now = spark.read.parquet(f"{folder}/{turn}")
        # Sums of a hash, in two halves so that they cannot overflow.
        hashed = F.xxhash64("a", "b")
        state = now.agg(F.count("*"), F.sum(hashed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(hashed, 32))).first()
        if state == before or not state[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
                now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before, turn = state, turn + 1
        _linked_to_least(_linked_to_least(now, True), False).write.parquet(f"{folder}/{turn}")
