"""How text filters interact: what each removes in every order in which they can be applied.

A document counts only through the set of filters that it fails (its mask), so documents are
first summed per part and mask.  Each of these few cells then folds over all orders of the filters,
and the cells' results are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.session import new_run_folder

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEPS = "array<struct<" + ",".join(f"{name}:long" for name in COUNTS) + ">>"

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"


def text_failures(text: Column) -> Column:
    """Letters of the filters that a text fails by itself.

    A: fewer than MIN_WORDS words; B: too few distinct words; C: too many capitals; D: any of SYMBOLS.
    """
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    fails = {
        "A": F.size(words) < MIN_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MAX_CAPITALS_PERCENT,
        "D": text.rlike(SYMBOLS),
    }
    return F.concat(*[F.when(failed, name).otherwise("") for name, failed in fails.items()])


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, good and toxic of every document.

    E, the last filter, fails if a smaller doc_id has the same text.  The smallest id of each text is
    found first; documents then look it up by text and id together, so copies of one text are spread.
    """
    folder = new_run_folder(docs.sparkSession, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"),
                text_failures(text).alias("mask")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", F.concat("mask", F.when(repeated, "E").otherwise("")).alias("mask"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def _orders() -> Column:
    return F.split(F.lit(",".join(ORDERS)), ",")


def _folded(mask: Column, n: Column, good: Column, toxic: Column) -> Column:
    """Counts of one cell at every step of every order, end to end."""
    zero = F.lit(0).cast("long")

    def step(done: Column, name: Column) -> Column:
        fails = F.contains(mask, name)
        removed = fails & ~done["gone"]
        weights = [(~fails & ~done["gone"], n), (removed, n), (fails & done["gone"], n), (mask == name, n), (removed, good), (removed, toxic)]
        counts = F.struct(*[F.when(counted, weight).otherwise(zero).alias(c) for c, (counted, weight) in zip(COUNTS, weights)])
        return F.struct((done["gone"] | fails).alias("gone"), F.concat(done["steps"], F.array(counts)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(_STEPS).alias("steps"))
    return F.flatten(F.transform(_orders(), lambda order: F.aggregate(F.split(order, ""), start, step, lambda done: done["steps"])))


def _added(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, filter order and step of all documents (doc_id, text, lang), with labels (doc_id, quality, toxic).

    kept and removed count documents at the step; redundant those that fail its filter but were gone
    before; unique_fails those that fail no other; good_lost and toxic_lost the labelled ones removed.
    shapley is what the step's filter removes over all orders.  A null text is empty and a null lang is
    the part "".  A document without an id is no copy; documents that share the smallest id of a text
    all pass E.  No documents give no rows.
    """
    n = F.count(F.lit(1))
    cells = document_masks(docs, labels).groupBy("part", "mask").agg(n.alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    folded = cells.select("part", _folded(F.col("mask"), F.col("n"), F.col("good"), F.col("toxic")).alias("steps"))
    # A part has at most one cell per set of filters.
    every = F.collect_list("steps")
    summed = folded.groupBy("part").agg(every.alias("cells")).select(
        "part", F.aggregate(F.slice("cells", 2, len(ORDERS) * 2), F.col("cells")[0], _added).alias("steps"))
    at = F.col("at")
    rows = summed.select("part", F.posexplode("steps").alias("at", "counts")).select(
        "part", F.element_at(_orders(), (F.floor(at / len(FILTERS)) + 1).cast("int")).alias("filter_order"), (at % len(FILTERS) + 1).alias("step"), "counts.*")
    of_filter = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(of_filter))
