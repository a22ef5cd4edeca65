"""Deletion of repeated runs of lines, found by winnowing.

A window is MIN_LINES lines in a row, or fewer that hold MIN_WORDS words.  Every line has a
hash, and each window selects the least hash of its lines, so two equal windows select the same
line.  Only windows whose selected line occurs again are compared further.  A window that
also begins earlier is deleted, and as neighbouring windows overlap, a repeat is deleted
over its whole length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.session import new_run_folder

MIN_LINES = 3
# Fewer lines than MIN_LINES are a repeat if they hold this many words; shorter ones may agree by chance.
MIN_WORDS = 8
# Between two words.  Scripts without blanks have a word in every character.
_GAP = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])(?=\S)"


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.trim(line) != "")


def _selected(lines: Column, size: int, words: int) -> Column:
    """Selected lines (hash, windows) of lines (hash, words), windows being the (start, last, hash) that select the line.

    Starts count from 0, last is exclusive.
    """
    def windows(at: Column) -> Column:
        """All windows that hold the line."""
        return F.flatten(F.transform(F.sequence(F.greatest(at - size + 1, F.lit(0)), at), lambda start: F.transform(
            F.sequence(at + 1, F.least(start + size, F.size(lines))), lambda last: F.struct(
                start.alias("start"), last.alias("last"), F.slice(lines, start + 1, last - start).alias("lines")))))

    def selects(window: Column, at: Column) -> Column:
        hashes = window["lines"]["hash"]
        enough = (F.size(hashes) == size) | (F.aggregate(window["lines"]["words"], F.lit(0), lambda n, more: n + more) >= words)
        return enough & (F.array_position(hashes, F.array_min(hashes)) == at - window["start"] + 1)

    chosen = F.transform(lines, lambda line, at: F.struct(line["hash"].alias("hash"), F.transform(
        F.filter(windows(at), lambda window: selects(window, at)),
        lambda window: F.struct(window["start"].alias("start"), window["last"].alias("last"), F.xxhash64(window["lines"]["hash"]).alias("hash"))).alias("windows")))
    return F.filter(chosen, lambda line: F.size(line["windows"]) > 0)


def repeated_runs(docs: DataFrame, size: int = MIN_LINES, words: int = MIN_WORDS) -> DataFrame:
    """(doc, runs) for docs (doc, text): runs (first, last) of lines, last exclusive, that also begin earlier.  Blank lines don't count."""
    folder = new_run_folder(docs.sparkSession, "lines")
    # Words are counted up to the number that is enough.
    lines = F.transform(_lines(F.col("text")), lambda line: F.struct(F.xxhash64(F.trim(line)).alias("hash"), F.size(F.split(F.trim(line), _GAP, words)).alias("words")))
    docs.select("doc", lines.alias("lines")).select("doc", F.explode(_selected(F.col("lines"), size, words)).alias("line")).select(
        "doc", "line.hash", "line.windows").write.parquet(f"{folder}/selected")
    selected = docs.sparkSession.read.parquet(f"{folder}/selected")
    again = selected.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    windows = selected.join(again, "hash").select("doc", F.explode("windows").alias("window")).select(
        "window.hash", F.struct("doc", "window.start").alias("place"), "window.last")
    earliest = windows.groupBy("hash").agg(F.min("place").alias("earliest"))
    repeats = windows.join(earliest, "hash").where("place > earliest").select("place.doc", "place.start", "last").groupBy("doc", "start").agg(F.max("last").alias("last"))
    in_order = Window.partitionBy("doc").orderBy("start")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True))
    runs = repeats.withColumn("opens", opens).withColumn("run", F.sum(F.col("opens").cast("int")).over(in_order)).groupBy("doc", "run").agg(
        F.min("start").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = MIN_LINES, words: int = MIN_WORDS) -> DataFrame:
    """Every row of docs as a struct ``row``, with ``kept`` (its text without later repeats), ``n_lines`` and ``n_removed``.

    Earlier means a smaller key (null first), or higher up in the same document.  A text
    that loses lines loses its blank lines too; any other stays as it is, null included.
    Rows that agree in key and text are the same document.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    runs = repeated_runs(docs.select(doc.alias("doc"), F.col(text).alias("text")), size, words)
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), F.col(text).alias("text")).join(runs.hint("shuffle_hash"), "doc", "left")
    lines = _lines(F.col("text"))
    # Lines before the first run, between two runs, and after the last.
    edges = F.zip_with(F.concat(F.array(F.lit(0)), F.col("runs.last")), F.concat(F.col("runs.first"), F.array(F.size("lines"))),
                       lambda first, last: F.slice(F.col("lines"), first + 1, last - first))
    removed = F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"])
    return rows.withColumn("lines", lines).select(
        "row", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(edges), "\n")).alias("kept"),
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))
