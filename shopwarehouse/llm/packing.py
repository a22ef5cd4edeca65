"""Packing of token pieces into sequences of a fixed capacity, by repeated length patterns.

Only the histogram of lengths decides the packing, and it has no more entries than the
capacity.  Patterns of two or three lengths that fill a sequence exactly are enumerated;
non-negative least squares finds how often to repeat each so that together they use up the
histogram; the counts are rounded down.  What is left is packed by best fit, longest first.
Pieces then take their places by rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopwarehouse.llm.tokens import token_counts, token_pieces
from shopwarehouse.session import new_run_folder

CAPACITY = 2_048
FITTING_STEPS = 60
# Part of the pieces that patterns take; the others are packed by best fit.
PATTERN_SHARE = 0.9


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of two or three lengths, longest first, that add up to the capacity; a pair's third is 0."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    found = [np.zeros((0, 3), np.int64)]
    for a in lengths.tolist():
        b = np.arange((capacity - a + 1) // 2, min(a, capacity - a) + 1)
        c = capacity - a - b
        good = present[b] & present[c] & (b > 0)
        found.append(np.column_stack([np.full(good.sum(), a), b[good], c[good]]))
    return np.concatenate(found)


def repeats(table: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: x >= 0 with the least squares of (lengths used - histogram), in whole numbers.

    With few pieces there are more patterns than sequences and most counts lie below 1.  So the
    running sum of the counts is rounded, not each count: neighbouring patterns share their longest
    piece, and each length is used about as often as fitted.  A share of all lengths is held back, as
    best fit needs a mixture to fill its sequences.
    """
    out = np.zeros(len(table), np.int64)
    x = _fitted(table, histogram) * PATTERN_SHARE
    counts = np.diff(np.floor(np.cumsum(x) + 0.5), prepend=0).astype(int)
    chosen = np.flatnonzero(counts)
    left = histogram.tolist()
    left[0] = 3 * sum(left)  # a pair lacks a third piece as often as it likes
    for k, (a, b, c), wanted in zip(chosen.tolist(), table[chosen].tolist(), counts[chosen].tolist()):
        out[k] = more = min(wanted, left[a] // (1 + (a == b) + (a == c)), left[b] // (1 + (b == c)), left[c])
        left[a] -= more
        left[b] -= more
        left[c] -= more
    return out


def _fitted(table: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    used = table > 0
    weight = np.bincount(table[used], minlength=len(histogram)).astype(float)
    x = np.zeros(len(table))
    for _ in range(FITTING_STEPS):
        missing = histogram - np.bincount(table.ravel(), np.repeat(x, table.shape[1]), len(histogram))
        step = np.where(weight > 0, missing / np.maximum(weight, 1), 0)
        step[0] = 0
        x = np.maximum(0, x + step[table].sum(axis=1) * (2 / 3))
    return x


class Slots:
    """Places by length: count * each pieces in a row go to sequences from first on, `each` to one, from an offset on."""

    def __init__(self):
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0

    def add(self, length: int, count: int, each: int, first: int, offset: int) -> None:
        if count:
            self.rows.append((length, count * each, each, first, offset))

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def plan(histogram: np.ndarray, capacity: int = CAPACITY) -> Slots:
    """Places for histogram[n] pieces of each length n."""
    left, slots = histogram.astype(np.int64), Slots()
    slots.add(capacity, int(left[capacity]), 1, slots.new(int(left[capacity])), 0)
    left[capacity] = 0
    table = patterns(np.flatnonzero(left), capacity)
    for row, count in zip(table, repeats(table, left)):
        if count:
            first, offset = slots.new(int(count)), 0
            for length in row[row > 0].tolist():
                slots.add(length, int(count), 1, first, offset)
                left[length] -= count
                offset += length
    # Runs of sequences by the room they have left.
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        count, space = int(left[length]), length
        while count:
            while space <= capacity and not room[space]:
                space += 1
            if space > capacity:
                each = capacity // length
                room[capacity].append((slots.new(-(-count // each)), -(-count // each)))
                space = capacity
            first, run = room[space].pop()
            each = min(space // length, count)
            full = min(run, count // each)
            slots.add(length, full, each, first, capacity - space)
            room[space - each * length].append((first, full))
            if run > full:
                room[space].append((first + full, run - full))
            count -= full * each
            space = length
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to rows that have a length of 1 to capacity.

    Sequences have no gaps and no overlaps.  The rows are written to the session's work
    folder first, so that their order, and with it their places, is fixed.
    """
    spark, folder = pieces.sparkSession, new_run_folder(pieces.sparkSession, "packing")
    pieces.select(F.struct("*").alias("row"), F.col("length").alias("size")).write.parquet(f"{folder}/pieces")
    order = ["size", F.xxhash64("row")]
    spark.read.parquet(f"{folder}/pieces").repartitionByRange(*order).sortWithinPartitions(*order).select(
        "row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("rank")).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in ordered.groupBy("size").count().collect():
        histogram[size] = count
    parts = dict(ordered.groupBy("part").count().collect())
    before = np.zeros(max(parts, default=0) + 2, np.int64)
    for part, count in parts.items():
        before[part + 1] = count
    places = sorted(plan(histogram, capacity).rows, key=lambda row: row[0])
    table = np.array(places, np.int64).reshape(-1, 5).T
    held = spark.sparkContext.broadcast((np.cumsum(before), table, np.cumsum(table[1]) - table[1]))

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        before, (length, _, each, first, offset), start = held.value
        for part, rank in columns:
            at = before[part.to_numpy()] + rank.to_numpy()
            slot = np.searchsorted(start, at, "right") - 1
            within = at - start[slot]
            yield pa.StructArray.from_arrays([pa.array(first[slot] + within // each[slot]), pa.array(offset[slot] + within % each[slot] * length[slot])],
                                             ["sequence_id", "offset"])

    return ordered.select("row.*", place("part", "rank").alias("place")).select("*", "place.*").drop("place")


def document_pieces(docs: DataFrame, text: str = "text", capacity: int = CAPACITY, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document cut into pieces of at most capacity tokens.

    ``row`` is the document's row, ``piece`` counts from 0, ``start`` and ``length`` are in
    tokens and ``ids`` holds little-endian 32-bit ids.  The last piece ends with the end
    token, which is all that a null or empty text has.
    """
    cut = docs.select(F.struct("*").alias("row"), token_pieces(F.col(text), capacity, tokenizer_folder).alias("pieces"))
    return cut.select("row", F.posexplode_outer("pieces").alias("piece", "ids")).select(
        "row", "piece", (F.col("piece").cast("long") * capacity).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def document_lengths(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, tokenizer_folder: str | None = None) -> DataFrame:
    """(key, piece, start, length) of the pieces that document_pieces cuts, without their ids."""
    counted = docs.select(key, token_counts(F.col(text), tokenizer_folder).alias("tokens"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(capacity).cast("long")))
    return counted.select(key, "tokens", start.alias("start")).select(
        key, (F.col("start") / capacity).cast("int").alias("piece"), "start", F.least(F.col("tokens") - F.col("start"), F.lit(capacity)).cast("long").alias("length"))
