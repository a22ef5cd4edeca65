"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles that differ in few bits.

The bits are cut into RADIUS + SHARED bands.  Fingerprints within RADIUS bits agree fully on at
least SHARED of them, so only those that share such a choice of bands are compared: half of all
bits, which keeps groups small in large corpora.  Members of a group are stored
as bit planes, 64 to a block: one bitwise operation advances 64 distances at once, counted
in carry-save adders, and a block is dropped once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopwarehouse.llm.components import connected_components
from shopwarehouse.session import new_run_folder

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
SHARED = 3
# A group is dealt into chunks of about this size, and each pair of chunks is compared in a task of its own.
CHUNK = 4_096
_AT_ONCE = 1 << 18


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Bit by bit the majority of the shingles' hashes; a shorter text is one shingle, one without words has 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    until = np.cumsum([len(word) + 1 for word in found]) - 1
    start = [0, *(until[:-1] + 1).tolist()]
    end = until[size - 1:].tolist() or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(start, end)], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _AT_ONCE):
        counts += np.unpackbits(hashes[k:k + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a long (the same 64 bits, signed)."""
    @arrow_udf("long")
    def printed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.array([fingerprint(text.as_py(), size) for text in column], np.uint64).view(np.int64))

    return printed(text)


def close_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j), i < j, of values in the same group that differ in at most radius bits.  Groups stand together."""
    begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(begins, len(group)))
    begins, sizes = begins[sizes > 1], sizes[sizes > 1]
    if not len(begins):
        return
    blocks = -(-sizes // 64)
    first_block = np.cumsum(blocks) - blocks
    block_start = np.repeat(begins, blocks) + 64 * (np.arange(blocks.sum()) - np.repeat(first_block, blocks))
    filled = np.minimum(64, np.repeat(begins + sizes, blocks) - block_start)
    lane = np.arange(64, dtype=np.uint64)
    members = values[np.minimum(block_start[:, None] + np.arange(64), len(values) - 1)]
    planes = np.stack([(((members >> np.uint64(bit)) & np.uint64(1)) << lane).sum(axis=1, dtype=np.uint64) for bit in range(64)])
    valid = np.where(filled == 64, ~np.uint64(0), (np.uint64(1) << filled.astype(np.uint64)) - np.uint64(1))
    # Each member is compared with its own block and those after it.
    member = np.concatenate([np.arange(b, b + n) for b, n in zip(begins, sizes)])
    own = np.repeat(first_block, sizes) + (member - np.repeat(begins, sizes)) // 64
    later = np.repeat(first_block + blocks, sizes) - own
    for k in _portions(later):
        row = np.repeat(member[k], later[k])
        block = np.repeat(own[k] - np.cumsum(later[k]) + later[k], later[k]) + np.arange(later[k].sum())
        counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
        near = valid[block].copy()
        for bit in range(64):
            carry = planes[bit][block] ^ (np.uint64(0) - ((values[row] >> np.uint64(bit)) & np.uint64(1)))
            for n, counter in enumerate(counters):
                counters[n], carry = counter ^ carry, counter & carry
            near &= ~carry
            if radius + 1 < 1 << len(counters):
                over = np.zeros(len(row), np.uint64)
                equal = ~over
                for n in reversed(range(len(counters))):
                    if radius >> n & 1:
                        equal &= counters[n]
                    else:
                        over |= equal & counters[n]
                        equal &= ~counters[n]
                near &= ~over
            if bit % 4 == 3:
                alive = near != 0
                if not alive.all():
                    row, block, near = row[alive], block[alive], near[alive]
                    counters = [counter[alive] for counter in counters]
        which, bit = np.nonzero((near[:, None] >> lane) & np.uint64(1))
        i, j = row[which], block_start[block[which]] + bit
        yield i[i < j], j[i < j]


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Slices whose sizes add up to about _AT_ONCE."""
    total = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _AT_ONCE, "right")))
        yield slice(at, to)
        at = to


def _least_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n places the least place that pairs link it to, directly or not."""
    least = np.arange(n)
    for i, j in pairs:
        while len(i):
            low = np.minimum(least[i], least[j])
            np.minimum.at(least, least[i], low)
            np.minimum.at(least, least[j], low)
            while (least != least[least]).any():
                least = least[least]
            apart = least[i] != least[j]
            i, j = i[apart], j[apart]
    return least


def band_masks(radius: int) -> list[int]:
    """Bits of every choice of SHARED bands, as signed 64-bit numbers."""
    edges = [64 * k // (radius + SHARED) for k in range(radius + SHARED + 1)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(bands, SHARED)]


def _links(values: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between ids of fingerprints that differ in at most radius bits, enough to connect all that are linked."""
    keyed = values.select("id", "value", F.posexplode(F.array(*(F.col("value").bitwiseAND(F.lit(mask)) for mask in band_masks(radius)))).alias("band", "bits"))
    crowded = keyed.groupBy("band", "bits").count().where(F.col("count") > CHUNK).select(
        "band", "bits", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    dealt = keyed.join(crowded, ["band", "bits"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    dealt = dealt.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "id", "value", "band", "bits", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))

    def linked(rows: pa.Table) -> pa.RecordBatch:
        ids, value, group = (rows[name].to_numpy() for name in ("id", "value", "group"))
        least = _least_linked(len(ids), close_pairs(value.view(np.uint64), group, radius))
        moved = np.flatnonzero(least != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[least[moved]]), pa.array(ids[moved])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _AT_ONCE:
                rows = pa.Table.from_batches(held)
                group = rows["group"].to_numpy()
                whole = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
                yield linked(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield linked(pa.Table.from_batches(held))

    group = ["band", "bits", "low", "high"]
    return dealt.repartition(*group).select("id", "value", F.xxhash64(*group).alias("group")).sortWithinPartitions("group", "id").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component): documents linked by fingerprints within radius bits share the component of their least key.

    Keys are whole numbers; rows that share one are one document, and a null key is never
    the least unless no other is there.  Null and empty texts have fingerprint 0 and are linked like any other.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "simhash")
    docs.select(F.col(key).alias("id"), fingerprints(F.col(text), size).alias("value")).write.parquet(f"{folder}/fingerprints")
    every = spark.read.parquet(f"{folder}/fingerprints")
    # Equal fingerprints stand for each other: the least key is compared for all.
    every.groupBy("value").agg(F.min("id").alias("id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    linked = connected_components(_links(distinct.where("id is not null"), radius))
    component = distinct.join(linked, F.col("id") == F.col("node"), "left").select("value", F.coalesce("component", "id").alias("component"))
    return every.join(component, "value").select(F.col("id").alias(key), F.col("value").alias("fingerprint"), "component")
