"""Benchmark decontamination: find benchmark passages in documents with an index over each shard of text.

A benchmark item's windows are its runs of WINDOW words; a shorter item is one window.
Every shard of documents gets an FM-index over its words.  Windows are searched backwards
through it, their occurrences located, and overlapping ones merged into spans to remove.
Words that no item holds cannot be part of an occurrence: they end a stretch, and
stretches shorter than the shortest window are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopwarehouse.llm.fm_index import FMIndex
from shopwarehouse.llm.texts import ALPHANUMERIC, LOWER, Texts, blocks, covered, per_text, word_hashes, words

WINDOW = 13
# A document is contaminated if at least one in so many of its words lies in a benchmark window.
CONTAMINATED_ONE_IN = 20
SHARD_BYTES = 2 << 20
# Benchmark text that is sent to the executors at once; a larger benchmark is searched in parts.
PART_BYTES = 64 << 20
# Windows that are searched at once.
WINDOWS_AT_ONCE = 1 << 16

# A span is a run of words, first to last (exclusive), with its place in characters.
_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])


class Phrases(NamedTuple):
    """Items as symbols (place in the sorted vocabulary, from 1), end to end, with their ids."""
    vocabulary: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray
    ids: list[str | None]


def phrases(items: list[tuple[str | None, str | None]]) -> Phrases:
    """Items (id, text) ready for the search; those without a word are left out."""
    texts = [Texts(LOWER[block.data], block.offsets) for block in blocks(pa.array([t for _, t in items], pa.large_string()), 1 << 62)]
    if not texts:
        return Phrases(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64), [])
    found = words(texts[0], ALPHANUMERIC)
    vocabulary, symbols = np.unique(word_hashes(texts[0].data, found), return_inverse=True)
    return Phrases(vocabulary, symbols + 1, np.concatenate([[0], np.cumsum(per_text(found.text, len(items)))]), [i for i, _ in items])


def _windows(known: Phrases, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equally long windows as a table of symbols, with the item of each.  Windows with a word that is not held are left out."""
    lengths = np.diff(known.offsets)
    lacking = np.concatenate([[0], np.cumsum(~held)])
    for size in np.unique(np.minimum(lengths, WINDOW)):
        if size:
            of = np.flatnonzero(np.minimum(lengths, WINDOW) == size)
            count = lengths[of] - size + 1
            item = np.repeat(of, count)
            start = known.offsets[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            possible = lacking[start] == lacking[start + size]
            item, start = item[possible], start[possible]
            for k in range(0, len(item), WINDOWS_AT_ONCE):
                yield known.symbols[start[k:k + WINDOWS_AT_ONCE, None] + np.arange(size)], item[k:k + WINDOWS_AT_ONCE]


def _stretches(symbols: np.ndarray, text: np.ndarray, shortest: int) -> np.ndarray:
    """Words in runs, within one text, of at least so many known words; -1 stands after each run."""
    known = symbols > 0
    opens = known.copy()
    opens[1:] &= ~known[:-1] | (text[1:] != text[:-1])
    run = np.cumsum(opens)
    long = known & (np.bincount(run[known], minlength=len(symbols) + 1)[run] >= shortest)
    at = np.flatnonzero(long)
    last = np.flatnonzero(np.append(run[at][1:] != run[at][:-1], True)) if len(at) else at
    return np.insert(at, last + 1, -1)


def _search(texts: Texts, known: Phrases) -> list[dict]:
    """For each text: its number of words, ids of the items that occur, and merged spans."""
    texts = Texts(LOWER[texts.data], texts.offsets)
    found = words(texts, ALPHANUMERIC)
    out = [{"n_words": n, "items": [], "spans": []} for n in per_text(found.text, len(texts.offsets) - 1).tolist()]
    hashes = word_hashes(texts.data, found)
    if not len(hashes) or not len(known.vocabulary):
        return out
    place = np.minimum(np.searchsorted(known.vocabulary, hashes), len(known.vocabulary) - 1)
    symbols = np.where(known.vocabulary[place] == hashes, place + 1, 0)
    lengths = np.minimum(np.diff(known.offsets), WINDOW)
    at = _stretches(symbols, found.text, lengths[lengths > 0].min())
    if not len(at):
        return out
    index = FMIndex(np.where(at < 0, 0, symbols[at]))
    hit = np.zeros(len(hashes), bool)
    pairs = [np.zeros((0, 2), np.int64)]
    for table, item in _windows(known, index.holds(known.symbols)):
        which, low, high = index.search(table)
        count = high - low
        start = at[index.locate(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))]
        hit |= covered(start, table.shape[1], len(hashes))
        pairs.append(np.unique(np.column_stack([found.text[start], np.repeat(item[which], count)]), axis=0))
    for text, item in np.unique(np.concatenate(pairs), axis=0).tolist():
        if known.ids[item] is not None and known.ids[item] not in out[text]["items"]:
            out[text]["items"].append(known.ids[item])
    begins = np.append(True, found.text[1:] != found.text[:-1])
    opens = hit & (begins | ~np.append(False, hit[:-1]))
    closes = hit & np.append(begins[1:] | ~hit[1:], True)
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    word_of_text = np.searchsorted(found.text, np.arange(len(out)))
    for first, last in zip(np.flatnonzero(opens), np.flatnonzero(closes)):
        text = found.text[first]
        base = characters[texts.offsets[text]]
        out[text]["spans"].append({"first": first - word_of_text[text], "last": last + 1 - word_of_text[text],
                                   "start": characters[found.start[first]] - base, "end": characters[found.end[last]] - base})
    return out


def search(text: Column, known: Phrases) -> Column:
    """Struct per text: n_words, items (ids that occur, each once) and spans (merged, in order).  Null has no words."""
    held = SparkSession.active().sparkContext.broadcast(tuple(known))

    @arrow_udf("struct<n_words:long,items:array<string>,spans:array<struct<first:int,last:int,start:int,end:int>>>")
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searched = Phrases(*held.value)
        for column in columns:
            yield pa.array([row for texts in blocks(column, SHARD_BYTES) for row in _search(texts, searched)], _FOUND)

    return found(text)


def _merged(spans: Column) -> Column:
    """Spans in order, with those that touch made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Every row of docs as a struct ``row``, beside a struct ``found`` as search() returns it.

    A benchmark of more than part_bytes is searched in parts, whose results are then merged by row.
    """
    frames = [docs.select(F.struct("*").alias("row"), search(F.col(text), part).alias("found")) for part in item_parts(items, part_bytes=part_bytes)]
    if len(frames) == 1:
        return frames[0]
    every = frames[0]
    for frame in frames[1:]:
        every = every.unionAll(frame)
    merged = every.groupBy("row").agg(F.count("*").alias("rows"), F.struct(
        F.max("found.n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items"),
        _merged(F.flatten(F.collect_list("found.spans"))).alias("spans")).alias("found"))
    repeats = F.sequence(F.lit(1), (F.col("rows") / len(frames)).cast("int"))
    return merged.select("row", "found", F.explode(repeats).alias("repeat")).drop("repeat")


def words_hit(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"])


def is_contaminated(found: Column) -> Column:
    """Whether the words in benchmark windows are at least one in CONTAMINATED_ONE_IN."""
    return (words_hit(found) > 0) & (words_hit(found) * CONTAMINATED_ONE_IN >= found["n_words"])


def item_parts(items: DataFrame, key: str = "item_id", text: str = "text", part_bytes: int = PART_BYTES) -> Iterator[Phrases]:
    """The benchmark in parts of bounded size, each ready for search()."""
    rows = items.where(F.col(text).isNotNull()).select(F.col(key).cast("string").alias("key_"), F.col(text).alias("text_"))
    total = rows.agg(F.sum(F.octet_length("text_"))).first()[0] or 0
    parts = -(-total // part_bytes) or 1
    for part in range(parts):
        yield phrases([tuple(r) for r in rows.where(F.pmod(F.xxhash64("text_"), F.lit(parts)) == part).collect()])
