"""Deletion of repeated passages, found by anchors at difference-cover positions.

COVER is a difference cover modulo PERIOD: whatever the distance of two word positions, some
shift below PERIOD puts both on the cover.  So two equal windows of WINDOW words hold an equal
anchor, ANCHOR words that start on the cover in both.  Only anchors are compared across the
whole corpus; from those that repeat, the search extends to the windows around them.

Documents are dealt into blocks.  A block sends each distinct hash once, however often its
documents hold it, so that a passage found everywhere makes one row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.llm.hash_exchange import block_words, dealt, groups, in_order
from shopwarehouse.llm.texts import NOT_SPACE, blocks, covered, per_text, window_hashes, words

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

_FIRST_KEY = np.iinfo(np.int64).min


def _anchors(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, hashed = window_hashes(hashes, text, ANCHOR)
    on_cover = np.isin(np.arange(PERIOD), COVER)[start % PERIOD]
    return start[on_cover], hashed[on_cover]


def _told(answers: pa.Table) -> np.ndarray:
    return answers["hash"].to_numpy().view(np.uint64)


def _kept_texts(column: pa.ChunkedArray, removed: np.ndarray) -> list[bytes]:
    """Each text's words that stay, with one space between them."""
    out, at = [], 0
    for part in blocks(column):
        found = words(part, NOT_SPACE)
        stays = ~removed[at:at + len(found.text)]
        at += len(found.text)
        start, size = found.start[stays], (found.end - found.start)[stays] + 1
        until = np.concatenate([[0], np.cumsum(size)])
        data = np.append(part.data, np.uint8(32))[np.repeat(start - until[:-1], size) + np.arange(until[-1])]
        data[until[1:] - 1] = 32
        raw, edges = data.tobytes(), until[np.searchsorted(found.text[stays], np.arange(len(part.offsets)))]
        out += [raw[a:max(a, b - 1)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return out


def dedup_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept): words of every document without those in windows that also begin earlier.

    Earlier means in a document with a smaller key (a whole number; null comes first), or
    further up in the same one.  Windows are compared as they stand in the input.  kept
    joins the words that stay with one space.  Null and empty texts have no words.  Of rows
    that share a key, the one with the smaller text comes first.
    """
    block = dealt(docs, groups(docs, text), key, text)

    def send_anchors(table: pa.Table) -> pa.Table:
        _, hashed = _anchors(*block_words(in_order(table)["text"]))
        return _sent(table, np.unique(hashed))

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        hashes, text = block_words(table["text"])
        start, hashed = _anchors(hashes, text)
        distinct, which, times = np.unique(hashed, return_inverse=True, return_counts=True)
        again = (times > 1) | np.isin(distinct, _told(answers), assume_unique=True)
        # Windows that hold a repeated anchor begin up to PERIOD - 1 words before it.
        near = covered(np.maximum(start[again[which]] - PERIOD + 1, 0), PERIOD, len(hashes) + PERIOD)
        start, hashed = window_hashes(hashes, text, WINDOW)
        start, hashed = start[near[start]], hashed[near[start]]
        distinct, first = np.unique(hashed, return_index=True)
        keys = table["key"].cast(pa.int64()).fill_null(int(_FIRST_KEY)).to_numpy()
        return _sent(table, distinct).append_column("key", pa.array(keys[text[start[first]]]))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        hashes, text = block_words(table["text"])
        start, hashed = window_hashes(hashes, text, WINDOW)
        distinct, first, which = np.unique(hashed, return_index=True, return_inverse=True)
        later = np.isin(distinct, _told(answers), assume_unique=True)[which] | (np.arange(len(start)) != first[which])
        removed = covered(start[later], WINDOW, len(hashes))
        kept = pa.array(_kept_texts(table["text"], removed), pa.binary()).cast(pa.string())
        return pa.table({"key": table["key"].cast(pa.int64()), "n_words": pa.array(per_text(text, len(table)), pa.int64()),
                         "n_removed": pa.array(per_text(text[removed], len(table)), pa.int64()), "kept": kept})

    same = Window.partitionBy("hash")
    anchors = block.groupBy("block").applyInArrow(send_anchors, "block int, hash long")
    repeated = anchors.withColumn("blocks", F.count("*").over(same)).where("blocks > 1").select("block", "hash")
    windows = block.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(send_windows, "block int, hash long, key long")
    later = windows.withColumn("first", F.min("key").over(same)).where("key > first").select("block", "hash")
    found = block.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(remove, "key long, n_words long, n_removed long, kept string")
    return found.withColumnRenamed("key", key)


def _sent(table: pa.Table, hashes: np.ndarray) -> pa.Table:
    """Hashes as rows that name the block they come from."""
    return pa.table({"block": pa.array(np.full(len(hashes), table["block"][0].as_py(), np.int32)), "hash": pa.array(hashes.view(np.int64))})
