"""Blocks of documents whose distinct word sequences are compared as 64-bit hashes.

Documents are dealt into blocks by key.  A block sends each distinct hash as one row, however
many of its documents hold it, so that even the most frequent sequence makes no more rows
than there are blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarehouse.llm.texts import NOT_SPACE, Texts, Words, blocks, word_hashes, words

GROUP_BYTES = 16 << 20


def groups(docs: DataFrame, text: str = "text", per_partition: int = 2) -> int:
    """Number of blocks: enough to keep each small and to spread them evenly over the partitions.  A power of 2."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 1 << max(per_partition * partitions, total // GROUP_BYTES).bit_length()


def dealt(docs: DataFrame, count: int, key: str = "doc_id", text: str = "text", *more: Column) -> DataFrame:
    return docs.select(F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias("block"), F.col(key).alias("key"), F.col(text).alias("text"), *more)


def in_order(table: pa.Table) -> pa.Table:
    """A block's documents by key, null first; the same order whenever the block is read."""
    return table.take(pc.sort_indices(table, [("key", "ascending"), ("text", "ascending")], null_placement="at_start"))


def block_words(column: pa.ChunkedArray, lower: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word of a block."""
    hashes, texts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], 0
    for part in blocks(column):
        part = part if lower is None else Texts(lower[part.data], part.offsets)
        found: Words = words(part, NOT_SPACE)
        hashes.append(word_hashes(part.data, found))
        texts.append((found.text + at).astype(np.int32))
        at += len(part.offsets) - 1
    return np.concatenate(hashes), np.concatenate(texts)
