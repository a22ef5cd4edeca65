"""Katz backoff language model over up to three words, counted and applied block by block.

A sequence of words seen in training gets its Good-Turing discounted share of the count of
the words before its last one.  Any other gets the chance that its last word has after a
shorter history, weighted so that the chances after each history add up to 1.  The first
word of a text has only the end of another text before it.

Documents are dealt into blocks.  A block sends its distinct sequences with their counts,
and Spark adds these up.  It hears back only of sequences that other blocks hold too: of
all others, its own count is the whole one.  Backoff weights are found in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwarehouse.llm.hash_exchange import block_words, dealt, groups, in_order
from shopwarehouse.llm.texts import LOWER, mixed, per_text

# Words in the longest sequences.
ORDER = 3
# Counts up to this are discounted by Good-Turing; larger ones by a small share, so that every word leaves room for new successors.
RELIABLE = 5
LARGE_DISCOUNT = 0.001
# Added to each count in the plain unigram score.
ADDED = 0.1

_END = np.uint64(0x5851F42D4C957F2D)


def kept_shares(statistics: np.ndarray) -> np.ndarray:
    """Share of its count that an n-gram seen r times keeps, for r up to RELIABLE + 1 (which stands for all above).

    statistics: how many distinct n-grams there are, how many in all, and how many were
    seen once, twice, and so on.  Where the Good-Turing estimate is not between 0 and 1,
    as in small corpora, half an occurrence is taken off instead.
    """
    seen = np.append(0.0, statistics[2:].astype(float))
    out = np.ones(RELIABLE + 2)
    tail = (RELIABLE + 1) * seen[RELIABLE + 1] / max(seen[1], 1)
    for r in range(1, RELIABLE + 1):
        share = ((r + 1) * seen[r + 1] / (r * seen[r]) - tail) / (1 - tail) if seen[r] and tail < 1 else 0
        out[r] = share if 0 < share < 1 else (r - 0.5) / r
    out[-1] = 1 - LARGE_DISCOUNT
    return out


def word_chances(counts: np.ndarray, statistics: np.ndarray) -> np.ndarray:
    """Probability of words by their count; count 0 stands for all unseen words together."""
    keep = kept_shares(statistics)
    every = max(int(statistics[1]), 1)
    few = statistics[2:2 + RELIABLE] * np.arange(1, RELIABLE + 1)
    left = ((1 - keep[1:-1]) * few).sum() + LARGE_DISCOUNT * (statistics[1] - few.sum())
    return np.where(counts > 0, keep[np.minimum(counts, RELIABLE + 1)] * counts, left if statistics[1] else 1) / every


class _Grams:
    """A block's distinct sequences of one length; context and suffix number those without the last and the first word."""

    def __init__(self, hashes: np.ndarray, at: np.ndarray, training: np.ndarray, lower: _Grams | None):
        self.hashes, first, which = np.unique(hashes[at], return_index=True, return_inverse=True)
        self.which = np.full(len(hashes), -1)
        self.which[at] = which
        self.counts = np.bincount(which, training[at], len(self.hashes)).astype(np.int64)
        # Whether this block speaks for a sequence where all sequences are gone through once.
        self.own = self.counts > 0
        if lower:
            # Before the first token of a block stands an end, as its last token is.
            self.context, self.suffix = lower.which[at[first] - 1], lower.which[at[first]]


class _Block:
    """A block's tokens, words in lower case and an end after each text, and their sequences by length."""

    def __init__(self, table: pa.Table):
        self.number, table = table["block"][0].as_py(), in_order(table)
        hashes, text = block_words(table["text"], LOWER)
        ends = np.cumsum(per_text(text, len(table)))
        tokens = np.insert(hashes, ends, _END)
        self.table, self.text = table, np.insert(text, ends, np.arange(len(table), dtype=text.dtype))
        training = table["training"].to_numpy().astype(float)[self.text]
        place = np.arange(len(tokens)) - np.searchsorted(self.text, self.text)
        self.grams, sequence = [], tokens
        for size in range(1, ORDER + 1):
            if size > 1:
                sequence = mixed(mixed(np.roll(sequence, 1)) + tokens)
            self.grams.append(_Grams(sequence, np.flatnonzero(place >= size - 2), training, self.grams[-1] if self.grams else None))

    def told(self, answers: pa.Table) -> None:
        """Take in the statistics and the counts of sequences that other blocks hold too; then find the chances of all seen ones."""
        size, hashes, count, more = (answers[name].to_numpy() for name in ("size", "hash", "count", "more"))
        self.statistics = np.zeros((ORDER, RELIABLE + 3), np.int64)
        for n, r, number, total in zip(*(column[size > 0] for column in (size, hashes, count, more))):
            self.statistics[n - 1, :2] += number, total
            if r <= RELIABLE + 1:
                self.statistics[n - 1, r + 1] = number
        shared = size < 0
        answered = _Answers(hashes[shared])
        lower = None
        for grams, statistics in zip(self.grams, self.statistics):
            grams.shared, row = answered.find(grams.hashes)
            grams.counts[grams.shared], grams.own[grams.shared] = count[shared][row], more[shared][row] == self.number
            if lower:
                grams.chance = kept_shares(statistics)[np.minimum(grams.counts, RELIABLE + 1)] * grams.counts / np.maximum(lower.counts[grams.context], 1)
                # Over the seen sequences after each history: the chance they take, and what their last words have after the shorter history.
                # The end of a seen sequence is seen as well, so the latter needs no weights.
                own = grams.own
                lower.taken = np.bincount(grams.context[own], grams.chance[own], len(lower.hashes)).astype(float)
                lower.alone = np.bincount(grams.context[own], lower.chance[grams.suffix[own]], len(lower.hashes)).astype(float)
                lower.wanted = np.bincount(grams.context, grams.counts == 0, len(lower.hashes)) > 0
            else:
                grams.chance = word_chances(grams.counts, statistics)
            lower = grams

    def back_off(self, answers: pa.Table) -> None:
        """Give unseen sequences their chances, shorter ones first."""
        answered = _Answers(answers["hash"].to_numpy())
        for lower, grams in zip(self.grams, self.grams[1:]):
            found, row = answered.find(lower.hashes)
            lower.taken[found], lower.alone[found] = answers["taken"].to_numpy()[row], answers["alone"].to_numpy()[row]
            weight = (1 - lower.taken) / np.maximum(1 - lower.alone, 1e-12)
            grams.chance = np.where(grams.counts > 0, grams.chance, weight[grams.context] * lower.chance[grams.suffix])


class _Answers:
    """Rows by their hash."""

    def __init__(self, hashes: np.ndarray):
        hashes = hashes.view(np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these have a row, and the rows of those."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        return found, self.order[at[found]]


def _rows(block: _Block, **columns: list[np.ndarray]) -> pa.Table:
    table = {name: pa.array(np.concatenate(parts)) for name, parts in columns.items()}
    return pa.table({"block": pa.array(np.full(len(table["hash"]), block.number, np.int32))} | table)


def _send_counts(table: pa.Table) -> pa.Table:
    block = _Block(table)
    return _rows(block, size=[np.full(len(g.hashes), n, np.int32) for n, g in enumerate(block.grams, 1)],
                 hash=[g.hashes.view(np.int64) for g in block.grams], count=[g.counts for g in block.grams])


def _send_sums(table: pa.Table, answers: pa.Table) -> pa.Table:
    """For histories that other blocks hold too: what this block's sequences add to the sums, and whether it needs them."""
    if not len(table):
        return pa.table({})
    block = _Block(table)
    block.told(answers)
    lower = block.grams[:-1]
    sent = [g.shared & (g.wanted | (g.taken > 0)) for g in lower]
    return _rows(block, hash=[g.hashes[k].view(np.int64) for g, k in zip(lower, sent)],
                 **{name: [getattr(g, name)[k] for g, k in zip(lower, sent)] for name in ("taken", "alone", "wanted")})


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(table):
        return pa.table({})
    block = _Block(table)
    sums = pc.is_valid(answers["taken"])
    block.told(answers.filter(pc.invert(sums)))
    block.back_off(answers.filter(sums))
    chance = np.zeros(len(block.text))
    for grams in block.grams:
        has = grams.which >= 0
        chance[has] = grams.chance[grams.which[has]]
    word, (distinct, every) = block.grams[0], block.statistics[0][:2]
    plain = np.log10((word.counts + ADDED) / (every + ADDED * (distinct + 1)))
    n = len(block.table)
    return pa.table({"key": block.table["key"], "held_out": pa.array(~block.table["training"].to_numpy()), "n_tokens": pa.array(per_text(block.text, n), pa.int64()),
                     "n_known": pa.array(per_text(block.text[word.counts[word.which] > 0], n), pa.int64()), "train_tokens": pa.array([int(every)] * n, pa.int64()),
                     "base_score": per_text(block.text, n, plain[word.which]), "score": per_text(block.text, n, np.log10(chance))})


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score), learning from the rows where training holds.

    Tokens are words in lower case and one end per document, all that a null or empty
    text has.  Scores are log10 probabilities of the whole text: base_score of its words
    one by one with ADDED on each count, score of the backoff model.
    """
    count = groups(docs, text, per_partition=1)
    block = dealt(docs, count, key, text, F.coalesce(training, F.lit(False)).alias("training"))
    same = Window.partitionBy("hash")
    counted = block.groupBy("block").applyInArrow(_send_counts, "block int, size int, hash long, count long").select(
        "block", "size", "hash", F.sum("count").over(same).alias("total"), F.count("*").over(same).alias("blocks"),
        F.coalesce(F.min(F.when(F.col("count") > 0, F.col("block"))).over(same), F.lit(-1)).cast("long").alias("speaker"))
    # Sequences have a size below 0, statistics one above.  Both use all columns, so that Spark counts and shuffles once for the two.
    shared = counted.where("blocks > 1").select("block", F.negative("size").alias("size"), "hash", F.col("total").alias("count"), F.col("speaker").alias("more"))
    # A few rows, how many sequences of each length were seen how often, go to every block.
    statistics = counted.where("block = speaker").groupBy("size", F.least("total", F.lit(RELIABLE + 2)).cast("long").alias("hash")).agg(
        F.count("*").alias("count"), F.sum("total").alias("more")).select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"), "size", "hash", "count", "more")
    # Dealt out to the blocks once, for the sums and for the scores.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = shared.unionByName(statistics).repartition(partitions, "block")
    sums = block.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_send_sums, "block int, hash long, taken double, alone double, wanted boolean")
    sums = sums.select("block", "hash", "wanted", *(F.sum(name).over(same).alias(name) for name in ("taken", "alone"))).where("wanted").drop("wanted").repartition(partitions, "block")
    kind = docs.schema[key].dataType.simpleString()
    return block.groupBy("block").cogroup(known.unionByName(sums, allowMissingColumns=True).groupBy("block")).applyInArrow(
        _score, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("key", key)
