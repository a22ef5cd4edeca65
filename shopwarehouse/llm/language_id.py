"""Language identification by cross-parsing against suffix automata.

A suffix automaton of a language's sample text follows every substring of that sample.
Reading a new text through it, the longest match runs on until a letter does not fit;
there a phrase ends and the next one begins.  Text in the sample's language needs few,
long phrases; phrases times log2(sample length), per letter, estimate the cross-entropy
between the two (Ziv and Merhav).  The language with the least estimate wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopwarehouse.llm.texts import LOWER, blocks

UNDETERMINED = "und"
# The sample that a language is learned from is bounded by these: rows per language,
# characters taken of a row, and bytes in all.
SAMPLE_ROWS = 64
SAMPLE_ROW_CHARS = 2_000
SAMPLE_BYTES = 24_000
# Texts are parsed side by side in stretches of this many bytes; a phrase ends where its stretch ends.
STRETCH = 1_024


# Lower case for letters, themselves for bytes beyond ASCII, a space for all others.
_LETTERS = np.where((LOWER >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)


class Model(NamedTuple):
    """symbols: byte to symbol; steps: by language, state * letters + symbol to 2 * next state + (1 if a phrase ends)."""
    languages: list[str]
    symbols: np.ndarray
    letters: int
    steps: list[np.ndarray]
    bits: np.ndarray


def plain(data: np.ndarray) -> np.ndarray:
    """Lower-case letters and bytes beyond ASCII; every other run of bytes is a single space."""
    data = _LETTERS[data]
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    return data[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of a sequence."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = twin
                    p = link[p]
        last = new
    return steps


def _table(steps: list[dict[int, int]], letters: int) -> np.ndarray:
    """Dense transitions.  A letter that does not fit ends the phrase and begins the next; symbol 0 is in no sample."""
    restart = np.ones(letters, np.int32)
    for c, to in steps[0].items():
        restart[c] = 2 * to + 1
    table = np.tile(restart, (len(steps), 1))
    for state, out in enumerate(steps):
        for c, to in out.items():
            table[state, c] = 2 * to
    return table.ravel()


def learn(samples: dict[str, bytes]) -> Model:
    """One automaton per language from its sample text."""
    cleaned = {k: plain(np.frombuffer(v, np.uint8))[:SAMPLE_BYTES] for k, v in sorted(samples.items())}
    cleaned = {k: v for k, v in cleaned.items() if (v != 32).any()}
    seen = np.unique(np.concatenate([*cleaned.values(), np.zeros(0, np.uint8)]))
    symbols = np.zeros(256, np.uint8)
    symbols[seen] = np.arange(1, len(seen) + 1)
    letters = len(seen) + 1
    steps = [_table(suffix_automaton(symbols[v].tolist()), letters) for v in cleaned.values()]
    return Model(list(cleaned), symbols, letters, steps, np.array([np.log2(len(v) + 1) for v in cleaned.values()]))


def cross_entropies(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Estimated bits per letter of each text (rows) against each language (columns)."""
    symbols = model.symbols[_LETTERS[data]]
    lengths = np.diff(offsets)
    pieces = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), pieces)
    within = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[:-1][text] + within * STRETCH
    size = np.minimum(STRETCH, offsets[1:][text] - start)
    order = np.argsort(-size, kind="stable")
    text, start, size = text[order], start[order], size[order]
    running = len(size) - np.searchsorted(size[::-1], np.arange(STRETCH), "right")
    out = np.zeros((len(lengths), len(model.languages)))
    states = [np.zeros(len(size), np.int32) for _ in model.steps]
    phrases = [np.ones(len(size), np.int32) for _ in model.steps]
    for t in range(STRETCH):
        n = running[t]
        if not n:
            break
        now = symbols[start[:n] + t]
        for k, steps in enumerate(model.steps):
            to = steps[states[k][:n] * model.letters + now]
            phrases[k][:n] += to & 1
            states[k][:n] = to >> 1
    for k in range(len(model.steps)):
        out[:, k] = np.bincount(text, phrases[k], len(lengths)) * model.bits[k] / np.maximum(lengths, 1)
    return out


def sample_texts(docs: DataFrame, text: str = "text", language: str = "lang", order: str = "doc_id") -> dict[str, bytes]:
    """Sample text per language: rows in a fixed random order, within the bounds above."""
    rows = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    rank = F.row_number().over(Window.partitionBy(language).orderBy(F.xxhash64(order), order))
    chosen = [r[0] for r in rows.select(order, language, rank.alias("rank_")).where(F.col("rank_") <= SAMPLE_ROWS).select(order).collect()]
    out: dict[str, list[str]] = {}
    picked = rows.where(F.col(order).isin(chosen)).select(language, F.substring(text, 1, SAMPLE_ROW_CHARS), F.xxhash64(order))
    for lang, part, _ in sorted(picked.collect(), key=lambda r: (r[2], r[1])):
        out.setdefault(lang, []).append(part)
    return {k: "\n".join(v).encode() for k, v in out.items()}


def identify(text: Column, model: Model) -> Column:
    """Struct of lang and score per text.

    lang is ``und`` with score 0 where the text is null or has no letter, or nothing was
    learned.  score is the share by which the best language's estimate undercuts the
    second best, 0 (a tie, which the first language by name wins) to 1; with a single
    language it is 1.
    """
    held = SparkSession.active().sparkContext.broadcast(tuple(model))

    @arrow_udf("struct<lang:string,score:double>")
    def languages(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = Model(*held.value)
        names = np.array([*learned.languages, UNDETERMINED], object)
        for column in columns:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for data, offsets in blocks(column, 16 << 20):
                bits = cross_entropies(learned, data, offsets)
                first = np.sort(bits, axis=1)
                best.append(bits.argmin(axis=1))
                score.append(1 - first[:, 0] / np.maximum(first[:, 1], 1e-9) if bits.shape[1] > 1 else np.ones(len(bits)))
            yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score), pa.float64())], ["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), languages(text)).otherwise(none)
