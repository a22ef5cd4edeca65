"""Quality rules: counts over words and lines, and a calibrated text classifier.

The classifier is a logistic regression on the shares of hashed words and of hashed
four-byte sequences in a text.  It learns from a bounded sample of labelled rows; a
quarter of them is held back to turn its margin into a probability (Platt scaling).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopwarehouse.llm.texts import NOT_SPACE, Texts, blocks, covered, mixed, per_text, window_hashes, word_hashes, words

# Labelled rows that the classifier learns from, at most.
SAMPLE_ROWS = 4_000
WORD_BUCKETS = 1 << 10
PART_BUCKETS = 1 << 11
# A text with fewer words, or a larger share of its words in repeated three-word windows, fails outright.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# Texts below this probability of good quality are not kept.
MIN_QUALITY = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[10] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Classifier(NamedTuple):
    """Weights by bucket (words first, then byte sequences), and the slope and offset of the calibrated margin."""
    weights: np.ndarray
    slope: float
    offset: float


def _total(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of flags by text."""
    total = np.zeros(len(flags) + 1, np.int64 if flags.dtype == bool else np.float64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def text_counts(texts: Texts, found, hashes: np.ndarray) -> list[np.ndarray]:
    """The five counts of COUNTS for each text."""
    data, offsets = texts
    n = len(offsets) - 1
    inside = NOT_SPACE[data]
    lines = words(texts, _NOT_NEWLINE)
    filled = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    _, again = _seen(word_hashes(data, lines) ^ mixed(lines.text.astype(np.uint64)))
    # A line without a word is never counted, so it may match what it likes.
    start, windows = window_hashes(hashes, found.text, 3)
    twice, _ = _seen(windows ^ mixed(found.text[start].astype(np.uint64)))
    repeated = covered(start[twice], 3, len(hashes))
    return [per_text(found.text, n), _total(inside & ((data & 0xC0) != 0x80), offsets), _total(_SYMBOL[data], offsets),
            per_text(lines.text[again & filled], n), per_text(found.text[repeated], n)]


def _buckets(texts: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, and of the four bytes that begin at each byte."""
    data = np.concatenate([texts.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    four = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return (hashes >> np.uint64(54)).astype(np.int64), (four * np.uint32(0x9E3779B1)) >> np.uint32(21)


def features(texts: Texts) -> np.ndarray:
    """Share of each bucket among a text's words and byte sequences; one row per text."""
    found = words(texts, NOT_SPACE)
    n = len(texts.offsets) - 1
    by_word, by_part = _buckets(texts, word_hashes(texts.data, found))
    at = np.repeat(np.arange(n), np.diff(texts.offsets))
    word = np.bincount(found.text * WORD_BUCKETS + by_word, minlength=n * WORD_BUCKETS).reshape(n, -1)
    part = np.bincount(at * PART_BUCKETS + by_part, minlength=n * PART_BUCKETS).reshape(n, -1)
    return np.hstack([x / np.maximum(x.sum(axis=1, keepdims=True), 1) for x in (word, part)])


def margins(texts: Texts, found, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """features(texts) @ weights, without the table of features."""
    by_word, by_part = _buckets(texts, hashes)
    n = len(texts.offsets) - 1
    word = np.bincount(found.text, weights[by_word], n) / np.maximum(per_text(found.text, n), 1)
    return word + _total(weights[WORD_BUCKETS:][by_part], texts.offsets) / np.maximum(np.diff(texts.offsets), 1)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Weights of a penalised logistic regression by accelerated gradient steps; the last column of x is the constant."""
    rate = 4 / (np.square(x).sum(axis=1).max() + 4 * penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y) + penalty * ahead
        new = ahead - rate * gradient
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def fit(x: np.ndarray, good: np.ndarray) -> Classifier:
    """Classifier from rows of features and their labels; with one label only, a constant."""
    share = (good.sum() + 1) / (len(good) + 1) if len(good) else 1.0
    none = np.zeros(WORD_BUCKETS + PART_BUCKETS)
    held = np.arange(len(good)) % 4 == 3
    if len(np.unique(good[~held])) < 2:
        return Classifier(none, 0.0, float(np.log(share / max(1 - share, 1e-9))))
    scale = 1 / (x[~held].std(axis=0) + 1e-3)
    middle = x[~held].mean(axis=0)
    scaled = np.hstack([(x - middle) * scale / np.sqrt(x.shape[1]), np.ones((len(x), 1))])
    w = _logistic(scaled[~held], good[~held].astype(float), 1e-4, 600)
    weights = w[:-1] * scale / np.sqrt(x.shape[1])
    margin = x @ weights
    if len(np.unique(good[held])) < 2:
        return Classifier(weights, 1.0, float(w[-1] - middle @ weights))
    centre, spread = margin[held].mean(), margin[held].std() + 1e-9
    slope, offset = _logistic(np.column_stack([(margin[held] - centre) / spread, np.ones(held.sum())]), good[held].astype(float), 1e-3, 2_000)
    return Classifier(weights, float(slope / spread), float(offset - slope * centre / spread))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality") -> Classifier:
    """Learn from labelled rows: at most SAMPLE_ROWS of them, in a fixed random order."""
    @arrow_udf("binary")
    def shares(column: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float32).tobytes() for part in blocks(column) for row in features(part)], pa.binary())

    sample = labels.where(F.col(key).isNotNull() & F.col(quality).isNotNull()).select(F.col(key).alias("key_"), F.col(quality).alias("good_")).orderBy(
        F.xxhash64("key_"), "key_", "good_").limit(SAMPLE_ROWS)
    rows = docs.where(F.col(text).isNotNull()).join(F.broadcast(sample), F.col(key) == F.col("key_")).select(
        "key_", "good_", shares(text).alias("shares_")).collect()
    rows.sort(key=lambda r: (str(r[0]), r[1]))
    x = np.array([np.frombuffer(r[2], np.float32) for r in rows], np.float64).reshape(len(rows), WORD_BUCKETS + PART_BUCKETS)
    return fit(x, np.array([r[1] > 0 for r in rows], bool))


def assess(text: Column, model: Classifier) -> Column:
    """Struct of the counts, quality (probability of good quality), base_failed and kept.

    A null or empty text has no words and fails.
    """
    held = SparkSession.active().sparkContext.broadcast(tuple(model))
    kinds = ",".join(f"{name}:long" for name in COUNTS)

    @arrow_udf(f"struct<{kinds},quality:double,base_failed:boolean,kept:boolean>")
    def assessed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = Classifier(*held.value)
        for column in columns:
            parts = [[np.zeros(0, np.int64)] * len(COUNTS) + [np.zeros(0)]]
            for texts in blocks(column):
                found = words(texts, NOT_SPACE)
                hashes = word_hashes(texts.data, found)
                margin = learned.slope * margins(texts, found, hashes, learned.weights) + learned.offset
                parts.append([*text_counts(texts, found, hashes), 1 / (1 + np.exp(-np.clip(margin, -500, 500)))])
            *counts, quality = map(np.concatenate, zip(*parts))
            failed = (counts[0] < MIN_WORDS) | (counts[4] > MAX_REPEATED_SHARE * counts[0])
            out = [*counts, quality, failed, ~failed & (quality >= MIN_QUALITY)]
            yield pa.StructArray.from_arrays([pa.array(x) for x in out], [*COUNTS, "quality", "base_failed", "kept"])

    return assessed(text)
