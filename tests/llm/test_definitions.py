"""Corpus operators against their definitions, worked out text by text.  All texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopwarehouse.llm import katz, packing, quality, simhash

TEXTS = [None, "", "  \n ", "One", "one two", "One two three", "a b c a b c a b c", "É à la Ünï ß 日本 語 x", "tabs\tand\x0bfeeds\x0c here\r\n", "word " * 3000,
         "# <b> * $5 & 100% | done\nsame line here\nother\nsame line here\n\n\nsame line here", "x y   z \x1c w", "123 4567 ... !!! don't", "😀 mixed 😀 emoji 😀 mixed 😀 emoji"]


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(50)]
    texts = TEXTS + [" ".join(rng.choice(words, int(n))) + rng.choice(["", "\n", "."]) for n in rng.integers(1, 200, 40)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), dict(enumerate(texts))


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_fingerprints(frame):
    docs, texts = frame
    got = {r[0]: r[1] % 2**64 for r in docs.select("doc_id", simhash.fingerprints(F.col("text"))).collect()}
    for key, text in texts.items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert got[key] == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_every_close_pair_shares_a_choice_of_bands():
    rng = np.random.default_rng(6)
    masks = simhash.band_masks(simhash.RADIUS)
    assert np.bitwise_or.reduce(masks) == -1
    for _ in range(2000):
        difference = sum(1 << int(bit) for bit in rng.choice(64, simhash.RADIUS, replace=False))
        assert any(difference & mask % 2**64 == 0 for mask in masks)


def test_quality_counts(frame):
    docs, texts = frame
    model = quality.fit(np.zeros((0, quality.WORD_BUCKETS + quality.PART_BUCKETS)), np.zeros(0, bool))
    got = {r[0]: r[1] for r in docs.select("doc_id", quality.assess(F.col("text"), model)).collect()}
    for key, text in texts.items():
        words, lines = _words(text), (text or "").split("\n")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {k + i for k, window in enumerate(windows) if seen[window] > 1 for i in range(3)}
        duplicates = sum(bool(_words(line)) and line in lines[:k] for k, line in enumerate(lines))
        assert tuple(got[key])[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated)), text
        assert got[key].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(8)
    good, bad = [[f"{kind}{k}" for k in range(200)] for kind in ("calm", "spam")]
    rows = [(k, " ".join(rng.choice(good if k % 2 else bad, 40)) + " " + " ".join(rng.choice(good + bad, 40)), k % 2) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(docs.drop("label"), docs.where("doc_id < 400").select("doc_id", F.col("label").alias("quality")))
    scored = docs.where("doc_id >= 400").select("label", quality.assess(F.col("text"), model).alias("q")).select("label", "q.quality", "q.kept").collect()
    assert np.mean([r.kept == bool(r.label) for r in scored]) > 0.95
    chances = np.array([r.quality for r in scored])
    assert abs(chances.mean() - 0.5) < 0.1


def test_token_ids(frame):
    docs, texts = frame
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    got: dict[int, list] = {}
    for r in packing.document_pieces(docs, capacity=100).select("row.doc_id", "piece", "start", "ids").orderBy("doc_id", "piece").collect():
        assert r.start == len(got.setdefault(r.doc_id, []))
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {key: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for key, text in texts.items()}


def test_patterns_fill_most_sequences():
    rng = np.random.default_rng(9)
    histogram = np.bincount(np.clip(rng.exponential(500, 30_000).astype(int), 1, 2_048), minlength=2_049)
    used = packing.repeats(packing.patterns(np.flatnonzero(np.append(histogram[:-1], 0)), 2_048), np.append(histogram[:-1], 0))
    slots = packing.plan(histogram)
    total = int((histogram * np.arange(2_049)).sum())
    assert slots.sequences == -(-total // 2_048)
    assert used.sum() > 0.5 * (slots.sequences - histogram[-1])
    assert sum(row[1] for row in slots.rows) == histogram.sum()


def test_backoff_scores(spark):
    """Scores against the recursive definition, in words; after any history the chances of all words add up to 1."""
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(rng.choice(list("abcdefghij"), int(n), p=np.arange(1, 11) / 55))) for k, n in enumerate(rng.integers(0, 25, 60))]
    rows += [(60, None), (61, "new words a b"), (62, rows[5][1]), (62, rows[5][1])]
    got = {r.doc_id: r.score for r in katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 != 0).collect()}
    tokens = {key: ["</s>", *(text or "").split(), "</s>"] for key, text in rows}
    counts = [Counter() for _ in range(3)]
    for key, text in rows:
        if key % 4:
            for n, seen in enumerate(counts, 1):
                seen.update(tuple(tokens[key][k:k + n]) for k in range(1 if n == 1 else 0, len(tokens[key]) - n + 1))
    statistics = [np.array([len(c), sum(c.values()), *(sum(v == r for v in c.values()) for r in range(1, katz.RELIABLE + 2))]) for c in counts]
    words = [w for w, in counts[0]]

    def chance(history: tuple, word: str) -> float:
        if not history:
            return float(katz.word_chances(np.array([counts[0][word,]]), statistics[0])[0])
        n = len(history)
        count = counts[n][*history, word]
        if count:
            return katz.kept_shares(statistics[n])[min(count, katz.RELIABLE + 1)] * count / counts[n - 1][history]
        after = [w for w in words if counts[n][*history, w]]
        return (1 - sum(chance(history, w) for w in after)) / (1 - sum(chance(history[1:], w) for w in after)) * chance(history[1:], word)

    for key, text in tokens.items():
        assert got[key] == pytest.approx(sum(np.log10(chance(tuple(text[max(0, k - 2):k]), text[k])) for k in range(1, len(text))))
    assert all(sum(chance(history, w) for w in [*words, "unseen"]) == pytest.approx(1) for history in [("</s>",), ("a", "b"), ("j", "j"), ("</s>", "c"), ("new", "a")])
