"""The filter audit against counting every order one by one.  All rows are made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from shopwarehouse.llm import filter_audit


def _fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return ({"A"} if len(words) < 200 else set()) | ({"B"} if 100 * len(set(words)) < 50 * len(words) else set()) | (
        {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()) | ({"D"} if re.search("[#$%&*|]", text) else set())


def _documents():
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)] + ["é日", "Word", "x#"]
    rows = []
    for key in range(60):
        n, vocabulary = int(rng.choice([3, 199, 200, 260])), int(rng.choice([60, 400, 403]))
        rows.append((key, "".join(words[k] + rng.choice([" ", "\n", " \t"]) for k in rng.integers(0, vocabulary, n)), [None, "en", "de", ""][key % 4]))
    return rows + [(100 + k, rows[k % 5][1], "en") for k in range(20)] + [(200, None, "en"), (201, "", "fr"), (None, rows[0][1], "fr"), (None, "new", "fr"), (5000, "A" * 30000, "fr")]


def test_counts_of_every_order(spark):
    docs = _documents()
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 120, 2)] + [(1, None, 1), (3, 1, None), (999, 1, 1), (None, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, mask int").repartition(4),
                                     spark.createDataFrame(labels, "doc_id long, quality long, toxic long")).collect()
    marks = {k: (q == 1, t == 1) for k, q, t in labels if k is not None}
    first = {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    expected = Counter()
    for key, text, lang in docs:
        fails = _fails(text or "") | ({"E"} if key is not None and key > first[text or ""] else set())
        good, toxic = marks.get(key, (False, False))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                at = (lang or "", order, step)
                removed = name in fails and not gone
                for place, counted in enumerate([not gone and name not in fails, removed, gone and name in fails, fails == {name}, removed and good, removed and toxic]):
                    expected[(*at, place)] += counted
                expected[(lang or "", name, "shapley")] += removed
                gone |= name in fails
    assert len(got) == 600 * 4
    for r in got:
        counts = tuple(r[3:9])
        assert counts == tuple(expected[(r.part, r.filter_order, r.step, place)] for place in range(6)), r
        assert r.shapley == expected[(r.part, r.filter_order[r.step - 1], "shapley")]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality long, toxic long")).count() == 0
