"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopwarehouse.llm import (decontamination, katz, language_id, line_dedup, main_text, packing, passages, personal_data, quality, simhash)
from shopwarehouse.llm.fm_index import FMIndex

WORDS = "the of and river mill bridge train spring signal water stone light road north ÉTÉ über 日本 one two three".split()


def _text(rng, n: int) -> str:
    return "".join(w + rng.choice([" ", "  ", "\n", ". "]) for w in rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = np.random.default_rng(7)
    shared = _text(rng, 40)
    rows = [_text(rng, int(n)) for n in rng.integers(0, 90, 30)]
    rows += [_text(rng, 9) + shared + _text(rng, 9) for _ in range(6)] + [rows[3], rows[3], None, "", "   \n ", "word", shared * 30]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in texts], "doc_id long, text string, kept string, block long").repartition(3)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 400), 0)
    index = FMIndex(text)
    for size in (1, 2, 5):
        phrases = rng.integers(1, 4, (30, size))
        which, low, high = index.search(phrases)
        found = {int(k): sorted(index.locate(np.arange(a, b)).tolist()) for k, a, b in zip(which, low, high)}
        for k, phrase in enumerate(phrases):
            assert found.get(k, []) == [p for p in range(len(text) - size + 1) if (text[p:p + size] == phrase).all()]


def test_index_knows_which_symbols_it_lacks():
    index = FMIndex(np.array([3, 1, 3, 0]))
    which, low, high = index.search(np.array([[1], [2], [3], [4], [5], [900]]))
    assert which.tolist() == [0, 2] and (high - low).tolist() == [1, 2]
    assert index.search(np.array([[3, 1], [3, 4], [4, 3], [7, 7]]))[0].tolist() == [0]


def test_benchmark_with_many_more_words_than_a_shard(spark):
    items = [(k, f"word{k}") for k in range(300)] + [(1000, "mill word7")]
    docs = [(k, f"word{k} mill") for k in range(0, 300, 7)] + [(1000, "a mill word7"), (1001, None), (1002, "")]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(8), spark.createDataFrame(items, "item_id long, text string"))
    got = {r[0]: sorted(r[1]) for r in found.select("row.doc_id", "found.items").collect()}
    assert got == {k: [str(k)] for k in range(0, 300, 7)} | {1000: ["1000", "7"], 1001: [], 1002: []}


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, docs, texts, part_bytes):
    items = [(1, texts[30][1]), (2, "river mill"), (3, None), (4, "..."), (5, texts[30][1])]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), part_bytes=part_bytes)
    got = {r[0]: (r[1], r[2], sorted(r[3])) for r in found.select("row.doc_id", "found.n_words", decontamination.words_hit(F.col("found")), "found.items").collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for key, text in texts:
        words, hit, ids = split(text), set(), set()
        for item, phrase in items:
            phrase = split(phrase)
            size = min(13, len(phrase))
            for window in {tuple(phrase[k:k + size]) for k in range(len(phrase) - size + 1)} if size else ():
                for k in range(len(words) - size + 1):
                    if tuple(words[k:k + size]) == window:
                        hit |= set(range(k, k + size))
                        ids.add(str(item))
        assert got[key] == (len(words), len(hit), sorted(ids))


def test_repeated_passages(docs, texts):
    got = {r.doc_id: r for r in passages.dedup_passages(docs).collect()}
    seen = set()
    for key, text in texts:
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            removed |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert (got[key].n_words, got[key].n_removed, got[key].kept) == (len(words), len(removed), " ".join(w for k, w in enumerate(words) if k not in removed))


def test_repeated_lines(docs, texts):
    got = {r[0]: r for r in line_dedup.dedup_lines(docs).select("row.doc_id", "n_lines", "n_removed", "kept").collect()}
    seen = set()
    for key, text in texts:
        lines, removed = [line for line in (text or "").split("\n") if line.strip(" ")], set()
        words = [len(re.findall("[日本]|[^\\s日本]+", line)) for line in lines]
        for k, size in ((k, size) for k in range(len(lines)) for size in (1, 2, 3) if k + size <= len(lines)):
            window = tuple(line.strip(" ") for line in lines[k:k + size])
            if size == 3 or sum(words[k:k + size]) >= 8:
                removed |= set(range(k, k + size)) if window in seen else set()
                seen.add(window)
        assert tuple(got[key])[1:] == (len(lines), len(removed), "\n".join(x for k, x in enumerate(lines) if k not in removed) if removed else text)


def test_repeats_of_one_or_two_lines(spark):
    notice = "All rights to this page are with the river mill and its owners"
    rows = [(1, f"one\n{notice}\ntwo"), (2, f"three\n{notice}\nfour"), (3, notice), (4, "See the old mill\nby the new bridge"), (5, "x\nSee the old mill\nby the new bridge\ny"),
            (6, "See the old mill"), (7, "one")]
    got = {r[0]: r[1] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "kept").collect()}
    assert got == dict(rows) | {2: "three\nfour", 3: "", 5: "x\ny"}


def test_near_duplicates(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {key: simhash.fingerprint(text) for key, text in texts}
    group = {key: key for key in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r.fingerprint % 2**64, r.component) for k, r in got.items()} == {k: (prints[k], group[k]) for k in prints}


def test_one_row_of_each_group_stays(spark):
    mill, train, bridge = "the old mill by the river", "a train stops at the signal", "stones of the north bridge"
    rows = [(4, mill), (2, mill), (2, mill), (None, mill), (None, train), (None, train), (7, bridge), (7, bridge), (8, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.one_of_each_group(spark, frame, "").collect()
    assert Counter(map(tuple, got)) == Counter([(2, mill), (None, train), (7, bridge), (8, None)])


def test_packing_is_gapless_and_tight(docs, texts):
    rows = packing.pack(packing.document_pieces(docs, capacity=64).select("row.doc_id", "piece", "start", "length"), 64).toPandas().sort_values(["sequence_id", "offset"])
    assert set(rows.doc_id) == {key for key, _ in texts}
    by_sequence = rows.groupby("sequence_id").length
    assert (by_sequence.cumsum() - rows.length == rows.offset).all()
    assert by_sequence.sum().max() <= 64
    assert by_sequence.ngroups <= 1.05 * rows.length.sum() / 64 + 1


def test_lengths_without_ids_are_those_of_the_pieces(docs):
    columns = ["doc_id", "piece", "start", "length"]
    pieces = packing.document_pieces(docs, capacity=64).select("row.doc_id", *columns[1:])
    lengths = packing.document_lengths(docs, capacity=64).select(columns)
    assert sorted(map(tuple, pieces.collect())) == sorted(map(tuple, lengths.collect()))


def test_personal_data_and_disclosing_terms(spark):
    # Names, addresses and numbers are made up for the test.
    rows = [(1, "Write to Zorba at z@mail.example today"), (2, "Here Zorba has z@mail.example again"), (3, None), (4, "call +1 (555) 123-4567, not 999.1.1.1 but 10.0.0.1 "),
            (5, "card 4111 1111 1111 1111 or 4111 1111 1111 1112")] + [(k, f"we have mail {k}@mail.example today here") for k in range(10, 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: [(s.kind, dict(rows)[r[0]][s.start:s.end]) for s in r[1]] for r in personal_data.personal_data(frame).collect()}
    assert found[1] == [("email", "z@mail.example"), ("term", "Zorba")] and found[3] == []
    assert found[4] == [("ip", "10.0.0.1"), ("phone", "+1 (555) 123-4567")]
    assert found[5] == [("card", "4111 1111 1111 1111")]
    spans = F.array(F.struct(F.lit("email").alias("kind"), F.lit(18).cast("long").alias("start"), F.lit(32).cast("long").alias("end")))
    assert frame.where("doc_id = 1").select(personal_data.redact(F.col("text"), spans)).first()[0] == "Write to Zorba at [email] today"


def test_terms_are_judged_by_the_whole_corpus(spark):
    # Names and addresses are made up for the test.
    near = "Please write to Zorba or the office at z@mail.example for more"
    rows = [(1, near), (2, near)] + [(k, f"On day {k} the office was open, for more see below") for k in range(10, 400)]
    found = {r[0]: [near[s.start:s.end] for s in r[1] if s.kind == "term"] for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {key: ["Please", "write", "Zorba"] if key < 3 else [] for key, _ in rows}


def test_words_are_not_shuffled_as_arrays(spark):
    rows = spark.createDataFrame([(1, "v", "term", "some text")], "copy long, value string, term string, text string")
    todo, carried = [personal_data.disclosing_terms(rows.select("copy", "value"), rows.select("copy", "term"), rows.select("copy", "text"))._jdf.queryExecution().executedPlan()], set()
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            carried |= {node.output().apply(i).dataType().typeName() for i in range(node.output().size())}
        todo += [node.children().apply(i) for i in range(node.children().size())]
    assert "string" in carried and "array" not in carried


def test_terms_far_from_the_value_are_judged(spark):
    # Names and addresses are made up for the test.
    far = "(Zorba) " + "we were open on every day of the week " * 20 + "mail zorba.office@mail.example"
    rows = [(1, far), (2, far + " ")] + [(k, f"we were open on every day of the week {k}, mail or call") for k in range(10, 400)]
    spans = {r[0]: r[1] for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, far[s.start:s.end]) for s in spans[1]] == [("email", "zorba.office@mail.example"), ("term", "Zorba")] and not spans[10]


def test_scores_and_exact_normalisation(docs, texts):
    got = {r.doc_id: r for r in katz.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = {key: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for key, text in texts}
    counts = Counter(w for key, words in tokens.items() if key % 3 for w in words)
    for key, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[key].n_tokens, got[key].n_known) == (len(words), sum(counts[w] > 0 for w in words)) and got[key].base_score == pytest.approx(base)
    # One-word texts that are not learned from: after a text's end, all words and the unseen one add up to 1.
    spark = docs.sparkSession
    single = spark.createDataFrame([(1000 + k, w) for k, w in enumerate([w for w in counts if w] + ["unseen"])] + [(2000, "")], "doc_id long, text string")
    both = docs.select("doc_id", "text").unionAll(single)
    scores = {r.doc_id: r.score for r in katz.score_documents(both, (F.col("doc_id") < 1000) & (F.col("doc_id") % 3 != 0)).collect() if r.doc_id >= 1000}
    assert all(np.isfinite(list(scores.values()))) and all(s < 0 for s in scores.values())


def test_languages_held_out():
    english = "the river runs past the old mill and the bridge to the sea where ships wait for the tide " * 20
    german = "der fluss strömt an der alten mühle vorbei und unter der brücke zum meer wo schiffe warten " * 20
    model = language_id.learn({"en": english.encode(), "de": german.encode()})
    column = np.frombuffer("the ships wait at the mill".encode() + "die schiffe warten an der mühle".encode(), np.uint8)
    bits = language_id.cross_entropies(model, column, np.array([0, 26, len(column)]))
    assert [model.languages[k] for k in bits.argmin(axis=1)] == ["en", "de"]


def test_quality_without_labels_and_on_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = docs.select("doc_id", quality.assess(F.col("text"), quality.train(docs, none)).alias("q")).select("doc_id", "q.*").collect()
    assert all(r.base_failed == (r.n_words < 50 or r.n_repeat_words > 0.5 * r.n_words) for r in rows)
    empty = docs.limit(0)
    assert simhash.near_duplicates(empty).count() == line_dedup.dedup_lines(empty).count() == personal_data.personal_data(empty).count() == 0
    assert passages.dedup_passages(empty).count() == katz.score_documents(empty, F.lit(True)).count() == 0
    assert packing.pack(packing.document_pieces(empty).select("row.doc_id", "piece", "length")).count() == 0


def test_main_text():
    page = """<body><nav><a href="/">Home</a></nav><div class="cookie-banner"><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First
    part.<p>Second <b>part</b>.</article><div class="comments"><p>Nice!</p></div><footer>&copy; us</footer>"""
    model = main_text.train()
    assert main_text.main_text(page, model, {}) == "A & B\n\nFirst part.\n\nSecond part."
    assert main_text.main_text(None, model, {}) == main_text.main_text("", model, {}) == ""


def test_broken_pages_take_one_pass():
    size = 1_000_000
    for part in ("<a ", "<a '", "<a \"'", "<!", "</p ", "<div>", "</li>", "<script", "<p>", "<li>x</ul>", "<!--", "</script "):
        page = "<article><h1>Mill</h1>" + part * (size // len(part))
        began = time.monotonic()
        main_text.parse(page)
        main_text.parse("<script>" + page + ">")
        main_text.parse("<div>" * (size // 10) + "</li>" * (size // 10))
        assert time.monotonic() - began < 10, part


def test_unclosed_quotes_and_comments():
    texts = lambda page: [block.text for block in main_text.parse(page).blocks]
    assert texts("<p title='it>One</p><p>Two") == ["One", "Two"]
    assert texts("<p>One<!-- two <p>three") == ["One"]
    assert texts("<p>One</p> 1 < 2 <b") == ["One", "1 < 2 <b"]
    assert texts("<div><p>One</div></span></p>Two") == ["One", "Two"]
