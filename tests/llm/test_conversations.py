"""Conversation repair against trying every list of edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
import re

from shopwarehouse.llm import conversations


def _every_repair(turns):
    """(cost, audit, roles) of all lists of edits with at most two insertions in a row."""
    def go(left, inserted):
        if not left:
            yield 0, "", ""
        else:
            (initial, fault), rest = left[0], left[1:]
            for cost, audit, roles in go(rest, 0):
                yield cost + 2, "D" + audit, roles
                if fault != "bad":
                    extra = 5 if fault else 0
                    yield cost + extra, "K" + audit, initial + roles
                    for role in "ua":
                        yield cost + extra + 1, "R" + audit, role + roles
        if inserted < 2:
            for cost, audit, roles in go(left, inserted + 1):
                for role in "ua":
                    yield cost + 5, "I" + audit, role + roles
    return go(turns, 0)


def test_cheapest_edits():
    rng = random.Random(11)
    seen = set()
    for size in (0, 1, 2, 3, 3, 3):
        for _ in range(25):
            turns = tuple((rng.choice("ssuuaax "), rng.choice(["", "", "", "truncated", "bad"])) for _ in range(size))
            if turns not in seen:
                seen.add(turns)
                legal = ((cost, audit) for cost, audit, roles in _every_repair(turns) if re.fullmatch("(s?(ua)+)?", roles))
                assert conversations.cheapest_edits(turns) == min(legal), turns


def test_repaired_turns():
    turns = [(None, "system", "Be kind."), (0, "user", "Hi!"), (1, "user", "Hi!"), (2, "user", "Hello?"), (5, "assistant", " "), (5, "user", "So")]
    found = conversations.repair(turns)
    assert (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal) == (2, 1, 1, 1, 2)
    assert (found.cost, found.audit) == (7, "KKDRDD")
    assert found.repaired == [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hi!"}, {"role": "assistant", "text": "Hello?"}]


def test_whole_table(spark):
    rng = random.Random(2)
    rows = [(key, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", None, "tool"]), rng.choice([None, "", "Yes.", "No", "a b!\n", "é?"]), 1)
            for key in [None, *range(40)] for _ in range(rng.randrange(1, 9))] + [(99, k, "user", f"Turn {k}.", 1) for k in range(2000)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(6)
    got = {r.conv_id: r for r in conversations.repair_conversations(frame).collect()}
    assert set(got) == {row[0] for row in rows}
    for key, found in got.items():
        turns = sorted((row[1:4] for row in rows if row[0] == key), key=lambda t: [(v is not None, v if v is not None else 0) for v in t])
        expected = conversations.repair(turns)
        assert tuple(found)[1:8] == tuple(expected)[:7]
        assert [r.asDict() for r in found.repaired] == expected.repaired
    assert got[99].cost == 1000 and len(got[99].repaired) == 2000
    assert conversations.repair_conversations(frame.limit(0)).count() == 0
