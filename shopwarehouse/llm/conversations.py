"""Repair of conversations: the cheapest edits that give a well-formed exchange of turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Going through the turns in order, each is kept, given the other role or deleted, and
empty turns may be inserted.  The cheapest edits are found by dynamic programming over (turns left,
role of the last turn so far), from the end to the start.  The value of each such place is one whole
number: its high digits are the cost, its low digits the letters of the edits, the next edit first,
with zeros after the last.  The least number is then the least cost and, among equals, the first list
of edits in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\x0b\x0c\r"
# Costs of the edits: Keep, Rerole, Delete, Insert.
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
KEPT_TRUNCATED = 5
_DIGIT = {letter: digit for digit, letter in enumerate(sorted(COST), 1)}
_BITS = 3

# Places in the pattern: 0 nothing yet, 1 after the system turn, 2 after a user's, 3 after an assistant's.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
_COMPLETE = (0, 3)


def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the best edits for turns given as (role's initial, fault).

    fault is "bad" for a turn that must go, "truncated" or "".
    """
    # No best list of edits costs more than deleting all turns, which bounds the letters.
    low = _BITS * (len(turns) + 2 * len(turns) // COST["I"] + 4)
    letters_of = (1 << low) - 1
    never = (len(turns) + 4) * 10 << low

    def edit(letter: str, extra: int, rest: int) -> int:
        return ((rest >> low) + COST[letter] + extra << low) | _DIGIT[letter] << low - _BITS | (rest & letters_of) >> _BITS

    def with_inserts(value: list[int]) -> list[int]:
        for _ in range(2):  # a third insertion in a row would only repeat a pair
            value = [min(value[place], edit("I", 0, value[_NEXT[place][1]])) for place in range(4)]
        return value

    value = with_inserts([0 if place in _COMPLETE else never for place in range(4)])
    for initial, fault in reversed(turns):
        here = []
        for place in range(4):
            choices = [edit("D", 0, value[place])]
            if fault != "bad":
                extra = KEPT_TRUNCATED if fault else 0
                choices.append(edit("R", extra, value[_NEXT[place][1]]))
                if (place, initial) in _AFTER:
                    choices.append(edit("K", extra, value[_AFTER[place, initial]]))
            here.append(min(choices))
        value = with_inserts(here)
    digits, letters = value[0] & letters_of, []
    while digits:
        letters.append(sorted(COST)[(digits >> low - _BITS) - 1])
        digits = digits << _BITS & letters_of
    return value[0] >> low, "".join(letters)


@lru_cache(1 << 16)
def _remembered(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Short conversations are often alike."""
    return cheapest_edits(turns)


class Repair(NamedTuple):
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired: list[dict[str, str]]


def repair(turns: list[tuple[int | None, str | None, str | None]]) -> Repair:
    """Faults and repair of one conversation, given as (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    initials = [(role or "")[:1] for _, role, _ in turns]
    coded = tuple((initial, "bad" if fault in ("blank", "duplicate") else fault) for initial, fault in zip(initials, faults))
    cost, audit = (_remembered if len(coded) <= 64 else cheapest_edits)(coded)
    place, left, repaired = 0, iter(turns), []
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter == "K":
            place = _AFTER[place, role[:1]]
        elif letter != "D":
            role, place = _NEXT[place]
        if letter != "D":
            repaired.append({"role": role, "text": text})
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    return Repair(gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired)


_TURN = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
_FOUND = [*[T.StructField(name, T.LongType()) for name in Repair._fields[:6]], T.StructField("audit", T.StringType()), T.StructField("repaired", _TURN)]
# Characters of repaired text that are handed on at once.
_HANDED_ON = 1 << 22


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of rows (conv_id, turn, role, text): its faults, the cheapest edits and the repaired turns.

    Turns are taken in order, those without a number first; turns of one number go by role and text.
    gaps counts missing numbers.  Each turn's first fault counts: blank, duplicate (same role and text
    as an earlier one) or truncated (no closing mark at the end).  illegal counts neighbours that may not
    follow each other.  A null text is blank, a null role follows nothing.  Other columns are ignored.
    Rows are sorted by conversation, so a task holds one conversation at a time.
    """
    ordered = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = T.StructType([rows.select("conv_id").schema[0], *_FOUND])

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form, done, size = None, [], 0

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": key, **found._asdict()} for key, found in done], form)

        current, turns = None, []
        for batch in batches:
            form = form or pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(name, pa.int64()) for name in Repair._fields[:6]], ("audit", pa.string()),
                                      ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
            for key, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and key != current:
                    done.append((current, repair(turns)))
                    turns = []
                    if size > _HANDED_ON:
                        yield handed_on()
                        done, size = [], 0
                current = key
                turns.append(tuple(turn))
                size += len(turn[2] or "") + 64
        if turns:
            done.append((current, repair(turns)))
            yield handed_on()

    return ordered.mapInArrow(repaired, schema)
