"""Secrets in texts: passwords, access keys and tokens.

An Aho-Corasick automaton finds the keywords that a secret begins with.  Only there is the
kind's regular expression tried, anchored at the keyword.  Long runs of hexadecimal digits have no
keyword of their own: a second automaton finds them in a copy of the text in which all such
digits are the same character.  Kinds whose secrets carry a checksum only count if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
HEX_RUN = 32
# Every hexadecimal digit becomes "h", all else a blank.
_SHAPE = bytes(104 if byte in b"0123456789abcdef" else 32 for byte in range(256))


def _token_checksum(found: re.Match) -> bool:
    """Code hosts' tokens: the last six characters are the CRC-32 of the thirty before, in base 62."""
    rest, digits = zlib.crc32(found[1]), []
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits.append(_BASE62[digit])
    return bytes(reversed(digits)) == found[2]


def _wallet_checksum(found: re.Match) -> bool:
    """Extended private keys in base 58: the last four bytes begin the double SHA-256 of those before."""
    number = 0
    for character in found[0]:
        number = number * 58 + _BASE58.index(character)
    if number.bit_length() > 82 * 8:
        return False
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


class Kind(NamedTuple):
    """keywords in lower case; a match counts if it is valid."""
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


KINDS = {
    "assign": Kind(("password", "passwd", "secret", "token", "apikey", "api_key"),
                   re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", re.I), lambda m: len(m[1]) >= 8),
    "access": Kind(("akia",), re.compile(rb"AKIA[A-Z0-9]++"), lambda m: len(m[0]) >= 16),
    "hex": Kind((), re.compile(rb"[0-9a-f]++"), lambda m: len(m[0]) >= HEX_RUN),
    "signed": Kind(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})"), _token_checksum),
    "wallet": Kind(("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}"), _wallet_checksum),
}


def _automaton(keywords: dict[str, str]) -> ahocorasick.Automaton:
    """Finds keywords; each brings its kind and length."""
    out = ahocorasick.Automaton()
    for keyword, kind in keywords.items():
        out.add_word(keyword, (kind, len(keyword)))
    out.make_automaton()
    return out


_KEYWORDS = _automaton({keyword: name for name, kind in KINDS.items() for keyword in kind.keywords})
_HEX_RUNS = _automaton({"h" * HEX_RUN: "hex"})


def scan(data: bytes) -> list[tuple[str, int, int]]:
    """Secrets in a UTF-8 text as (kind, first byte, end), in order; those of one kind do not overlap."""
    ends, out = dict.fromkeys(KINDS, 0), []
    for automaton, text in ((_KEYWORDS, data.lower()), (_HEX_RUNS, data.translate(_SHAPE))):
        for last, (name, length) in automaton.iter(text.decode("latin-1")):
            start = last - length + 1
            if start >= ends[name] and (found := KINDS[name].pattern.match(data, start)):
                ends[name] = found.end()
                if KINDS[name].valid(found):
                    out.append((name, start, found.end()))
    order = list(KINDS)
    return sorted(out, key=lambda span: (span[1], order.index(span[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(text: Column) -> Column:
    """Array of (kind, start, end) in characters, by start and then kind.  Null and empty texts have none."""

    @arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for value in column.cast(pa.binary()):
                data = value.as_py() or b""
                spans = scan(data)
                if spans and not data.isascii():
                    characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
                    spans = [(kind, int(characters[start]), int(characters[end])) for kind, start, end in spans]
                rows.append([dict(zip(("kind", "start", "end"), span)) for span in spans])
            yield pa.array(rows, _SPANS)

    return found(text)


def mask(data: bytes, spans: list[tuple[str, int, int]]) -> bytes:
    """The text with every secret replaced by its kind in brackets; of overlapping ones the first gives the kind."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [data[at:start], b"[%s]" % kind.encode()]
        at = max(at, end)
    return b"".join(out) + data[at:]


def mask_secrets(text: Column) -> Column:
    """The text without its secrets.  Null stays null."""

    @arrow_udf("string")
    def masked(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = [value.as_py() for value in column.cast(pa.binary())]
            yield pa.array([data if data is None else mask(data, scan(data)) for data in texts], pa.binary()).cast(pa.string())

    return masked(text)
