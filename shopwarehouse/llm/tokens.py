"""Token ids of whole texts, from the ids of their distinct pieces.

The tokenizer drops white space and never merges a letter with a symbol, so a text can be
cut at white space and between ASCII letters, digits and symbols before it is encoded.
Each distinct piece is then encoded once; a worker remembers up to KNOWN_PIECES of them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from shopwarehouse.llm.texts import LOWER, blocks, byte_hashes

TOKENIZER_FILE = "word_bpe_49k.json"
# The id that ends each document.
END = 0

# A rare character that is encoded on its own marks where a piece ends; texts that hold it are encoded whole.
_MARK = "\x01"
_PIECES_AT_ONCE = 500
_TEXTS_AT_ONCE = 200
_BLOCK_BYTES = 1 << 20
KNOWN_PIECES = 1_000_000

# Byte classes: white space, letters, symbols, digits, and those that may join with any
# neighbour (the apostrophe, and characters beyond ASCII).
_SPACE, _LETTER, _SYMBOL, _DIGIT, _ANY = range(5)
_CLASS = np.full(256, _SYMBOL, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[[39, *range(128, 256)]] = _ANY


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's file, from a folder that defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each piece."""
    kind = _CLASS[data]
    opens = np.ones(len(data), bool)
    before, after = kind[:-1], kind[1:]
    opens[1:] = (before != after) & ((before != _ANY) & (after != _ANY) | (before == _SPACE) | (after == _SPACE))
    opens[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))
    filled = kind[start] != _SPACE
    return start[filled], end[filled], np.searchsorted(offsets, start[filled], "right") - 1


# Pieces of Latin letters only, or of ASCII symbols only: lower case is all the normalising and cutting that they need.
_SIMPLE = re.compile("[A-Za-z\\u00AA\\u00B5\\u00BA\\u00C0-\\u00D6\\u00D8-\\u00F6\\u00F8-\\u012F\\u0131-\\u024F]+|[!-&(-/:-@[-`{-~]+")


def _joined_ids(tokenizer: Tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces end to end, and how many each has."""
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids
    ids = [np.zeros(0, np.uint32)]
    for k in range(0, len(pieces), _PIECES_AT_ONCE):
        joined = f" {_MARK} ".join([*pieces[k:k + _PIECES_AT_ONCE], ""])
        ids.append(np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32))
    ids = np.concatenate(ids)
    marks = np.flatnonzero(ids == mark[0])
    return ids[ids != mark[0]], np.diff(marks, prepend=-1) - 1


class Encoder:
    """A tokenizer with the ids of the pieces it has met: by sorted hash, where a piece's ids begin and how many it has."""

    def __init__(self, source: str):
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(source)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.whole = [_MARK, *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begin, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces."""
        simple = np.array([bool(_SIMPLE.fullmatch(piece)) for piece in pieces], bool)
        few, few_sizes = _joined_ids(self.plain, [piece.lower() for piece, k in zip(pieces, simple) if k])
        rest, rest_sizes = _joined_ids(self.tokenizer, [piece for piece, k in zip(pieces, simple) if not k])
        size = np.concatenate([self.size, few_sizes, rest_sizes]).astype(np.int32)
        hashes = np.concatenate([self.hashes, hashes[simple], hashes[~simple]])
        order = np.argsort(hashes, kind="stable")
        begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(np.concatenate([few_sizes, rest_sizes])) - np.concatenate([few_sizes, rest_sizes])])
        self.hashes, self.begin, self.size, self.ids = hashes[order], begin[order].astype(np.int32), size[order], np.concatenate([self.ids, few, rest])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is known."""
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return at, known


def _parts(data: np.ndarray) -> list[tuple[int, int]]:
    """A long text cut before white space into parts of about _BLOCK_BYTES."""
    edges = [0]
    while len(data) - edges[-1] > _BLOCK_BYTES:
        at = edges[-1] + _BLOCK_BYTES
        while at < len(data) and _CLASS[data[at]] != _SPACE:
            at += 1
        if at == len(data):
            break
        edges.append(at)
    return list(zip(edges, [*edges[1:], len(data)]))


def _block_ids(encoder: Encoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's texts end to end, and where each text begins (and the last one ends)."""
    # A capital before a character beyond ASCII may form one letter with it: leave it as it is.
    data = np.where(np.append(data, np.uint8(0))[1:] < 128, LOWER[data], data)
    start, end, text = _pieces(data, offsets)
    hashes, first, which = np.unique(byte_hashes(data, start, end), return_index=True, return_inverse=True)
    if len(encoder.hashes) > KNOWN_PIECES:
        encoder.forget()
    at, known = encoder.places(hashes)
    if not known.all():
        raw, new = data.tobytes(), first[~known]
        encoder.learn(hashes[~known], [raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
        at, _ = encoder.places(hashes)
    count = encoder.size[at][which]
    until = np.concatenate([[0], np.cumsum(count)])
    taken = encoder.ids[np.repeat(encoder.begin[at][which] - until[:-1], count) + np.arange(until[-1])]
    return taken, until[np.searchsorted(text, np.arange(len(offsets)))]


def encode(encoder: Encoder, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text, each followed by END, end to end; and where each text begins (and the last one ends)."""
    column = pc.fill_null(column, "")
    whole = np.zeros(len(column), bool)
    for part in encoder.whole:
        whole |= pc.match_substring(column, part).to_numpy(zero_copy_only=False)
    # A text has no more ids than bytes, END aside; memory that is not filled is not taken.
    out = np.empty(column.nbytes + len(column) + 1, np.uint32)
    begins, row, filled = np.zeros(len(column) + 1, np.int64), 0, 0
    for data, offsets in blocks(pc.if_else(pa.array(whole), "", column) if whole.any() else column, _BLOCK_BYTES):
        for a, b in _parts(data) if len(offsets) == 2 else [(0, len(data))]:
            taken, edges = _block_ids(encoder, data[a:b], np.minimum(offsets, b - a))
            for k, (start, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist()), row):
                found = encoder.tokenizer.encode(column[k].as_py(), add_special_tokens=False).ids if whole[k] else taken[start:end]
                out[filled:filled + len(found)] = found
                filled += len(found)
                if b == len(data):
                    out[filled] = END
                    filled += 1
                    begins[k + 1] = filled
        row += len(offsets) - 1
    return out[:filled], begins


def _shared(folder: str | None):
    return SparkSession.active().sparkContext.broadcast({"source": tokenizer_json(folder)})


def token_counts(text: Column, folder: str | None = None) -> Column:
    """Number of ids per text, END included.  Ids are dropped once counted, and the encoder with its task."""
    held = _shared(folder)

    @arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(held.value["source"])
        for column in columns:
            counts = [np.diff(encode(encoder, column.slice(k, _TEXTS_AT_ONCE))[1]) for k in range(0, len(column), _TEXTS_AT_ONCE)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count(text)


def token_pieces(text: Column, size: int, folder: str | None = None) -> Column:
    """Array per text: its ids in pieces of at most size tokens, each a binary of little-endian 32-bit ids."""
    held = _shared(folder)

    @arrow_udf("array<binary>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A worker keeps its copy of the broadcast for all its tasks, and with it the encoder.
        if "encoder" not in held.value:
            held.value["encoder"] = Encoder(held.value["source"])
        for column in columns:
            ids, begins = encode(held.value["encoder"], column)
            pieces = -(-np.diff(begins) // size)
            until = np.concatenate([[0], np.cumsum(pieces)])
            start = np.repeat(begins[:-1], pieces) + size * (np.arange(until[-1]) - np.repeat(until[:-1], pieces))
            edges = (np.append(start, begins[-1]) * 4).astype(np.int32)
            binary = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
            yield pa.ListArray.from_arrays(pa.array(until, pa.int32()), binary)

    return cut(text)
