"""Full-text index over a sequence of whole numbers: suffix ranks, wavelet matrix and sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    0 ends a stretch; each 0 is smaller than any other symbol and than every later 0, so
    no comparison runs past a stretch's end.
    """
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends), text + ends.sum()).astype(np.int64)
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = rank[width:]
        following[ends] = 0
        key = rank * (max(n, int(rank.max())) + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] += np.cumsum(key[order][1:] != key[order][:-1])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n or width >= n:
            return order
        width *= 2


class FMIndex:
    """Finds where sequences of symbols (1 and up) occur in a text whose stretches each end with a 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        before[order == 0] = 0
        self.size = len(text)
        self.levels = max(1, int(text.max()).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.levels))])
        self.ones, self.zeros = [], []
        row = before
        for level in reversed(range(self.levels)):
            bit = (row >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(row) - int(bit.sum()))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        # A walk back must stop at its stretch's first symbol, so that position is always kept.
        sampled = (order % SAMPLE_STEP == 0) | (before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)]).astype(np.int32)
        self.positions = order[sampled]

    def _down(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Place of a prefix's end in the last level's order, followed by the symbol's bits."""
        for k, level in enumerate(reversed(range(self.levels))):
            ones = self.ones[k][row]
            row = np.where((symbol >> level) & 1, self.zeros[k] + ones, row - ones)
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often the symbol precedes one of the first row suffixes."""
        return self._down(symbol, row) - self._down(symbol, np.zeros_like(row))

    def holds(self, symbols: np.ndarray) -> np.ndarray:
        """Which of the symbols stand in the text; they may be larger than any of its own."""
        inside = symbols < len(self.first) - 1
        at = np.where(inside, symbols, 0)
        return inside & (self.first[at] < self.first[at + 1])

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that occur (row numbers of a table of equally long phrases) with their range of suffixes."""
        which = np.flatnonzero(self.holds(phrases).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low = self.first[symbol] + self.rank(symbol, low)
            high = self.first[symbol] + self.rank(symbol, high)
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to a sampled one and count the steps."""
        out = np.empty(len(rows), np.int64)
        left = np.arange(len(rows))
        steps = 0
        while len(left):
            found = self.sampled[rows + 1] > self.sampled[rows]
            out[left[found]] = self.positions[self.sampled[rows[found]]] + steps
            left, rows = left[~found], rows[~found]
            symbol, row = np.zeros(len(rows), np.int64), rows
            for k in range(self.levels):
                ones = self.ones[k][row]
                bit = self.ones[k][row + 1] - ones
                symbol = symbol * 2 + bit
                row = np.where(bit == 1, self.zeros[k] + ones, row - ones)
            rows = self.first[symbol] + row - self._down(symbol, np.zeros_like(row))
            steps += 1
        return out
