"""A full-text index over a sequence of symbols: backward search and positions in numpy.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix, one bit
vector per bit of the symbols. Searches run for all phrases at once.
"""

from __future__ import annotations

import numpy as np

#: Every so many text positions are stored; the others are found by walking back to one.
SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.full(len(text), -1, np.int64)
        after[:-step] = rank[step:]
        pair = rank * (len(text) + 1) + after + 1
        order = np.argsort(pair, kind="stable")
        larger = np.append(False, np.diff(pair[order]) > 0)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(larger)
        if rank[order[-1]] == len(text) - 1 or step >= len(text):
            return order
        step *= 2


class FMIndex:
    """Index of ``text``, whose symbols are 1 and up; 0 is reserved for its end."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.size = len(text)
        last = text[order - 1]
        self.smaller = np.append(0, np.cumsum(np.bincount(text, minlength=symbols + 1)))
        self.ones, self.zeros = [], []
        self.shifts = range(max(1, int(symbols).bit_length()) - 1, -1, -1)
        for shift in self.shifts:
            bit = (last >> shift) & 1
            self.ones.append(np.append(0, np.cumsum(bit)).astype(np.int32))
            self.zeros.append(len(last) - int(bit.sum()))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = np.append(0, np.cumsum(sampled))
        self.positions = order[sampled]

    def _occurrences(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its row of the transform."""
        base = np.zeros_like(row)
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            high = (symbol >> shift) & 1 == 1
            row = np.where(high, zeros + ones[row], row - ones[row])
            base = np.where(high, zeros + ones[base], base - ones[base])
        return row - base

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            high = ones[row + 1] > ones[row]
            symbol = symbol * 2 + high
            row = np.where(high, zeros + ones[row], row - ones[row])
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each phrase; phrases are aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            alive = alive[(lengths[alive] >= back) & (high[alive] > low[alive])]
            symbol = phrases[alive, -back]
            low[alive] = self.smaller[symbol] + self._occurrences(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self._occurrences(symbol, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix."""
        found, steps = np.full(len(rows), -1, np.int64), 0
        left, rows = np.arange(len(rows)), rows.astype(np.int64)
        while len(left):
            known = self.sampled[rows + 1] > self.sampled[rows]
            found[left[known]] = self.positions[self.sampled[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            symbol = self._symbol(rows)
            rows = self.smaller[symbol] + self._occurrences(symbol, rows)
            steps += 1
        return found
