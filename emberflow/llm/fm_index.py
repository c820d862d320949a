"""A full-text index over a sequence of words, searched backwards for many phrases at once."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by the text that follows them, by doubling the compared length.

    Each separator differs from all others, so no comparison runs past one.
    """
    n = len(symbols)
    cuts = symbols == SEPARATOR
    rank = symbols.astype(np.int64) + int(cuts.sum())
    rank[cuts] = np.arange(cuts.sum())
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = fresh
        length *= 2
        if fresh[-1] == n - 1 or length >= n:
            return order


class WaveletMatrix:
    """Counts of a symbol before a position, by one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.shifts = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.zeros_before = []
        for shift in self.shifts:
            bits = (symbols >> shift) & 1
            self.zeros_before.append(np.concatenate([[0], np.cumsum(bits == 0)]).astype(np.int32))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, zeros in zip(self.shifts, self.zeros_before):
            at = np.where((symbol >> shift) & 1, zeros[-1] + at - zeros[at], zeros[at])
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbol, at) - self._follow(symbol, np.zeros_like(at))


class FMIndex:
    """Index of ``symbols`` (positive word numbers, with separators between texts)."""

    def __init__(self, symbols: np.ndarray, largest: int):
        symbols = np.concatenate([symbols, [SEPARATOR]]).astype(np.int64)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the Burrows-Wheeler transform
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.ranks = WaveletMatrix(self.last, largest)
        # Positions are kept for every eighth word and wherever a text begins.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == SEPARATOR)
        self.sample_number = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence. ``phrases`` holds a phrase per row,
        aligned to the right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        width = phrases.shape[1]
        for step in range(1, width + 1):
            live = np.nonzero((lengths >= step) & (low < high))[0]
            symbol = phrases[live, width - step]
            low[live] = self.first[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.ranks.rank(symbol, high[live])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Walk back from each row to a sampled one and add the steps taken."""
        steps = np.zeros(len(row), np.int64)
        walking = np.nonzero(~self.sampled[row])[0]
        while len(walking):
            at = row[walking]
            symbol = self.last[at]
            row[walking] = self.first[symbol] + self.ranks.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return self.samples[self.sample_number[row]] + steps
