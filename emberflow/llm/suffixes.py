"""The common substrings of many short texts, from a suffix order built column by column.

Each round adds one more symbol to the front of every text's suffix. Its place follows
from the Burrows-Wheeler transform so far: sorting the suffixes by the symbol before them,
and keeping their order otherwise, gives the order of the suffixes that are one longer.
The common prefixes of neighbours are kept up to date on the way.
"""

from __future__ import annotations

import numpy as np

FRONT = 255  # stands before the first symbol of a text; no UTF-8 text has this byte


class SuffixOrder:
    """Transform and common prefixes of ``texts``, which are at most 250 bytes long."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.symbols = np.frombuffer(b"".join(texts), np.uint8)
        count = len(texts)
        # Round 0: the empty suffixes, each with the last symbol of its text before it.
        self.before = self._symbol(np.arange(count), 0)
        self.common = np.zeros(count, np.uint8)
        text, row = np.arange(count), np.arange(count)
        for length in range(1, int(self.lengths.max(initial=0)) + 1):
            longer = self.lengths[text] >= length
            text, row = self._insert(text[longer], row[longer], length, count)

    def _symbol(self, text: np.ndarray, length: int) -> np.ndarray:
        """The symbol before the suffix of this length."""
        at = self.ends[text] - length - 1
        inside = self.lengths[text] > length
        return np.where(inside, self.symbols[np.where(inside, at, 0)] if len(self.symbols) else FRONT, FRONT).astype(np.uint8)

    def _insert(self, text: np.ndarray, row: np.ndarray, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the suffixes of this length. ``row`` has the ascending places of those one shorter."""
        size = len(self.before)
        by_symbol = np.argsort(self.before, kind="stable")
        new = np.zeros(size, bool)
        new[row] = True
        place = np.nonzero(new[by_symbol])[0]  # among all suffixes but the empty ones
        shorter = by_symbol[place]
        text = text[np.searchsorted(row, shorter)]

        # Two neighbours share their first symbol and what the suffixes after it share.
        symbol = self.before[shorter]
        previous = by_symbol[np.maximum(place - 1, 0)]
        alike = (place > 0) & (self.before[previous] == symbol)
        with_previous = np.where(alike, 1 + self._least(previous, shorter), 0)
        following = by_symbol[np.minimum(place + 1, size - 1)]
        follows = (place + 1 < size) & (self.before[following] == symbol)
        with_next = 1 + self._least(shorter[follows], following[follows])

        row = place + count
        grown = np.ones(size + len(row), bool)
        grown[row] = False
        before, common = np.empty(len(grown), np.uint8), np.empty(len(grown), np.uint8)
        before[grown], common[grown] = self.before, self.common
        before[row], common[row] = self._symbol(text, length), with_previous
        common[row[follows] + 1] = with_next
        self.before, self.common = before, common
        return text, row

    def _least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least common prefix over rows low + 1 to high, for each pair."""
        if not len(low):
            return np.zeros(0, np.uint8)
        ends = np.stack([low + 1, high + 1], axis=1).reshape(-1)
        return np.minimum.reduceat(np.append(self.common, np.uint8(255)), ends)[::2]

    def groups(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A group number for each start at which a text has ``length`` more bytes; equal
        substrings share it. Returns the starts, in the texts laid end to end, and the groups."""
        group = np.cumsum(self.common < length)
        by_symbol = np.argsort(self.before, kind="stable")
        place = np.empty(len(by_symbol), np.int64)
        place[by_symbol] = np.arange(len(by_symbol)) + len(self.lengths)
        text, row = np.arange(len(self.lengths)), np.arange(len(self.lengths))
        starts, groups = [], []
        for size in range(1, int(self.lengths.max(initial=0)) + 1):
            longer = self.lengths[text] >= size
            text, row = text[longer], place[row[longer]]
            if size >= length:
                starts.append(self.ends[text] - size)
                groups.append(group[row])
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts, groups = np.concatenate(starts), np.concatenate(groups)
        order = np.argsort(starts, kind="stable")
        return starts[order], groups[order]
