"""Hashes of all windows of a sequence, and the samples that stand for them."""

from __future__ import annotations

import numpy as np

from emberflow.llm.exchange import mixed


def widened(hashes: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Hashes of windows of ``wanted`` items from those of windows of ``length`` items, by
    doubling: two windows side by side, or overlapping in the last step, make a longer one."""
    while length < wanted:
        step = min(length, wanted - length)
        hashes = mixed(hashes[:len(hashes) - step], hashes[step:]) if len(hashes) > step else hashes[:0]
        length += step
    return hashes


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:len(values) - step], values[step:]) if len(values) > step else values[:0]
        length += step
    return values


def inside(lengths: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that lie within one of several sequences laid end to end."""
    count = np.maximum(lengths - window + 1, 0)
    starts = np.cumsum(lengths) - lengths
    return np.repeat(starts - np.cumsum(count) + count, count) + np.arange(count.sum())


def covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window that begins at one of ``starts``."""
    begin = np.bincount(starts, minlength=size)
    open_windows = np.cumsum(begin)
    open_windows[window:] -= open_windows[:-window].copy()
    return open_windows > 0
