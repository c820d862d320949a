"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words that equals itself moved by its period. It holds at least
``TIMES`` periods and ``SHORTEST`` words, and no neighbouring word continues it.

Runs are found by pattern matching inside the text. For blocks of 2, 4, 8 and so on words, a
wavelet tree over the suffix array gives the places where each block occurs again soon after.
Where these follow each other closely they form a progression, as the block itself is periodic,
and only its ends matter. The distances between a block and these places are the candidate
periods, and the words on both sides are compared to see how far each one holds.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from emberflow.llm.fm_index import WaveletMatrix
from emberflow.llm.rows import limit_batches
from emberflow.llm.windows import widened

SHORTEST, TIMES = 6, 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def reach(block: int) -> int:
    """How far from a block its next occurrence may be. Blocks of this size stand for periods
    from two to four thirds of it. A run of four such periods holds a whole aligned block, and a
    period more."""
    return (4 * block - 1) // 3


class RangeSuccessor(WaveletMatrix):
    """The least value from a given one on, within ranges of an array."""

    def after(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The answer for each range, -1 if there is none."""
        smaller = self._descend(low, high, lambda shift, zeros, _: (least >> shift) & 1 == 1)[1]
        found = self._descend(low, high, lambda shift, zeros, passed: smaller - passed >= zeros)[0]
        return np.where(smaller < high - low, found, -1)

    def _descend(self, low: np.ndarray, high: np.ndarray, to_ones) -> tuple[np.ndarray, np.ndarray]:
        """Follow one branch per range from the top. Returns the value it leads to, and how many
        values of the range are smaller than that."""
        value = np.zeros(len(low), np.int64)
        passed = np.zeros(len(low), np.int64)
        for shift, zeros in zip(self.shifts, self.zeros_before):
            low_zeros, high_zeros = zeros[low], zeros[high]
            ones = to_ones(shift, high_zeros - low_zeros, passed)
            passed += np.where(ones, high_zeros - low_zeros, 0)
            value |= ones.astype(np.int64) << shift
            low = np.where(ones, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(ones, zeros[-1] + high - high_zeros, high_zeros)
        return value, passed


class Repetitions:
    """Texts of similar length, as whole numbers laid end to end. After each text comes a number
    that occurs nowhere else."""

    def __init__(self, words: np.ndarray, longest: int):
        # ranks[k] orders the stretches of 2^k words from each place on; equal ones share a rank.
        rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
        self.ranks = [rank]
        while 2 << len(self.ranks) - 1 <= longest:
            step = 1 << len(self.ranks) - 1
            after = np.zeros(len(words), np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1]
            self.ranks.append(rank)
        self.order = np.argsort(rank, kind="stable")  # the suffix array, as far as blocks go
        self.places = RangeSuccessor(self.order, len(words))

    def common(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words are equal before, and from, two places on."""
        left, right = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank, step = self.ranks[k], 1 << k
            right += np.where(rank[a + right] == rank[b + right], step, 0)
            i, j = a - left - step, b - left - step
            left += np.where((np.minimum(i, j) >= 0) & (rank[i] == rank[j]), step, 0)
        return left, right

    def candidates(self, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(place, period) to be tried for blocks of 2^``size`` words."""
        length = 1 << size
        in_order = self.ranks[size][self.order]
        low, high = (np.searchsorted(in_order, self.ranks[size][blocks], side) for side in ("left", "right"))
        again = high - low > 1
        blocks, low, high = blocks[again], low[again], high[again]
        found = []
        at = self.places.after(low, high, blocks + 1)
        while True:
            near = (at >= 0) & (at - blocks <= reach(length))
            blocks, low, high, at = blocks[near], low[near], high[near], at[near]
            if not len(blocks):
                break
            found.append((blocks, at - blocks))
            following = self.places.after(low, high, at + 1)
            close = (following >= 0) & (following - at <= length // 2)
            block, first = blocks[close], at[close]
            period = following[close] - first
            left, right = self.common(block, block + period)
            far_left, far_right = self.common(first, first + period)
            found += [(block, first - far_left - block + left), (block, first + far_right - block - right)]
            following[close] = self.places.after(low[close], high[close], first + period + far_right - length + 1)
            at = following
        place, period = (np.concatenate([pair[i] for pair in found] or [blocks]) for i in range(2))
        inside = (period > 0) & (place + period < len(self.order))
        return place[inside], period[inside]

    def runs(self, blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, period) of all runs, by start. ``blocks`` has the places of blocks of
        2, 4, 8 and so on words."""
        found = [self.candidates(places, size) for size, places in enumerate(blocks, 1)]
        place, period = (np.concatenate([pair[i] for pair in found]) for i in range(2))
        left, right = self.common(place, place + period)
        start, length = place - left, left + period + right
        long = length >= np.maximum(SHORTEST, TIMES * period)
        order = np.lexsort((period[long], length[long], start[long]))
        start, length, period = start[long][order], length[long][order], period[long][order]
        # A stretch also has the multiples of its period. The smallest comes first.
        first = np.ones(len(start), bool)
        first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        return start[first], length[first], period[first]


def may_repeat(texts: list[list[bytes]]) -> np.ndarray:
    """Which texts have a place whose next few words occur twice more, as soon as in a run. Few
    others do, and only these texts are searched."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    marked = np.zeros(len(texts), bool)

    def mark(place: np.ndarray, last: np.ndarray) -> None:
        text = np.searchsorted(ends, place, side="right")
        marked[text[(last < ends[text]) & ((last - place) * TIMES <= lengths[text] * 2)]] = True

    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64, int(lengths.sum()))
    for words, periods in ((2, (1, 2)), (4, (3, 4, 5))):
        hashes = widened(hashes, words // 2, words)
        for period in periods:
            again = hashes[period:] == hashes[:-period]
            place = np.nonzero(again[period:] & again[:-period])[0]
            mark(place, place + 2 * period)
    hashes = widened(hashes, 4, 8)
    order = np.argsort(hashes, kind="stable")
    again = np.nonzero(hashes[order[2:]] == hashes[order[:-2]])[0]
    mark(order[again], order[again + 2])
    return marked


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs in each text, a list of words, by start and period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    classes: dict[int, list[int]] = {}
    for number in np.nonzero(may_repeat(texts))[0].tolist():
        if len(texts[number]) >= SHORTEST:
            classes.setdefault(len(texts[number]).bit_length(), []).append(number)
    for numbers in classes.values():
        known: dict[bytes, int] = {}
        lengths = np.array([len(texts[n]) for n in numbers])
        starts = np.cumsum(lengths + 1) - lengths - 1
        words = [[*(known.setdefault(w, len(known)) for w in texts[n]), -1 - i] for i, n in enumerate(numbers)]
        longest = int(lengths.max())
        blocks = []
        while 2 << len(blocks) <= longest // 2:
            size = 2 << len(blocks)
            blocks.append(np.concatenate([np.arange(s, s + n - size + 1, size) for s, n in zip(starts.tolist(), lengths.tolist())]))
        start, length, period = Repetitions(np.fromiter(chain.from_iterable(words), np.int64), longest).runs(blocks)
        text = np.searchsorted(starts, start, side="right") - 1
        for i, *run in zip(text.tolist(), (start - starts[text]).tolist(), length.tolist(), period.tolist()):
            found[numbers[i]].append(tuple(run))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by blanks, with only the first period of each run."""
    gone = bytearray(len(words))
    for start, length, period in runs:
        gone[start + period:start + length] = b"\1" * (length - period)
    return b" ".join([w for w, out in zip(words, gone) if not out] if runs else words)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(row, runs, collapsed) for each row of ``docs`` (text), packed in ``row``.

    Words are separated by blanks, and counted from 0. ``runs`` are in order of start and
    period. ``collapsed`` is the text's words joined by single blanks, with each run cut to its
    first period. A null text has no words. Every text is judged by itself.
    """
    limit_batches(docs.sparkSession)
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        words = [text.split() if text else [] for text in texts.cast(pa.binary()).to_pylist()]
        runs = find_runs(words)
        left = pa.array(map(collapsed, words, runs), pa.binary()).cast(pa.string())
        listed = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        return pa.StructArray.from_arrays([pa.array(listed, kind), left], names=["runs", "collapsed"])

    return docs.select(F.struct("*").alias("row"), search("text").alias("found")).select("row", "found.*")


def describe_runs(docs: DataFrame) -> DataFrame:
    """The runs of each row of ``docs`` (doc_id, text) in figures.

    Returns doc_id, n_runs; start, length, period and exponent_milli (its length in
    thousandths of a period) of the longest run, the first of equals, or nulls; and digests
    of all runs and of the collapsed text.
    """
    found = repeated_stretches(docs.select("doc_id", "text"))
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.select("row.doc_id", "runs", "collapsed", longest.alias("longest"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shorter")).alias("length"), "longest.period",
                    F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
