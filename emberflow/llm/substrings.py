"""Removing bytes that repeat earlier documents, by suffix order.

A byte goes if a string of ``window`` bytes covers it that also starts in a document with a
smaller doc_id. The corpus is too large for one suffix order, so it is dealt into many
small collections that can be sorted apart: of the ``SAMPLE``-byte strings within a
window, the one with the smallest hash names the collection. Equal windows choose alike,
so they meet, and windows whose sample occurs in one document only are left out. Each
collection gets the pieces of text around its samples, and its suffix order tells which
windows are equal. A sample that stands in more than ``CROWD`` places would make too large a
collection: its windows are dealt one by one, by a hash of all their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from emberflow.llm.exchange import Keys, Shards, ask, combined, converse, mixed, shard, visit
from emberflow.llm.suffixes import SuffixOrder
from emberflow.llm.windows import covered, inside, sliding_least
from emberflow.sources.tables import load

SAMPLES, PIECES = "samples", "pieces"
KINDS = {SAMPLES: np.dtype(np.uint32), PIECES: np.dtype(np.uint8)}
SAMPLE = 20
SAMPLE_BITS = np.uint64(0xFFFFFFFFFF000000)  # samples only sort out candidates, so 40 bits will do
CROWD = 20_000
FEW = 16  # places in one document of a shard that are not worth counting
AT_ONCE = 1 << 18  # bytes hashed in one go, so that the arrays stay in the processor's cache


def sample_hashes(symbols: np.ndarray) -> np.ndarray:
    """A hash of each string of ``SAMPLE`` bytes, from the three 8-byte numbers that cover it."""
    count = len(symbols) - SAMPLE + 1
    number = lambda at: np.ndarray((count,), np.uint64, symbols, at, (1,)).copy()
    return mixed(mixed(number(0), number(8)), number(SAMPLE - 8))


def choose_samples(symbols: np.ndarray, window: int) -> np.ndarray:
    """The smallest sample hash in each window, or all ones where no window fits."""
    chosen = np.full(len(symbols), np.uint64(2 ** 64 - 1))
    for start in range(0, len(symbols) - window + 1, AT_ONCE):
        piece = symbols[start:start + AT_ONCE + window - 1]
        least = sliding_least(sample_hashes(piece), window - SAMPLE + 1)
        chosen[start:start + len(least)] = least
    return chosen


class Texts:
    """The bytes of a shard's documents, and the sample that each window chooses."""

    def __init__(self, docs: pa.Table, window: int, crowd: int = CROWD):
        texts = [t or b"" for t in docs["text"].cast(pa.binary()).to_pylist()]
        self.window, self.crowd = window, crowd
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.data = b"".join(texts)
        self.symbols = np.frombuffer(self.data, np.uint8)
        self.starts = inside(self.lengths, window)
        self.chosen = choose_samples(self.symbols, window)[self.starts]
        self.ids = np.repeat(docs["id"].to_numpy(), np.maximum(self.lengths - window + 1, 0))
        new = np.ones(len(self.starts), bool)
        new[1:] = (self.chosen[1:] != self.chosen[:-1]) | (self.starts[1:] != self.starts[:-1] + 1)
        self.runs = np.nonzero(new)[0]  # windows in a row with the same sample

    def sample_question(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct samples, and in how many places each stands: 1 for a few in one document."""
        ids = self.ids[self.runs]
        self.samples = mixed(self.chosen[self.runs])
        self.keys = Keys(self.samples & SAMPLE_BITS)
        shared = self.keys.combine(ids, np.minimum) < self.keys.combine(ids, np.maximum)
        places = self.keys.combine(np.ones(len(ids), np.uint32), np.add)
        return self.keys.distinct, np.where(shared | (places > FEW), places, np.uint32(1))

    def find_pieces(self, seen: np.ndarray) -> None:
        """Cut out the text under each run whose sample repeats, at most ``window`` starts long,
        or one start where the sample is crowded."""
        self.sample_question()
        seen = self.keys.spread(seen)
        repeat = seen > 1
        crowded = seen[repeat] > self.crowd
        longest = np.where(crowded, 1, self.window)
        lengths = np.diff(np.append(self.runs, len(self.starts)))[repeat]
        parts = -(-lengths // longest)
        longest = np.repeat(longest, parts)
        offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
        self.first = np.repeat(self.runs[repeat], parts) + offset  # the first window of each piece
        self.count = np.minimum(np.repeat(lengths, parts) - offset, longest)
        self.sample = np.repeat(self.samples[repeat], parts)
        begin = self.starts[self.first]
        data, more = self.data, self.window - 1
        dealt = np.repeat(crowded, parts)
        self.sample[dealt] = np.array([xxhash.xxh64_intdigest(data[a:a + self.window]) for a in begin[dealt].tolist()], np.uint64)
        # Of equal pieces one is sent, for the document with the smallest id.
        self.pieces: dict[bytes, int] = {}
        self.number = np.empty(len(begin), np.int64)
        for i, (a, b) in enumerate(zip(begin.tolist(), (begin + self.count + more).tolist())):
            self.number[i] = self.pieces.setdefault(data[a:b], len(self.pieces))
        self.least = np.full(len(self.pieces), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.number, self.ids[self.first])
        self.sample_of = np.zeros(len(self.pieces), np.uint64)
        self.sample_of[self.number] = self.sample
        self.order = np.argsort(self.sample_of, kind="stable")

    def repeated(self, known: dict) -> np.ndarray:
        """Which bytes lie in a window that a document with a smaller id has too."""
        self.find_pieces(known[SAMPLES])
        if not len(self.first):
            return np.zeros(len(self.data), bool)
        sizes = np.array([len(p) for p in self.pieces], np.int64) - self.window + 1
        place = np.empty(len(sizes), np.int64)
        place[self.order] = np.cumsum(sizes[self.order]) - sizes[self.order]
        ahead = np.repeat(place[self.number] - np.cumsum(self.count) + self.count, self.count) + np.arange(self.count.sum())
        windows = np.repeat(self.first - np.cumsum(self.count) + self.count, self.count) + np.arange(self.count.sum())
        earlier = np.repeat(self.ids[self.first] > self.least[self.number], self.count)
        return covered(self.starts[windows[earlier | (known[PIECES][ahead] > 0)]], self.window, len(self.data))


def piece_messages(docs: pa.Table, known: dict, window: int, crowd: int, buckets: int) -> pa.Table:
    """The pieces of a shard by bucket. Keys hold the samples and numbers the ids, lengths and bytes."""
    texts = Texts(docs, window, crowd)
    texts.find_pieces(known[SAMPLES])
    pieces = list(texts.pieces)
    samples = texts.sample_of[texts.order]
    first = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    edges = [0, *np.searchsorted(samples, first).tolist(), len(samples)]
    rows = []
    for bucket, (a, b) in enumerate(zip(edges, edges[1:])):
        if b > a:
            here = texts.order[a:b]
            held = [pieces[i] for i in here.tolist()]
            sizes = np.array([len(p) for p in held], np.int64)
            rows.append((bucket, docs["shard"][0].as_py(), PIECES, samples[a:b].tobytes(),
                         texts.least[here].tobytes() + sizes.tobytes() + b"".join(held)))
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "shard", "round", "keys", "numbers"])


def compare_pieces(window: int):
    """Answers, for each window of each piece, whether a document with a smaller id than the
    piece's own has it as well."""
    def answer(table: pa.Table) -> pa.Table:
        collection: dict[bytes, int] = {}
        numbers, ids, samples = [], [], []
        for keys, data in zip(table["keys"].to_pylist(), table["numbers"].to_pylist()):
            count = len(keys) // 8
            at = 16 * count
            sizes = np.frombuffer(data, np.int64, count, 8 * count)
            ends = at + np.cumsum(sizes)
            numbers.append(np.array([collection.setdefault(data[a:b], len(collection))
                                     for a, b in zip((ends - sizes).tolist(), ends.tolist())], np.int64))
            ids.append(np.frombuffer(data, np.int64, count))
            samples.append(np.frombuffer(keys, np.uint64))
        number = np.concatenate(numbers)
        least = np.full(len(collection), np.iinfo(np.int64).max)
        np.minimum.at(least, number, np.concatenate(ids))
        sample = np.zeros(len(collection), np.uint64)
        sample[number] = np.concatenate(samples)

        # Windows are equal only under the same sample: a piece that is alone there has no equals.
        _, which, many = np.unique(sample, return_inverse=True, return_counts=True)
        texts = list(collection)
        sizes = np.array([len(t) for t in texts], np.int64) - window + 1
        place = np.cumsum(sizes) - sizes
        earliest = np.repeat(least, sizes)
        compared = np.nonzero(many[which] > 1)[0]
        starts, groups = SuffixOrder([texts[i] for i in compared.tolist()]).groups(window)
        if len(starts):
            count = sizes[compared]
            slots = np.repeat(place[compared] - np.cumsum(count) + count, count) + np.arange(count.sum())
            first = np.full(int(groups.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, groups, earliest[slots])
            earliest[slots] = first[groups]

        replies = []
        for here, own in zip(numbers, ids):
            count = sizes[here]
            slots = np.repeat(place[here] - np.cumsum(count) + count, count) + np.arange(count.sum())
            replies.append((earliest[slots] < np.repeat(own, count)).astype(np.uint8).tobytes())
        return pa.table({"shard": table["shard"], "round": table["round"], "bucket": table["bucket"],
                         "numbers": pa.array(replies, pa.binary()),
                         "tally": pa.array([None] * len(replies), pa.list_(pa.int64()))})
    return answer


def compare_texts(docs: DataFrame, window: int, crowd: int) -> Shards:
    """Both rounds: which samples repeat, then which of the windows around them do."""
    if not SAMPLE <= window <= 125:
        raise ValueError(f"the window must have {SAMPLE} to 125 bytes")
    shards = ask(shard(docs), SAMPLES, lambda docs, _: Texts(docs, window).sample_question(),
                 combined(np.add, KINDS[SAMPLES]), {})
    buckets = shards.buckets
    return converse(shards, PIECES, lambda docs, known: piece_messages(docs, known, window, crowd, buckets),
                    compare_pieces(window), {SAMPLES: KINDS[SAMPLES]})


def remove_substrings(docs: DataFrame, window: int = 50, crowd: int = CROWD) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for each row of ``docs`` (doc_id, text).

    ``kept`` are the bytes of the text that are left, and ``n_spans`` counts the runs that
    were cut out. Strings are judged on the texts as given and never cross documents. A
    null text is empty. Rows with the same doc_id don't count as repeats of each other,
    and rows without one come after all others.
    """
    def cut(docs: pa.Table, known: dict) -> pa.Table:
        texts = Texts(docs, window, crowd)
        gone = texts.repeated(known)
        kept, removed, spans = [], [], []
        ends = np.cumsum(texts.lengths)
        for start, end in zip((ends - texts.lengths).tolist(), ends.tolist()):
            here = gone[start:end]
            removed.append(int(here.sum()))
            spans.append(int(here[:1].sum() + (here[1:] & ~here[:-1]).sum()))
            kept.append(texts.symbols[start:end][~here].tobytes() if removed[-1] else texts.data[start:end])
        return pa.table({"doc_id": docs["doc_id"].cast(pa.int64()), "kept": pa.array(kept, pa.binary()),
                         "n_bytes": pa.array(texts.lengths, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(spans, pa.int64())})

    return visit(compare_texts(docs, window, crowd), cut,
                 "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", KINDS)


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document repeat 50 bytes of earlier ones, and a digest of the rest."""
    return remove_substrings(load(spark, base_dir, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
