"""Removing long repeated passages, found by doubling the length of repeated windows.

A passage is removed where a window of ``window`` words also begins in a document with a
smaller doc_id. Windows of half that length are compared first, and only where they
repeat are they extended to twice the length. Of the half-length windows inside a full
one, only the one with the smallest hash is compared: equal passages choose the same one,
so no repeat is missed, and one in thirteen is left to compare.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from emberflow.llm.exchange import Keys, Shards, ask, combined, mixed, shard, visit
from emberflow.llm.windows import covered, inside, sliding_least, widened
from emberflow.sources.tables import load

SHORT, FULL = "short", "full"
KINDS = {SHORT: np.dtype(np.uint32), FULL: np.dtype(np.int64)}


class Passages:
    """The words of a shard's documents and the windows over them."""

    def __init__(self, docs: pa.Table, window: int):
        self.words = [text.split() if text else [] for text in docs["text"].cast(pa.binary()).to_pylist()]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(w) for words in self.words for w in words), np.uint64, int(self.lengths.sum()))
        half = -(-window // 2)
        shorter = widened(hashes, 1, half)
        self.starts = inside(self.lengths, window)
        self.chosen = mixed(sliding_least(shorter, window - half + 1)[self.starts])
        self.full = widened(shorter, half, window)[self.starts]
        self.ids = np.repeat(docs["id"].to_numpy(), np.maximum(self.lengths - window + 1, 0))

    def short_question(self) -> tuple[np.ndarray, np.ndarray]:
        """The chosen half-length windows; 2 for one that several documents here share, else 1."""
        self.short_keys = Keys(self.chosen)
        shared = self.short_keys.combine(self.ids, np.minimum) < self.short_keys.combine(self.ids, np.maximum)
        return self.short_keys.distinct, 1 + shared.astype(np.uint32)

    def full_question(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The full windows around repeated short ones, with the smallest id that has them here."""
        self.short_question()
        self.candidates = np.nonzero(self.short_keys.spread(seen) > 1)[0]
        self.full_keys = Keys(self.full[self.candidates])
        return self.full_keys.distinct, self.full_keys.combine(self.ids[self.candidates], np.minimum)

    def repeated(self, seen: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
        """Which words lie in a window that a document with a smaller id has too."""
        self.full_question(seen)
        later = self.full_keys.spread(first) < self.ids[self.candidates]
        return covered(self.starts[self.candidates[later]], window, int(self.lengths.sum()))


def compare_passages(docs: DataFrame, window: int) -> Shards:
    """Both rounds of questions: which short windows repeat, then where full ones began."""
    shards = ask(shard(docs), SHORT, lambda docs, _: Passages(docs, window).short_question(),
                 combined(np.add, KINDS[SHORT]), {})
    return ask(shards, FULL, lambda docs, known: Passages(docs, window).full_question(known[SHORT]),
               combined(np.minimum, KINDS[FULL]), {SHORT: KINDS[SHORT]})


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for each row of ``docs`` (doc_id, text): its words
    without repeated passages, joined by single blanks.

    Words are separated by blanks. Windows are judged on the texts as given, and never
    cross documents. Null texts have no words. Rows with the same doc_id don't count as
    repeats of each other, and rows without one come after all others.
    """
    def cut(docs: pa.Table, known: dict) -> pa.Table:
        passages = Passages(docs, window)
        gone = passages.repeated(known[SHORT], known[FULL], window)
        ends = np.cumsum(passages.lengths)
        kept, removed = [], []
        for words, length, end in zip(passages.words, passages.lengths.tolist(), ends.tolist()):
            here = gone[end - length:end]
            removed.append(int(here.sum()))
            kept.append(b" ".join([w for w, out in zip(words, here.tolist()) if not out] if removed[-1] else words))
        return pa.table({"doc_id": docs["doc_id"].cast(pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(passages.lengths, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return visit(compare_passages(docs, window), cut, "doc_id bigint, kept string, n_words bigint, n_removed bigint", KINDS)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat passages of 50 words of earlier ones, and a
    digest of the rest."""
    return remove_repeats(load(spark, base_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256")
