"""Removing benchmark passages from training text.

Documents are read in shards of a few megabytes, each with its own full-text index of words. All phrases of
the benchmark are searched in it backwards, and the occurrences give the spans to remove.
A phrase is a run of ``WINDOW`` words of an item, or the whole of a shorter item. Words
are compared in lower case (A-Z only) and without punctuation.

A phrase can only occur where all words are words of the benchmark. The index therefore
leaves out runs of such words that are shorter than the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType

from emberflow.llm.fm_index import SEPARATOR, FMIndex
from emberflow.llm.rows import limit_batches, with_text
from emberflow.sources.tables import load

WINDOW = 10
#: Benchmarks are searched in blocks of about so many bytes of text, one broadcast each.
BLOCK_BYTES = 16 * 1024 * 1024
#: Texts are indexed together up to about so many bytes.
SHARD_BYTES = 4 * 1024 * 1024

# Digits, letters and all bytes of non-ASCII characters belong to words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))


class Phrases:
    """The distinct phrases of a block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str | None]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(FOLDED).split()]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                self.items.setdefault(tuple(words[start:start + window]), set()).add(item_id)
        self.lengths = np.array([len(p) for p in self.items], np.int64)
        self.symbols = np.zeros((len(self.items), window), np.int64)
        for row, phrase in enumerate(self.items):
            self.symbols[row, window - len(phrase):] = phrase
        self.items_of = [sorted(found, key=lambda item: (item is None, item or "")) for found in self.items.values()]


def phrase_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Phrases]:
    """The items (item_id, text) of the benchmark in blocks of bounded size. An item is never
    split; items without words have no phrases, and those without an item_id stay nameless."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where(
            "text is not null").toLocalIterator():
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= block_bytes:
            yield Phrases(block, window)
            block, size = [], 0
    if block:
        yield Phrases(block, window)


def indexable(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of words in runs of at least ``shortest`` benchmark words, and of one
    separator after each run."""
    known = np.concatenate([[False], symbols != SEPARATOR, [False]])
    edges = np.nonzero(known[1:] != known[:-1])[0].reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= shortest]
    lengths = edges[:, 1] - edges[:, 0] + 1
    ends = np.cumsum(lengths)
    return np.repeat(edges[:, 0] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def search_shard(texts: list[bytes | None], phrases: Phrases) -> tuple[list[int], list[list[tuple[int, int, str | None]]]]:
    """The number of words of each text, and its occurrences as (first word, end word, item)."""
    counts, parts = [], []
    for text in texts:
        words = text.translate(FOLDED).split() if text else []
        counts.append(len(words))
        parts.append(np.fromiter((phrases.numbers.get(w, SEPARATOR) for w in words), np.int64, len(words)))
        parts.append(np.zeros(1, np.int64))  # no phrase runs from one text into the next
    found: list[list[tuple[int, int, str | None]]] = [[] for _ in texts]
    symbols = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    kept = indexable(symbols, int(phrases.lengths.min())) if len(phrases.lengths) else []
    if len(kept):
        phrase, at = FMIndex(symbols[kept], len(phrases.numbers)).search(phrases.symbols, phrases.lengths)
        starts = np.concatenate([[0], np.cumsum(np.array(counts) + 1)])
        at = kept[at]
        text_number = np.searchsorted(starts, at, side="right") - 1
        for number, start, which in zip(text_number.tolist(), (at - starts[text_number]).tolist(), phrase.tolist()):
            for item in phrases.items_of[which]:
                found[number].append((start, start + int(phrases.lengths[which]), item))
    return counts, found


def shards(texts: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    """The texts in order, in lists of about ``SHARD_BYTES``. A text is never split."""
    shard, size = [], 0
    for text in texts:
        shard.append(text)
        size += len(text or b"")
        if size >= SHARD_BYTES:
            yield shard
            shard, size = [], 0
    yield shard


def find_phrases(spark: SparkSession, text, benchmark: DataFrame, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES):
    """A column of (words, found) for the text column ``text``: its number of words and an
    array of the occurrences (first, end, item) in words. Null texts have no words."""
    limit_batches(spark)
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("item", pa.string())]))

    def searched(shared):
        @F.arrow_udf("struct<words:bigint,found:array<struct<first:bigint,end:bigint,item:string>>>")
        def search(texts: pa.Array) -> pa.Array:
            counts, rows = [], []
            for shard in shards(text.as_py() for text in texts.cast(pa.binary())):
                words, found = search_shard(shard, shared.value)
                counts += words
                rows += [[{"first": a, "end": b, "item": c} for a, b, c in spans] for spans in found]
            return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(rows, kind)], names=["words", "found"])
        return search(text)

    blocks = [searched(spark.sparkContext.broadcast(block)) for block in phrase_blocks(benchmark, window, block_bytes)]
    blocks = blocks or [searched(spark.sparkContext.broadcast(Phrases([], window)))]
    return F.struct(blocks[0]["words"].alias("words"), F.concat(*[b["found"] for b in blocks]).alias("found"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


@F.arrow_udf(LongType())
def covered_words(found: pa.Array) -> pa.Array:
    """The number of words that lie in any of the occurrences."""
    return pa.array([sum(b - a for a, b in merged([(x["first"], x["end"]) for x in spans or []]))
                     for spans in found.to_pylist()], pa.int64())


@F.arrow_udf(StringType())
def without_words(texts: pa.Array, found: pa.Array) -> pa.Array:
    """The texts without the words of the occurrences and what stands between them."""
    cleaned = []
    for text, spans in zip(texts.cast(pa.binary()).to_pylist(), found.to_pylist()):
        if text and spans:
            inside = np.frombuffer(b" " + text.translate(FOLDED) + b" ", np.uint8) != 32
            edges = np.nonzero(inside[1:] != inside[:-1])[0].reshape(-1, 2)  # byte spans of the words
            kept, at = [], 0
            for first, end in merged([(x["first"], x["end"]) for x in spans]):
                kept.append(text[at:edges[first, 0]])
                at = edges[end - 1, 1]
            text = b"".join([*kept, text[at:]])
        cleaned.append(text)
    return pa.array(cleaned, pa.binary()).cast(pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text.

    Documents without any hit stay as they are; one that holds nothing but benchmark
    words goes. What to cut is judged on the text as given.
    """
    packed = docs.select(F.struct("*").alias("row"))
    searched = packed.withColumn("hits", find_phrases(docs.sparkSession, F.col("row.text"), benchmark, window))
    covered = F.when(F.size("hits.found") > 0, covered_words("hits.found")).otherwise(F.lit(0))
    left = searched.where((covered == 0) | (covered < F.col("hits.words")))
    cleaned = left.select("row", F.when(F.size("hits.found") > 0, without_words("row.text", "hits.found"))
                          .otherwise(F.col("row.text")).alias("cleaned"))
    return with_text(cleaned.select("row.*", F.col("cleaned").alias("__cleaned")), F.col("__cleaned")).drop("__cleaned")


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 and contaminated. Items without an
    item_id count for n_hit and contaminated only.
    """
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    hits = docs.select("doc_id", find_phrases(spark, F.col("text"), load(spark, base_dir, "benchmark")).alias("hits"))
    items = F.array_sort(F.array_distinct(F.array_compact("hits.found.item")))
    return (hits.select("doc_id", F.col("hits.words").alias("n_words"), covered_words("hits.found").alias("n_hit"),
                        items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
