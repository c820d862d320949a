"""Questions that every part of a corpus asks about the whole.

The documents are stored once in shards, each a part of one input split. In each
round, every shard names its distinct keys with a number for each. A shuffle brings equal
keys together, their numbers are combined, and every shard gets the combined number of
each of its keys back. Texts are never shuffled, and a key that all documents share costs
one entry per shard.

Keys are 64-bit hashes. They and the numbers travel as packed arrays, one row per shard
and bucket. There are as many buckets as shards, so both keep their size as data grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from emberflow.llm.rows import with_identity, written
from emberflow.session import work_path

MESSAGE = "bucket bigint, shard bigint, round string, keys binary, numbers binary"
REPLY = "shard bigint, round string, bucket bigint, numbers binary, tally array<bigint>"
SHARD_BYTES = 8 * 1024 * 1024
MOST_BUCKETS = 100_000  # what Spark allows a stored table


@dataclass
class Shards:
    """``docs`` holds shard, id, doc_id and text; ``replies`` what has been answered so far."""

    docs: DataFrame
    buckets: int
    replies: DataFrame | None = None


def shard(docs: DataFrame) -> Shards:
    """Store ``docs`` (doc_id, text) by shard, so that later rounds read them without a shuffle.

    Splits with more text than ``SHARD_BYTES`` on average are divided by a hash of the id.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    splits = max(1, docs.rdd.getNumPartitions())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // (splits * SHARD_BYTES)) or 1
    number = F.spark_partition_id().cast("long") * parts + F.pmod(F.xxhash64("id", "text_hash"), F.lit(parts))
    rows = with_identity(docs).select(number.alias("shard"), "id", "row.doc_id", "row.text")
    buckets = min(MOST_BUCKETS, splits * parts)
    name = f"shards_{uuid.uuid4().hex[:12]}"
    (rows.write.option("path", work_path(spark, "shards")).option("compression", "zstd")
     .bucketBy(buckets, "shard").saveAsTable(name))
    return Shards(spark.table(name), buckets)


def packed(numbers: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes first: bytes that hardly change then compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def unpacked(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def mixed(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of one or two unsigned numbers, element by element."""
    x = (a ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


class Keys:
    """The distinct values of an array, sorted, with the way back to its elements."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values)
        ordered = values[self.order]
        new = np.ones(len(values), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.starts = np.nonzero(new)[0]
        self.distinct = ordered[self.starts]
        self.number = np.empty(len(values), np.int32)
        self.number[self.order] = np.cumsum(new) - 1

    def combine(self, numbers: np.ndarray, how: np.ufunc) -> np.ndarray:
        """The combined numbers of the elements that share each distinct value."""
        return how.reduceat(numbers[self.order], self.starts, dtype=numbers.dtype) if len(self.starts) else numbers[:0]

    def spread(self, numbers: np.ndarray) -> np.ndarray:
        """The number of each distinct value, for every element."""
        return numbers[self.number]


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted keys begins, and the end."""
    first = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, first), [len(keys)]]).astype(np.int64)


def messages(shard_number: int, name: str, keys: np.ndarray, numbers: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket that has keys. ``keys`` are distinct and sorted."""
    edges = bucket_edges(keys, buckets)
    full = np.nonzero(edges[1:] > edges[:-1])[0]
    parts = [(edges[b], edges[b + 1]) for b in full]
    return pa.table({"bucket": pa.array(full, pa.int64()), "shard": pa.array([shard_number] * len(full), pa.int64()),
                     "round": pa.array([name] * len(full), pa.string()),
                     "keys": pa.array([packed(keys[a:b]) for a, b in parts], pa.binary()),
                     "numbers": pa.array([packed(numbers[a:b]) for a, b in parts], pa.binary())})


def answers(table: pa.Table, kinds: dict[str, np.dtype]) -> dict[str, np.ndarray]:
    """The combined numbers of each round so far, in the order of the shard's sorted keys."""
    found: dict[str, list] = {}
    for row in sorted(table.select(["round", "bucket", "numbers"]).to_pylist(), key=lambda r: (r["round"], r["bucket"])):
        found.setdefault(row["round"], []).append(unpacked(row["numbers"], kinds[row["round"]]))
    return {name: np.concatenate(found[name]) if name in found else np.zeros(0, kind) for name, kind in kinds.items()}


def visit(shards: Shards, work: Callable[[pa.Table, dict], pa.Table], schema: str, kinds: dict[str, np.dtype]) -> DataFrame:
    """``work`` for every shard, given its documents and the answers to its earlier questions."""
    by_shard = shards.docs.groupBy("shard")
    if shards.replies is None:
        return by_shard.applyInArrow(lambda docs: work(docs, {}), schema)
    return by_shard.cogroup(shards.replies.groupBy("shard")).applyInArrow(
        lambda docs, replies: work(docs, answers(replies, kinds)), schema)


def combined(combine: np.ufunc, kind, tally: Callable[[np.ndarray], list[int]] | None = None,
             own: bool = False) -> Callable[[pa.Table], pa.Table]:
    """Combine the numbers of equal keys of one bucket and answer every shard.

    ``tally`` sums up the combined numbers of the bucket's distinct keys; :func:`tallied`
    adds these over all buckets. With ``own``, answers are doubled, and one shard
    that named a key gets one more: it alone speaks for the key in later rounds.
    """
    def answer(table: pa.Table) -> pa.Table:
        keys = [unpacked(k, np.uint64) for k in table["keys"].to_pylist()]
        numbers = np.concatenate([unpacked(n, kind) for n in table["numbers"].to_pylist()])
        together = Keys(np.concatenate(keys))
        total = together.combine(numbers, combine)
        numbers = together.spread(total)
        if own:
            numbers *= 2
            numbers[together.order[together.starts]] += 1
        ends = np.cumsum([len(k) for k in keys])
        parts = [packed(numbers[end - len(k):end]) for k, end in zip(keys, ends)]
        return pa.table({"shard": table["shard"], "round": table["round"], "bucket": table["bucket"],
                         "numbers": pa.array(parts, pa.binary()),
                         "tally": pa.array([tally(total) if tally else None] + [None] * (len(keys) - 1), pa.list_(pa.int64()))})
    return answer


def tallied(shards: Shards, name: str) -> list[int]:
    """The sums of a round's tallies, position by position."""
    rows = (shards.replies.where(F.col("round") == name).select(F.posexplode("tally"))
            .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    return [row["total"] for row in rows]


def converse(shards: Shards, name: str, speak: Callable[[pa.Table, dict], pa.Table],
             answer: Callable[[pa.Table], pa.Table], kinds: dict[str, np.dtype]) -> Shards:
    """A step in which shards write their own messages, of one round or more."""
    replies = written(visit(shards, speak, MESSAGE, kinds).groupBy("round", "bucket").applyInArrow(answer, REPLY), name)
    return Shards(shards.docs, shards.buckets, replies if shards.replies is None else shards.replies.union(replies))


def ask(shards: Shards, name: str, question: Callable[[pa.Table, dict], tuple[np.ndarray, np.ndarray]],
        answer: Callable[[pa.Table], pa.Table], kinds: dict[str, np.dtype]) -> Shards:
    """One round: ``question`` gives a shard's distinct sorted keys and their numbers, and
    ``answer`` handles a bucket. ``kinds`` has the number type of every earlier round."""
    buckets = shards.buckets
    return converse(shards, name, lambda docs, known: messages(docs["shard"][0].as_py(), name, *question(docs, known), buckets),
                    answer, kinds)
