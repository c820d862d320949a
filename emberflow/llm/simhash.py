"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits have a common neighbour within r bits of
both. So every distinct fingerprint emits all its variants within r bits, and rows with
the same variant meet in a shuffle. All fingerprints that meet there are within 2r bits
of each other, so linking each to the smallest of them loses no connection, and their
number is bounded by the size of the ball.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emberflow.llm.components import connected_components
from emberflow.llm.rows import limit_batches, with_identity, written
from emberflow.sources.tables import load

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 of all shingles, as a signed number. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint zero."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:count].tolist(), ends[-count:].tolist())), np.uint64, count)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def simhash(text, shingle_words: int):
    """The fingerprint of a text column. Words are split at blanks and A-Z is lower-cased."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())
    return fingerprints(text)


def ball(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the 64 bits, as signed numbers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values differing in at most
    ``max_bits`` bits, which must be an even number."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of the ball")
    flips = F.array(*[F.lit(mask) for mask in ball(max_bits // 2)])
    variants = (fingerprints.select("fingerprint", F.explode(flips).alias("flip"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")))
    return (variants.withColumn("least", F.min("fingerprint").over(Window.partitionBy("variant")))
            .where("fingerprint > least").select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, text_hash, doc_id, fingerprint, root, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of at most ``max_bits`` differing
    bits reach. Null, empty and blank texts have fingerprint zero and are linked like any
    other. ``root`` is a fingerprint that names the group, also where rows share a doc_id or
    lack one; a group whose rows all lack one has a null component. The first two
    columns name the row as :func:`emberflow.llm.rows.with_identity` does.
    """
    limit_batches(docs.sparkSession)
    marked = written(with_identity(docs.select("doc_id", "text")).select(
        "id", "text_hash", "row.doc_id", simhash(F.col("row.text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("member"), "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = rooted.join(smallest, "root").select("member", "root", "component_id")
    return marked.join(groups, F.col("fingerprint") == F.col("member")).drop("member")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest doc_id,
    and of repeated rows the first."""
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("first")).select("first.*")
    once = Window.partitionBy("id", "text_hash").orderBy("id", "text_hash")
    return (with_identity(docs).join(kept, ["id", "text_hash"])
            .withColumn("repeat", F.row_number().over(once)).where("repeat = 1").select("row.*"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
