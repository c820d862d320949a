"""Exact top-k search over a vector-approximation file.

The file is stored once, in segments of a few thousand vectors. Next to the exact vectors
it has a byte per component: the number of the cell that the component falls into. A scan
of the cells bounds the score of every vector for a query. Then exact vectors are read,
best bound first, until no unread vector of the segment can reach its k-th best score.

Queries are stored in blocks, and every task searches one segment for one block. So
neither the vectors nor the queries pass through Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emberflow.llm.rows import written
from emberflow.sources.tables import load

CELLS = 256
SEGMENT_ROWS = 4096
QUERY_ROWS = 8192
#: Exact vectors are read so many at first, then twice as many each time.
FIRST_READ = 32
SEGMENT = "part bigint, length int, ids binary, vectors binary, small boolean, cells binary, low binary, width binary, error binary"
FOUND = "query_id bigint, vec_id bigint, score bigint"


def by_length(ids: list, vectors: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-numbered vectors, stacked by length. Vectors that are empty or hold null
    or non-finite components are left out."""
    groups: dict[int, tuple[list, list]] = {}
    for vec_id, vector in zip(ids, vectors):
        if vector and None not in vector:
            found = groups.setdefault(len(vector), ([], []))
            found[0].append(vec_id)
            found[1].append(vector)
    stacked = {}
    for length, (found_ids, found_vectors) in groups.items():
        whole = np.floor(np.array(found_vectors, np.float64) * 256)
        sound = np.isfinite(whole).all(axis=1)
        if sound.any():
            stacked[length] = np.array(found_ids, np.int64)[sound], whole[sound]
    return stacked


def segment_row(part: int, length: int, ids: np.ndarray, vectors: np.ndarray) -> dict:
    """The stored form of a segment. ``error`` is the most that a cell's centre is off, by component."""
    low = vectors.min(axis=0)
    width = np.maximum((vectors.max(axis=0) - low) / (CELLS - 1), 1)
    cells = np.rint((vectors - low) / width).astype(np.uint8)
    error = np.abs(vectors - (cells * width + low)).max(axis=0)
    small = bool(np.abs(vectors).max() < 2 ** 15)
    return {"part": part, "length": length, "ids": ids.tobytes(), "vectors": vectors.astype(np.int16 if small else np.float64).tobytes(),
            "small": small, "cells": cells.tobytes(), "low": low.tobytes(), "width": width.tobytes(), "error": error.tobytes()}


class Segment:
    """A stored segment. The bytes of an exact vector are only looked at when it is read."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        shape = len(self.ids), row["length"]
        self.vectors = np.frombuffer(row["vectors"], np.int16 if row["small"] else np.float64).reshape(shape)
        self.cells = np.frombuffer(row["cells"], np.uint8).reshape(shape)
        self.low, self.width, self.error = (np.frombuffer(row[name], np.float64) for name in ("low", "width", "error"))
        self.repeats = len(self.ids) - len(np.unique(self.ids))

    def read(self, rows: np.ndarray | slice) -> np.ndarray:
        return self.vectors[rows].astype(np.float64)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query, the scores of all cells' centres, and how far a true score may be off.
        The scores lack what ``low`` adds, which is the same for all vectors."""
        scaled = queries * self.width
        largest = np.abs(scaled).sum(axis=1) * CELLS
        kind = np.float32 if largest.max() < 1e30 else np.float64
        rounding = largest * (queries.shape[1] + 8) * np.finfo(kind).eps
        return scaled.astype(kind) @ self.cells.T.astype(kind), np.abs(queries) @ self.error + rounding

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query_id, vec_id, score) of each query's k best in this segment."""
        found = []
        keep = min(len(self.ids), k + 1 + self.repeats)  # the query itself may be among them
        estimates, slacks = self.bounds(queries)
        floors = np.partition(estimates, -keep, axis=1)[:, -keep] - 2 * slacks
        for query_id, query, estimate, slack, floor in zip(query_ids.tolist(), queries, estimates, slacks, floors):
            order = np.nonzero(estimate >= floor)[0]
            order = order[self.ids[order] != query_id]
            order = order[np.argsort(-estimate[order], kind="stable")]
            offset = query @ self.low
            best: list[tuple[int, int]] = []
            start, size = 0, FIRST_READ
            while start < len(order):
                if len(best) == k and estimate[order[start]] + offset + slack < -best[-1][0] - 0.5:
                    break  # no vector further on can reach the k-th score
                rows = order[start:start + size]
                scores = (-(self.read(rows) @ query)).astype(np.int64)
                ranked: dict[int, int] = {}
                for score, vec_id in sorted([*best, *zip(scores.tolist(), self.ids[rows].tolist())]):
                    ranked.setdefault(vec_id, score)
                best = [(score, vec_id) for vec_id, score in ranked.items()][:k]
                start, size = start + size, size * 2
            found += [(query_id, vec_id, -score) for score, vec_id in best]
        return found


def approximation_file(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Store ``vectors`` (vec_id, embedding) in parts of about ``rows`` each; also the number of parts.

    Exact repeats are stored once.
    """
    vectors = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null")
    parts = -(-vectors.count() // rows) or 1

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        stacked = by_length(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
        packed = [segment_row(key[0].as_py(), length, *found) for length, found in stacked.items()]
        return pa.Table.from_pylist(packed, SCHEMA)

    part = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).alias("part")
    return written(vectors.distinct().groupBy(part).applyInArrow(pack, SEGMENT), name), parts


SCHEMA = pa.schema([("part", pa.int64()), ("length", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("small", pa.bool_()),
                    *[(name, pa.binary()) for name in ("cells", "low", "width", "error")]])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding; a component x counts as floor(256 x), and
    scores are exact while they stay below 2^53. Only vectors as long as the query
    compare, and a vector never matches its own vec_id. Equal scores go to the smaller
    vec_id. Vectors that are null or hold null or non-finite components take no part. A
    vec_id that occurs more than once counts once, with its best score.
    """
    segments, segment_count = approximation_file(vectors, SEGMENT_ROWS, "approximation")
    blocks, block_count = approximation_file(queries, QUERY_ROWS, "queries")

    def search(segment: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if segment.num_rows and block.num_rows:
            file, wanted = (Segment(table.to_pylist()[0]) for table in (segment, block))
            for start in range(0, len(wanted.ids), 256):
                found += file.search(wanted.ids[start:start + 256], wanted.read(slice(start, start + 256)), k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def each(count: int, name: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)

    pair = ["segment", "block", "length"]
    left = segments.withColumnRenamed("part", "segment").select("*", each(block_count, "block")).groupBy(*pair)
    right = blocks.withColumnRenamed("part", "block").select("*", each(segment_count, "segment")).groupBy(*pair)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (left.cogroup(right).applyInArrow(search, FOUND).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches for every fiftieth embedding among all others."""
    vectors = load(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
