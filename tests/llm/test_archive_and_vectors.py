"""The archive as a round trip, and vector search against all scores."""

import base64
import hashlib
import random

import numpy as np
import pytest

from emberflow.llm import vector_search, warc
from emberflow.session import work_path


def test_archive_gives_back_every_record(spark):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, "http://c\r\nX: y", "other\r\n\r\nbody"), (4, None, None),
             (5, "http://e", ""), (2, "http://b", "same"), (1, "http://a", "same"), (None, "http://n", "same"), (7, "u", "é" * 9000)]
    table = spark.createDataFrame([(i, u, h.encode() if h is not None else None) for i, u, h in pages], "page_id long, url string, payload binary")
    path = work_path(spark, "archive")
    warc.write_archive(table, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    rows = warc.read_archive(spark, path).collect()
    payloads = sorted((p[0] or 0, (p[2] or "").encode()) for p in pages)
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in rows) == payloads
    for r in rows:
        assert r.payload_digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert b"\r\nX: y" not in head
        size = int(head.split(b"Content-Length: ")[1])
        assert len(block) == size + 4 and block.endswith(b"\r\n\r\n")
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in rows if bytes(r.payload) == b"same")
    assert kinds == [(0, "revisit", 1), (1, "response", None), (1, "revisit", 1), (2, "revisit", 1), (2, "revisit", 1)]


def test_archive_without_revisits_and_a_damaged_payload(spark):
    table = spark.createDataFrame([(1, "a", b"xy"), (2, "b", b"xy")], "page_id long, url string, payload binary")
    assert {r.record_type for r in warc.plan_records(table, min_revisit_bytes=3).collect()} == {"response"}
    path = work_path(spark, "archive")
    warc.write_archive(table, path)
    damaged = spark.read.parquet(f"{path}/payloads").selectExpr("digest", "cast('zz' as binary) as payload")
    damaged.write.parquet(f"{path}-damaged/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{path}-damaged/headers")
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archive(spark, f"{path}-damaged").collect()


def test_nearest_match_all_scores(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)]  # ties
    odd = [(400, None), (401, [1.0, None] * 3), (402, [float("nan")] * 6), (403, []), (404, [0.5, 0.5]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()]
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    expected = []
    for query in range(0, 320, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(got) == sorted(expected)
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_repeated_vectors_count_once(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.0])] * 9 + [(i, [1.0 - i / 64, 0.5]) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for parts in (1, 4):
        found = vector_search.nearest(table.repartition(parts), table.where("vec_id = 0"), k=5).orderBy("rank").collect()
        assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_segments_and_blocks_give_the_same_matches(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 900 if i % 2 else 1) for _ in range(5)]) for i in range(400)] + [(7, [9.0] * 5)] * 50
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = sorted(vector_search.nearest(table, table.where("vec_id % 7 = 0")).collect())
    monkeypatch.setattr(vector_search, "SEGMENT_ROWS", 60)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 11)
    assert sorted(vector_search.nearest(table, table.where("vec_id % 7 = 0")).collect()) == whole


def test_most_exact_vectors_are_never_read(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 300, (4000, 32)))
    segment = vector_search.Segment(vector_search.segment_row(0, 32, np.arange(4000), vectors))
    read = []
    exact = segment.read
    monkeypatch.setattr(segment, "read", lambda rows: read.append(len(rows)) or exact(rows))
    found = segment.search(np.arange(100), vectors[:100], 5)
    assert 0 < sum(read) < 0.05 * 100 * len(vectors)
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [vec_id for _, vec_id, _ in found] == best.ravel().tolist()
