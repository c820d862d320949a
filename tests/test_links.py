import pytest

from emberflow.operators.graph import adjacency_edges, edges_by_source, pagerank
from emberflow.plans import links as L
from tests.oracle import assert_same

CASES = [(L.explode_links, L.EXPLODE_LINKS_SQL), (L.pagerank, L.PAGERANK_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_pagerank_golden(spark):
    g = spark.createDataFrame([("A", ["B", "D", "E"]), ("B", ["A", "C", "E"]), ("C", ["A", "D"]), ("D", ["E"])],
                              "page string, links array<string>")
    got = {r.page: r.rank for r in pagerank(g).collect()}
    want = {"A": 0.309869604, "B": 0.237850174, "C": 0.217425008, "D": 0.330294770, "E": 0.586211540}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8


def test_a_round_shuffles_no_edges(spark):
    g = spark.createDataFrame([("A", ["B"]), ("B", ["A", "C"])], "page string, links array<string>")
    edges = edges_by_source(adjacency_edges(g))
    ranks = g.selectExpr("page as node", "1.0 as rank")
    planned = edges.join(ranks.hint("merge"), edges["src"] == ranks["node"])._jdf.queryExecution().executedPlan().toString()
    edges.unpersist()
    assert "SortMergeJoin" in planned
    assert "hashpartitioning(src" not in planned.split("InMemoryRelation")[0]
