"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emberflow.llm.rows import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); the root is the smallest node that can
    be reached. Links may repeat and point either way.

    Rounds of two steps turn every component into a star around its root: larger
    neighbours are linked to a node's smallest neighbour, then smaller ones are. A node
    with very many links is never gathered in one place: only its minimum is, after
    partial aggregation.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                    "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("least"))
        larger = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        smaller = (larger.join(least, F.col("a") == F.col("node"))
                   .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                   .select("link.*").where("a > b").distinct())
        edges = written(smaller, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
