"""PageRank as an iterated join and aggregate, and distances by a search in rounds.

For PageRank, edges are partitioned by source once and stay in place: they are persisted, which keeps
their partitioning, so a round shuffles only the ranks. Each round's ranks are
checkpointed, which cuts the lineage that would otherwise grow by a join and an
aggregation per round. Contributions to a hub target are combined map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root, work_path

DAMPING = 0.85
ROUNDS = 10


def adjacency_edges(pages: DataFrame, page: str = "page", links: str = "links") -> DataFrame:
    """(src, dst, degree): one edge per distinct target of a page; null lists give none."""
    distinct = pages.select(F.col(page).alias("src"), F.array_distinct(F.col(links)).alias("t"))
    return (distinct.where(F.size("t") > 0)
            .select("src", F.explode("t").alias("dst"), F.size("t").alias("degree")))


def edges_by_source(edges: DataFrame) -> DataFrame:
    """``edges`` partitioned by src and kept that way. They are stored at once: the planner
    only knows the partitioning of stored rows."""
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = edges.repartition(n, "src").persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()
    return placed


def pagerank(pages: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING, page: str = "page",
             links: str = "links", checkpoint_every: int = 1) -> DataFrame:
    """Unnormalised PageRank: every page row starts at 1.0; each round a page with links
    sends rank / degree to each distinct target; new rank = (1 - d) + d x received.
    Nodes receiving nothing drop out; targets outside the table get a rank and send
    nothing. Returns (page, rank) after ``rounds`` rounds."""
    checkpoint_root(pages.sparkSession)
    edges = edges_by_source(adjacency_edges(pages, page, links))
    ranks = pages.select(F.col(page).alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(rounds):
        contrib = (edges.join(ranks, edges["src"] == ranks["node"])
                   .select(F.col("dst").alias("node"), (F.col("rank") / F.col("degree")).alias("c")))
        ranks = contrib.groupBy("node").agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("rank"))
        if checkpoint_every and (i + 1) % checkpoint_every == 0:
            ranks = ranks.checkpoint(eager=True)
    if checkpoint_every and rounds % checkpoint_every == 0:
        edges.unpersist()  # the last ranks are stored
    return ranks.select(F.col("node").alias(page), "rank")


def steps_to(pages: DataFrame, goals: DataFrame) -> DataFrame:
    """(node, steps): the fewest links to follow from a page to any of ``goals`` (node).
    Pages without a path are left out.

    The search goes backwards from the goals. Each round reads the stored edges, moves on from
    the nodes that the last round reached, and stores the new ones in a folder of their
    own. It ends when a round reaches nothing new, so paths may be long and run in circles.
    """
    spark = pages.sparkSession
    edges_path, reached_path = work_path(spark, "edges"), work_path(spark, "reached")
    adjacency_edges(pages).select("src", "dst").where("dst is not null and src != dst").write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    goals.select("node").distinct().write.parquet(f"{reached_path}/steps=0")
    steps = 0
    while True:
        reached = spark.read.schema("node string, steps int").parquet(reached_path)
        last = reached.where(F.col("steps") == steps)
        if last.isEmpty():
            return reached
        steps += 1
        (edges.join(last.select(F.col("node").alias("dst")), "dst").select(F.col("src").alias("node")).distinct()
         .join(reached.select("node"), "node", "left_anti").write.parquet(f"{reached_path}/steps={steps}"))
