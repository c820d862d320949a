"""Jobs over page adjacency lists: edge lists, PageRank and distances to portals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.graph import pagerank as rank_pages
from emberflow.operators.graph import steps_to
from emberflow.sources.tables import load


def page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "page_links")


def explode_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One edge row per page and list element, in list order, repeats kept."""
    return page_links(spark, base_dir).select("page", F.posexplode("links").alias("pos", "target"))


EXPLODE_LINKS_SQL = """
SELECT page, CAST(pos AS INTEGER) AS pos, target FROM (
  SELECT page, unnest(links) AS target, unnest(range(len(links))) AS pos FROM page_links WHERE len(links) > 0)
"""


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unnormalised PageRank of the link graph: ten rounds, damping 0.85."""
    return rank_pages(page_links(spark, base_dir), 10, 0.85)


def _pagerank_sql(rounds: int = 10) -> str:
    parts = ["WITH e AS (SELECT page AS src, unnest(list_distinct(links)) AS dst, len(list_distinct(links)) AS deg "
             "FROM page_links WHERE len(links) > 0), r0 AS (SELECT DISTINCT page AS node, 1.0::DOUBLE AS rank FROM page_links)"]
    for i in range(1, rounds + 1):
        parts.append(f"r{i} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r{i - 1}.rank / e.deg) AS rank "
                     f"FROM e JOIN r{i - 1} ON e.src = r{i - 1}.node GROUP BY e.dst)")
    return ", ".join(parts) + f" SELECT node AS page, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql()


PORTALS = [f"http://hub{i}.portal.example/" for i in range(4)]


def clicks_to_portal(spark: SparkSession, base_dir: str, portals: list[str] | None = None) -> DataFrame:
    """Fewest clicks from every page to any of the portal pages; null where no path leads there."""
    pages = page_links(spark, base_dir)
    goals = spark.createDataFrame([(p,) for p in (PORTALS if portals is None else portals)], "node string")
    reached = steps_to(pages, goals)
    return pages.select("page").distinct().join(reached, F.col("page") == F.col("node"), "left").select(
        "page", F.col("steps").alias("clicks"))


CLICKS_TO_PORTAL_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT page AS src, unnest(links) AS dst FROM page_links),
w(node, steps) AS (
  SELECT unnest(['http://hub0.portal.example/', 'http://hub1.portal.example/', 'http://hub2.portal.example/',
                 'http://hub3.portal.example/']), 0
  UNION SELECT e.src, w.steps + 1 FROM w JOIN e ON e.dst = w.node WHERE w.steps < 12)
SELECT page, min(steps)::INTEGER AS clicks FROM (SELECT DISTINCT page FROM page_links) LEFT JOIN w ON node = page GROUP BY 1
"""
