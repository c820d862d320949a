"""Jobs that run user-written code and SQL on partitioned tables: custom combiners,
a row-expanding table function, per-partition functions, a partition skew report,
an accumulator-fed side-effect sink, and SQL over a file path and over views with
named parameters.

These are the escape hatches for logic the built-in operators cannot state. Each
keeps the Python part per partition or per Arrow batch and leaves the shuffles to
Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.window import Window

from emberflow.operators.aggregate import combine_by_key, salt
from emberflow.plans.auctions import bids, item_key
from emberflow.sources.tables import load, table_path

MOMENT_STATE = "item string, n long, mean double, m2 double"


def _item_keys(keys: pd.Series) -> pd.Series:
    """Group keys as Python objects with None for the null key (pandas gives NaN)."""
    return keys.astype(object).where(keys.notna(), None)


def _moment_states(chunk: pd.DataFrame) -> pd.DataFrame:
    """Count, mean and sum of squared deviations of ``bid`` per item in one chunk."""
    x = chunk["bid"].astype("float64")
    groups = x.groupby(chunk["item"], dropna=False)
    dev = x - groups.transform("mean")
    states = pd.DataFrame({"n": groups.count(), "mean": groups.mean(),
                           "m2": (dev * dev).groupby(chunk["item"], dropna=False).sum()})
    states = states.rename_axis("item").reset_index()
    states["item"] = _item_keys(states["item"])
    return states


def _merge_moments(states: pd.DataFrame) -> pd.DataFrame:
    """Fold (n, mean, m2) states per item with the pairwise update of Chan et al.:
    the squared deviations of each part are moved to the pooled mean."""
    s = states.assign(mean=states["mean"].fillna(0.0).where(states["n"] > 0, 0.0))
    s["nm"] = s["n"] * s["mean"]
    by_item = s.groupby("item", dropna=False)
    n_all = by_item["n"].transform("sum")
    pooled = (by_item["nm"].transform("sum") / n_all.where(n_all > 0)).fillna(0.0)
    s["moved"] = s["m2"].fillna(0.0) + s["n"] * (s["mean"] - pooled) ** 2
    out = (s.groupby("item", dropna=False)
           .agg(n=("n", "sum"), nm=("nm", "sum"), m2=("moved", "sum")).reset_index())
    out["mean"] = out["nm"] / out["n"].where(out["n"] > 0)
    out["n"] = out["n"].astype("int64")
    out["item"] = _item_keys(out["item"])
    return out[["item", "n", "mean", "m2"]]


def bid_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item kind: bids, mean bid and sample variance of the bid, through a user
    aggregate whose state (count, mean, squared deviations) differs from its input."""
    rows = bids(spark, base_dir).select(item_key().alias("item"), "bid")
    states = combine_by_key(rows, "item", _moment_states, _merge_moments, MOMENT_STATE)
    return states.select("item", F.col("n").alias("bids"), F.col("mean").alias("mean_bid"),
                         F.when(F.col("n") > 1, F.col("m2") / (F.col("n") - 1)).alias("var_bid"))


BID_MOMENTS_SQL = """
SELECT lower(trim(item)) AS item, count(bid) AS bids, avg(bid) AS mean_bid, var_samp(bid) AS var_bid
FROM auction_bids GROUP BY 1
"""


@arrow_udtf(returnType="page string, link string, share double")
class LinkShares:
    """One row per link of a page with the page's rank share 1 / (number of links);
    a repeated link gets one row per occurrence, an empty or null list none.
    Pages arrive and leave as whole Arrow batches."""

    def eval(self, pages: pa.RecordBatch) -> Iterator[pa.Table]:
        links = pages.column("links")
        page = pc.list_parent_indices(links)
        share = pc.divide(1.0, pc.cast(pc.list_value_length(links), pa.float64()))
        yield pa.table({"page": pages.column("page").take(page), "link": pc.list_flatten(links), "share": share.take(page)})


LINK_SHARES_QUERY = "SELECT page, link, share FROM link_shares(TABLE(SELECT page, links FROM {pages}))"


def link_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expand each page into its links with the share of rank each link carries, using
    a registered Python table function over the whole table."""
    spark.udtf.register("link_shares", LinkShares)
    return spark.sql(LINK_SHARES_QUERY, pages=load(spark, base_dir, "page_links"))


LINK_SHARES_SQL = """
SELECT page, link, 1.0 / len(links) AS share
FROM (SELECT page, links, unnest(links) AS link FROM page_links)
"""

PARTITION_TOTALS = "rows long, total double, low double, high double"


def _partition_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set up once per partition, then fold every Arrow batch into one totals row."""
    rows, total, low, high = 0, 0.0, None, None
    for batch in batches:
        col = batch.column("bid")
        rows += pc.count(col).as_py()
        total += pc.sum(col).as_py() or 0.0
        mm = pc.min_max(col).as_py()
        if mm["min"] is not None:
            low = mm["min"] if low is None else min(low, mm["min"])
            high = mm["max"] if high is None else max(high, mm["max"])
    yield pa.RecordBatch.from_pydict({"rows": [rows], "total": [total], "low": [low], "high": [high]},
                                     schema=pa.schema([("rows", pa.int64()), ("total", pa.float64()),
                                                       ("low", pa.float64()), ("high", pa.float64())]))


def bid_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, sum, mean and range of bids from one totals row per partition (a
    per-partition function over Arrow batches), combined by a global aggregate."""
    per_part = bids(spark, base_dir).select("bid").mapInArrow(_partition_totals, PARTITION_TOTALS)
    return per_part.agg(F.sum("rows").alias("bids"), F.sum("total").alias("total_bid"),
                        (F.sum("total") / F.sum("rows")).alias("mean_bid"),
                        F.min("low").alias("min_bid"), F.max("high").alias("max_bid"))


BID_TOTALS_SQL = """
SELECT count(bid) AS bids, sum(bid) AS total_bid, avg(bid) AS mean_bid, min(bid) AS min_bid, max(bid) AS max_bid
FROM auction_bids
"""

PROFILE_SALT_BUCKETS = 32


def partition_profile(spark: SparkSession, base_dir: str, partitions: int | None = None,
                      salt_buckets: int = PROFILE_SALT_BUCKETS) -> DataFrame:
    """Rows per partition of the message table in three layouts, as a skew report:
    the input splits, hash partitioning by sender key, and by sender key plus a salt.

    The hashed layouts use the same Murmur3 hash modulo the partition count as
    Spark's hash partitioner, so the report shows what a shuffle by that key would
    produce without moving any rows: one scan, partial counts before a tiny shuffle.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    m = load(spark, base_dir, "broker_messages").select("key", "partition", "offset")
    layouts = F.array(
        F.struct(F.lit("input").alias("layout"), F.spark_partition_id().alias("part")),
        F.struct(F.lit("by_key").alias("layout"), F.pmod(F.hash("key"), F.lit(n)).alias("part")),
        F.struct(F.lit("by_key_salted").alias("layout"),
                 F.pmod(F.hash("key", salt(["partition", "offset"], salt_buckets)), F.lit(n)).alias("part")))
    counts = m.select(F.inline(layouts)).groupBy("layout", "part").agg(F.count(F.lit(1)).alias("rows"))
    per_layout = Window.partitionBy("layout")
    return counts.select("layout", F.col("part").alias("partition"), "rows",
                         (F.col("rows") / F.sum("rows").over(per_layout)).alias("share"),
                         (F.col("rows") / F.avg("rows").over(per_layout)).alias("skew"))


def line_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and UTF-8 bytes of all log lines, gathered by a side-effect function run
    on every partition (``foreachPartition``) into accumulators.

    Accumulators updated inside an action count each task once, even when a task is
    retried after a lost executor, so the totals stay exact.
    """
    sc = spark.sparkContext
    lines, volume = sc.accumulator(0), sc.accumulator(0)

    def consume(rows) -> None:
        count = size = 0
        for row in rows:
            count += 1
            size += len((row.line or "").encode("utf-8"))
        lines.add(count)
        volume.add(size)

    load(spark, base_dir, "log_lines").select("line").foreachPartition(consume)
    return spark.createDataFrame([(lines.value, volume.value)], "lines long, line_bytes long")


LINE_VOLUME_SQL = """
SELECT count(*) AS lines, coalesce(sum(strlen(line)), 0) AS line_bytes FROM log_lines
"""


def district_counts_from_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per police district, by SQL that names the Parquet file by its path
    instead of a registered table."""
    path = table_path(base_dir, "incidents")
    if "`" in path:
        raise ValueError(f"path cannot be quoted in SQL: {path}")
    return spark.sql("SELECT pddistrict AS district, count(*) AS incidents "
                     f"FROM parquet.`{path}` GROUP BY pddistrict")


DISTRICT_COUNTS_FROM_FILE_SQL = """
SELECT pddistrict AS district, count(*) AS incidents FROM incidents GROUP BY pddistrict
"""

OCCUPATION_RATINGS_QUERY = """
SELECT lower(trim(v.occupation)) AS occupation, count(*) AS ratings, avg(r.rating) AS mean_rating
FROM {ratings} AS r JOIN {viewers} AS v ON r.user_id = v.user_id
WHERE v.age >= :min_age
GROUP BY lower(trim(v.occupation))
"""


def occupation_ratings(spark: SparkSession, base_dir: str, min_age: int = 30) -> DataFrame:
    """Ratings and mean rating per occupation of viewers at least ``min_age`` years old,
    as SQL over temporary views of the two tables with a named parameter."""
    return spark.sql(OCCUPATION_RATINGS_QUERY, args={"min_age": min_age},
                     ratings=load(spark, base_dir, "movie_ratings"), viewers=load(spark, base_dir, "viewers"))


OCCUPATION_RATINGS_SQL = """
SELECT lower(trim(v.occupation)) AS occupation, count(*) AS ratings, avg(r.rating) AS mean_rating
FROM movie_ratings AS r JOIN viewers AS v ON r.user_id = v.user_id
WHERE v.age >= 30
GROUP BY lower(trim(v.occupation))
"""
