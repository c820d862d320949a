"""Jobs over auction bids: keyed two-level aggregates, histogram, report, sorted and
sampled views, set operations and the purchase summary."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.aggregate import equal_width_histogram, side_by_side
from emberflow.operators.order import dense_index, first_k, top_n_per_key
from emberflow.session import checkpoint_root
from emberflow.sources.tables import load

BID_COLUMNS = ["auctionid", "bid", "bidtime", "bidder", "bidderrate", "openbid", "price", "item", "daystolive"]


def item_key(col: str = "item"):
    """Item kinds compare trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def bids(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "auction_bids")


def max_bid_sum_per_item(bid_rows: DataFrame, zero: float = 0.0) -> DataFrame:
    """Largest bid per auction, then the sum of those maxima per item, plus ``zero`` once.

    Two keyed levels: one shuffle by auction (partial max first), one by item. The
    item spellings of an auction are a tiny set carried through the first level.
    """
    per_auction = (bid_rows.groupBy("auctionid")
                   .agg(F.max("bid").alias("m"), F.collect_set(item_key()).alias("items")))
    return (per_auction.select(F.explode("items").alias("item"), "m")
            .groupBy("item").agg((F.sum("m") + F.lit(float(zero))).alias("max_bid_sum")))


def aggregate_by_key(spark: SparkSession, base_dir: str, zero: float = 0.0) -> DataFrame:
    return max_bid_sum_per_item(bids(spark, base_dir), zero)


AGGREGATE_BY_KEY_SQL = """
WITH a AS (SELECT auctionid, max(bid) AS m FROM auction_bids GROUP BY auctionid),
ai AS (SELECT DISTINCT auctionid, lower(trim(item)) AS item FROM auction_bids)
SELECT ai.item, sum(a.m) + 0.0 AS max_bid_sum FROM ai JOIN a USING (auctionid) GROUP BY ai.item
"""


def auction_prices(bid_rows: DataFrame) -> DataFrame:
    """One closing price per auction (the largest when rows disagree)."""
    return bid_rows.groupBy("auctionid").agg(F.max("price").alias("price"))


def histogram(spark: SparkSession, base_dir: str, buckets: int = 10) -> DataFrame:
    """Equal-width histogram of auction closing prices, last bucket closed."""
    return equal_width_histogram(auction_prices(bids(spark, base_dir)), "price", buckets)


HISTOGRAM_SQL = """
WITH v AS (SELECT max(price) AS x FROM auction_bids GROUP BY auctionid),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(x) AS total FROM v),
b AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 10), 9) AS INTEGER) AS bucket FROM v, s),
r AS (SELECT CAST(i AS INTEGER) AS bucket FROM range(10) t(i))
SELECT r.bucket, lo + r.bucket * (hi - lo) / 10 AS low, lo + (r.bucket + 1) * (hi - lo) / 10 AS high,
       count(b.bucket)::BIGINT AS count,
       count(b.bucket) / (any_value(total) * ((hi - lo) / 10)) AS density
FROM r CROSS JOIN s LEFT JOIN b ON b.bucket = r.bucket
GROUP BY r.bucket, lo, hi
"""


@dataclass
class AuctionReport:
    summary: DataFrame
    distinct_auctions: DataFrame
    high_price_bids: DataFrame


def auction_report_of(bid_rows: DataFrame, price_floor: float = 100.0) -> AuctionReport:
    """Bids and price range per (auction, item); distinct auctions; bids priced over a floor."""
    unique = bid_rows.distinct()
    summary = (unique.withColumn("item", item_key())
               .groupBy("auctionid", "item")
               .agg(F.count(F.lit(1)).alias("bid_count"), F.min("price").alias("min_price"),
                    F.max("price").alias("max_price"), F.avg("price").alias("avg_price")))
    distinct_auctions = bid_rows.agg(F.count_distinct("auctionid").alias("auctions"))
    high = unique.where(F.col("price") > price_floor).select("auctionid", "bid", "price").distinct()
    return AuctionReport(summary, distinct_auctions, high)


def auction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of bids and the closing-price range per auction and item."""
    return auction_report_of(bids(spark, base_dir)).summary


AUCTION_REPORT_SQL = """
SELECT auctionid, lower(trim(item)) AS item, count(*)::BIGINT AS bid_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM (SELECT DISTINCT * FROM auction_bids) GROUP BY 1, 2
"""


def bottom_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k smallest bids, repeats kept, ascending."""
    b = bids(spark, base_dir).where(F.col("bid").isNotNull()).select("bid")
    return first_k(b, [F.col("bid").asc()], k).select(F.col("position").cast("int"), "bid")


BOTTOM_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bid) AS INTEGER) AS position, bid
FROM auction_bids WHERE bid IS NOT NULL ORDER BY bid LIMIT 5
"""


def filter_range(spark: SparkSession, base_dir: str, lo: float = 50.0, hi: float = 100.0) -> DataFrame:
    """Bids with lo <= bid <= hi; pushed to the Parquet scan as two range predicates."""
    return bids(spark, base_dir).where(F.col("bid").between(lo, hi))


FILTER_RANGE_SQL = "SELECT * FROM auction_bids WHERE bid BETWEEN 50 AND 100"


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly repeated bid rows removed (nulls equal nulls)."""
    return bids(spark, base_dir).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM auction_bids"


def subtract_keep_left(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal right row (all columns, nulls equal), left repeats kept.

    Unlike ``DataFrame.subtract`` (distinct) or ``exceptAll`` (multiset), every left
    copy of a matched row goes and every unmatched copy stays. The null-safe
    equalities plan as equi-join keys of a left anti join.
    """
    r = right.distinct()
    cond = [left[c].eqNullSafe(r[c]) for c in left.columns]
    return left.join(r, cond, "left_anti")


def set_subtract(spark: SparkSession, base_dir: str) -> DataFrame:
    b = bids(spark, base_dir)
    return subtract_keep_left(b.where(F.col("bidtime") < 3), b.where(F.col("daystolive") == 3))


SET_SUBTRACT_SQL = """
SELECT l.* FROM auction_bids l WHERE l.bidtime < 3 AND NOT EXISTS (
  SELECT 1 FROM auction_bids r WHERE r.daystolive = 3
   AND r.auctionid IS NOT DISTINCT FROM l.auctionid AND r.bid IS NOT DISTINCT FROM l.bid
   AND r.bidtime IS NOT DISTINCT FROM l.bidtime AND r.bidder IS NOT DISTINCT FROM l.bidder
   AND r.bidderrate IS NOT DISTINCT FROM l.bidderrate AND r.openbid IS NOT DISTINCT FROM l.openbid
   AND r.price IS NOT DISTINCT FROM l.price AND r.item IS NOT DISTINCT FROM l.item
   AND r.daystolive IS NOT DISTINCT FROM l.daystolive)
"""


def set_intersect(spark: SparkSession, base_dir: str, a: str = "film camera",
                  b: str = "pocket watch") -> DataFrame:
    """Distinct bidders who bid on both item kinds."""
    rows = bids(spark, base_dir).select("bidder", item_key().alias("kind"))
    return (rows.where(F.col("kind") == a).select("bidder")
            .intersect(rows.where(F.col("kind") == b).select("bidder")))


SET_INTERSECT_SQL = """
SELECT bidder FROM auction_bids WHERE lower(trim(item)) = 'film camera'
INTERSECT
SELECT bidder FROM auction_bids WHERE lower(trim(item)) = 'pocket watch'
"""


def sort_order():
    """item asc, price desc, auctionid asc, bid desc, bidtime asc, bidder asc nulls last."""
    return [F.col("item").asc(), F.col("price").desc(), F.col("auctionid").asc(),
            F.col("bid").desc(), F.col("bidtime").asc(), F.col("bidder").asc_nulls_last()]


def sort_auctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bids in a mixed-direction order, numbered 1..N by a range-partitioned index."""
    b = bids(spark, base_dir).select("auctionid", "item", "price", "bid", "bidtime", "bidder")
    indexed = dense_index(b, sort_order(), "seq")
    return indexed.select((F.col("seq") + 1).alias("seq"), "auctionid", "item", "price", "bid",
                          "bidtime", "bidder")


SORT_AUCTIONS_SQL = """
SELECT row_number() OVER (ORDER BY item, price DESC, auctionid, bid DESC, bidtime, bidder NULLS LAST) AS seq,
       auctionid, item, price, bid, bidtime, bidder FROM auction_bids
"""


def unique_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """A unique non-negative id per bid row, without a global sort."""
    return bids(spark, base_dir).select(F.monotonically_increasing_id().alias("row_id"),
                                        "auctionid", "bid", "bidder")


def top_n_per_group(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The n highest-priced auctions per item kind, ties to the smaller auction id."""
    b = bids(spark, base_dir)
    per_auction = b.groupBy("auctionid").agg(F.max("price").alias("price"),
                                             F.collect_set(item_key()).alias("items"))
    cand = per_auction.select(F.explode("items").alias("item"), "auctionid", "price")
    top = top_n_per_key(cand, ["item"], [F.col("price").desc(), F.col("auctionid").asc()], n)
    return top.select("item", F.col("position").cast("int"), "auctionid", "price")


TOP_N_PER_GROUP_SQL = """
WITH p AS (SELECT auctionid, max(price) AS price FROM auction_bids GROUP BY auctionid),
ai AS (SELECT DISTINCT auctionid, lower(trim(item)) AS item FROM auction_bids),
c AS (SELECT ai.item, p.auctionid, p.price,
             row_number() OVER (PARTITION BY ai.item ORDER BY p.price DESC, p.auctionid) AS position
      FROM ai JOIN p USING (auctionid))
SELECT item, CAST(position AS INTEGER) AS position, auctionid, price FROM c WHERE position <= 3
"""


def purchases_of(bid_rows: DataFrame) -> DataFrame:
    """One purchase per auction: buyer = bidder of the highest bid (ties: earlier bid,
    then smaller bidder), amount = closing price, and its item spellings."""
    unique = bid_rows.distinct()
    best = F.min(F.struct((-F.col("bid")).alias("nb"), F.col("bidtime"), F.col("bidder")))
    return (unique.groupBy("auctionid")
            .agg(best["bidder"].alias("buyer"), F.max("price").alias("amount"),
                 F.collect_set(item_key()).alias("items")))


def purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, distinct buyers, revenue and the most purchased item. The purchases are stored,
    as both halves of the report read them."""
    checkpoint_root(spark)
    p = purchases_of(bids(spark, base_dir)).checkpoint()
    totals = p.agg(F.count(F.lit(1)).alias("purchases"),
                   F.count_distinct(F.when(F.col("buyer") != "", F.col("buyer"))).alias("buyers"),
                   F.sum("amount").alias("revenue"))
    per_item = p.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    top = per_item.agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("item"))).alias("t")).select(
        F.col("t.item").alias("top_item"), (-F.col("t.nn")).alias("top_item_purchases"))
    return side_by_side(totals, top)


PURCHASE_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM auction_bids),
p AS (SELECT auctionid, arg_min(bidder, (-bid, bidtime, bidder)) AS buyer, max(price) AS amount
      FROM u GROUP BY auctionid),
i AS (SELECT lower(trim(item)) AS item, count(DISTINCT auctionid) AS n FROM u GROUP BY 1),
t AS (SELECT item AS top_item, n::BIGINT AS top_item_purchases FROM i ORDER BY n DESC, item LIMIT 1)
SELECT count(*)::BIGINT AS purchases, count(DISTINCT CASE WHEN buyer <> '' THEN buyer END)::BIGINT AS buyers,
       sum(amount) AS revenue, any_value(t.top_item) AS top_item, any_value(t.top_item_purchases) AS top_item_purchases
FROM p, t
"""


def apply_row_function(df: DataFrame, fn, inputs: list[str], output: str, return_type: str) -> DataFrame:
    """Escape hatch: run a user Python function over Arrow batches of ``inputs``.

    ``fn`` receives one pandas Series per input column and returns a Series; it runs
    vectorised inside each task, never row by row.
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


def bid_markup(bid: pd.Series, openbid: pd.Series) -> pd.Series:
    """Relative markup of a bid over the opening bid; null when the opening bid is 0."""
    return (bid - openbid) / openbid.where(openbid != 0)


def udf_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-supplied vectorised function applied to every bid: markup over the opening bid."""
    return apply_row_function(bids(spark, base_dir), bid_markup, ["bid", "openbid"], "markup", "double")


UDF_SCALAR_SQL = """
SELECT *, CASE WHEN openbid <> 0 THEN (bid - openbid) / openbid END AS markup FROM auction_bids
"""
