import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from emberflow.plans import usercode as U
from tests.oracle import assert_same, duck

CASES = [
    (U.bid_moments, U.BID_MOMENTS_SQL),
    (U.link_shares, U.LINK_SHARES_SQL),
    (U.bid_totals, U.BID_TOTALS_SQL),
    (U.line_volume, U.LINE_VOLUME_SQL),
    (U.district_counts_from_file, U.DISTRICT_COUNTS_FROM_FILE_SQL),
    (U.occupation_ratings, U.OCCUPATION_RATINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql, tol=1e-9)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql, tol=1e-9)


def test_link_shares_golden(spark):
    pages = spark.createDataFrame([("a", ["b", "c", "b"]), ("b", []), ("c", None), ("d", ["a"])],
                                  "page string, links array<string>")
    spark.udtf.register("link_shares", U.LinkShares)
    got = sorted(tuple(r) for r in spark.sql(U.LINK_SHARES_QUERY, pages=pages).collect())
    third = 1.0 / 3
    assert got == [("a", "b", third), ("a", "b", third), ("a", "c", third), ("d", "a", 1.0)]


def test_partition_profile_totals(spark, sf001):
    prof = U.partition_profile(spark, sf001).toPandas()
    total = int(duck(sf001, "SELECT count(*) AS n FROM broker_messages")["n"][0])
    assert set(prof["layout"]) == {"input", "by_key", "by_key_salted"}
    for _, grp in prof.groupby("layout"):
        assert int(grp["rows"].sum()) == total
        assert math.isclose(grp["share"].sum(), 1.0, rel_tol=1e-9)
    # The hot sender lands whole in one hashed partition; salting spreads it.
    hot = int(duck(sf001, "SELECT count(*) AS n FROM broker_messages GROUP BY key ORDER BY n DESC LIMIT 1")["n"][0])
    assert prof[prof["layout"] == "by_key"]["rows"].max() >= hot
    assert prof[prof["layout"] == "by_key_salted"]["rows"].max() < prof[prof["layout"] == "by_key"]["rows"].max()


def test_partition_profile_matches_a_real_shuffle(spark, sf001):
    n = 8
    prof = U.partition_profile(spark, sf001, partitions=n).where(F.col("layout") == "by_key")
    want = (spark.read.parquet(f"{sf001}/broker_messages.parquet").select("key").repartition(n, "key")
            .groupBy(F.spark_partition_id().alias("partition")).count())
    got = {r["partition"]: r["rows"] for r in prof.collect()}
    assert got == {r["partition"]: r["count"] for r in want.collect()}
