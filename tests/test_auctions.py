import pytest
from pyspark.sql import functions as F
from emberflow.plans import auctions as A
from tests.oracle import assert_same

CASES = [
    (A.aggregate_by_key, A.AGGREGATE_BY_KEY_SQL),
    (A.histogram, A.HISTOGRAM_SQL),
    (A.auction_report, A.AUCTION_REPORT_SQL),
    (A.bottom_k, A.BOTTOM_K_SQL),
    (A.filter_range, A.FILTER_RANGE_SQL),
    (A.distinct_rows, A.DISTINCT_ROWS_SQL),
    (A.set_subtract, A.SET_SUBTRACT_SQL),
    (A.set_intersect, A.SET_INTERSECT_SQL),
    (A.sort_auctions, A.SORT_AUCTIONS_SQL),
    (A.top_n_per_group, A.TOP_N_PER_GROUP_SQL),
    (A.purchase_summary, A.PURCHASE_SUMMARY_SQL),
    (A.udf_scalar, A.UDF_SCALAR_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_subtract_keeps_left_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r.v for r in A.subtract_keep_left(left, right).collect()) == [1, 1]


def test_unique_id_is_unique(spark, sf001):
    df = A.unique_id(spark, sf001)
    n = df.count()
    assert df.select("row_id").distinct().count() == n == spark.read.parquet(f"{sf001}/auction_bids.parquet").count()
    assert df.where(F.col("row_id") < 0).count() == 0
