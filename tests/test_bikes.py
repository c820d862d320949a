import pytest

from emberflow.ml.features import one_hot_index
from emberflow.plans import bikes as B
from tests.oracle import assert_same

CASES = [
    (B.global_aggregates, B.GLOBAL_AGGREGATES_SQL),
    (B.describe_numeric, B.DESCRIBE_NUMERIC_SQL),
    (B.pivot_multi, B.PIVOT_MULTI_SQL),
    (B.one_hot, B.ONE_HOT_SQL),
    (B.standardize, B.STANDARDIZE_SQL),
    (B.decode_codes, B.DECODE_CODES_SQL),
    (B.transform_target, B.TRANSFORM_TARGET_SQL),
    (B.regression_metrics, B.REGRESSION_METRICS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_one_hot_has_one_slot_set_per_column(spark, sf001):
    rows = B.one_hot(spark, sf001).collect()
    assert all(sum(r.encoded) == len(B.CALENDAR) for r in rows)


def test_one_hot_of_many_values_stays_sparse(spark):
    n = 100_000
    rows = spark.range(n).selectExpr("id", "concat('v', lpad(id, 6, '0')) as code", "if(id % 3 = 0, null, 'x') as kind")
    index = one_hot_index(rows, ["code", "kind"])
    assert index.sizes == [n, 1]
    new = spark.createDataFrame([(-1, "unknown", "x")], "id long, code string, kind string")
    found = {r.id: r.encoded for r in index.encode(rows.where("id in (0, 5, 99999)").union(new), "encoded").collect()}
    assert {i: (v.size, v.indices.tolist()) for i, v in found.items()} == {
        0: (n + 1, [0]), 5: (n + 1, [5, n]), 99999: (n + 1, [99999]), -1: (n + 1, [n])}


def test_one_hot_without_values(spark):
    empty = spark.createDataFrame([(1, None)], "id long, code string")
    assert one_hot_index(empty, ["code"]).encode(empty, "encoded").first().encoded.size == 0
