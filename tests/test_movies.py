import json

import pytest
from pyspark.sql import functions as F

from emberflow.operators.join import sorted_values_with_repeats
from emberflow.operators.order import previous_row
from emberflow.plans import movies as M
from tests.oracle import assert_same

CASES = [
    (M.count_distinct, M.COUNT_DISTINCT_SQL),
    (M.keyed_mean, M.KEYED_MEAN_SQL),
    (M.adjacent_pairs, M.ADJACENT_PAIRS_SQL),
    (M.zip_with_index, M.ZIP_WITH_INDEX_SQL),
    (M.lookup_key, M.LOOKUP_KEY_SQL),
    (M.join_full, M.JOIN_FULL_SQL),
    (M.join_right, M.JOIN_RIGHT_SQL),
    (M.join_anti, M.JOIN_ANTI_SQL),
    (M.cogroup, M.COGROUP_SQL),
    (M.broadcast_lookup, M.BROADCAST_LOOKUP_SQL),
    (M.snapshot_merge, M.SNAPSHOT_MERGE_SQL),
    (M.rating_hour_profile, M.RATING_HOUR_PROFILE_SQL),
    (M.rating_data_profile, M.RATING_DATA_PROFILE_SQL),
    (M.genre_labels, M.GENRE_LABELS_SQL),
    (M.clean_titles, M.CLEAN_TITLES_SQL),
    (M.parse_release_year, M.PARSE_RELEASE_YEAR_SQL),
    (M.bucketize, M.BUCKETIZE_SQL),
    (M.viewer_age_distribution, M.VIEWER_AGE_DISTRIBUTION_SQL),
    (M.zip_tables, M.ZIP_TABLES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_previous_row_golden(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 4), (2, 5), (2, 6)], "g int, v int")
    got = previous_row(df, ["g"], [F.col("v").asc()], ["v"], partitions=3)
    pairs = sorted((r.prev_v, r.v) for r in got.collect() if r.prev_v is not None)
    assert pairs == [(1, 2), (2, 3), (4, 5), (5, 6)]


def test_previous_row_hot_key_spans_partitions(spark):
    df = spark.range(0, 5000).select(F.lit(7).alias("g"), F.col("id").alias("v"))
    got = previous_row(df, ["g"], [F.col("v").asc()], ["v"], partitions=8)
    assert got.where(F.col("prev_v").isNull()).count() == 1
    assert got.where(F.col("v") - F.col("prev_v") != 1).count() == 0


def test_approx_distinct_by_key_within_bounds(spark, sf001):
    est = M.approx_distinct_by_key(spark, sf001)
    exact = M.ratings(spark, sf001).groupBy("movie_id").agg(F.count_distinct("user_id").alias("x"))
    rows = est.join(exact, "movie_id").collect()
    for r in rows:
        if r.x >= 100:
            assert abs(r.users_estimate - r.x) <= 0.15 * r.x
        else:
            assert abs(r.users_estimate - r.x) <= 2


def test_sorted_values_keep_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, 3), (1, None), (1, 3), (1, 1), (2, None)], "k int, v int")
    got = {r.k: r.vals for r in sorted_values_with_repeats(df, "k", "v", "vals").collect()}
    assert got == {1: [None, 1, 3, 3], 2: [None]}


def test_json_encode_round_trips(spark, sf001):
    out = M.json_encode(spark, sf001).collect()
    src = {r.user_id: r.asDict() for r in M.viewers(spark, sf001).collect()}
    assert len(out) == len(src)
    for r in out:
        parsed = json.loads(r.json)
        assert list(parsed) == [k for k in ["user_id", "age", "gender", "occupation", "zip_code"]
                                if src[r.user_id][k] is not None]
        assert all(parsed[k] == src[r.user_id][k] for k in parsed)


def test_zip_rejects_unequal_lengths(spark):
    a = spark.range(3)
    b = spark.range(4)
    with pytest.raises(ValueError):
        M.zip_by_position(a, [F.col("id")], b.withColumnRenamed("id", "j"), [F.col("j")])


def test_samples(spark, sf001):
    r = M.ratings(spark, sf001)
    n_total = r.count()
    s = M.sample_fraction(spark, sf001)
    assert abs(s.count() - 0.1 * n_total) <= 4 * (0.1 * n_total) ** 0.5 + 1
    assert s.exceptAll(r).count() == 0
    e = M.sample_n(spark, sf001, n=500)
    assert e.count() == 500 and e.exceptAll(r).count() == 0
    assert sorted(map(tuple, e.collect())) == sorted(map(tuple, M.sample_n(spark, sf001, n=500).collect()))
    w = M.sample_n(spark, sf001, n=700, with_replacement=True)
    assert w.count() == 700 and w.join(r.distinct(), M.RATING_COLUMNS, "left_anti").count() == 0
