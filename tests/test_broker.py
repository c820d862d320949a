import pytest
from pyspark.sql import functions as F

from emberflow.plans import broker as B
from emberflow.plans import streams as S
from tests.oracle import assert_same

CASES = [
    (B.group_collect, B.GROUP_COLLECT_SQL),
    (B.salted_aggregate, B.SALTED_AGGREGATE_SQL),
    (B.join_skewed, B.JOIN_SKEWED_SQL),
    (B.union_topics, B.UNION_TOPICS_SQL),
    (B.observed_counters, B.OBSERVED_COUNTERS_SQL),
    (B.stream_throughput, B.STREAM_THROUGHPUT_SQL),
    (B.heartbeat_decode_batch, B.HEARTBEAT_DECODE_SQL),
    (B.heartbeat_window_total, B.HEARTBEAT_WINDOW_TOTAL_SQL),
    (B.chat_top_words, B.CHAT_TOP_WORDS_SQL),
    (B.window_word_count, B.WINDOW_WORD_COUNT_SQL),
    (B.tokenize, B.TOKENIZE_SQL),
    (B.alert_heartbeat_join, B.ALERT_HEARTBEAT_JOIN_SQL),
    (S.heartbeat_decode, B.HEARTBEAT_DECODE_SQL),
    (S.heartbeat_window_counts, B.HEARTBEAT_WINDOW_COUNTS_SQL),
    (S.running_word_count, S.RUNNING_WORD_COUNT_SQL),
    (S.running_word_state, S.RUNNING_WORD_STATE_SQL),
    (S.critical_alerts_stream, S.CRITICAL_ALERTS_STREAM_SQL),
    (S.stream_idempotent_sink, S.NAME_TOTALS_SQL),
    (S.heartbeat_batch_counts, B.HEARTBEAT_BATCH_COUNTS_SQL),
    (S.heartbeat_publish, S.HEARTBEAT_PUBLISH_SQL),
    (S.alert_heartbeat_join, B.ALERT_HEARTBEAT_JOIN_SQL),
    (S.file_stream_word_count, S.FILE_STREAM_WORD_COUNT_SQL),
    (S.stream_socket_words, S.STREAM_SOCKET_WORDS_SQL),
    (S.window_word_count, B.WINDOW_WORD_COUNT_SQL),
    (S.alert_recovery, S.ALERT_RECOVERY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_within_bounds(spark, sf001):
    est = B.approx_distinct(spark, sf001).first()
    m = B.messages(spark, sf001)
    exact = m.agg(F.count_distinct("key").alias("k"), F.count_distinct("value").alias("v")).first()
    for e, x in ((est.keys_estimate, exact.k), (est.values_estimate, exact.v)):
        assert e == x if x < 100 else abs(e - x) <= 0.15 * x


def test_chat_top_words_stream_equals_batch(spark, sf001):
    assert_same(S.chat_top_words_stream(spark, sf001), sf001, B.CHAT_TOP_WORDS_SQL)


def test_models_can_be_fitted_after_counting(spark, sf001):
    from pyspark.ml.classification import LinearSVC, LogisticRegression
    from pyspark.ml.functions import array_to_vector

    B.observed_counters(spark, sf001).count()
    rows = spark.range(20).select((F.col("id") % 2).alias("label"),
                                  array_to_vector(F.array(F.col("id").cast("double"))).alias("features"))
    for model in (LogisticRegression(maxIter=2), LinearSVC(maxIter=2)):
        assert model.fit(rows).evaluate(rows).predictions.count() == 20
