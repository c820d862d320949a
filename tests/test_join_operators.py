from pyspark.sql import functions as F

from emberflow.operators.join import broadcast_if_small, skew_aware_join


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _without_auto_broadcast(spark, fn):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", old_aqe)


def test_broadcast_only_within_row_and_byte_bounds(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.createDataFrame([(i, "x" * 100) for i in range(10)], "k long, v string")

    def plans():
        return (_plan(big.join(broadcast_if_small(small), "k")),
                _plan(big.join(broadcast_if_small(small, max_rows=5), "k")),
                _plan(big.join(broadcast_if_small(small, max_bytes=500), "k")))

    within, too_many_rows, too_many_bytes = _without_auto_broadcast(spark, plans)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in too_many_rows and "SortMergeJoin" in too_many_rows
    assert "BroadcastHashJoin" not in too_many_bytes and "SortMergeJoin" in too_many_bytes


def test_skew_aware_join_equals_plain_join(spark):
    # One key holds most left rows; a null key and a key missing on the right are included.
    left = spark.createDataFrame([("hot", i) for i in range(500)] + [("a", 1), ("b", 2), (None, 3)],
                                 "key string, v int")
    right = spark.createDataFrame([("hot", 10), ("hot", 11), ("a", 12), (None, 13)], "key string, w int")
    for how in ["inner", "left"]:
        got = sorted(map(tuple, skew_aware_join(left, right, "key", how, share=0.2, fraction=1.0).collect()),
                     key=str)
        want = sorted(map(tuple, left.join(right, "key", how).collect()), key=str)
        assert got == want
