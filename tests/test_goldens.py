"""Small worked examples with known answers."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from emberflow.functions.catalog import genre_names
from emberflow.operators.join import cogroup_two, sorted_values_with_repeats
from emberflow.plans.auctions import max_bid_sum_per_item, subtract_keep_left
from emberflow.plans.logs import count_words
from emberflow.sources.files import read_json_lines, read_merged


def test_people_json_absent_field_is_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up people records for the test.
    rows = [{"name": "Michael"}, {"name": "Andy", "age": 30}, {"name": "Justin", "age": 19}, {"name": "Ann", "age": 30}]
    with open(os.path.join(folder, "people.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows))
    df = read_json_lines(spark, folder)
    assert df.where(F.col("age") > 21).count() == 2
    counts = {r.age: r["count"] for r in df.groupBy("age").count().collect()}
    assert counts == {None: 1, 19: 1, 30: 2}


def test_merge_schema_golden(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(v, v * v) for v in range(1, 4)], "value int, square int").write.parquet(f"{root}/key=1")
    spark.createDataFrame([(v, v ** 3) for v in range(1, 4)], "value int, cube int").write.parquet(f"{root}/key=2")
    df = read_merged(spark, root)
    assert sorted(df.columns) == ["cube", "key", "square", "value"] and df.count() == 6
    assert df.where((F.col("key") == 1) & F.col("cube").isNotNull()).count() == 0


def test_cogroup_golden(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, v string")
    right = spark.createDataFrame([(5, "x"), (1, "y"), (1, "z"), (4, "w")], "k int, v string")
    lg = left.groupBy("k").agg(F.collect_list("v").alias("l"))
    rg = right.groupBy("k").agg(F.collect_list("v").alias("r"))
    got = {r.k: (len(r.l), len(r.r)) for r in cogroup_two(lg, rg, "k", "l", "r").collect()}
    assert got == {1: (1, 2), 2: (1, 0), 3: (1, 0), 4: (1, 1), 5: (0, 1)}


def test_set_operations_golden(spark):
    a = spark.createDataFrame([(v,) for v in [3, 1, 2, 5, 5]], "v int")
    b = spark.createDataFrame([(5,), (6,)], "v int")
    c = spark.createDataFrame([(2,), (7,)], "v int")
    assert a.unionByName(b).unionByName(c).count() == 9
    assert [r.v for r in a.intersect(b).collect()] == [5]
    assert sorted(r.v for r in subtract_keep_left(a, b).collect()) == [1, 2, 3]


def test_genre_names_golden(spark):
    flags = [0] * 19
    for i in (3, 4, 5):
        flags[i] = 1
    df = spark.createDataFrame([(flags,), ([0] * 19,)], "f array<int>")
    got = [r.g for r in df.select(genre_names(F.col("f")).alias("g")).collect()]
    assert got == [["Animation", "Children's", "Comedy"], []]


def test_batch_word_counts_golden(spark):
    # Made-up batch of eight words.
    df = spark.createDataFrame([("apple banana apple orange",), ("cherry apple banana apple",)], "line string")
    assert {r.word: r.n for r in count_words(df).collect()} == {"apple": 4, "banana": 2, "cherry": 1, "orange": 1}


def test_max_bid_sum_counts_each_spelling_once(spark):
    rows = [("a1", 10.0, "Film Camera"), ("a1", 12.0, "film camera "), ("a2", 5.0, "film camera"),
            ("a2", 5.0, "film camera"), ("a3", 7.0, "pocket watch")]
    df = spark.createDataFrame(rows, "auctionid string, bid double, item string")
    got = {r.item: r.max_bid_sum for r in max_bid_sum_per_item(df, 100.0).collect()}
    assert got == {"film camera": 117.0, "pocket watch": 107.0}


def test_sorted_values_with_nulls_first(spark):
    df = spark.createDataFrame([(1, 2), (1, None), (1, 2)], "k int, v int")
    assert sorted_values_with_repeats(df, "k", "v", "vs").first().vs == [None, 2, 2]


def test_genre_mask_members_round_trip(spark):
    from emberflow.functions.catalog import genre_mask, mask_members

    flags = [[1] + [0] * 18, [0, 1, 0, 1] + [0] * 14 + [1], None, [0, 1]]
    df = spark.createDataFrame([(f,) for f in flags], "f array<int>")
    got = [(r.m, r.bits) for r in df.select(genre_mask(F.col("f")).alias("m"))
           .select("m", mask_members(F.col("m"), 18).alias("bits")).collect()]
    # Position 0 (unknown) is left out; a short or null flag list reads as unset positions.
    assert got == [(0, []), ((1 << 0) | (1 << 2) | (1 << 17), [0, 2, 17]), (0, []), (1, [0])]
