import math

import pytest
from emberflow.plans import incidents as I
from emberflow.sources.files import data_files


def test_stratified_sample_within_bounds(spark, sf001):
    src = I.incidents(spark, sf001)
    n = {r.category: r["count"] for r in src.groupBy("category").count().collect()}
    got = {r.category: r["count"] for r in I.sample_stratified(spark, sf001).groupBy("category").count().collect()}
    for c, nc in n.items():
        f = 0.5 if c == "LARCENY/THEFT" else 0.1
        assert abs(got.get(c, 0) - nc * f) <= 4 * math.sqrt(nc * f) + 1
    assert I.sample_stratified(spark, sf001).exceptAll(src.select("incidntnum", "category", "pdid")).count() == 0


def test_stratified_exact_sizes(spark, sf001):
    d = I.incidents(spark, sf001).dropDuplicates(["pdid"])
    n = {r.category: r["count"] for r in d.groupBy("category").count().collect()}
    out = I.sample_stratified_exact(spark, sf001)
    got = {r.category: r["count"] for r in out.groupBy("category").count().collect()}
    for c, nc in n.items():
        f = 0.5 if c == "LARCENY/THEFT" else 0.1
        assert got.get(c, 0) == math.ceil(nc * f - 1e-9)
    assert out.select("pdid").distinct().count() == out.count()


def test_clustered_files_hold_one_district_sorted(spark, sf001):
    import pyarrow.parquet as pq
    df = I.clustered_write(spark, sf001)
    root = df.inputFiles()[0].rsplit("/pddistrict=", 1)[0]
    for f in data_files(spark, root, ".parquet"):
        local = f[len("file:"):] if f.startswith("file:") else f
        ids = pq.read_table(local, columns=["pdid"]).column("pdid").to_pylist()
        assert ids == sorted(ids)
        assert "/pddistrict=" in f


def test_clustered_files_tell_empty_text_from_null(spark):
    from emberflow.session import work_path
    from emberflow.sources.files import read_clustered, write_clustered
    rows = [(1, ""), (2, None), (3, "a/b=c"), (4, ""), (5, "x")]
    df = spark.createDataFrame(rows, "id long, district string")
    path = work_path(spark, "clustered")
    write_clustered(df, path, "district", "id")
    assert sorted(tuple(r) for r in read_clustered(spark, path, df.schema, "district").collect()) == rows
