import math

import pytest
from pyspark.sql import functions as F

from emberflow.ml.metrics import confusion_summary, hard_label_roc_area, pr_area, roc_curve
from emberflow.plans import pages as P
from tests.oracle import assert_same

CASES = [
    (P.clean_numeric, P.CLEAN_NUMERIC_SQL),
    (P.impute, P.IMPUTE_SQL),
    (P.index_categories, P.INDEX_CATEGORIES_SQL),
    (P.bag_of_words, P.BAG_OF_WORDS_SQL),
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.pr_auc, P.PR_AUC_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def _golden(spark):
    rows = [(1, 1)] * 20 + [(0, 1)] * 30 + [(0, 0)] * 50
    return spark.createDataFrame(rows, "label int, prediction int")


def test_confusion_golden(spark):
    r = confusion_summary(_golden(spark), "label", "prediction").first()
    assert (r.tp, r.fp, r.fn, r.tn) == (20, 30, 0, 50)
    assert math.isclose(r.accuracy, 0.7) and math.isclose(r.precision, 0.4) and r.recall == 1.0


def test_hard_label_area_golden(spark):
    assert math.isclose(hard_label_roc_area(_golden(spark), "label", "prediction").first().area, 0.8125)


def test_roc_area_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 20))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    area = roc_curve(df, "label", "score").first().area
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(area, brute, rel_tol=1e-9)
    assert pr_area(df, "label", "score").first().area > 0


def test_split_weighted_shares(spark, sf001):
    s = P.split_weighted(spark, sf001)
    n = s.count()
    assert n == P.labelled(spark, sf001).count() and s.select("urlid").distinct().count() == n
    shares = {r.split: r["count"] / n for r in s.groupBy("split").count().collect()}
    for name, w in zip(P.SPLITS, [0.8, 0.1, 0.1]):
        assert abs(shares.get(name, 0) - w) <= 4 * math.sqrt(n * w * (1 - w)) / n
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, P.split_weighted(spark, sf001).collect()))


def test_page_tokens_are_not_broadcast(spark, tmp_path):
    pages = spark.range(50).select(F.col("id").alias("urlid"), F.lit('{"title": "red kite", "body": "over the hill"}').alias("boilerplate"))
    pages.write.parquet(str(tmp_path / "pages"))
    bag = P.bag_of_words_of(spark.read.parquet(str(tmp_path / "pages")))
    plan = bag._jdf.queryExecution().executedPlan().toString()
    sides = plan.split("BroadcastExchange")[1:]
    assert not any("Generate explode" in side.split("Scan")[0] for side in sides)
    assert [r.indices for r in bag.distinct().collect()[:1]] == [[0, 1, 2, 3]]
