"""Jobs over the evergreen page-classification input: numeric cleaning, imputation,
category indexes, bag of words, weighted splits and fixed-rule quality metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.ml.features import parse_number
from emberflow.ml.metrics import confusion_summary, hard_label_roc_area, pr_area, roc_curve
from emberflow.operators.aggregate import with_single_row
from emberflow.operators.join import broadcast_if_small
from emberflow.operators.order import dense_index, running_sums
from emberflow.sources.tables import load

# The 22 numeric text fields of a page, in table order.
NUMERIC_FIELDS = ["alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
                  "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased",
                  "frametagratio", "hasdomainlink", "html_ratio", "image_ratio", "is_news", "lengthylinkdomain",
                  "linkwordscore", "news_front_page", "non_markup_alnum_characters", "numberoflinks",
                  "numwords_in_url", "parametrizedlinkratio", "spelling_errors_ratio"]

# Default stop words of the bag-of-words job.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "do", "for", "in", "is", "it", "of", "on", "or",
              "the", "to", "was", "with"]


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evergreen pages, one row per urlid (rows sharing a urlid are copies)."""
    return load(spark, base_dir, "evergreen_pages").dropDuplicates(["urlid"])


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages(spark, base_dir).where(F.col("label").isNotNull())


def numeric_features(clamp: bool = False):
    """The 22 fields as doubles; '?', empty or unparseable text is 0.0; optional clamp at 0."""
    vals = [F.coalesce(parse_number(F.col(c)), F.lit(0.0)) for c in NUMERIC_FIELDS]
    if clamp:
        vals = [F.greatest(v, F.lit(0.0)) for v in vals]
    return F.array(*vals)


def clean_numeric(spark: SparkSession, base_dir: str, clamp: bool = False) -> DataFrame:
    """Page feature text fields as an array of 22 doubles (optionally clamped at 0)."""
    return pages(spark, base_dir).select("urlid", numeric_features(clamp).alias("features"))


def _dedup_sql(table: str = "evergreen_pages") -> str:
    return f"(SELECT DISTINCT ON (urlid) * FROM {table})"


CLEAN_NUMERIC_SQL = ("SELECT urlid, [" + ", ".join(f"coalesce(TRY_CAST({c} AS DOUBLE), 0.0)" for c in NUMERIC_FIELDS)
                     + "] AS features FROM " + _dedup_sql())


@dataclass
class Imputed:
    values: DataFrame
    stats: DataFrame


def impute_of(rows: DataFrame, fields: list[str]) -> Imputed:
    """Fill missing values with the lower median of the valid ones, per feature.

    The medians are exact without putting a feature's values in one task: equal values
    are counted first, so a very common one is a single row, and the median is the value
    at which the running count over (feature, value) reaches half of the feature's rows.
    """
    long = rows.select("urlid", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), parse_number(F.col(c)).alias("v")) for c in fields])))
    valid = long.where(F.col("v").isNotNull())
    stats = long.groupBy("feature").agg(F.count("v").alias("n"), F.avg("v").alias("mean"),
                                        F.count_if(F.col("v").isNull()).alias("missing"))
    before = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("feature", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("off"))
    counts = valid.groupBy("feature", "v").agg(F.count(F.lit(1)).alias("c"))
    running = running_sums(counts, [F.col("feature").asc(), F.col("v").asc()], ["c"])
    half = offsets.where("n > 0").select("feature", (F.col("off") + F.ceil(F.col("n") / 2)).alias("half"))
    medians = (running.join(F.broadcast(half), "feature").where("cum_c >= half and cum_c - c < half")
               .select("feature", F.col("v").alias("median")))
    stats = stats.join(medians, "feature", "left").select("feature", "mean", "median",
                                                          F.col("missing").cast("bigint"))
    filled = long.join(F.broadcast(stats.select("feature", "median")), "feature").select(
        "urlid", "feature", F.coalesce("v", "median").alias("value"), F.col("v").isNull().alias("imputed"))
    return Imputed(filled, stats)


def impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page feature, with missing values filled by the feature's median."""
    return impute_of(pages(spark, base_dir), NUMERIC_FIELDS).values


IMPUTE_SQL = """
WITH p AS """ + _dedup_sql() + """,
l AS (SELECT urlid, f.feature, f.v FROM p, LATERAL (SELECT unnest([""" + ", ".join(
    f"{{'feature': '{c}', 'v': TRY_CAST({c} AS DOUBLE)}}" for c in NUMERIC_FIELDS) + """]) AS f) AS t(f)),
r AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY feature) AS n FROM l WHERE v IS NOT NULL),
m AS (SELECT feature, v AS median FROM r WHERE rn = CAST(ceil(n / 2) AS BIGINT))
SELECT urlid, l.feature, coalesce(l.v, m.median) AS value, l.v IS NULL AS imputed FROM l LEFT JOIN m USING (feature)
"""


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page category to a dense index 0..k-1 in ascending order of the category text."""
    p = pages(spark, base_dir)
    cats = p.select("alchemy_category").distinct()
    ranked = cats.select("alchemy_category",
                         (F.row_number().over(Window.orderBy("alchemy_category")) - 1).cast("int").alias("category_index"))
    return p.select("urlid", "alchemy_category").join(broadcast_if_small(ranked, 100_000), "alchemy_category").select(
        "urlid", "alchemy_category", "category_index")


INDEX_CATEGORIES_SQL = """
WITH p AS """ + _dedup_sql() + """,
c AS (SELECT alchemy_category, CAST(row_number() OVER (ORDER BY alchemy_category) - 1 AS INTEGER) AS category_index
      FROM (SELECT DISTINCT alchemy_category FROM p))
SELECT urlid, alchemy_category, category_index FROM p JOIN c USING (alchemy_category)
"""


def page_tokens(rows: DataFrame, stop_words: list[str]) -> DataFrame:
    """Distinct (urlid, token): title and body text, lower-cased, runs of letters and
    digits, short tokens and stop words dropped, a trailing 's' cut from longer tokens."""
    title = F.coalesce(F.get_json_object("boilerplate", "$.title"), F.lit(""))
    body = F.coalesce(F.get_json_object("boilerplate", "$.body"), F.lit(""))
    text = F.lower(F.concat_ws(" ", title, body))
    toks = rows.select("urlid", F.explode(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), 1)).alias("t"))
    kept = toks.where((F.char_length("t") >= 2) & ~F.col("t").isin(*stop_words))
    stem = F.when((F.char_length("t") > 3) & F.col("t").endswith("s"), F.expr("substr(t, 1, char_length(t) - 1)")
                  ).otherwise(F.col("t"))
    return kept.select("urlid", stem.alias("token")).distinct()


def bag_of_words_of(rows: DataFrame, stop_words: list[str] | None = None, min_pages: int = 5) -> DataFrame:
    """Binary bag-of-words: per page the sorted vocabulary indexes of its tokens.

    The vocabulary (tokens in at least ``min_pages`` pages, by page count then token)
    is numbered by a range-partitioned dense index and joined back, so no page's tokens pass
    through the driver. Spark estimates the tokens by the size of the stored, compressed
    pages, so it must be told not to broadcast them.
    """
    tokens = page_tokens(rows, stop_words or STOP_WORDS)
    df = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    vocab = dense_index(df, [F.col("pages").desc(), F.col("token").asc()], "index").select(
        "token", F.col("index").cast("int"))
    known = tokens.hint("merge").join(broadcast_if_small(vocab, 100_000), "token")
    hits = known.groupBy("urlid").agg(F.sort_array(F.collect_set("index")).alias("indices"))
    return (rows.select("urlid").join(hits.hint("merge"), "urlid", "left")
            .select("urlid", F.coalesce("indices", F.array().cast("array<int>")).alias("indices")))


def bag_of_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return bag_of_words_of(pages(spark, base_dir))


BAG_OF_WORDS_SQL = r"""
WITH p AS """ + _dedup_sql() + r""",
t0 AS (SELECT urlid, unnest(regexp_extract_all(lower(concat_ws(' ', coalesce(json_extract_string(boilerplate, '$.title'), ''),
                                                      coalesce(json_extract_string(boilerplate, '$.body'), ''))),
                                   '([\pL\pN]+)', 1)) AS t FROM p),
t1 AS (SELECT DISTINCT urlid, CASE WHEN length(t) > 3 AND suffix(t, 's') THEN substr(t, 1, length(t) - 1) ELSE t END AS token
       FROM t0 WHERE length(t) >= 2 AND t NOT IN (""" + ", ".join(f"'{w}'" for w in STOP_WORDS) + r""")),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS INTEGER) AS idx
      FROM t1 GROUP BY token HAVING count(*) >= 5),
h AS (SELECT urlid, list(DISTINCT idx ORDER BY idx) AS indices FROM t1 JOIN v USING (token) GROUP BY urlid)
SELECT p.urlid, coalesce(h.indices, []::INTEGER[]) AS indices FROM p LEFT JOIN h USING (urlid)
"""


def hash_split(df: DataFrame, key: str, weights: list[float], names: list[str], seed: int = 17) -> DataFrame:
    """Assign each row to one named split by a seeded hash of ``key``: deterministic,
    independent of partitioning, with shares following the normalised weights."""
    total = float(sum(weights))
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 52) - 1)).cast("double") / F.lit(float(1 << 52)))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)


SPLITS = ["train", "validation", "test"]


def split_weighted(spark: SparkSession, base_dir: str, weights: list[float] | None = None, seed: int = 17) -> DataFrame:
    """Labelled pages split into train, validation and test by weights (default 8:1:1)."""
    return hash_split(labelled(spark, base_dir), "urlid", weights or [8, 1, 1], SPLITS, seed).select("urlid", "split")


def rule_prediction():
    """Stand-in prediction: 1 when the category is known and avglinksize > 2.0."""
    return F.when((F.col("alchemy_category") != "?") & (F.coalesce(parse_number(F.col("avglinksize")), F.lit(0.0)) > 2.0),
                  F.lit(1)).otherwise(F.lit(0))


def link_score():
    return F.coalesce(parse_number(F.col("avglinksize")), F.lit(0.0))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and ratios of the fixed-rule page prediction."""
    return confusion_summary(labelled(spark, base_dir).withColumn("prediction", rule_prediction()), "label", "prediction")


CLASSIFICATION_METRICS_SQL = """
WITH p AS (SELECT label, CASE WHEN alchemy_category <> '?' AND coalesce(TRY_CAST(avglinksize AS DOUBLE), 0.0) > 2.0
                              THEN 1 ELSE 0 END AS pr FROM """ + _dedup_sql() + """ WHERE label IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND pr = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pr = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND pr = 0) AS fn, count(*) FILTER (WHERE label = 0 AND pr = 0) AS tn FROM p),
r AS (SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
             tp / nullif(tp + fn, 0) AS recall FROM c)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn, accuracy, 1 - accuracy AS error,
       precision, recall, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r
"""


def roc_auc(spark: SparkSession, base_dir: str, hard_labels: bool = False) -> DataFrame:
    """ROC curve and area of the link-size score (or of the rule prediction) against labels."""
    lab = labelled(spark, base_dir)
    if hard_labels:
        pred = lab.withColumn("prediction", rule_prediction())
        area = hard_label_roc_area(pred, "label", "prediction")
        return with_single_row(roc_curve(pred, "label", "prediction").drop("area"), area)
    return roc_curve(lab.withColumn("score", link_score()), "label", "score")


ROC_AUC_SQL = """
WITH s AS (SELECT coalesce(TRY_CAST(avglinksize AS DOUBLE), 0.0) AS s, label FROM """ + _dedup_sql() + """ WHERE label IS NOT NULL),
c AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY s),
k AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c),
pts AS (SELECT s AS threshold, fp / nullif(N, 0) AS fpr, tp / nullif(P, 0) AS tpr,
               (neg / nullif(N, 0)) * ((2 * tp - pos) / nullif(P, 0)) / 2 AS seg FROM k),
a AS (SELECT sum(seg) AS area FROM pts)
SELECT threshold, fpr, tpr, area FROM (SELECT threshold, fpr, tpr FROM pts UNION ALL SELECT 'infinity'::DOUBLE, 0.0, 0.0), a
"""


def pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the precision-recall curve of the link-size score."""
    return pr_area(labelled(spark, base_dir).withColumn("score", link_score()), "label", "score")


PR_AUC_SQL = """
WITH s AS (SELECT coalesce(TRY_CAST(avglinksize AS DOUBLE), 0.0) AS s, label FROM """ + _dedup_sql() + """ WHERE label IS NOT NULL),
c AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY s),
k AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c),
g AS (SELECT *, tp / (tp + fp) AS pr, CASE WHEN tp - pos + fp - neg > 0 THEN (tp - pos) / (tp - pos + fp - neg)
                                       ELSE tp / (tp + fp) END AS pp FROM k)
SELECT CASE WHEN max(P) > 0 THEN sum((pos / nullif(P, 0)) * (pr + pp) / 2) END AS area,
       coalesce(max(P), 0)::BIGINT AS positives, coalesce(max(N), 0)::BIGINT AS negatives FROM g
"""
