"""Model quality metrics as aggregates over a table of predictions.

All metrics take any DataFrame with a label and a prediction or score column, so
they serve fitted models and fixed-rule predictions alike. Curves are built from
per-score counts: the data is reduced to one row per distinct score before any
ordering, so a global order only runs over the (much smaller) score table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.operators.aggregate import with_single_row
from emberflow.operators.order import running_sums


def regression_summary(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """n, MSE, RMSE, MAE and RMSLE; RMSLE skips (and counts) rows where a log is undefined."""
    p, a = F.col(prediction), F.col(label)
    ok = (p > -1) & (a > -1)
    sq_log = F.when(ok, F.pow(F.log1p(p) - F.log1p(a), 2))
    return (df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(p - a, 2)).alias("mse"),
                   F.avg(F.abs(p - a)).alias("mae"), F.avg(sq_log).alias("_msle"),
                   F.count_if(~ok).alias("log_skipped"))
            .select("n", "mse", F.sqrt("mse").alias("rmse"), "mae", F.sqrt("_msle").alias("rmsle"),
                    "log_skipped"))


def rmse(df: DataFrame, prediction: str, label: str) -> float | None:
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))).first()[0]


def confusion_summary(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """tp, fp, fn, tn, accuracy, error, precision, recall and F1; ratios over 0 are null."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
               F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    acc = F.try_divide(F.col("tp") + F.col("tn"), n)
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.select("tp", "fp", "fn", "tn", acc.cast("double").alias("accuracy"),
                     prec.cast("double").alias("precision"), rec.cast("double").alias("recall"))
            .select("tp", "fp", "fn", "tn", "accuracy", (1 - F.col("accuracy")).alias("error"), "precision",
                    "recall", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall")).alias("f1")))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score: the only input the curves need."""
    return df.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _cumulative(counts: DataFrame) -> DataFrame:
    """Cumulative positives and negatives from the highest score down, with totals."""
    c = running_sums(counts, [F.col("s").desc()], ["pos", "neg"])
    return c.select("s", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                    F.col("total_pos").alias("P"), F.col("total_neg").alias("N"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points (threshold, fpr, tpr) from the highest score down, after a first point
    (0, 0) at +Infinity; each row also carries the trapezoid area.

    Each segment's area needs only its own point and counts: the previous point is
    (tp - pos, fp - neg), so no lag over a global order is needed.
    """
    spark = df.sparkSession
    cum = _cumulative(score_counts(df, label, score))
    seg = F.try_divide(F.col("neg"), F.col("N")) * F.try_divide(2 * F.col("tp") - F.col("pos"), F.col("P")) / 2
    pts = cum.select(F.col("s").alias("threshold"),
                     F.try_divide(F.col("fp"), F.col("N")).cast("double").alias("fpr"),
                     F.try_divide(F.col("tp"), F.col("P")).cast("double").alias("tpr"),
                     seg.cast("double").alias("_seg"))
    area = pts.agg(F.sum("_seg").alias("area"))
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    curve = start.unionByName(pts.drop("_seg"))
    # The area is one number, attached to every point of the curve.
    return with_single_row(curve, area)


def pr_area(df: DataFrame, label: str, score: str) -> DataFrame:
    """Trapezoid area under precision-recall points taken at each distinct score from
    the top, starting at recall 0 with the first point's precision."""
    cum = _cumulative(score_counts(df, label, score))
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_n = F.col("tp") - F.col("pos") + F.col("fp") - F.col("neg")
    prev_prec = F.when(prev_n > 0, (F.col("tp") - F.col("pos")) / prev_n).otherwise(prec)
    seg = F.try_divide(F.col("pos"), F.col("P")) * (prec + prev_prec) / 2
    return cum.agg(F.sum(seg).alias("area"), F.max("P").alias("positives"), F.max("N").alias("negatives")).select(
        F.when(F.col("positives") > 0, F.col("area")).cast("double").alias("area"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"))


def roc_area(df: DataFrame, label: str, score: str) -> float | None:
    return roc_curve(df, label, score).select("area").first()[0]


def hard_label_roc_area(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """ROC area of 0/1 predictions: (TPR + TNR) / 2."""
    c = confusion_summary(df, label, prediction)
    return c.select(((F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
                      + F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))) / 2).alias("area"))


def multiclass_confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row per (label, prediction) pair: n, the label's precision and recall, and the
    overall accuracy; all from the pair counts (a table of at most k x k rows)."""
    pairs = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    by_label = Window.partitionBy("label")
    allw = Window.partitionBy()
    diag_l = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).over(by_label)
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).over(allw)
    # Precision of a label: its correct predictions over all predictions of it.
    predicted_as = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("_pred_n"))
    out = pairs.join(predicted_as, "label", "left").select(
        "label", "prediction", "n",
        F.try_divide(diag_l, F.col("_pred_n")).cast("double").alias("label_precision"),
        F.try_divide(diag_l, F.sum("n").over(by_label)).cast("double").alias("label_recall"),
        (correct / F.sum("n").over(allw)).alias("accuracy"))
    return out
