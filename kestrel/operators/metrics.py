"""Evaluation operators over prediction tables: accuracy, confusion
matrices, regression errors, trend lines, ROC AUC/Gini and KS, and a majority
vote. Each is one grouped aggregate (running totals use range-bucket offsets,
never an unpartitioned window over rows)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    return df.agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"), F.count("*").alias("n_rows"))


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """Counts for every (actual, predicted) pair of ``classes`` (empty pairs
    included), row shares and error shares (zero on the diagonal)."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], ["actual", "predicted"])
    counts = df.groupBy(F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(F.count("*").alias("n"))
    full = grid.join(counts, ["actual", "predicted"], "left").fillna({"n": 0})
    share = F.coalesce(F.try_divide(F.col("n"), F.sum("n").over(Window.partitionBy("actual"))), F.lit(0.0))
    return full.select("actual", "predicted", F.col("n").alias("n_points"), share.alias("row_share")).withColumn(
        "error_share", F.when(F.col("actual") == F.col("predicted"), 0.0).otherwise(F.col("row_share")))


def regression_errors(df: DataFrame, label: str, pred: str) -> DataFrame:
    """RMSE on the log scale and MAE on the original scale (``exp(x) - 1``);
    a missing prediction counts as 0."""
    p = F.coalesce(F.col(pred), F.lit(0.0))
    return df.agg(F.sqrt(F.avg(F.pow(p - F.col(label), 2))).alias("rmse_log"),
                  F.avg(F.abs(F.expm1(p) - F.expm1(F.col(label)))).alias("mae"))


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                  F.regr_r2(y, x).alias("r2"))


def cumulative_class_share(df: DataFrame, score: str, label: str, buckets: int = 1024) -> DataFrame:
    """Per distinct score (ascending, scores in [0, 1]): bad (label 1) and good
    counts and cumulative shares, via range buckets and bucket offsets."""
    per = df.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("n_bad"), F.count_if(F.col(label) == 0).alias("n_good"))
    per = per.withColumn("_b", F.least(F.floor(F.col("score") * buckets), F.lit(buckets - 1)).cast("int"))
    tot = per.groupBy("_b").agg(F.sum("n_bad").alias("tb"), F.sum("n_good").alias("tg"))
    prior = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select("_b", F.coalesce(F.sum("tb").over(prior), F.lit(0)).alias("ob"),
                     F.coalesce(F.sum("tg").over(prior), F.lit(0)).alias("og"),
                     F.sum("tb").over(Window.partitionBy()).alias("ab"),
                     F.sum("tg").over(Window.partitionBy()).alias("ag"))
    upto = Window.partitionBy("_b").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    out = per.join(off, "_b").select(
        "score", "n_bad", "n_good",
        F.try_divide(F.col("ob") + F.sum("n_bad").over(upto), F.col("ab")).alias("cum_bad_share"),
        F.try_divide(F.col("og") + F.sum("n_good").over(upto), F.col("ag")).alias("cum_good_share"))
    return out.withColumn("gap", F.abs(F.col("cum_bad_share") - F.col("cum_good_share")))


def ks_statistic(df: DataFrame, score: str, label: str) -> DataFrame:
    return cumulative_class_share(df, score, label).agg(F.max("gap").alias("ks"))


def gini(df: DataFrame, score: str, label: str) -> DataFrame:
    """ROC AUC with tied scores counting one half, and ``2 AUC - 1``: per
    distinct score, its bads times the goods scored below plus half those at
    the same score."""
    cur = cumulative_class_share(df, score, label)
    per = cur.select("n_bad", "n_good", "cum_good_share")
    tot = per.agg(F.sum("n_bad").alias("b"), F.sum("n_good").alias("g"))
    j = per.withColumn("_one", F.lit(1)).join(tot.withColumn("_one", F.lit(1)), "_one")
    below = F.col("cum_good_share") * F.col("g") - F.col("n_good")
    res = j.agg(F.first("b").alias("b"), F.first("g").alias("g"),
                F.sum(F.col("n_bad") * (below + 0.5 * F.col("n_good"))).alias("w"))
    auc = F.when((F.col("b") > 0) & (F.col("g") > 0), F.col("w") / (F.col("b") * F.col("g")))
    return res.select(auc.alias("auc"), (2 * auc - 1).alias("gini"))


def hard_vote(df: DataFrame, prediction_cols: Sequence[str], classes: Sequence) -> DataFrame:
    """Majority class of several prediction columns; ties go to the class that
    comes first in ``classes``."""
    cands = F.array(*[F.struct(
        (-sum(F.when(F.col(c) == F.lit(k), 1).otherwise(0) for c in prediction_cols)).alias("neg"),
        F.lit(i).alias("i"), F.lit(k).alias("k")) for i, k in enumerate(classes)])
    return df.withColumn("vote", F.array_min(cands)["k"])
