"""Column profiling: missing values, numeric and categorical summaries,
skewness, box-plot numbers, histograms, pairwise correlation and association
tests, all for many columns in one pass each.

Per-column statistics run as one global aggregate over all listed columns
(partial aggregates per task, one small merge), and the one-row result is
turned into one row per column. Value frequencies are grouped counts keyed by
(column, value), so a frequent value is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _stack(df_one_row: DataFrame, cols: Sequence[str], stats: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<stat>__<i>`` into one row per
    listed column, without a shuffle."""
    structs = [F.struct(F.lit(c).alias("column"), *[F.col(f"{s}__{i}").cast(t).alias(s) for s, t in stats.items()])
               for i, c in enumerate(cols)]
    return df_one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Type and number of NULLs of every column that has any."""
    fields = df.schema.fields
    aggs = [F.count("*").alias("n")] + [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n_null__{i}")
                                        for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"n_null__{i}").alias("n_null"), (F.col(f"n_null__{i}") / F.col("n")).alias("share_null"))
               for i, f in enumerate(fields)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*").where("n_null > 0")


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{i}"), F.avg(x).alias(f"mean__{i}"), F.stddev_samp(x).alias(f"stddev__{i}"),
                 F.min(x).alias(f"min__{i}"), F.max(x).alias(f"max__{i}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q__{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n__{i}").alias("n"), F.col(f"mean__{i}").alias("mean"),
                        F.col(f"stddev__{i}").alias("stddev"), F.col(f"min__{i}").alias("min"),
                        F.col(f"q__{i}")[0].alias("q1"), F.col(f"q__{i}")[1].alias("median"),
                        F.col(f"q__{i}")[2].alias("q3"), F.col(f"max__{i}").alias("max"))
               for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def long_values(df: DataFrame, cols: Sequence[str], value_type: str = "string", keep: Sequence[str] = ()) -> DataFrame:
    """(column, value) rows for the listed columns (NULL values kept)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value"))
                                for c in cols])).alias("p")
    return df.select(*keep, pairs).select(*keep, "p.column", "p.value")


def categorical_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, distinct values, most frequent value (smallest on a tie) and its count."""
    counts = long_values(df, cols).groupBy("column", "value").agg(F.count("*").alias("c"))
    present = F.col("value").isNotNull()
    per = counts.groupBy("column").agg(
        F.sum(F.when(present, F.col("c")).otherwise(0)).alias("n"),
        F.count_if(present).alias("n_distinct"),
        F.min(F.when(present, F.struct((-F.col("c")).alias("neg"), F.col("value").alias("value")))).alias("top"),
    )
    return per.select("column", "n", "n_distinct", F.col("top.value").alias("top"),
                      (-F.col("top.neg")).alias("top_count"))


def skewness_type3(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column n and ``g1 * ((n-1)/n)^1.5`` (NULL when n < 3 or constant)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        n = F.count(x)
        g1 = F.skewness(x)
        aggs += [n.alias(f"n__{i}"), F.when(n >= 3, g1 * F.pow((n - 1) / n, 1.5)).alias(f"skewness__{i}")]
    return _stack(df.agg(*aggs), cols, {"n": "bigint", "skewness": "double"})


def boxplot_stats(long: DataFrame, coef: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per ``column`` of a
    (column, value) table; two grouped passes, the fences joined back as one
    row per column."""
    vals = long.where(F.col("value").isNotNull())
    q = vals.groupBy("column").agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select("column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumns({"lower_fence": F.col("q1") - coef * (F.col("q3") - F.col("q1")),
                       "upper_fence": F.col("q3") + coef * (F.col("q3") - F.col("q1"))})
    joined = vals.join(q.select("column", "lower_fence", "upper_fence"), "column")
    w = joined.groupBy("column").agg(
        F.min(F.when(F.col("value") >= F.col("lower_fence"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("upper_fence"), F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias(
            "n_outliers"),
    )
    return q.join(w, "column").select("column", "q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low",
                                      "whisker_high", "n_outliers")


def equal_width_histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Counts of ``bins`` equal-width bins between the minimum and maximum
    (the maximum in the last bin), all bins listed even when empty. The range
    is one aggregate whose two numbers become literals of the binning
    expression."""
    spark = values.sparkSession
    lo, hi = values.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n_houses bigint")
    width = (hi - lo) / bins
    b = F.lit(1) if hi == lo else F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    counts = values.select(b.cast("int").alias("bin")).groupBy("bin").agg(F.count("*").alias("n_houses"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if hi == lo:
        lower, upper = F.lit(lo), F.lit(lo)
    else:
        lower = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
        upper = F.lit(lo) + F.col("bin") * F.lit(width)
    return grid.join(counts, "bin", "left").select(
        "bin", lower.cast("double").alias("lower"), upper.cast("double").alias("upper"),
        F.coalesce("n_houses", F.lit(0)).cast("bigint").alias("n_houses"))


def lower_hinge(values: Sequence[float]) -> float | None:
    """Median of the lower half of the sorted values, the middle value
    included when their count is odd (Tukey's lower hinge)."""
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    half = v[: (len(v) + 1) // 2]
    m = len(half)
    return half[m // 2] if m % 2 else (half[m // 2 - 1] + half[m // 2]) / 2


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> dict:
    """Pairwise-complete sums for every column pair in one pass: per pair the
    number of rows where both are present and, over those rows, the sums,
    sums of squares and cross products. Values are shifted by the column means
    first for accuracy. Each partition returns six p x p matrices; Spark sums
    them element-wise."""
    p = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(p)])
    names = [f"x{i}" for i in range(p)]

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf[names].to_numpy(float) - shift
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(float)
            parts = [mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0]
            acc = parts if acc is None else [a + b for a, b in zip(acc, parts)]
        if acc is not None:
            yield pd.DataFrame({"m": [np.concatenate([a.ravel() for a in acc]).tolist()]})

    sel = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    partial = sel.mapInPandas(run, "m array<double>")
    cells = partial.select(F.posexplode("m").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    row = cells.agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("c")).select("c.v").first()
    flat = np.array(row[0], dtype=float)
    n, sx, sxx, sxy = (flat[k * p * p:(k + 1) * p * p].reshape(p, p) for k in range(4))
    return {"n": n, "sx": sx, "sxx": sxx, "sxy": sxy}


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Pearson correlation of every column pair over rows where both are
    present; NaN where either side is constant there."""
    m = pairwise_moments(df, cols)
    n, sx, sxx, sxy = m["n"], m["sx"], m["sxx"], m["sxy"]
    sy, syy = sx.T, sxx.T
    with np.errstate(invalid="ignore", divide="ignore"):
        vx = n * sxx - sx * sx
        vy = n * syy - sy * sy
        cov = n * sxy - sx * sy
        ok = (n >= 2) & (vx > 1e-12 * n * sxx) & (vy > 1e-12 * n * syy)
        r = np.where(ok, cov / np.sqrt(np.where(ok, vx * vy, 1.0)), np.nan)
    return np.clip(r, -1, 1)


def average_ranks(long: DataFrame, value: str = "value", by: Sequence[str] = ("column",), rank_col: str = "rank"
                  ) -> DataFrame:
    """Average rank of each distinct ``value`` within ``by`` (tied values
    share the mean of their ranks), from grouped counts and a running sum over
    the distinct values."""
    counts = long.groupBy(*by, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_c").over(w), F.lit(0))
    return counts.select(*by, value, (below + (F.col("_c") + 1) / 2.0).alias(rank_col))


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL, not an error, when a side is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
