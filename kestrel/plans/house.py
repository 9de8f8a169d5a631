"""House-price jobs: profiling, feature selection, cleaning and penalised
log-price models with cross-validation, validation and submission.

Models work on ``house_clean`` (see ``clean_houses``) with text columns as
indicators (the alphabetically first level dropped) and numbers standardised
with training statistics. Every fit comes from one distributed Gram aggregate
of the design (``operators.linear``): all penalties and folds are solved from
the per-fold cross-product matrices without another pass over the rows.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import linear as lin
from kestrel.operators import profile as prof
from kestrel.operators.sampling import exact_split, hash_rank
from kestrel.session import state_path
from kestrel.sources.sinks import write_headed_csv
from kestrel.sources.tables import read_table

SPLIT_SEED = 20
FOLD_SEED = 42
EN_ALPHA = 0.1

# Text columns where NULL means the house lacks the feature.
ABSENT_MEANS_NONE = (
    "alley", "bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type1", "bsmt_fin_type2", "fireplace_qu",
    "garage_type", "garage_finish", "garage_qual", "garage_cond", "pool_qc", "fence", "misc_feature", "mas_vnr_type",
)
# Numeric columns where NULL means zero (no basement, no garage, no veneer).
ABSENT_MEANS_ZERO = (
    "mas_vnr_area", "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf", "bsmt_full_bath", "bsmt_half_bath",
    "garage_cars", "garage_area",
)
# Integer codes that name categories rather than amounts.
CODED_CATEGORIES = ("ms_sub_class", "mo_sold", "yr_sold")
OUTLIER_LIMITS = {"bsmt_fin_sf1": 4000, "total_bsmt_sf": 5000, "lot_frontage": 300}


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def training(df: DataFrame) -> DataFrame:
    return df.where(F.col("dataset") == "train")


# ---------------------------------------------------------------- profiling


def house_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_profile(houses(spark, data_dir))


def house_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return prof.numeric_summary(df, prof.numeric_columns(df, ("id",)))


def house_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return prof.categorical_summary(df, prof.string_columns(df, ("dataset",)))


def house_skewness_log(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    df = houses(spark, data_dir)
    sk = prof.skewness_type3(df, prof.numeric_columns(df, ("id", "sale_price")))
    return sk.withColumn("logged", F.coalesce(F.abs("skewness") > threshold, F.lit(False)))


def house_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    price = prof.long_values(training(df), ["sale_price"], "double")
    areas = prof.long_values(df, ["gr_liv_area", "lot_area", "total_bsmt_sf"], "double")
    return prof.boxplot_stats(price.unionByName(areas))


def house_price_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    v = training(houses(spark, data_dir)).where(F.col("sale_price").isNotNull()).select(
        F.log(1 + F.col("sale_price")).alias("v"))
    return prof.equal_width_histogram(v, "v", bins)


# ---------------------------------------------------------------- feature selection


def chi_square_by_column(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pearson chi-squared of each column against the target classes over rows
    where the column is present; Yates-corrected for 2 x 2 tables.

    ``N (sum O^2 / (r c) - 1)`` needs only the non-empty cells, so the
    contingency table is a grouped count and never expanded to all
    (value, class) pairs; only 2 x 2 tables list their four cells."""
    long = prof.long_values(df, cols, keep=[target]).where(F.col("value").isNotNull())
    o = long.groupBy("column", "value", target).agg(F.count("*").alias("o"))
    r = o.groupBy("column", "value").agg(F.sum("o").alias("r"))
    c = o.groupBy("column", target).agg(F.sum("o").alias("c"))
    shape = o.groupBy("column").agg(F.sum("o").alias("n"), F.count_distinct("value").alias("n_values"),
                                    F.count_distinct(target).alias("n_classes"))
    cells = o.join(r, ["column", "value"]).join(c, ["column", target])
    plain = cells.groupBy("column").agg(F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"))
    two = shape.where((F.col("n_values") == 2) & (F.col("n_classes") == 2)).select("column", "n")
    grid = r.join(two, "column").join(c, "column")
    full = grid.join(o, ["column", "value", target], "left").select(
        "column", F.coalesce("o", F.lit(0)).alias("o"), (F.col("r") * F.col("c") / F.col("n")).alias("e"))
    yates = full.groupBy("column").agg(
        F.sum(F.pow(F.greatest(F.abs(F.col("o") - F.col("e")) - 0.5, F.lit(0.0)), 2) / F.col("e")).alias("chi2_y"))
    out = shape.join(plain, "column").join(yates, "column", "left").select(
        "column",
        F.when(F.col("chi2_y").isNotNull(), F.col("chi2_y")).otherwise(F.col("n") * (F.col("s") - 1)).alias("chi2"),
        ((F.col("n_values") - 1) * (F.col("n_classes") - 1)).cast("bigint").alias("df"),
    )
    allc = df.sparkSession.createDataFrame([(cname,) for cname in cols], "column string")
    return allc.join(out, "column", "left")


def house_chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    df = training(houses(spark, data_dir))
    chi = chi_square_by_column(df, prof.string_columns(df, ("dataset",)), "sale_price").cache()
    hinge = prof.lower_hinge([r.chi2 for r in chi.select("chi2").collect()])
    threshold = None if hinge is None else int(math.trunc(hinge))
    return chi.select("column", "chi2", "df", F.lit(threshold).cast("bigint").alias("threshold"),
                      F.coalesce(F.col("chi2") >= F.lit(threshold), F.lit(False)).alias("keep"))


def spearman_by_column(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Rank correlation of each column with the target over rows where the
    column is present: average ranks of both sides within those rows, then a
    guarded Pearson correlation per column."""
    long = prof.long_values(df.withColumn("_rid", F.monotonically_increasing_id()), cols, "double",
                            keep=["_rid", target]).where(F.col("value").isNotNull() & F.col(target).isNotNull())
    rx = prof.average_ranks(long, "value", ("column",), "rx")
    ry = prof.average_ranks(long, target, ("column",), "ry")
    ranked = long.join(rx, ["column", "value"]).join(ry, ["column", target])
    rho = ranked.groupBy("column").agg(prof.guarded_corr(F.col("rx"), F.col("ry")).alias("rho"))
    allc = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return allc.join(rho, "column", "left")


def house_spearman_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    df = training(houses(spark, data_dir))
    rho = spearman_by_column(df, prof.numeric_columns(df, ("id", "sale_price")), "sale_price").cache()
    hinge = prof.lower_hinge([abs(r.rho) for r in rho.collect() if r.rho is not None])
    return rho.select("column", F.least(F.greatest("rho", F.lit(-1.0)), F.lit(1.0)).alias("rho"),
                      F.lit(hinge).cast("double").alias("threshold"),
                      F.coalesce(F.abs("rho") >= F.lit(hinge), F.lit(False)).alias("keep"))


def house_correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    df = houses(spark, data_dir)
    cols = prof.numeric_columns(df, ("id", "sale_price"))
    r = prof.pairwise_correlation(df, cols)
    rows = [(a, cols[j], float(r[i, j]), cols[j]) for i, a in enumerate(cols) for j in range(i + 1, len(cols))
            if not np.isnan(r[i, j]) and abs(r[i, j]) >= threshold]
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double, dropped string")


# ---------------------------------------------------------------- cleaning


def clean_houses(df: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """``house_clean``: missing values filled with the statistics of the
    training rows, and a few derived inputs.

    Text columns where NULL means "none" get 'None' and the matching areas 0;
    a missing garage year takes the build year, as does one lying in the
    future; lot frontage takes the training median; other text gaps take the
    training mode. Coded integers become categories, and total area, total
    baths and ages are added."""
    train = training(df) if train is None else train
    strings = prof.string_columns(df, ("dataset",))
    other_text = [c for c in strings if c not in ABSENT_MEANS_NONE]
    median_lf = train.agg(F.median("lot_frontage")).first()[0]
    modes = {r.column: r.top for r in prof.categorical_summary(train, other_text).collect()}
    fills = {c: "None" for c in ABSENT_MEANS_NONE}
    fills.update({c: v for c, v in modes.items() if v is not None})
    zeros = {c: 0 for c in ABSENT_MEANS_ZERO}
    out = df.fillna(fills).fillna(zeros)
    garage_year = F.coalesce(F.col("garage_yr_blt"), F.col("year_built").cast("double"))
    out = out.withColumns({
        "garage_yr_blt": F.when(garage_year > F.col("yr_sold") + 1, F.col("year_built").cast("double"))
        .otherwise(garage_year),
        "lot_frontage": F.coalesce(F.col("lot_frontage"), F.lit(median_lf)),
        "total_sf": F.col("total_bsmt_sf") + F.col("first_flr_sf") + F.col("second_flr_sf"),
        "total_bath": F.col("full_bath") + 0.5 * F.col("half_bath") + F.col("bsmt_full_bath")
        + 0.5 * F.col("bsmt_half_bath"),
        "house_age": F.col("yr_sold") - F.col("year_built"),
        "remod_age": F.col("yr_sold") - F.col("year_remod_add"),
        **{c: F.col(c).cast("string") for c in CODED_CATEGORIES},
    })
    return out


class Design:
    """Model inputs of the cleaned table: numeric columns and one indicator
    per non-first level of every text column, levels taken from training rows."""

    def __init__(self, clean_train: DataFrame, exclude: Sequence[str] = ("id", "dataset", "sale_price")):
        self.numeric = prof.numeric_columns(clean_train, exclude)
        text = prof.string_columns(clean_train, exclude)
        level_rows = prof.long_values(clean_train, text).where(F.col("value").isNotNull()).distinct().collect()
        levels: dict[str, list[str]] = {}
        for r in level_rows:
            levels.setdefault(r.column, []).append(r.value)
        self.levels = {c: sorted(levels.get(c, []))[1:] for c in text}
        self.terms = list(self.numeric) + [f"{c}_{v}" for c in text for v in self.levels[c]]
        self.groups = {c: [c] for c in self.numeric}
        for c in text:
            self.groups[c] = [f"{c}_{v}" for v in self.levels[c]]

    def columns(self) -> list[Column]:
        xs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.numeric]
        for c, vals in self.levels.items():
            xs += [F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for v in vals]
        return xs


def target() -> Column:
    return F.log(1 + F.col("sale_price"))


def model_inputs(spark: SparkSession, data_dir: str, drop_outliers: bool = False):
    raw = houses(spark, data_dir)
    train_raw = training(raw)
    if drop_outliers:
        cond = F.lit(False)
        for c, limit in OUTLIER_LIMITS.items():
            cond = cond | F.coalesce(F.col(c) > limit, F.lit(False))
        train_raw = train_raw.where(~cond)
    clean_train = clean_houses(train_raw, train_raw)
    clean_all = clean_houses(raw, train_raw)
    return clean_train, clean_all, Design(clean_train)


def five_folds(df: DataFrame, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Folds 1..k of near-equal size from the seeded hash order of ids."""
    return hash_rank(df, "id", seed).withColumn("fold", (F.pmod("_pos", F.lit(k)) + 1).cast("int")).drop("_pos")


def fold_grams(clean_train: DataFrame, design: Design, k: int = 5) -> dict:
    folded = five_folds(clean_train, k)
    return lin.gram_by_group(folded, design.columns(), target(), F.col("fold"))


def house_linear_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_train, _, design = model_inputs(spark, data_dir)
    grams = fold_grams(clean_train, design)
    total = lin.pooled(grams)
    rows = []
    for f in sorted(grams):
        held = lin.moments(grams, f)
        fit = lin.elastic_net(total - held, 0.0, 0.0)
        rows.append((int(f), fit.rmse(held), int(held.n)))
    return spark.createDataFrame(rows, "fold int, rmse double, n_rows bigint")


def _tuned(grams: dict, alpha: float, lambdas: Sequence[float]):
    scores = lin.cv_path(grams, lambdas, alpha)
    best = min(scores, key=lambda lam: (scores[lam], -lam))
    return scores, best


def house_ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_train, _, design = model_inputs(spark, data_dir)
    scores, best = _tuned(fold_grams(clean_train, design), 0.0, lin.penalty_grid())
    return spark.createDataFrame([(float(lam), float(s), lam == best) for lam, s in scores.items()],
                                 "lambda double, cv_rmse double, is_best boolean")


def _coef_rows(fit: lin.LinearFit, design: Design) -> list[tuple[str, float]]:
    return [("intercept", float(fit.intercept))] + [(t, float(b)) for t, b in zip(design.terms, fit.coef_std)]


def tuned_elastic_net(spark: SparkSession, data_dir: str, drop_outliers: bool = False):
    clean_train, clean_all, design = model_inputs(spark, data_dir, drop_outliers)
    grams = fold_grams(clean_train, design)
    scores, best = _tuned(grams, EN_ALPHA, lin.penalty_grid())
    fit = lin.elastic_net(lin.pooled(grams), best, EN_ALPHA)
    return fit, best, scores[best], design, clean_all


def house_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, best, cv, design, _ = tuned_elastic_net(spark, data_dir)
    return spark.createDataFrame([(t, b, float(best), float(cv)) for t, b in _coef_rows(fit, design)],
                                 "term string, coefficient double, lambda double, cv_rmse double")


def house_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_train, _, design = model_inputs(spark, data_dir)
    total = lin.pooled(fold_grams(clean_train, design))
    rows, warm = [], None
    for lam in sorted(lin.penalty_grid(), reverse=True):
        fit = lin.elastic_net(total, lam, EN_ALPHA, warm)
        warm = fit.coef_std
        rmse = fit.rmse(total)
        rows += [(float(lam), t, b, rmse) for t, b in _coef_rows(fit, design)]
    return spark.createDataFrame(rows, "lambda double, term string, coefficient double, train_rmse double")


def house_coefficient_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    clean_train, _, design = model_inputs(spark, data_dir)
    grams = fold_grams(clean_train, design)
    _, best = _tuned(grams, 0.0, lin.penalty_grid())
    fit = lin.elastic_net(lin.pooled(grams), best, 0.0)
    mags = np.abs(fit.coef_std)
    top = mags.max() if len(mags) else 0.0
    scaled = [(t, float(100.0 * (m / top)) if top > 0 else 0.0) for t, m in zip(design.terms, mags)]
    ranked = sorted(scaled, key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame([(i + 1, t, v) for i, (t, v) in enumerate(ranked)],
                                 "rank int, term string, importance double")


def house_price_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the tuned elastic net without the training outliers, predict
    every test house and write the headed (id, sale_price) CSV."""
    fit, _, _, design, clean_all = tuned_elastic_net(spark, data_dir, drop_outliers=True)
    pred = clean_all.where(F.col("dataset") == "test").select(
        "id", F.expm1(fit.predict(design.columns())).alias("sale_price"))
    out = os.path.join(out_dir or state_path(spark, "house_price_predictions", data_dir), "submission")
    write_headed_csv(pred, out, ["id", "sale_price"])
    return spark.read.schema("id bigint, sale_price double").option("header", True).csv(out)


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``floor(n / 1.5)`` training rows labelled 'fit', the rest
    'validate', by the seeded hash order of ids."""
    n = df.count()
    return exact_split(df, "id", int(math.floor(n / 1.5)), seed)


def house_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return train_test_split(training(houses(spark, data_dir)).select("id"), seed).select("id", "part")


def house_validation_errors(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    raw = houses(spark, data_dir)
    parts = train_test_split(training(raw).select("id"), seed)
    train = training(raw).join(parts, "id")
    fit_raw = train.where(F.col("part") == "fit").drop("part")
    clean_fit = clean_houses(fit_raw, fit_raw)
    design = Design(clean_fit)
    grams = fold_grams(clean_fit, design)
    _, best = _tuned(grams, EN_ALPHA, lin.penalty_grid())
    fit = lin.elastic_net(lin.pooled(grams), best, EN_ALPHA)
    val = clean_houses(train.where(F.col("part") == "validate").drop("part"), fit_raw)
    scored = val.select(target().alias("y"), F.col("sale_price"),
                        F.coalesce(fit.predict(design.columns()), F.lit(0.0)).alias("pred"))
    return scored.agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("pred") - F.col("y"), 2))).alias("rmse_log"),
        F.avg(F.abs(F.expm1("pred") - F.col("sale_price"))).alias("mae_price"),
        F.regr_slope("y", "pred").alias("slope"), F.regr_intercept("y", "pred").alias("intercept"),
        F.regr_r2("y", "pred").alias("r2"),
    )


def house_stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise search over whole input columns (a text column's indicators
    move together) from the full Gaussian model, dropping or re-adding the
    column that lowers ``AIC = n ln(RSS/n) + 2k`` most, until none does. Every
    candidate is scored from the one Gram matrix. One row per column: whether
    it is kept, the step at which it last changed, and the final AIC."""
    clean_train, _, design = model_inputs(spark, data_dir)
    m = lin.pooled(lin.gram_by_group(clean_train, design.columns(), target()))
    index = {t: i for i, t in enumerate(design.terms)}
    groups = {g: [index[t] for t in ts] for g, ts in design.groups.items() if ts}

    def aic(selected: set[str]) -> float:
        idx = sorted(i for g in selected for i in groups[g])
        sub = lin.Moments(m.n, m.mean_x[idx], m.mean_y, m.cxx[np.ix_(idx, idx)], m.cxy[idx], m.cyy)
        fit = lin.elastic_net(sub, 0.0, 0.0) if idx else None
        rss = fit.sse(sub) if fit is not None else m.n * m.cyy
        _, _, sd, keep = lin.standardised(sub) if idx else (None, None, None, np.array([], bool))
        k = int(np.linalg.matrix_rank(sub.cxx[np.ix_(keep, keep)])) + 2 if idx else 2
        return m.n * math.log(max(rss, 1e-300) / m.n) + 2 * k

    current = set(groups)
    best = aic(current)
    changed = {g: 0 for g in groups}
    for step in count(1):  # ends, as every step lowers the AIC
        moves = [(aic(current - {g}), g, "drop") for g in current] + \
                [(aic(current | {g}), g, "add") for g in set(groups) - current]
        score, g, action = min(moves)
        if score >= best - 1e-9:
            break
        best = score
        current = current - {g} if action == "drop" else current | {g}
        changed[g] = step
    rows = [(g, g in current, changed[g], float(best)) for g in groups]
    return spark.createDataFrame(rows, "term string, kept boolean, last_step int, final_aic double")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements for the exact profiling questions. The column lists are
# those of the house table as stored.

HOUSE_NUMERIC_COLUMNS = (
    "sale_price", "ms_sub_class", "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built",
    "year_remod_add", "mas_vnr_area", "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf", "first_flr_sf",
    "second_flr_sf", "low_qual_fin_sf", "gr_liv_area", "bsmt_full_bath", "bsmt_half_bath", "full_bath", "half_bath",
    "bedroom_abv_gr", "kitchen_abv_gr", "tot_rms_abv_grd", "fireplaces", "garage_yr_blt", "garage_cars",
    "garage_area", "wood_deck_sf", "open_porch_sf", "enclosed_porch", "three_ssn_porch", "pool_area", "misc_val",
    "mo_sold", "yr_sold",
)


def _union(template: str, cols) -> str:
    return "\nUNION ALL ".join(template.format(c=c) for c in cols)


HOUSE_NUMERIC_SUMMARY_SQL = _union(
    "SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    "CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    "quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM house_sales", HOUSE_NUMERIC_COLUMNS)

HOUSE_SKEWNESS_LOG_SQL = "SELECT \"column\", n, skewness, coalesce(abs(skewness) > 0.5, false) AS logged FROM (" + _union(
    "SELECT '{c}' AS \"column\", count(x) AS n, CASE WHEN count(x) >= 3 AND avg(d * d) > 0 THEN "
    "avg(d * d * d) / pow(avg(d * d), 1.5) * pow((count(x) - 1) / count(x), 1.5) END AS skewness "
    "FROM (SELECT CAST({c} AS DOUBLE) AS x, CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER () AS d "
    "FROM house_sales) WHERE x IS NOT NULL",
    [c for c in HOUSE_NUMERIC_COLUMNS if c != "sale_price"]) + ")"

_BOX = """
  SELECT "column", q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
        FROM l GROUP BY "column")
"""

HOUSE_BOXPLOT_STATS_SQL = f"""
WITH l AS (SELECT 'sale_price' AS "column", sale_price AS v FROM house_sales WHERE dataset = 'train' AND sale_price IS NOT NULL
           UNION ALL SELECT 'gr_liv_area', gr_liv_area FROM house_sales WHERE gr_liv_area IS NOT NULL
           UNION ALL SELECT 'lot_area', lot_area FROM house_sales WHERE lot_area IS NOT NULL
           UNION ALL SELECT 'total_bsmt_sf', total_bsmt_sf FROM house_sales WHERE total_bsmt_sf IS NOT NULL),
q AS ({_BOX})
SELECT q."column", q1, median, q3, lower_fence, upper_fence,
       CAST(min(v) FILTER (WHERE v >= lower_fence) AS DOUBLE) AS whisker_low,
       CAST(max(v) FILTER (WHERE v <= upper_fence) AS DOUBLE) AS whisker_high,
       count(*) FILTER (WHERE v < lower_fence OR v > upper_fence) AS n_outliers
FROM q JOIN l USING ("column") GROUP BY ALL
"""

HOUSE_PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT ln(1 + sale_price) AS v FROM house_sales WHERE dataset = 'train' AND sale_price IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / w) AS INTEGER) + 1, 50) END AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * w END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * w END AS upper, coalesce(c.n, 0) AS n_houses
FROM range(1, 51) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""
