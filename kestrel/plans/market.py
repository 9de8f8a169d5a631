"""Weekly market-series jobs: ingest of decimal-comma loads, diagnostics
(autocorrelation, white-noise, normality, unit-root and seasonal tests),
random-walk, least-squares and AR(1)-error models, forecasts and model
comparison, each for every series of the panel in one job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import timeseries as ts
from kestrel.session import state_path
from kestrel.sources.tables import read_table

ALL_VALUES = ("y", "fx", "short_rate", "long_rate")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.weekly_panel(read_table(spark, data_dir, "market_weeks"))


def index_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.observations(panel(spark, data_dir), ("y",))


def full_obs(spark: SparkSession, data_dir: str, cols=ALL_VALUES) -> DataFrame:
    return ts.observations(panel(spark, data_dir), cols)


# ---------------------------------------------------------------- ingest


def merge_market_load(spark: SparkSession, load: DataFrame, state_dir: str, load_id: str) -> DataFrame:
    """Merge one load of raw weekly rows into the clean panel.

    The raw load is kept under ``loads/load=<load_id>`` (a replayed load
    replaces its own folder), and the panel is rebuilt from all loads, the
    latest ``loaded_at`` winning per (series_id, week_no), and written
    partitioned by series so per-series readers prune to their folders.
    """
    load.write.mode("overwrite").parquet(os.path.join(state_dir, "loads", f"load={load_id}"))
    loads = spark.read.parquet(os.path.join(state_dir, "loads")).drop("load")
    clean = ts.weekly_panel(loads, digits=4)
    out = os.path.join(state_dir, "panel")
    clean.write.mode("overwrite").partitionBy("series_id").parquet(out)
    return spark.read.parquet(out).select("series_id", "week_no", "week_start", "y", "fx", "short_rate",
                                          "long_rate", "loaded_at")


def market_weeks_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        load_id: str = "initial") -> DataFrame:
    raw = read_table(spark, data_dir, "market_weeks")
    state_dir = state_dir or state_path(spark, "market_weeks_ingest", data_dir)
    return merge_market_load(spark, raw, state_dir, load_id)


# ---------------------------------------------------------------- differences and diagnostics


def weekly_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.differences(index_obs(spark, data_dir)).select("series_id", "week_no", "y", "d1", "d52")


def series_acf(spark: SparkSession, data_dir: str, max_lag: int = 104) -> DataFrame:
    return ts.per_series(index_obs(spark, data_dir), ["y"], lambda s, p: ts.acf_rows(s, p, max_lag),
                         "series_id string, lag int, acf double")


def series_pacf(spark: SparkSession, data_dir: str, max_lag: int = 104) -> DataFrame:
    return ts.per_series(index_obs(spark, data_dir), ["y"], lambda s, p: ts.pacf_rows(s, p, max_lag),
                         "series_id string, lag int, pacf double")


_TEST_SCHEMA = "series_id string, n_resid long, statistic double, df int, p_value double"


def series_box_pierce(spark: SparkSession, data_dir: str, lag: int = 1) -> DataFrame:
    return ts.per_series(index_obs(spark, data_dir), ["y"], lambda s, p: ts.box_pierce_rows(s, p, lag),
                         _TEST_SCHEMA)


def squared_residual_check(spark: SparkSession, data_dir: str, max_lag: int = 104) -> DataFrame:
    return ts.per_series(index_obs(spark, data_dir), ["y"], lambda s, p: ts.squared_change_rows(s, p, max_lag),
                         _TEST_SCHEMA)


def series_shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.per_series(index_obs(spark, data_dir), ["y"], ts.shapiro_rows,
                         "series_id string, n_resid long, w double, p_value double")


def series_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the four values per series, from
    one grouped aggregate; NULL when either side is constant."""
    obs = full_obs(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(ALL_VALUES) for b in ALL_VALUES[i + 1:]]
    aggs = [F.count("*").alias("n_weeks")]
    for a, b in pairs:
        corr = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
        aggs.append(F.when(F.count("*") >= 2, corr).alias(f"{a}__{b}"))
    wide = obs.groupBy("series_id").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"{a}__{b}").alias("corr"))
        for a, b in pairs
    ])).alias("p")
    return wide.select("series_id", "n_weeks", stacked).select(
        "series_id", "p.var_a", "p.var_b", F.least(F.greatest("p.corr", F.lit(-1.0)), F.lit(1.0)).alias("corr"),
        "n_weeks"
    )


def series_unit_root_diffs(spark: SparkSession, data_dir: str, max_d: int = 2) -> DataFrame:
    """Regular differences needed before an augmented Dickey-Fuller test (drift,
    one lag) rejects a unit root at 5%, at most ``max_d``."""
    return ts.per_series(index_obs(spark, data_dir), ["y"], lambda s, p: ts.adf_ndiffs_rows(s, p, max_d),
                         "series_id string, n_obs long, n_diffs int, adf_statistic double, final_statistic double")


def seasonal_difference_test(spark: SparkSession, data_dir: str, period: int = 52) -> DataFrame:
    """OCSB test per series: ``needs_seasonal_diff`` is true when the t-value
    does not fall below the critical value."""
    return ts.per_series(index_obs(spark, data_dir), ["y"], lambda s, p: ts.ocsb_rows(s, p, period),
                         "series_id string, n_obs long, statistic double, critical_value double, "
                         "needs_seasonal_diff boolean")


# ---------------------------------------------------------------- random walk


def random_walk_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driftless random walk per series: residuals are consecutive changes."""
    d = ts.differences(index_obs(spark, data_dir), lags=(1,))
    agg = d.groupBy("series_id").agg(
        F.count("*").alias("n_obs"), F.sum(F.col("d1") * F.col("d1")).alias("sse"),
        F.max_by(F.struct("week_no", "y", "week_start"), "t").alias("last"),
    )
    ok = F.col("n_obs") >= 3
    return agg.select(
        "series_id", "n_obs",
        F.when(ok, F.col("sse") / (F.col("n_obs") - 1)).alias("sigma2"),
        F.when(ok, F.sqrt(F.col("sse") / (F.col("n_obs") - 2))).alias("residual_se"),
        F.col("last.week_no").alias("last_week_no"), F.col("last.y").alias("last_y"),
    )


def random_walk_forecast(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    d = ts.differences(index_obs(spark, data_dir), lags=(1,))
    agg = d.groupBy("series_id").agg(
        F.count("*").alias("n"), F.avg(F.col("d1") * F.col("d1")).alias("sigma2"),
        F.max_by(F.struct("week_no", "y", "week_start"), "t").alias("last"),
    ).where("n >= 2")
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    rows = agg.select("*", h).withColumn("se", F.sqrt(F.col("sigma2") * F.col("h")))
    return rows.select(
        "series_id", F.col("h").cast("int").alias("h"), (F.col("last.week_no") + F.col("h")).cast("int").alias("week_no"),
        F.date_add("last.week_start", F.col("h") * 7).alias("week_start"), F.col("last.y").alias("forecast"), "se",
        (F.col("last.y") - 1.96 * F.col("se")).alias("lower"), (F.col("last.y") + 1.96 * F.col("se")).alias("upper"),
    )


def random_walk_backtest(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Error and 95% band coverage of the random-walk forecasts that could have
    been made at every past week, one to ``horizon`` weeks ahead.

    A forecast knows only the changes up to its week and needs two of them; it is
    judged if the week it is for was observed. One sort per series serves all
    horizons.
    """
    d = ts.differences(index_obs(spark, data_dir), lags=(1,))
    by_week = Window.partitionBy("series_id").orderBy("week_no")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, 0)
    later = F.array(*[F.struct(F.lit(h).alias("h"), F.max("y").over(by_week.rangeBetween(h, h)).alias("actual"))
                      for h in range(1, horizon + 1)])
    made = d.select("series_id", "t", "y", F.avg(F.col("d1") * F.col("d1")).over(so_far).alias("sigma2"), later.alias("later"))
    judged = made.where("t >= 3").select("series_id", "y", "sigma2", F.inline("later")).where("actual IS NOT NULL")
    error, band = F.col("actual") - F.col("y"), 1.96 * F.sqrt(F.col("sigma2") * F.col("h"))
    inside = F.col("actual").between(F.col("y") - band, F.col("y") + band)
    return judged.groupBy("series_id", "h").agg(
        F.count("*").alias("n_forecasts"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(inside.cast("double")).alias("coverage"))


# ---------------------------------------------------------------- regressions


def series_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.per_series(full_obs(spark, data_dir), list(ALL_VALUES), ts.ols_rows,
                         "series_id string, term string, estimate double, std_error double, t_value double, "
                         "r2 double, sigma double, n_obs long")


def series_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.per_series(full_obs(spark, data_dir), list(ALL_VALUES), ts.vif_rows,
                         "series_id string, regressor string, vif double")


def series_breusch_pagan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.per_series(full_obs(spark, data_dir), list(ALL_VALUES), ts.breusch_pagan_rows,
                         "series_id string, statistic double, df int, p_value double")


def ols_residual_whiteness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.per_series(full_obs(spark, data_dir), list(ALL_VALUES), ts.residual_whiteness_rows,
                         "series_id string, r1 double, statistic double, df int, p_value double")


def ar_error_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = full_obs(spark, data_dir, ("y", "fx", "long_rate"))
    return ts.per_series(obs, ["y", "fx", "long_rate"], ts.ar_error_rows,
                         "series_id string, intercept double, b_fx double, b_long_rate double, phi double, "
                         "sigma2 double, residual_se double, n_obs long")


def ar_error_forecast(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Hold out each series' last ``horizon`` observations as the future whose
    exchange and long rates are known, fit the AR(1)-error regression on the
    rest and forecast them with 95% bands; ``actual`` is the held-out index."""
    obs = full_obs(spark, data_dir, ("y", "fx", "long_rate"))
    return ts.per_series(obs, ["y", "fx", "long_rate", "week_no"], lambda s, p: ts.ar_error_forecast_rows(s, p, horizon),
                         "series_id string, h int, week_no int, forecast double, se double, lower double, "
                         "upper double, actual double")


def model_residual_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.per_series(full_obs(spark, data_dir), list(ALL_VALUES), ts.model_comparison_rows,
                         "series_id string, model string, residual_se double, rank int")


# ---------------------------------------------------------------- DuckDB statements

_PARSE = "CASE WHEN regexp_full_match(replace(replace({c}, '.', ''), ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?') " \
         "THEN CAST(replace(replace({c}, '.', ''), ',', '.') AS DOUBLE) END"

_LATEST = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, week_no
                 ORDER BY loaded_at DESC, index_level DESC NULLS LAST, week_start DESC,
                 fx_rate DESC NULLS LAST, short_rate DESC NULLS LAST, long_rate DESC NULLS LAST) AS rn
                 FROM market_weeks) WHERE rn = 1
"""

PANEL_SQL = f"""
  SELECT series_id, week_no, week_start, {_PARSE.format(c='index_level')} AS y, {_PARSE.format(c='fx_rate')} AS fx,
         {_PARSE.format(c='short_rate')} AS short_rate, {_PARSE.format(c='long_rate')} AS long_rate, loaded_at
  FROM ({_LATEST})
"""

MARKET_WEEKS_INGEST_SQL = f"""
SELECT series_id, week_no, week_start, round(y, 4) AS y, round(fx, 4) AS fx, round(short_rate, 4) AS short_rate,
       round(long_rate, 4) AS long_rate, loaded_at FROM ({PANEL_SQL})
"""

_OBS = f"SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY week_no) AS t FROM ({PANEL_SQL}) WHERE y IS NOT NULL"

WEEKLY_DIFFERENCES_SQL = f"""
SELECT series_id, week_no, y, y - lag(y, 1) OVER w AS d1, y - lag(y, 52) OVER w AS d52
FROM ({_OBS}) WINDOW w AS (PARTITION BY series_id ORDER BY t)
"""

SERIES_ACF_SQL = f"""
WITH o AS ({_OBS}), m AS (SELECT series_id, avg(y) AS m, count(*) AS n, sum((y - avg_y) * (y - avg_y)) AS den
  FROM (SELECT *, avg(y) OVER (PARTITION BY series_id) AS avg_y FROM o) GROUP BY series_id),
l AS (SELECT m.series_id, CAST(k.lag AS INTEGER) AS lag FROM m, range(1, 105) k(lag) WHERE k.lag <= least(104, m.n - 1))
SELECT l.series_id, l.lag, CASE WHEN any_value(m.den) = 0 THEN NULL
       ELSE sum((a.y - m.m) * (b.y - m.m)) / any_value(m.den) END AS acf
FROM l JOIN m USING (series_id) JOIN o a ON a.series_id = l.series_id
JOIN o b ON b.series_id = l.series_id AND b.t = a.t - l.lag GROUP BY l.series_id, l.lag
"""

RANDOM_WALK_FIT_SQL = f"""
WITH d AS (SELECT *, y - lag(y) OVER (PARTITION BY series_id ORDER BY t) AS e FROM ({_OBS}))
SELECT series_id, count(*) AS n_obs, CASE WHEN count(*) >= 3 THEN sum(e * e) / (count(*) - 1) END AS sigma2,
       CASE WHEN count(*) >= 3 THEN sqrt(sum(e * e) / (count(*) - 2)) END AS residual_se,
       arg_max(week_no, t) AS last_week_no, arg_max(y, t) AS last_y
FROM d GROUP BY series_id
"""

RANDOM_WALK_FORECAST_SQL = f"""
WITH d AS (SELECT *, y - lag(y) OVER (PARTITION BY series_id ORDER BY t) AS e FROM ({_OBS})),
s AS (SELECT series_id, count(*) AS n, avg(e * e) AS sigma2, arg_max(week_no, t) AS wk, arg_max(y, t) AS y,
             arg_max(week_start, t) AS ws FROM d GROUP BY series_id HAVING count(*) >= 2)
SELECT series_id, CAST(h AS INTEGER) AS h, CAST(wk + h AS INTEGER) AS week_no, CAST(ws + CAST(7 * h AS INTEGER) AS DATE) AS week_start,
       y AS forecast, sqrt(sigma2 * h) AS se, y - 1.96 * sqrt(sigma2 * h) AS lower, y + 1.96 * sqrt(sigma2 * h) AS upper
FROM s, range(1, 5) r(h)
"""

SERIES_CORRELATION_MATRIX_SQL = f"""
WITH o AS (SELECT * FROM ({PANEL_SQL}) WHERE y IS NOT NULL AND fx IS NOT NULL AND short_rate IS NOT NULL
           AND long_rate IS NOT NULL),
p AS (SELECT * FROM (VALUES ('y', 'fx'), ('y', 'short_rate'), ('y', 'long_rate'), ('fx', 'short_rate'),
                            ('fx', 'long_rate'), ('short_rate', 'long_rate')) v(var_a, var_b)),
l AS (SELECT series_id, week_no, 'y' AS var, y AS v FROM o UNION ALL SELECT series_id, week_no, 'fx', fx FROM o
      UNION ALL SELECT series_id, week_no, 'short_rate', short_rate FROM o
      UNION ALL SELECT series_id, week_no, 'long_rate', long_rate FROM o)
SELECT a.series_id, p.var_a, p.var_b,
       CASE WHEN count(*) >= 2 AND stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS corr, count(*) AS n_weeks
FROM p JOIN l a ON a.var = p.var_a JOIN l b ON b.var = p.var_b AND b.series_id = a.series_id AND b.week_no = a.week_no
GROUP BY a.series_id, p.var_a, p.var_b
"""

RANDOM_WALK_BACKTEST_SQL = f"""
WITH o AS (SELECT series_id, week_no, y, y - lag(y) OVER w AS d, row_number() OVER w AS t
           FROM ({PANEL_SQL}) WHERE y IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY week_no)),
f AS (SELECT *, avg(d * d) OVER (PARTITION BY series_id ORDER BY week_no ROWS UNBOUNDED PRECEDING) AS sigma2 FROM o),
j AS (SELECT f.series_id, CAST(h AS INTEGER) AS h, a.y - f.y AS e,
             a.y BETWEEN f.y - 1.96 * sqrt(sigma2 * h) AND f.y + 1.96 * sqrt(sigma2 * h) AS inside
      FROM f CROSS JOIN range(1, 5) r(h) JOIN o a ON a.series_id = f.series_id AND a.week_no = f.week_no + h WHERE f.t >= 3)
SELECT series_id, h, count(*) AS n_forecasts, sqrt(avg(e * e)) AS rmse, avg(CAST(inside AS INTEGER)) AS coverage
FROM j GROUP BY series_id, h
"""
