"""Panel operators for many weekly series at once.

A panel is one row per (series_id, week_no). Revisions collapse with one
partial hash aggregate per key; lags and differences are window functions
partitioned by series (a series holds one row per week, so a window partition
is bounded by the series length, however many series there are). Model fits
that need a small solve or a recursion run per series in ``applyInPandas``:
Spark shuffles each series to one task once, and NumPy works on its few hundred
points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import stats
from kestrel.functions.parse import parse_decimal

VALUE_COLUMNS = {"index_level": "y", "fx_rate": "fx", "short_rate": "short_rate", "long_rate": "long_rate"}
REGRESSORS = ("fx", "short_rate", "long_rate")


def latest_loads(raw: DataFrame) -> DataFrame:
    """One raw row per (series_id, week_no): the latest ``loaded_at``; among
    differing rows loaded at the same time, the larger ``index_level`` text,
    then the larger remaining fields (text order, missing values last), so the
    choice never depends on row order."""
    fields = ["loaded_at", "index_level", "week_start", "fx_rate", "short_rate", "long_rate"]
    agg = raw.groupBy("series_id", "week_no").agg(F.max(F.struct(*fields)).alias("_r"))
    return agg.select("series_id", "week_no", *[F.col(f"_r.{f}").alias(f) for f in fields])


def parse_panel(latest: DataFrame, digits: int | None = None) -> DataFrame:
    """Parse the decimal-comma text values to doubles (``y``, ``fx``,
    ``short_rate``, ``long_rate``), optionally rounded."""

    def num(c: str) -> Column:
        v = parse_decimal(F.col(c), decimal=",", thousands=".")
        return F.round(v, digits) if digits is not None else v

    return latest.select("series_id", "week_no", "week_start",
                         *[num(src).alias(dst) for src, dst in VALUE_COLUMNS.items()], "loaded_at")


def weekly_panel(raw: DataFrame, digits: int | None = None) -> DataFrame:
    return parse_panel(latest_loads(raw), digits)


def observations(panel: DataFrame, required: Sequence[str] = ("y",)) -> DataFrame:
    """Weeks with every ``required`` value present, numbered ``t`` = 1..n in
    week order within their series (missing weeks are skipped, not filled)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    w = Window.partitionBy("series_id").orderBy("week_no")
    return panel.where(cond).withColumn("t", F.row_number().over(w))


def differences(obs: DataFrame, col: str = "y", lags: Sequence[int] = (1, 52)) -> DataFrame:
    """``col`` minus its value ``k`` observations earlier, for each lag k."""
    w = Window.partitionBy("series_id").orderBy("t")
    return obs.withColumns({f"d{k}": F.col(col) - F.lag(col, k).over(w) for k in lags})


def per_series(obs: DataFrame, columns: Sequence[str], fn: Callable[[str, pd.DataFrame], list[tuple]],
               schema: str) -> DataFrame:
    """Run ``fn(series_id, rows ordered by t)`` once per series on an executor;
    it returns the output rows of that series."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        rows = fn(pdf["series_id"].iloc[0], pdf)
        names = [f.strip().split(" ")[0] for f in schema.split(",")]
        return pd.DataFrame(rows, columns=names)

    return obs.select("series_id", "t", *columns).groupBy("series_id").applyInPandas(run, schema)


def _none(v):
    if v is None:
        return None
    v = float(v)
    return v if math.isfinite(v) else None


# ---------------------------------------------------------------- per-series statistics


def acf_rows(sid, pdf, max_lag=104):
    y = pdf["y"].to_numpy(float)
    n = len(y)
    lags = min(max_lag, n - 1)
    if lags < 1:
        return []
    r = stats.acf(y, lags)
    return [(sid, k, None if r is None else float(r[k - 1])) for k in range(1, lags + 1)]


def pacf_rows(sid, pdf, max_lag=104):
    y = pdf["y"].to_numpy(float)
    lags = min(max_lag, len(y) - 1)
    if lags < 1:
        return []
    r = stats.acf(y, lags)
    vals = [None] * lags if r is None else stats.pacf_from_acf(r)
    return [(sid, k, _none(vals[k - 1])) for k in range(1, lags + 1)]


def box_pierce(e: np.ndarray, lag: int):
    m = len(e)
    if m <= lag or lag < 1:
        return m, None, None
    r = stats.acf(e, lag)
    if r is None:
        return m, None, None
    q = m * float((r ** 2).sum())
    return m, q, stats.chi2_sf(q, lag)


def box_pierce_rows(sid, pdf, lag=1):
    e = np.diff(pdf["y"].to_numpy(float))
    m, q, p = box_pierce(e, lag)
    return [(sid, m, q, lag, p)]


def squared_change_rows(sid, pdf, max_lag=104):
    e = np.diff(pdf["y"].to_numpy(float))
    m = len(e)
    lag = min(max_lag, m - 1)
    if m < 3:
        return [(sid, m, None, None, None)]
    _, q, p = box_pierce(e ** 2, lag)
    return [(sid, m, q, lag if q is not None else None, p)]


def shapiro_rows(sid, pdf):
    e = np.diff(pdf["y"].to_numpy(float))
    w, p = stats.shapiro_wilk(e)
    return [(sid, len(e), w, p)]


def _design(pdf, cols):
    return np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])


def ols_rows(sid, pdf, cols=REGRESSORS):
    y = pdf["y"].to_numpy(float)
    n = len(y)
    terms = ["intercept", *cols]
    fit = stats.ols(y, _design(pdf, cols)) if n > len(terms) else None
    if fit is None:
        return [(sid, t, None, None, None, None, None, n) for t in terms]
    coef, resid, cov, sse = fit
    se = np.sqrt(np.diag(cov))
    sigma = math.sqrt(sse / (n - len(terms)))
    r2 = stats.r_squared(y, resid)
    return [(sid, t, float(coef[i]), _none(se[i]), _none(coef[i] / se[i]) if se[i] > 0 else None, r2, sigma, n)
            for i, t in enumerate(terms)]


def vif_rows(sid, pdf, cols=REGRESSORS):
    out = []
    for j in cols:
        others = [c for c in cols if c != j]
        v = None
        if len(pdf) >= 4:
            target = pdf[j].to_numpy(float)
            fit = stats.ols(target, _design(pdf, others))
            if fit is not None:
                r2 = stats.r_squared(target, fit[1])
                if r2 is not None and r2 < 1:
                    v = 1.0 / (1.0 - r2)
        out.append((sid, j, v))
    return out


def breusch_pagan_rows(sid, pdf, cols=REGRESSORS):
    y = pdf["y"].to_numpy(float)
    n = len(y)
    x = _design(pdf, cols)
    fit = stats.ols(y, x) if n > len(cols) + 1 else None
    if fit is None:
        return [(sid, None, len(cols), None)]
    e2 = fit[1] ** 2
    aux = stats.ols(e2, x)
    r2 = stats.r_squared(e2, aux[1]) if aux is not None else None
    if r2 is None:
        return [(sid, None, len(cols), None)]
    stat = n * r2
    return [(sid, stat, len(cols), stats.chi2_sf(stat, len(cols)))]


def residual_whiteness_rows(sid, pdf, cols=REGRESSORS):
    y = pdf["y"].to_numpy(float)
    n = len(y)
    fit = stats.ols(y, _design(pdf, cols)) if n > len(cols) + 1 else None
    if fit is None:
        return [(sid, None, None, 1, None)]
    r = stats.acf(fit[1], 1)
    if r is None:
        return [(sid, None, None, 1, None)]
    stat = n * float(r[0]) ** 2
    return [(sid, float(r[0]), stat, 1, stats.chi2_sf(stat, 1))]


def ar1_css(y: np.ndarray, x: np.ndarray, grid: int = 399):
    """Regression with AR(1) errors by conditional least squares: minimise
    sum_{t>=2} (u_t - phi u_{t-1})^2 over the coefficients and |phi| < 1.

    For fixed phi the coefficients are least squares on quasi-differenced data,
    so the search is one-dimensional: a grid over (-1, 1), then golden-section
    refinement around the best grid point. Returns (coef, phi, min SSE)."""

    def sse_at(phi):
        ys = y[1:] - phi * y[:-1]
        xs = x[1:] - phi * x[:-1]
        coef, *_ = np.linalg.lstsq(xs, ys, rcond=None)
        r = ys - xs @ coef
        return float(r @ r), coef

    phis = np.linspace(-0.999, 0.999, grid)
    vals = [sse_at(p)[0] for p in phis]
    i = int(np.argmin(vals))
    lo, hi = phis[max(i - 1, 0)], phis[min(i + 1, grid - 1)]
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = sse_at(c)[0], sse_at(d)[0]
    for _ in range(60):
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = sse_at(c)[0]
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = sse_at(d)[0]
    phi = (a + b) / 2
    best, coef = sse_at(phi)
    if vals[i] < best:
        best, coef = sse_at(phis[i])
        phi = phis[i]
    return coef, float(phi), best


def ar_error_rows(sid, pdf, cols=("fx", "long_rate")):
    y = pdf["y"].to_numpy(float)
    n = len(y)
    if n < 6:
        return [(sid, None, None, None, None, None, None, n)]
    coef, phi, sse = ar1_css(y, _design(pdf, cols))
    return [(sid, float(coef[0]), float(coef[1]), float(coef[2]), phi, sse / (n - 1), math.sqrt(sse / (n - 2)), n)]


def ar_error_forecast_rows(sid, pdf, horizon=4, cols=("fx", "long_rate")):
    """Fit on all but the last ``horizon`` observations, then forecast those
    from their regressors: x'b + phi^h u_T, variance sigma2 * sum_{j<h} phi^(2j)."""
    n = len(pdf)
    fit_part, future = pdf.iloc[: n - horizon], pdf.iloc[n - horizon:]
    if len(fit_part) < 6 or len(future) == 0:
        return []
    y = fit_part["y"].to_numpy(float)
    x = _design(fit_part, cols)
    coef, phi, sse = ar1_css(y, x)
    sigma2 = sse / (len(y) - 1)
    u_last = float(y[-1] - x[-1] @ coef)
    xf = _design(future, cols)
    out = []
    for h in range(1, len(future) + 1):
        mean = float(xf[h - 1] @ coef) + phi ** h * u_last
        se = math.sqrt(sigma2 * sum(phi ** (2 * j) for j in range(h)))
        row = future.iloc[h - 1]
        out.append((sid, h, int(row["week_no"]), mean, se, mean - 1.96 * se, mean + 1.96 * se, float(row["y"])))
    return out


def model_comparison_rows(sid, pdf):
    y = pdf["y"].to_numpy(float)
    n = len(y)
    rw = math.sqrt(float((np.diff(y) ** 2).sum()) / (n - 2)) if n >= 3 else None
    fit = stats.ols(y, _design(pdf, REGRESSORS)) if n > 4 else None
    ols_se = math.sqrt(fit[3] / (n - 4)) if fit is not None else None
    ar_se = None
    if n >= 6:
        _, _, sse = ar1_css(y, _design(pdf, ("fx", "long_rate")))
        ar_se = math.sqrt(sse / (n - 2))
    vals = {"ar_errors": ar_se, "ols": ols_se, "random_walk": rw}
    ranked = sorted((v, k) for k, v in vals.items() if v is not None)
    rank = {k: i + 1 for i, (_, k) in enumerate(ranked)}
    return [(sid, k, v, rank.get(k)) for k, v in vals.items()]


# Response-surface coefficients for the 5% Dickey-Fuller critical value with a
# constant (MacKinnon 1991): tau = b_inf + b1 / T + b2 / T^2.
_DF_CONSTANT_5PCT = (-2.8621, -2.738, -8.36)


def adf_statistic(y: np.ndarray, lags: int = 1):
    """t-statistic of gamma in dy_t = a + gamma y_{t-1} + sum_j d_j dy_{t-j} + e
    and the number of regression rows."""
    dy = np.diff(y)
    rows = len(dy) - lags
    if rows <= lags + 3:
        return None, rows
    cols = [np.ones(rows), y[lags:-1]] + [dy[lags - j:len(dy) - j] for j in range(1, lags + 1)]
    fit = stats.ols(dy[lags:], np.column_stack(cols))
    if fit is None:
        return None, rows
    coef, _, cov, _ = fit
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else 0.0
    return (float(coef[1] / se) if se > 0 else None), rows


def adf_ndiffs_rows(sid, pdf, max_d=2, lags=1):
    y = pdf["y"].to_numpy(float)
    first_stat = None
    d = 0
    while True:
        stat, rows = adf_statistic(y, lags)
        if d == 0:
            first_stat = stat
        b_inf, b1, b2 = _DF_CONSTANT_5PCT
        crit = b_inf + b1 / max(rows, 1) + b2 / max(rows, 1) ** 2
        if stat is not None and stat < crit:
            break
        if d >= max_d or stat is None:
            break
        y = np.diff(y)
        d += 1
    return [(sid, len(pdf), d, first_stat, stat)]


def ocsb_critical_value(period: int) -> float:
    """5% critical value of the OCSB seasonal-unit-root t-test as a smooth
    function of the period (a response surface fitted to simulated values)."""
    lm = math.log(period)
    return -0.2937411 * math.exp(-0.2850853 * (lm - 0.7656451) - 0.05983644 * (lm - 0.7656451) ** 2) - 1.652202


def ocsb_rows(sid, pdf, period=52):
    """Osborn-Chui-Smith-Birchenhall test: regress (1-B)(1-B^m) y_t on
    (1-B^m) y_{t-1} and (1-B) y_{t-m}; a t-value of the second coefficient below
    the critical value rejects a seasonal unit root."""
    y = pdf["y"].to_numpy(float)
    n = len(y)
    crit = ocsb_critical_value(period)
    if n < 2 * period + 5:
        return [(sid, n, None, crit, None)]
    sd = y[period:] - y[:-period]  # (1-B^m) y, index t = period..n-1
    z = np.diff(sd)  # (1-B)(1-B^m) y at t = period+1..n-1
    x1 = sd[:-1]  # (1-B^m) y_{t-1}
    d1 = np.diff(y)  # (1-B) y at t = 1..n-1
    x2 = d1[: len(z)]  # (1-B) y_{t-m} for t = period+1..n-1
    fit = stats.ols(z, np.column_stack([x1, x2]))
    if fit is None:
        return [(sid, n, None, crit, None)]
    coef, _, cov, _ = fit
    t = float(coef[1] / math.sqrt(cov[1, 1])) if cov[1, 1] > 0 else None
    return [(sid, n, t, crit, None if t is None else bool(t >= crit))]
