"""Weekly-series jobs: exact ones against DuckDB statements, the statistical
ones against direct NumPy computations on the same panel."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from kestrel.functions import stats
from kestrel.plans import market
from tests.conftest import assert_matches_sql, duck

CASES = [
    (market.weekly_differences, market.WEEKLY_DIFFERENCES_SQL),
    (market.series_acf, market.SERIES_ACF_SQL),
    (market.random_walk_fit, market.RANDOM_WALK_FIT_SQL),
    (market.random_walk_forecast, market.RANDOM_WALK_FORECAST_SQL),
    (market.random_walk_backtest, market.RANDOM_WALK_BACKTEST_SQL),
    (market.series_correlation_matrix, market.SERIES_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_matches_sql_and_replays(spark, which, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    state = str(tmp_path / "state")
    assert_matches_sql(market.market_weeks_ingest(spark, d, state), market.MARKET_WEEKS_INGEST_SQL, d)
    assert_matches_sql(market.market_weeks_ingest(spark, d, state), market.MARKET_WEEKS_INGEST_SQL, d)


def _series(data_dir, cols=("y",)):
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    sql = f"SELECT series_id, {', '.join(cols)} FROM ({market.PANEL_SQL}) WHERE {cond} ORDER BY series_id, week_no"
    df = duck(data_dir).execute(sql).df()
    return {s: g for s, g in df.groupby("series_id")}


def test_pacf_and_box_pierce_by_numpy(spark, sf001):
    series = _series(sf001)
    pacf = {(r.series_id, r.lag): r.pacf for r in market.series_pacf(spark, sf001).collect()}
    bp = {r.series_id: r for r in market.series_box_pierce(spark, sf001, lag=3).collect()}
    for sid, g in series.items():
        y = g["y"].to_numpy()
        d = y - y.mean()
        r = [float(d[k:] @ d[:-k] / (d @ d)) for k in range(1, 4)]
        # lag-2 partial autocorrelation in closed form
        assert pacf[(sid, 1)] == pytest.approx(r[0])
        assert pacf[(sid, 2)] == pytest.approx((r[1] - r[0] ** 2) / (1 - r[0] ** 2))
        e = np.diff(y)
        de = e - e.mean()
        q = len(e) * sum((float(de[k:] @ de[:-k] / (de @ de))) ** 2 for k in range(1, 4))
        assert bp[sid].statistic == pytest.approx(q)
        assert 0 <= bp[sid].p_value <= 1


def test_ols_and_vif_by_numpy(spark, sf001):
    series = _series(sf001, market.ALL_VALUES)
    ols = {(r.series_id, r.term): r for r in market.series_ols(spark, sf001).collect()}
    vif = {(r.series_id, r.regressor): r.vif for r in market.series_vif(spark, sf001).collect()}
    for sid, g in series.items():
        x = np.column_stack([np.ones(len(g)), g["fx"], g["short_rate"], g["long_rate"]])
        coef, *_ = np.linalg.lstsq(x, g["y"].to_numpy(), rcond=None)
        for i, t in enumerate(["intercept", "fx", "short_rate", "long_rate"]):
            assert ols[(sid, t)].estimate == pytest.approx(coef[i], rel=1e-6)
        for j in ("fx", "short_rate", "long_rate"):
            assert vif[(sid, j)] >= 1


def test_ar_error_fit_is_a_minimum(spark, sf001):
    series = _series(sf001, ("y", "fx", "long_rate"))
    fits = {r.series_id: r for r in market.ar_error_regression(spark, sf001).collect()}
    for sid, g in series.items():
        f = fits[sid]
        y = g["y"].to_numpy()
        x = np.column_stack([np.ones(len(g)), g["fx"], g["long_rate"]])

        def css(b, phi):
            u = y - x @ b
            return float(((u[1:] - phi * u[:-1]) ** 2).sum())

        b = np.array([f.intercept, f.b_fx, f.b_long_rate])
        best = css(b, f.phi)
        assert best / (len(y) - 1) == pytest.approx(f.sigma2, rel=1e-6)
        for dphi in (-0.01, 0.01):
            if abs(f.phi + dphi) < 1:
                assert css(b, f.phi + dphi) >= best * (1 - 1e-9)


def test_model_comparison_ranks(spark, sf001):
    rows = market.model_residual_comparison(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.series_id, []).append(r)
    for rs in by.values():
        ranked = sorted((r for r in rs if r.rank is not None), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a.residual_se <= b.residual_se for a, b in zip(ranked, ranked[1:]))


def test_chi2_tail_known_values():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_sf(7.814727903251178, 3) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_sf(124.3421134, 100) == pytest.approx(0.05, rel=1e-6)
    assert stats.chi2_sf(0.0, 4) == 1.0


def test_shapiro_wilk_separates_normal_from_skewed():
    rng = np.random.default_rng(3)
    w, p = stats.shapiro_wilk(rng.normal(size=400))
    assert 0.98 < w <= 1 and p > 0.01
    w, p = stats.shapiro_wilk(rng.exponential(size=400))
    assert w < 0.95 and p < 1e-6
    assert stats.shapiro_wilk(np.ones(10)) == (None, None)
    w3, p3 = stats.shapiro_wilk(np.array([1.0, 2.0, 4.0]))
    assert 0.75 <= w3 <= 1 and 0 <= p3 <= 1


def test_statistical_jobs_run_on_odd_rows(spark, odd):
    for job in (market.series_pacf, market.squared_residual_check, market.series_shapiro_wilk,
                market.series_unit_root_diffs, market.seasonal_difference_test, market.series_breusch_pagan,
                market.ols_residual_whiteness, market.ar_error_forecast):
        rows = job(spark, odd).collect()
        assert rows
        for r in rows:
            for v in r:
                assert not (isinstance(v, float) and math.isnan(v))


def test_constant_series_have_no_autocorrelation():
    level, steps = np.full(60, 1782.16), np.diff(1782.16 + 0.1 * np.arange(60))
    for x in (level, steps, steps**2):
        assert stats.acf(x, 5) is None
        assert stats.shapiro_wilk(x) == (None, None)
    assert stats.ols(np.arange(60.0), np.column_stack([np.ones(60), level])) is None


def test_least_squares_with_regressors_of_unlike_size():
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(200), 10_000 + rng.normal(size=200), 0.02 + 1e-3 * rng.normal(size=200)])
    y = x @ [3.0, 0.5, 40.0] + rng.normal(size=200)
    coef, resid, cov, sse = stats.ols(y, x)
    centred = np.column_stack([x[:, 1:] - x[:, 1:].mean(axis=0)])
    want = np.linalg.lstsq(centred / [1, 1e-3], y - y.mean(), rcond=None)[0] / [1, 1e-3]
    assert coef[1:] == pytest.approx(want, rel=1e-6)
    spread = np.linalg.inv(centred.T @ centred) * sse / 197
    assert np.diag(cov)[1:] == pytest.approx(np.diag(spread), rel=1e-6)
