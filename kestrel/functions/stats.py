"""Small numerical helpers used inside tasks on already-aggregated or
per-series data: distribution tails, least squares, autocorrelation and the
Shapiro-Wilk test. Pure NumPy and the standard library."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_NORMAL = NormalDist()


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(10_000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-15:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h * math.exp(-x + a * math.log(x) - math.lgamma(a))


def chi2_sf(stat: float | None, df: float) -> float | None:
    """P(X > stat) for X chi-squared with ``df`` degrees of freedom."""
    if stat is None or df is None or df <= 0 or not math.isfinite(stat):
        return None
    if stat <= 0:
        return 1.0
    a, x = df / 2.0, stat / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return min(1.0, _gamma_cont_fraction(a, x))


def normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def is_constant(x: np.ndarray) -> bool:
    """Whether values differ by no more than rounding leaves, relative to their
    size: equal steps of a series aren't exactly equal once subtracted."""
    return not len(x) or float(np.ptp(x)) <= 1e-8 * float(np.abs(x).max())


def acf(x: np.ndarray, max_lag: int) -> np.ndarray | None:
    """Sample autocorrelations r_1..r_L: centred lagged products over the full
    sum of squares. None when the values are constant."""
    if is_constant(x):
        return None
    d = x - x.mean()
    den = float(d @ d)
    return np.array([float(d[k:] @ d[:-k]) / den for k in range(1, max_lag + 1)])


def pacf_from_acf(r: np.ndarray) -> list[float | None]:
    """Partial autocorrelations from autocorrelations by the Durbin-Levinson
    recursion; NULL from the first lag where it divides by 0."""
    out: list[float | None] = []
    phi = np.zeros(0)
    v = 1.0
    for k in range(1, len(r) + 1):
        if k == 1:
            a = r[0]
        else:
            num = r[k - 1] - float(phi @ r[k - 2::-1][: k - 1])
            if v == 0:
                out.extend([None] * (len(r) - k + 1))
                return out
            a = num / v
            phi = np.concatenate([phi - a * phi[::-1], [a]])
        if k == 1:
            phi = np.array([a])
        out.append(float(a))
        v = v * (1.0 - a * a) if k > 1 else 1.0 - a * a
    return out


def ols(y: np.ndarray, x: np.ndarray):
    """Least squares of ``y`` on the columns of ``x`` (intercept included by the
    caller). Returns (coef, residuals, cov of coef, sse) or None when ``x`` is
    rank deficient or there are no residual degrees of freedom."""
    n, p = x.shape
    if n <= p:
        return None
    size = np.linalg.norm(x, axis=0)
    if not size.all():
        return None
    q, r = np.linalg.qr(x / size)  # columns of one size, so their units don't matter
    if np.abs(np.diag(r)).min() < 1e-10:
        return None
    back = np.linalg.inv(r)
    coef = back @ (q.T @ y) / size
    resid = y - x @ coef
    sse = float(resid @ resid)
    cov = back @ back.T / np.outer(size, size) * (sse / (n - p))
    return coef, resid, cov, sse


def r_squared(y: np.ndarray, resid: np.ndarray) -> float | None:
    if is_constant(y):
        return None
    tss = float(((y - y.mean()) ** 2).sum())
    return 1.0 - float(resid @ resid) / tss


# Royston (1992) approximation for the Shapiro-Wilk test: polynomial
# coefficients of the last two weights and of the normalising transform of W.
_SW_AN = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_AN1 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SW_GAMMA = (-2.273, 0.459)
_SW_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SW_SMALL_LOGSD = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_LARGE_LOGSD = (-0.4803, -0.082676, 0.0030302)


def _poly(c, x):
    return sum(ci * x ** i for i, ci in enumerate(c))


def shapiro_wilk(values: np.ndarray) -> tuple[float | None, float | None]:
    """Shapiro-Wilk W and its p-value by Royston's 1992 approximation, for
    3..5000 values that are not all equal."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3 or n > 5000 or is_constant(x):
        return None, None
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        mm = float(m @ m)
        u = 1.0 / math.sqrt(n)
        an = m[-1] / math.sqrt(mm) + _poly(_SW_AN, u)
        a = np.empty(n)
        if n > 5:
            an1 = m[-2] / math.sqrt(mm) + _poly(_SW_AN1, u)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a[:] = m / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a[:] = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    d = x - x.mean()
    w = min(1.0, float(a @ x) ** 2 / float(d @ d))
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, min(1.0, p)
    y = math.log1p(-w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(_SW_GAMMA, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu, sd = _poly(_SW_SMALL_MEAN, n), math.exp(_poly(_SW_SMALL_LOGSD, n))
    else:
        ln = math.log(n)
        mu, sd = _poly(_SW_LARGE_MEAN, ln), math.exp(_poly(_SW_LARGE_LOGSD, ln))
    if not math.isfinite(y):
        return w, 1.0
    return w, normal_sf((y - mu) / sd)
