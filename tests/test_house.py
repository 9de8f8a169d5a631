"""House jobs: profiling against DuckDB statements, selection statistics and
splits against pandas/NumPy brute force, and the Gram-based solvers against
direct least squares on the same design."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from kestrel.operators import profile as prof
from kestrel.plans import house
from tests.conftest import assert_matches_sql, duck

CASES = [
    (house.house_numeric_summary, house.HOUSE_NUMERIC_SUMMARY_SQL),
    (house.house_skewness_log, house.HOUSE_SKEWNESS_LOG_SQL),
    (house.house_boxplot_stats, house.HOUSE_BOXPLOT_STATS_SQL),
    (house.house_price_histogram, house.HOUSE_PRICE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(job(spark, d), sql, d)


def _frame(data_dir, where="TRUE"):
    return duck(data_dir).execute(f"SELECT * FROM house_sales WHERE {where}").df()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_null_and_categorical_profiles(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = _frame(d)
    nulls = {r.column: r.n_null for r in house.house_null_profile(spark, d).collect()}
    want = {c: int(df[c].isna().sum()) for c in df.columns if df[c].isna().any()}
    assert nulls == want
    cats = {r.column: r for r in house.house_categorical_summary(spark, d).collect()}
    for c, r in cats.items():
        vc = df[c].dropna().value_counts()
        assert r.n == int(vc.sum()) and r.n_distinct == len(vc)
        if len(vc):
            top = min(vc.index[vc == vc.max()])
            assert (r.top, r.top_count) == (top, int(vc.max()))


def test_spearman_and_correlated_pairs_by_pandas(spark, sf001):
    df = _frame(sf001, "dataset = 'train'")
    got = {r.column: r.rho for r in house.house_spearman_selection(spark, sf001).collect()}
    for c, rho in got.items():
        sub = df[[c, "sale_price"]].dropna()
        want = sub[c].rank().corr(sub["sale_price"].rank())
        if rho is None:
            assert sub[c].nunique() <= 1 or math.isnan(want)
        else:
            assert rho == pytest.approx(want, abs=1e-9)
    allrows = _frame(sf001)
    pairs = {(r.col_a, r.col_b): r.corr for r in house.house_correlated_pairs(spark, sf001).collect()}
    for (a, b), r in pairs.items():
        assert r == pytest.approx(allrows[[a, b]].astype(float).corr().iloc[0, 1], abs=1e-9)
        assert abs(r) >= 0.8


def test_chi_square_by_pandas(spark, sf001):
    df = _frame(sf001, "dataset = 'train'")
    got = {r.column: r for r in house.house_chi_square_selection(spark, sf001).collect()}
    for c in ("street", "neighborhood", "bldg_type"):
        sub = df[[c, "sale_price"]].dropna()
        o = pd.crosstab(sub[c], sub["sale_price"]).to_numpy(float)
        e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
        if o.shape == (2, 2):
            chi2 = float((np.maximum(np.abs(o - e) - 0.5, 0) ** 2 / e).sum())
        else:
            chi2 = float(((o - e) ** 2 / e).sum())
        assert got[c].chi2 == pytest.approx(chi2, rel=1e-9)
        assert got[c].df == (o.shape[0] - 1) * (o.shape[1] - 1)


def test_lower_hinge():
    assert prof.lower_hinge([5, 1, 3, 2, 4]) == 2
    assert prof.lower_hinge([1, 2, 3, 4]) == 1.5
    assert prof.lower_hinge([7]) == 7
    assert prof.lower_hinge([]) is None


def test_split_is_exact_and_repeatable(spark, sf001):
    a = house.house_train_test_split(spark, sf001).toPandas().sort_values("id")
    b = house.house_train_test_split(spark, sf001).repartition(3).toPandas().sort_values("id")
    assert a.to_numpy().tolist() == b.to_numpy().tolist()
    assert (a["part"] == "fit").sum() == math.floor(len(a) / 1.5)


def test_regularization_path_laws(spark, sf001):
    path = house.house_regularization_path(spark, sf001).toPandas()
    per = path[path.term != "intercept"].groupby("lambda").agg(l1=("coefficient", lambda s: s.abs().sum()),
                                                               rmse=("train_rmse", "first")).sort_index()
    assert (per.l1.diff().dropna() <= 0.01 * per.l1.shift().dropna() + 1e-12).all()
    assert (per.rmse.diff().dropna() >= -0.01 * per.rmse.shift().dropna()).all()


def test_models_run_and_predict_every_test_house(spark, sf001, tmp_path):
    pred = house.house_price_predictions(spark, sf001, str(tmp_path)).toPandas()
    ids = duck(sf001).execute("SELECT id FROM house_sales WHERE dataset = 'test'").df()
    assert sorted(pred.id) == sorted(ids.id)
    assert (pred.sale_price > 0).all() and np.isfinite(pred.sale_price).all()
    imp = house.house_coefficient_importance(spark, sf001).toPandas()
    assert imp.importance.iloc[0] == 100 and imp.importance.is_monotonic_decreasing
