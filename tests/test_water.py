"""Water-point jobs: cleaning rules, information gain and encoders against
pandas brute force on the same rows, fold balance, k-means laws and the
discriminant model on held-out folds."""

from __future__ import annotations

import math
import os
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.plans import water
from tests.conftest import assert_matches_sql, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_status_by_quantity_matches_sql(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(water.water_status_by_quantity(spark, d), water.WATER_STATUS_BY_QUANTITY_SQL, d)


def _raw(d):
    return duck(d).execute("SELECT * FROM water_points").df()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_information_gain_by_pandas(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = _raw(d)
    train = df[df.dataset == "train"]

    def h(s):
        p = s.value_counts(normalize=True, dropna=False).to_numpy()
        return float(-(p * np.log2(p)).sum())

    hy = h(train.status_group)
    got = {r.feature: r for r in water.water_information_gain(spark, d).collect()}
    for c in ("basin", "quantity", "funder", "population", "permit"):
        key = train[c].astype(object).where(train[c].notna(), "\0null")
        cond = sum(len(g) / len(train) * h(g.status_group) for _, g in train.groupby(key))
        assert got[c].info_gain == pytest.approx(hy - cond, abs=1e-9)
        assert got[c].n_values == key.nunique()
    ranks = sorted(got.values(), key=lambda r: r.rank)
    assert [r.rank for r in ranks] == list(range(1, len(ranks) + 1))


def test_cleaning_rules(spark, odd, tmp_path):
    raw = _raw(odd).set_index("id")
    clean = water.water_points_clean(spark, odd, str(tmp_path)).toPandas().set_index("id")
    assert set(clean.index) == set(raw.index)
    markers = {None, "", "0", "-", "not known", "none", "no"}
    for i, r in raw.iterrows():
        f = r.funder.strip().lower() if isinstance(r.funder, str) else None
        assert clean.loc[i, "funder"] == ("unknown" if f in markers else f)
        if r.construction_year == 0:
            assert pd.isna(clean.loc[i, "construction_year"]) and pd.isna(clean.loc[i, "age"])
        assert clean.loc[i, "longitude"] != 0
    good = raw[raw.longitude != 0]
    for lga, g in raw[raw.longitude == 0].groupby("lga"):
        src = good[good.lga == lga] if (good.lga == lga).any() else good
        assert np.allclose(clean.loc[g.index, "longitude"], src.longitude.mean())


def test_count_encoding_by_pandas(spark, sf001):
    df = _raw(sf001)
    train = df[df.dataset == "train"]
    got = water.water_count_encoding(spark, sf001).toPandas().set_index("id")
    for c in water.HIGH_CARDINALITY:
        counts = train[c].value_counts(dropna=False)
        want = df.set_index("id")[c].map(lambda v: int(counts.get(v, 0)) if v is not None else
                                         int(train[c].isna().sum()))
        assert (got[c] == want.loc[got.index]).all()


def test_folds_are_balanced_and_repeatable(spark, sf001):
    a = water.water_fold_assignment(spark, sf001).toPandas()
    b = water.water_fold_assignment(spark, sf001).toPandas()
    assert a.sort_values("id").to_numpy().tolist() == b.sort_values("id").to_numpy().tolist()
    lab = _raw(sf001)[["id", "status_group"]]
    m = a.merge(lab, on="id")
    per = m.groupby(["status_group", "fold"]).size().unstack(fill_value=0)
    assert (per.max(axis=1) - per.min(axis=1) <= 1).all()


def test_power_transform_picks_the_best_grid_lambda(spark, sf001):
    df = _raw(sf001)
    x = df[df.dataset == "train"]["gps_height"].dropna().to_numpy(float)

    def psi(x, l):
        # Both branches are evaluated on every value; only the matching one is kept.
        with np.errstate(all="ignore"):
            pos = np.log1p(x) if abs(l) < 1e-12 else ((x + 1) ** l - 1) / l
            neg = -np.log1p(-x) if abs(l - 2) < 1e-12 else -((1 - x) ** (2 - l) - 1) / (2 - l)
        return np.where(x >= 0, pos, neg)

    def ll(l):
        return -len(x) / 2 * math.log(psi(x, l).var()) + (l - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()

    grid = [round(-3 + 0.1 * i, 1) for i in range(61)]
    best = max(grid, key=lambda l: (ll(l), -l))
    got = {r.column: r for r in water.water_power_transform(spark, sf001).collect()}["gps_height"]
    assert got["lambda"] == pytest.approx(best)
    assert got.mean == pytest.approx(psi(x, best).mean()) and got.std == pytest.approx(psi(x, best).std())


def test_geo_cluster_laws(spark, sf001):
    out = water.water_geo_clusters(spark, sf001).toPandas()
    raw = _raw(sf001)
    valid = raw[(raw.dataset == "train") & (raw.longitude != 0)]
    zx = (valid.longitude - valid.longitude.mean()) / valid.longitude.std()
    zy = (valid.latitude - valid.latitude.mean()) / valid.latitude.std()
    z = pd.DataFrame({"id": valid.id, "zx": zx, "zy": zy}).merge(out, on="id")
    cents = z.groupby("cluster")[["zx", "zy"]].mean()
    d = np.sqrt(((z[["zx", "zy"]].to_numpy()[:, None, :] - cents.to_numpy()[None]) ** 2).sum(-1))
    assert np.allclose(d.min(axis=1), z.euclid, atol=1e-6)
    assert out[raw.set_index("id").loc[out.id, "longitude"].to_numpy() == 0].cluster.isna().all()


def test_discriminant_beats_majority(spark, sf001):
    acc = water.discriminant_cv_accuracy(spark, sf001)
    lab = _raw(sf001)
    share = lab[lab.dataset == "train"].status_group.value_counts(normalize=True).max()
    assert acc > share


def test_interaction_features(spark, odd):
    out = water.water_interaction_features(spark, odd).toPandas().set_index("id")
    raw = _raw(odd).set_index("id")
    for i, r in raw.iterrows():
        a = r.basin if r.basin is not None else "unknown"
        b = r.source if r.source is not None else "unknown"
        assert out.loc[i, "basin_x_source"] == f"{a}_{b}"


def test_discriminant_equals_direct_computation(spark, sf001):
    """Pooled-covariance discriminant analysis in NumPy on the same features."""
    rows = water.training(water._clean_model_rows(spark, sf001))
    feats = water.WaterFeatures.fit(rows).transform(rows).cache()
    got = water.LinearDiscriminant().fit(feats).transform(feats).select("id", "prediction").toPandas().set_index("id").prediction
    table = feats.toPandas()
    x, y = np.array([v.toArray() for v in table.features]), table.label.to_numpy()
    sd = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    x = (x - x.mean(axis=0)) / sd
    classes = np.unique(y)
    means = np.array([x[y == k].mean(axis=0) for k in classes])
    off = x - means[np.searchsorted(classes, y)]
    inverse = np.linalg.pinv(off.T @ off / (len(x) - len(classes)), rcond=1e-10, hermitian=True)
    score = x @ inverse @ means.T - 0.5 * np.einsum("ki,ij,kj->k", means, inverse, means) + np.log([np.mean(y == k) for k in classes])
    want = classes[score.argmax(axis=1)]
    assert np.mean(got.loc[table.id].to_numpy() == want) > 0.995  # rounding may turn a tie


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_organisation_scorecard_matches_sql(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(water.water_organisation_scorecard(spark, d), water.WATER_ORGANISATION_SCORECARD_SQL, d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_population_fill_laws(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    raw = _raw(d).set_index("id")
    got = water.water_population_fill(spark, d).toPandas().set_index("id")
    assert sorted(got.index) == sorted(raw.index)
    raw = raw.loc[got.index]
    assert (got.filled == raw.population.isin([0, 1])).all()
    assert (got.population[~got.filled] == raw.population[~got.filled]).all()
    train = raw[(raw.dataset == "train") & (raw.population > 1)]
    means = train.population.groupby(got.cluster.loc[train.index]).mean()
    want = got.cluster.map(means).fillna(train.population.mean())
    assert np.allclose(got.population[got.filled], want[got.filled])


def test_stored_model_predicts_the_same_alone(spark, sf001, tmp_path):
    """The stored copy agrees with the model it was made from, and scores a few
    points as it scores them among all others, an unseen funder included."""
    both = water.water_saved_model_scoring(spark, sf001, str(tmp_path)).toPandas().set_index("id")
    tests = water.points(spark, sf001).where("dataset = 'test'")
    assert len(both) == tests.count()
    assert (both.status_group == both.status_before).all() and both.status_group.isin(water.CLASSES).all()
    model = water.StatusModel.load(spark, str(tmp_path))
    few = tests.orderBy("id").limit(5)
    alone = model.predict(few).toPandas().set_index("id").status_group
    assert (alone == both.status_group.loc[alone.index]).all()
    assert model.predict(few.withColumn("funder", F.lit("never seen before"))).where("status_group IS NOT NULL").count() == 5


def test_encoding_does_not_count_training_rows_again(spark, capsys):
    row = {c: "a" for c in (*water.HIGH_CARDINALITY, *water.LOW_CARDINALITY)} | {c: 1.0 for c in water.NUMBERS} | {"id": 1, "label": 0.0}
    rows = spark.createDataFrame([row, row | {"id": 2, "funder": "b"}, row | {"id": 3}])
    encoded = water.WaterFeatures.fit(rows.where("id < 3")).transform(rows)
    encoded.explain()
    assert "Aggregate" not in capsys.readouterr().out
    first = len(water.NUMBERS)
    assert {r.id: r.features.toArray()[first:first + 2].tolist() for r in encoded.collect()} == {1: [1, 2], 2: [1, 2], 3: [1, 2]}


def test_folds_are_fitted_side_by_side(spark, monkeypatch):
    all_fits = threading.Barrier(3, timeout=60)

    class Unchanged:
        def transform(self, rows):
            return rows

    def fit(train, estimator):
        all_fits.wait()
        return Unchanged(), Unchanged()

    monkeypatch.setattr(water, "_fit_on", fit)
    rows = spark.range(9).selectExpr("id", "0D AS label", "0D AS prediction", "int(id % 3 + 1) AS fold")
    got = water.out_of_fold(rows, None, 3).toPandas()
    assert sorted(zip(got.id, got.fold)) == [(i, i % 3 + 1) for i in range(9)]
