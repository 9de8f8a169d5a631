"""Generic cleaning and evaluation operators on small made-up tables with
odd rows (NULLs, NaN, ties), checked against hand-computed answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import clean, metrics


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows: a group key, a number with NULL and NaN, a category with
    # NULL and spelling variants, and a label.
    rows = [(1, "a", 1.0, " Gov ", 1), (2, "a", None, "gov", 0), (3, "b", float("nan"), None, 1),
            (4, "b", 5.0, "NGO", 0), (5, "c", 0.0, "0", 0), (6, "c", 9.0, "ngo", 1)]
    return spark.createDataFrame(rows, "id long, g string, x double, org string, y int")


def test_fill_mean_median_and_mode(spark, table):
    mean = {r.id: r.x for r in clean.fill_mean(table, table, ["x"]).collect()}
    assert mean[2] == pytest.approx(15 / 4) and mean[3] == pytest.approx(15 / 4)
    med = {r.id: r.x for r in clean.fill_median(table.where("id != 3"), table, ["x"]).collect()}
    assert med[2] == pytest.approx(3.0)
    mode = {r.id: r.org for r in clean.fill_mode(table, table, ["org"]).collect()}
    assert mode[3] == " Gov "


def test_normalize_missing_and_canonical_names(spark, table):
    out = {r.id: r.org for r in clean.normalize_missing(table, ["org"], ["", "0", "-"]).collect()}
    assert out == {1: "gov", 2: "gov", 3: "unknown", 4: "ngo", 5: "unknown", 6: "ngo"}
    canon = {r.id: r.org for r in clean.canonicalize_names(table, "org", [("^go", "government")]).collect()}
    assert canon[1] == "government" and canon[4] == "ngo"


def test_group_mean_and_outliers(spark, table):
    fixed = {r.id: r.x for r in clean.fill_group_mean(table, ["x"], "g", F.col("x") == 0).collect()}
    assert fixed[5] == pytest.approx(9.0)
    assert clean.drop_outliers(table, {"x": 4.0}).count() == 4
    assert clean.complete_cases(table, ["x"]).count() == 4  # NULL and NaN both count as missing


def test_column_functions(spark):
    df = spark.createDataFrame([("A", 3, None)], "c string, n int, m string")
    r = df.select(clean.recode(F.col("c"), {"A": "alpha"}).alias("a"), clean.presence_flag(F.col("n"), 0).alias("p"),
                  clean.cross_categories(F.col("c"), F.col("m")).alias("x"),
                  clean.log_scale(clean.log_scale(F.col("n").cast("double")), inverse=True).alias("l")).first()
    assert (r.a, r.p, r.x) == ("alpha", 1, "A_unknown") and r.l == pytest.approx(3.0)


def test_auc_ks_and_confusion(spark):
    # Made-up scores with a tie between a bad and a good row.
    rows = [(0.1, 0), (0.2, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.9, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    bad = [s for s, y in rows if y == 1]
    good = [s for s, y in rows if y == 0]
    auc = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))
    got = metrics.gini(df, "s", "y").first()
    assert got.auc == pytest.approx(auc) and got.gini == pytest.approx(2 * auc - 1)
    assert metrics.ks_statistic(df, "s", "y").first().ks == pytest.approx(2 / 3)
    cm = {(r.actual, r.predicted): r for r in metrics.confusion_matrix(
        df.withColumn("p", (F.col("s") > 0.5).cast("int")), "y", "p", [0, 1]).collect()}
    assert cm[(1, 0)].n_points == 1 and cm[(1, 1)].error_share == 0
    assert math.isclose(cm[(1, 0)].row_share + cm[(1, 1)].row_share, 1.0)


def test_hard_vote_ties_go_to_first_class(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("b", "b", "a")], "p1 string, p2 string, p3 string")
    votes = [r.vote for r in metrics.hard_vote(df, ["p1", "p2", "p3"], ["a", "b", "c"]).collect()]
    assert votes == ["a", "b"]
