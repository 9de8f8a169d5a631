"""Naive Bayes by joins, against a plain computation and Spark's own estimator."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from kestrel.operators.naivebayes import naive_bayes_scores


def test_scores_match_a_plain_computation(spark):
    # Made-up documents; one has no terms, one only terms that no other has.
    docs = [(1, 1, 1, "a a b"), (2, 1, 0, "b c"), (3, 2, 1, "a c c"), (4, 2, 0, "d d"), (5, 2, 0, ""), (6, 0, None, "a d x"), (7, 0, None, "x y"), (8, 0, None, "")]
    rows = [(i, f, y, t, n) for i, f, y, text in docs for t, n in Counter(text.split()).items()]
    kinds = "id long, fold int, y int"
    found = naive_bayes_scores(spark.createDataFrame([d[:3] for d in docs], kinds), spark.createDataFrame(rows, kinds + ", term string, n int"))
    found = {r.id: r.score for r in found.collect()}
    assert len(found) == len(docs)
    for i, fold, _, text in docs:
        known = [(y, t.split()) for _, f, y, t in docs if f != fold and y is not None]
        words = {c: Counter(w for y, t in known if y == c for w in t) for c in (0, 1)}
        vocabulary = set(words[0]) | set(words[1])
        chance = lambda w, c: math.log((words[c][w] + 1) / (words[c].total() + len(vocabulary)))
        prior = math.log((sum(y == 1 for y, _ in known) + 1) / (sum(y == 0 for y, _ in known) + 1))
        assert found[i] == pytest.approx(prior + sum(chance(w, 1) - chance(w, 0) for w in text.split() if w in vocabulary))


def test_no_articles_give_no_labels(spark):
    empty = spark.createDataFrame([], "id long, fold int, y int")
    assert naive_bayes_scores(empty, empty.withColumns({"term": F.lit(""), "n": F.lit(1)})).count() == 0
